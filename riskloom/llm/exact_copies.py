"""Exact deduplication: one row stays of all rows whose texts are equal apart from white space.

Rows are grouped by 128 bits of a content digest.  The texts behind each digest are then compared byte by byte,
and digests that several texts share are told apart by the texts themselves, so a collision never merges rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.llm.shared_keys import small_batches
from riskloom.llm.support import numbered_rows, read_table
from riskloom.llm.words import BETWEEN_SPACES, text_bytes
from riskloom.session import scratch_path

KEY_BYTES = 16


def without_white_space(texts: pa.Array) -> pa.Array:
    """The texts' UTF-8 bytes without blanks, tabs and line breaks (ASCII); a null becomes empty."""
    data, offsets = text_bytes(texts)
    kept = BETWEEN_SPACES[data]
    limits = np.concatenate([[0], np.cumsum(kept)])[offsets]
    return pa.Array.from_buffers(pa.large_binary(), len(texts), [
        None, pa.py_buffer(limits.astype(np.int64)), pa.py_buffer(data[kept])]).cast(pa.binary())


def _contents(rows: DataFrame, key_bytes: int, with_text: bool) -> DataFrame:
    """Each row's digest and key, and its text without white space where wanted."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            squeezed = without_white_space(batch.column(0))
            digests = [hashlib.sha256(text.as_buffer()).digest() for text in squeezed]
            columns = [*batch.columns[1:], pa.array(digests, pa.binary()),
                       pa.array([digest[:key_bytes] for digest in digests], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns + [squeezed] * with_text, names)

    names = [*rows.columns[1:], "digest", "key", *["squeezed"] * with_text]
    kinds = [f"{name} long" for name in rows.columns[1:]] + ["digest binary", "key binary"]
    return rows.mapInArrow(run, ", ".join(kinds + ["squeezed binary"] * with_text))


def mark_copies(documents: DataFrame, row: str | None = None, key_bytes: int = KEY_BYTES) -> DataFrame:
    """Find for every row the one that stays of all rows with an equal text.

    Texts are equal when they are the same bytes after blanks, tabs and line breaks are deleted; a null counts as
    empty.  Of equal texts the row with the most characters stays, then the one with the smallest ``doc_id`` (a null
    comes last), then the first one of the input, so exactly one row of each group stays even where rows repeat.

    Reads ``doc_id``, ``text`` and, if named, ``row``, a column of unique numbers that is returned as ``row``; all
    other columns are left out.  Returns ``doc_id``, ``row``, ``keep_id``, ``group_size``, ``kept`` and ``digest``
    (SHA-256 of the text without white space) for each row.  A text is held whole, so a task needs a few times the
    memory of its longest one.
    """
    spark = documents.sparkSession
    text = F.col("text").cast("string")
    compared = _contents(documents.select(text), key_bytes, with_text=True)
    # One copy of a text leaves each task at most, however many rows hold it.
    path = scratch_path(spark, "digest-collisions")
    (compared.select("key", "squeezed").distinct().groupBy("key").count()
     .where("count > 1").select("key").write.parquet(path))
    collisions = spark.read.parquet(path)

    number = F.col(row).cast("long") if row else F.monotonically_increasing_id()
    rows = documents.select(text, F.col("doc_id").cast("long"), number.alias("row"),
                            F.coalesce(F.char_length(text), F.lit(0)).cast("long").alias("n_chars"))
    if collisions.isEmpty():
        marks = _contents(rows, key_bytes, with_text=False)
    else:
        marks = (_contents(rows, key_bytes, with_text=True)
                 .join(collisions.withColumn("several", F.lit(True)), "key", "left")
                 .withColumn("key", F.when(F.col("several"), F.concat("key", "squeezed")).otherwise(F.col("key")))
                 .drop("several", "squeezed"))
    path = scratch_path(spark, "content-digests")
    marks.write.parquet(path)
    marks = spark.read.parquet(path)

    groups = (marks.groupBy("key").agg(
        F.count("*").alias("size"),
        F.min(F.struct(-F.col("n_chars"), F.isnull("doc_id"), "doc_id", "row")).alias("best"))
        .where("size > 1").select("key", "size", F.col("best.doc_id").alias("best_id"), F.col("best.row").alias("best_row")))
    alone = F.isnull("size")
    return marks.join(groups, "key", "left").select(
        "doc_id", "row", F.when(alone, F.col("doc_id")).otherwise(F.col("best_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("best_row"))).alias("kept"), "digest")


def drop_copies(documents: DataFrame) -> DataFrame:
    """The rows that stay, with all their columns; see :func:`mark_copies`."""
    rows, row = numbered_rows(documents)
    gone = mark_copies(rows, row).where("not kept").select(F.col("row").alias(row))
    return rows.join(gone, row, "left_anti").select(*documents.columns)


def copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document of a corpus folder, the document that stays of those with the same text."""
    return mark_copies(read_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
