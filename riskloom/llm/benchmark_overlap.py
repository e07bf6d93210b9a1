"""Benchmark decontamination by winnowing.

A shared passage is ten consecutive words.  Of the word five-grams in every ten-word window the one with
the smallest hash is its fingerprint, so equal windows always have equal fingerprints.  Training and
benchmark fingerprints are joined, and a hit counts if the whole window around it agrees as well.

Before anything is shuffled, document windows are held against a bitmap of the benchmark's fingerprints.
Its size is fixed whatever the benchmark holds; a fuller bitmap lets more windows pass to the join, but
never loses one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.llm.support import numbered_rows, read_table
from riskloom.llm.words import LETTERS_AND_DIGITS, TextBlock, mix, starts_with_room, text_blocks, \
    window_hashes

WINDOW = 10
GRAM = 5
BITMAP_BITS = 1 << 24  # 2 MB for each Python worker

_WINDOW = pa.struct([("fingerprint", pa.int64()), ("hash", pa.int64()), ("start", pa.int64()),
                     ("width", pa.int32())])
_WINDOW_SQL = "struct<fingerprint:bigint,hash:bigint,start:bigint,width:int>"


def windows_of(block: TextBlock, hashes: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Starts, fingerprints and hashes of all windows of ``width`` words inside the block's texts."""
    starts = starts_with_room(block.first, width)
    salt = np.uint64(width)
    whole = mix(window_hashes(hashes, width)[starts] + salt)
    if width < WINDOW:
        return starts, whole, whole
    grams = window_hashes(hashes, GRAM)
    least = grams[starts]
    for k in range(1, width - GRAM + 1):
        np.minimum(least, grams[starts + k], out=least)
    return starts, mix(least), whole


def _window_rows(block: TextBlock, found: list[tuple[np.ndarray, ...]]) -> pa.Array:
    """One list of windows per text; each of ``found`` is (starts, fingerprints, hashes, width)."""
    if not found:
        return pa.array([[]] * len(block), pa.list_(_WINDOW))
    starts = np.concatenate([f[0] for f in found])
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    limits = np.searchsorted(starts, block.first)
    rows = np.searchsorted(block.first, starts, side="right") - 1
    columns = [np.concatenate([f[k] for f in found])[order].view(np.int64) for k in (1, 2)]
    widths = np.concatenate([np.full(len(f[0]), f[3], np.int32) for f in found])[order]
    values = pa.StructArray.from_arrays(
        [pa.array(columns[0]), pa.array(columns[1]), pa.array(starts - block.first[rows]), pa.array(widths)],
        fields=list(_WINDOW))
    return pa.ListArray.from_arrays(limits.astype(np.int32), values)


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """The windows of every item: ``item_id``, ``fingerprint``, ``hash``, ``width``.

    An item of under ten words is one window of its own length; without words it has none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1), LETTERS_AND_DIGITS, lower=True):
                hashes, lengths, found = block.hashes(), np.diff(block.first), []
                for width in np.unique(np.minimum(lengths[lengths > 0], WINDOW)).tolist():
                    starts, prints, whole = windows_of(block, hashes, width)
                    rows = np.searchsorted(block.first, starts, side="right") - 1
                    own = np.minimum(lengths[rows], WINDOW) == width
                    found.append((starts[own], prints[own], whole[own], width))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.row, len(block)), _window_rows(block, found)],
                    ["item_id", "windows"])

    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    return (rows.mapInArrow(run, f"item_id string, windows array<{_WINDOW_SQL}>")
            .select("item_id", F.explode("windows").alias("w"))
            .select("item_id", "w.fingerprint", "w.hash", "w.width").distinct())


def fingerprint_bitmap(windows: DataFrame) -> tuple[np.ndarray, list[int]]:
    """Bitmap of the fingerprints, and the widths that occur; both are of bounded size."""
    bit = F.col("fingerprint").bitwiseAND(BITMAP_BITS - 1)
    cells = (windows.select(F.shiftright(bit, 5).cast("int").alias("cell"),
                            F.expr(f"shiftleft(1L, int(fingerprint & 31))").alias("bits"),
                            F.expr("1 << width").alias("widths"))
             .groupBy("cell").agg(F.bit_or("bits").alias("bits"), F.bit_or("widths").alias("widths")).toPandas())
    bitmap = np.zeros(BITMAP_BITS // 32, np.uint32)
    bitmap[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64).astype(np.uint32)
    widths = int(np.bitwise_or.reduce(cells["widths"].to_numpy(np.int64), initial=0))
    return bitmap, [w for w in range(1, WINDOW + 1) if widths >> w & 1]


def document_windows(documents: DataFrame, bitmap: np.ndarray, widths: list[int]) -> DataFrame:
    """Per row: ``doc_id``, ``n_words`` and the windows whose fingerprint the benchmark may have."""
    shared = documents.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1), LETTERS_AND_DIGITS, lower=True):
                hashes, found = block.hashes(), []
                for width in widths:
                    starts, prints, whole = windows_of(block, hashes, width)
                    bits = prints & np.uint64(BITMAP_BITS - 1)
                    known = shared.value[bits >> np.uint64(5)] >> (bits & np.uint64(31)).astype(np.uint32) & 1
                    known = known.astype(bool)
                    found.append((starts[known], prints[known], whole[known], width))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.row, len(block)), pa.array(np.diff(block.first)),
                     _window_rows(block, found)], ["doc_id", "n_words", "windows"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, f"doc_id long, n_words long, windows array<{_WINDOW_SQL}>")


def _left_join(rows: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Left join in which the many rows without a key stay spread out instead of meeting in one task."""
    spread = rows.withColumn("keyed", F.col(keys[0]).isNotNull()).withColumn(keys[0], F.coalesce(keys[0], "row"))
    # A row number may equal a key by chance; what it finds does not count.
    found = {c: F.when(F.col("keyed"), F.col(c)) for c in other.columns if c not in keys}
    return spread.join(other, keys, "left").withColumns(found).drop("keyed")


def find_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each row of ``documents``: words inside benchmark windows, and the items they come from.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``spans`` (start and width of each shared window, in
    words) and ``item_ids`` (sorted strings).  Null and empty texts have no words and no hits, on either
    side.  Repeated rows and ids are judged one by one; other columns are left out.
    """
    windows = benchmark_windows(benchmark)
    bitmap, widths = fingerprint_bitmap(windows)
    # Windows that occur in the same items form a set, so a passage with many items is joined as one.
    sets = windows.groupBy("fingerprint", "hash").agg(
        F.xxhash64(F.count("*"), F.sum(F.xxhash64("item_id").cast("decimal(38,0)")), F.min("item_id"),
                   F.max("item_id")).alias("item_set"))
    example = sets.groupBy("item_set").agg(F.min(F.struct("fingerprint", "hash")).alias("w"))
    members = (example.select("item_set", "w.fingerprint", "w.hash").join(windows, ["fingerprint", "hash"])
               .select("item_set", "item_id"))

    windowed = (document_windows(documents, bitmap, widths)
                .withColumn("row", F.monotonically_increasing_id())
                .select("row", "doc_id", "n_words", F.explode_outer("windows").alias("w"))
                .select("row", "doc_id", "n_words", "w.*"))
    found = (_left_join(windowed, sets, ["fingerprint", "hash"])
             .groupBy("row", "doc_id", "n_words")
             .agg(F.array_sort(F.collect_set(F.when(F.col("item_set").isNotNull(), F.struct("start", "width"))))
                  .alias("spans"), F.collect_set("item_set").alias("item_sets")))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("total")),
        lambda seen, s: F.struct(
            F.greatest(seen["end"], s["start"] + s["width"]).alias("end"),
            (seen["total"] + F.greatest(F.lit(0), s["start"] + s["width"] - F.greatest(s["start"], seen["end"])))
            .alias("total")), lambda seen: seen["total"])
    by_set = found.withColumn("n_hit", covered).select(
        "row", "doc_id", "n_words", "n_hit", "spans", F.explode_outer("item_sets").alias("item_set"))
    return (_left_join(by_set, members, ["item_set"])
            .groupBy("row").agg(*[F.first(c).alias(c) for c in ("doc_id", "n_words", "n_hit", "spans")],
                                F.array_sort(F.collect_set("item_id")).alias("item_ids"))
            .drop("row"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows without any benchmark window, with all their columns, whether or not their ids are unique."""
    rows, number = numbered_rows(documents)
    found = find_overlaps(rows.select(F.col(number).alias("doc_id"), "text"), benchmark).where("n_hit > 0")
    return rows.join(found.select(F.col("doc_id").alias(number)), number, "left_anti").drop(number)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of its words lie in benchmark windows, and from which items."""
    found = find_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
