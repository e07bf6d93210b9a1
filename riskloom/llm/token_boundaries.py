"""Document lengths from flat token files that have no index.

Such a file is one run of token ids of fixed width in which an end-of-document id follows each document.
The files are read in blocks.  Each block is searched for the end id in one vectorised step, and a running
maximum over the blocks tells where the document began that a block's first end closes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window, functions as F

from riskloom.session import scratch_path

BLOCK_BYTES = 8 << 20


def _open(uri: str):
    """Open a file by path or URI for reads at any place."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file" or not rest:
        return fs.LocalFileSystem().open_input_file("/" + (rest or uri).lstrip("/"))
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)


def find_ends(files: DataFrame, end_id: int, id_type: str, block_bytes: int) -> DataFrame:
    """One row per block: ``path``, ``block``, ``n_ids`` and the positions of end ids in the file."""
    width = np.dtype(id_type).itemsize
    block_bytes -= block_bytes % width
    blocks = (files.where(F.col("length") >= width)
              .select("path", "length", F.explode(F.expr(f"sequence(0L, length - 1, {block_bytes}L)")).alias("at"))
              .select("path", "at", F.least(F.lit(block_bytes), F.col("length") - F.col("at")).alias("size")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with _open(row["path"]) as file:
                    ids = np.frombuffer(file.read_at(row["size"] - row["size"] % width, row["at"]), id_type)
                ends = np.flatnonzero(ids == end_id) + row["at"] // width
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["path"]]), pa.array([row["at"]]), pa.array([len(ids)], pa.int64()),
                     pa.array([ends], pa.list_(pa.int64()))], ["path", "block", "n_ids", "ends"])

    return blocks.repartition("path", "at").mapInArrow(run, "path string, block long, n_ids long, ends array<long>")


def document_lengths(files: DataFrame, end_id: int, id_type: str = "<u2",
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Locate every document in the token files that ``files`` lists (``path``, ``length`` in bytes).

    Returns ``path``, ``position`` (of the document in its file, from 0), ``start`` (ids before it in the
    file), ``n_tokens`` (without the end id) and ``ended``.  Ids after the last end id are a last document
    with ``ended`` false.  Two end ids in a row stand for an empty document.  Empty files hold none, and
    bytes at the end of a file that make no whole id are left out.
    """
    spark = files.sparkSession
    found_path = scratch_path(spark, "token-ends")
    find_ends(files, end_id, id_type, block_bytes).write.parquet(found_path)
    found = spark.read.parquet(found_path)

    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = found.select("path", "block", "n_ids", F.size("ends").alias("n"), F.array_max("ends").alias("last"))
    joints = totals.select(
        "path", "block", F.coalesce(F.max("last").over(before) + 1, F.lit(0)).alias("open_since"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents_before"))
    ended = (found.join(joints, ["path", "block"])
             .select("path", "documents_before", F.posexplode(F.arrays_zip(
                 F.col("ends").alias("end"),
                 F.concat(F.array("open_since"), F.transform("ends", lambda e: e + 1)).alias("start"))).alias("at", "d"))
             .where("d.end is not null")
             .select("path", (F.col("documents_before") + F.col("at")).alias("position"), "d.start",
                     (F.col("d.end") - F.col("d.start")).alias("n_tokens"), F.lit(True).alias("ended")))
    rest = (totals.groupBy("path").agg(F.sum("n").alias("position"), F.sum("n_ids").alias("n_ids"),
                                       F.coalesce(F.max("last") + 1, F.lit(0)).alias("start"))
            .where("n_ids > start")
            .select("path", "position", "start", (F.col("n_ids") - F.col("start")).alias("n_tokens"),
                    F.lit(False).alias("ended")))
    return ended.unionByName(rest)
