"""Records of CSV files whose quoted text may run over several lines, read by many tasks.

Spark reads the lines of all file blocks at once.  A line begins a record when an even number of quotes comes before
it in its file.  Each block counts its quotes, the counts are added up in file order, and so every block knows
whether it begins inside quoted text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.session import scratch_path

CSV_OPTIONS = {"quote": '"', "escape": '"', "maxCharsPerColumn": "-1", "columnNameOfCorruptRecord": "damaged"}


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(``file``, ``record`` from 1, ``text``): every record of a CSV file or folder as it stands there.

    Line breaks inside quotes are part of the text; blank lines between records are left out.  The header is the first
    record of each file.
    """
    copy = scratch_path(spark, "csv-lines")
    (spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), "value",
        (F.char_length("value") - F.char_length(F.replace("value", F.lit('"'), F.lit("")))).cast("long").alias("quotes"))
     .mapInArrow(_count_in_blocks, "file string, block long, line long, value string, quotes long, above long, "
                                   "if_outside long, if_inside long").write.parquet(copy))
    lines = spark.read.parquet(copy)
    # One row for each block, and only these are put in order.
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(
        F.sum("quotes").alias("quotes"), F.max("if_outside").alias("if_outside"), F.max("if_inside").alias("if_inside"))
    blocks = blocks.withColumn("inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
    begun = F.when(F.col("inside") == 0, F.col("if_outside")).otherwise(F.col("if_inside"))
    blocks = blocks.select("file", "block", "inside", F.coalesce(F.sum(begun).over(earlier), F.lit(0)).alias("before"))
    numbered = lines.join(F.broadcast(blocks), ["file", "block"]).select(
        "file", "line", "value", (F.col("before") + begun).alias("record"),
        ((F.col("inside") + F.col("above")) % 2 + F.col("quotes") % 2 == 0).alias("whole"))
    # A line that begins outside quotes and ends there is a record; only the others have to meet.
    parts = F.array_sort(F.collect_list(F.struct("line", "value")))
    joined = numbered.where(~F.col("whole")).groupBy("file", "record").agg(
        F.array_join(F.transform(parts, lambda part: part["value"]), "\n").alias("text"))
    records = numbered.where("whole").select("file", "record", F.col("value").alias("text")).unionByName(joined)
    return records.withColumn("text", F.regexp_replace("text", "\r$", "")).where("text != ''")


def _count_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each line the quotes above it in its block, and how many records have begun there up to this line if the
    block begins outside or inside quoted text.  The lines of a block come in order."""
    last, carried = None, (0, 0, 0)
    for batch in batches:
        files, blocks = batch.column(0).dictionary_encode(), batch.column(1).to_numpy()
        codes, quotes = files.indices.to_numpy(), batch.column(4).to_numpy()
        starts = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(codes) != 0)) + 1
        counts = np.empty((3, batch.num_rows), np.int64)
        for a, b in zip([0, *starts], [*starts, batch.num_rows]):
            if a == b:
                continue
            block = files.dictionary[codes[a]].as_py(), blocks[a]
            if block != last:
                last, carried = block, (0, 0, 0)
            counts[0, a:b] = carried[0] + np.cumsum(quotes[a:b]) - quotes[a:b]
            odd = counts[0, a:b] % 2
            counts[1, a:b], counts[2, a:b] = carried[1] + np.cumsum(1 - odd), carried[2] + np.cumsum(odd)
            carried = counts[0, b - 1] + quotes[b - 1], counts[1, b - 1], counts[2, b - 1]
        yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, counts)],
                                         [*batch.schema.names, "above", "if_outside", "if_inside"])


def parsed_records(records: DataFrame) -> DataFrame:
    """The records below the headers with a text column for each header name, ``text`` and ``damaged``.

    ``damaged`` tells that a record has not as many fields as the header.  All files must have the same header.
    """
    spark = records.sparkSession
    first = records.where("record = 1").orderBy("file").select("text").first()
    if first is None:
        raise ValueError("no CSV header found")
    names = [str(name) for name in spark.createDataFrame([first], "text string").select(
        F.from_csv("text", ", ".join(f"c{k} string" for k in range(first.text.count(",") + 1)), CSV_OPTIONS).alias("r")).first().r
        if name is not None]
    fields = ", ".join(f"c{k} string" for k in range(len(names)))
    parsed = records.where("record > 1").select("text", F.from_csv("text", f"{fields}, damaged string", CSV_OPTIONS).alias("r"))
    return parsed.select(*[F.col(f"r.c{k}").alias(name) for k, name in enumerate(names)],
                         F.col("text").alias("record_text"), F.col("r.damaged").isNotNull().alias("damaged_record"))
