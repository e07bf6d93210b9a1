"""Row numbers inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import scratch_path


def numbered_within(rows: DataFrame, group: str, order: list[Column], output: str) -> DataFrame:
    """Add ``output``: each row's place, from 1, among the rows of its ``group`` in the given order.

    Rows are dealt out by ranges of the order, so many tasks number one large group: each numbers its own rows, and
    only the counts of all ranges are added up.
    """
    spark, piece = rows.sparkSession, f"{output}_piece"
    path = scratch_path(spark, "ranges")
    (rows.repartitionByRange(F.col(group), *order).withColumn(piece, F.spark_partition_id()).write.parquet(path))
    rows = spark.read.parquet(path)
    before = Window.partitionBy(group).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(group, piece).agg(F.count("*").alias("n"))
               .select(group, piece, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(f"{output}_before")))
    inside = Window.partitionBy(group, piece).orderBy(*order)
    return (rows.join(offsets, [group, piece])
            .withColumn(output, F.col(f"{output}_before") + F.row_number().over(inside)).drop(piece, f"{output}_before"))
