"""Small helpers shared by the text operators."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.session import scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def numbered_rows(rows: DataFrame) -> tuple[DataFrame, str]:
    """The rows with a number each, and the name of its column.

    They are written to the shared folder first, as numbers made anew on each read could differ.
    """
    name = "row"
    while name in map(str.lower, rows.columns):
        name += "_"
    path = scratch_path(rows.sparkSession, "numbered-rows")
    rows.withColumn(name, F.monotonically_increasing_id()).write.parquet(path)
    return rows.sparkSession.read.parquet(path), name


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ship_file(spark: SparkSession, path: str) -> str:
    """Send a small file to every executor; returns the name to look it up by there."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]
