"""Writers for feature tables, labels and score files.

All writers overwrite their target as a whole, so a rerun after a failure
replaces the previous output completely.  No writer coalesces to one file
unless asked: at scale a single output file would funnel the whole table
through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LABEL_SCHEMA = "SK_ID_CURR long, TARGET int"
SCORE_SCHEMA = "SK_ID_CURR long, TARGET double"


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)


def write_labels(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Labels as CSV with header SK_ID_CURR,TARGET and no index column."""
    write_csv(df.select("SK_ID_CURR", "TARGET"), path, single_file)


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.csv(path, header=True, schema=LABEL_SCHEMA)


def write_scores(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Scores as CSV with header SK_ID_CURR,TARGET (the probability of default)."""
    write_csv(df.select("SK_ID_CURR", "TARGET"), path, single_file)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.csv(path, header=True, schema=SCORE_SCHEMA)


def write_text(path: str, text: str) -> None:
    """Write a small text file (a fitted preparation or a feature list) through Hadoop's file system."""
    from pyspark import SparkContext
    sc = SparkContext.getOrCreate()
    jvm = sc._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(path: str) -> str:
    from pyspark import SparkContext
    sc = SparkContext.getOrCreate()
    jvm = sc._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
