"""Load delivered CSV files into typed Parquet tables and report what arrived."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.session import scratch_path
from riskloom.sources import sinks
from riskloom.sources.csv_records import csv_records, parsed_records
from riskloom.sources.tables import RAW_TABLES, TABLE_SCHEMAS, read_csv_table, require_columns, typed_columns


def column_contents(table: DataFrame) -> DataFrame:
    """Per column: rows, missing values, distinct values and the sum of its numbers or text lengths.

    Numbers are compared by value and text exactly.  Only different values are exchanged between tasks, numbers as
    numbers; all else is added up where the rows are.
    """
    fields = table.schema.fields
    kinds = {T.DoubleType: "number", T.FloatType: "number", T.LongType: "whole", T.IntegerType: "whole"}

    def content(field: T.StructField) -> F.Column:
        value = F.col(f"`{field.name}`")
        return (F.char_length(value) if isinstance(field.dataType, T.StringType) else value).cast("double")

    def cell(at: int, field: T.StructField) -> F.Column:
        own = kinds.get(type(field.dataType), "text")
        return F.struct(F.lit(at).alias("at"), *[
            (F.col(f"`{field.name}`") if kind == own else F.lit(None)).cast(to).alias(kind)
            for kind, to in (("whole", "long"), ("number", "double"), ("text", "string"))])

    different = (table.select(F.inline(F.array(*[cell(at, f) for at, f in enumerate(fields)])))
                 .where("whole is not null or number is not null or text is not null")
                 .distinct().groupBy("at").agg(F.count("*").alias("distinct_values")))
    sums = table.agg(F.count("*").alias("rows"), *[F.struct(F.count(f"`{f.name}`").alias("filled"), F.sum(content(f)).alias("total"))
                                                   .alias(f"c{at}") for at, f in enumerate(fields)])
    found = sums.select(F.inline(F.array(*[F.struct(
        F.lit(at).alias("at"), F.lit(f.name).alias("column_name"), F.col("rows").alias("row_count"),
        (F.col("rows") - F.col(f"c{at}.filled")).alias("missing_count"), F.col(f"c{at}.total").alias("content_total"))
        for at, f in enumerate(fields)])))
    return found.join(different, "at", "left").select(
        "column_name", "row_count", "missing_count", F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"), "content_total")


def load_csv_delivery(spark: SparkSession, delivery_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each ``<table>.csv`` of a delivery as ``<table>.parquet`` and describe every loaded column.

    The tables go to ``out_dir``, or to a new folder of the shared storage, from which all jobs can read
    them.  Columns are matched by header name and all are kept; the load stops if a declared one is absent.
    Quoted text may hold line breaks.
    """
    out_dir = out_dir or scratch_path(spark, "delivery")
    # All headers are checked before anything is written.
    loaded = {name: read_csv_table(spark, os.path.join(delivery_dir, f"{name}.csv"), TABLE_SCHEMAS[name], line_breaks=True)
              for name in RAW_TABLES}
    report = None
    for name, table in loaded.items():
        path = os.path.join(out_dir, f"{name}.parquet")
        sinks.write_parquet(table, path)
        part = column_contents(sinks.read_parquet(spark, path)).select(F.lit(name).alias("table_name"), "*")
        report = part if report is None else report.unionByName(part)
    return report


TABLE_KEYS = {"application_train": "SK_ID_CURR", "application_test": "SK_ID_CURR", "bureau": "SK_ID_BUREAU",
              "previous_application": "SK_ID_PREV", "installments_payments": "SK_ID_PREV"}
OUTCOMES = ("loaded", "short_record", "bad_number", "no_key")


def load_usable_records(spark: SparkSession, delivery_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the usable records of each ``<table>.csv`` and set the others aside with their text and a reason.

    A record is unusable if it has not as many fields as the header (``short_record``), if its key is no number
    (``bad_number``) or if it has none (``no_key``).  Writes ``<table>.parquet`` with typed columns and
    ``<table>_rejected.parquet`` (``record_text``, ``outcome``) to ``out_dir``, or to a new folder of the shared storage.
    Returns one row per table and outcome: ``records``, and ``filled_cells`` of the loaded ones.
    """
    out_dir = out_dir or scratch_path(spark, "usable-delivery")
    report = None
    for name in RAW_TABLES:
        schema, key = TABLE_SCHEMAS[name], F.trim(TABLE_KEYS[name])
        raw = parsed_records(csv_records(spark, os.path.join(delivery_dir, f"{name}.csv")))
        require_columns(raw.columns, schema, name)
        outcome = (F.when(F.col("damaged_record"), "short_record").when(F.coalesce(key, F.lit("")) == "", "no_key")
                   .when(key.try_cast("bigint").isNull(), "bad_number").otherwise("loaded"))
        judged = raw.withColumn("outcome", outcome).drop("damaged_record")
        path, rejected = (os.path.join(out_dir, f"{name}{part}.parquet") for part in ("", "_rejected"))
        sinks.write_parquet(typed_columns(judged.where("outcome = 'loaded'").drop("record_text", "outcome"), schema), path)
        sinks.write_parquet(judged.where("outcome != 'loaded'").select("record_text", "outcome"), rejected)
        loaded = sinks.read_parquet(spark, path)
        filled = sum(F.col(f"`{c}`").isNotNull().cast("long") for c in loaded.columns)
        found = (loaded.agg(F.lit("loaded").alias("outcome"), F.count("*").alias("records"), F.coalesce(F.sum(filled), F.lit(0)).alias("filled_cells"))
                 .unionByName(sinks.read_parquet(spark, rejected).groupBy("outcome").agg(F.count("*").alias("records")), allowMissingColumns=True))
        part = (spark.createDataFrame([(name, o) for o in OUTCOMES], "table_name string, outcome string")
                .join(found, "outcome", "left").select("table_name", "outcome", F.coalesce("records", F.lit(0)).alias("records"), "filled_cells"))
        report = part if report is None else report.unionByName(part)
    return report
