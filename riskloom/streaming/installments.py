"""Keep per-applicant payment delay and late share current as instalment rows arrive.

The running totals (sum and count of dated delays, late rows, all rows) live
in Spark's streaming state store, keyed by applicant, and are restored from
the checkpoint after a stop, so no row is counted twice or lost.  No
watermark is set: every row counts however late it arrives.

Each micro-batch emits only the applicants whose totals changed.  The current
table has one row per applicant and is kept in two folders written in turn:
batch n reads the table of batch n-1 and writes its own over that of batch
n-2.  A batch replayed after a failure therefore gives the same table, readers
always find a complete one, and storage does not grow with the batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators import history as hist
from riskloom.sources.tables import path_exists, stream_table

KEY = "SK_ID_CURR"


def running_totals(instalments: DataFrame) -> DataFrame:
    """Per applicant: sum and count of present delays, late rows and all rows (mergeable totals)."""
    rows = hist.payment_delay(instalments.where(F.col(KEY).isNotNull()))
    return rows.groupBy(KEY).agg(
        F.sum("PAYMENT_DELAY").alias("delay_sum"), F.count("PAYMENT_DELAY").alias("delay_rows"),
        F.sum("LATE_PAYMENT_FLAG").cast("long").alias("late_rows"), F.count(F.lit(1)).alias("rows"))


def _table_folder(output: str, batch_id: int) -> str:
    return os.path.join(output, f"table-{batch_id % 2}")


def _replace_changed(changed: DataFrame, batch_id: int, output: str) -> None:
    """Write the table of this batch: the previous one with the changed applicants replaced."""
    table = changed.select(
        KEY,
        F.when(F.col("delay_rows") > 0, F.col("delay_sum") / F.col("delay_rows")).alias("MEAN_PAYMENT_DELAY"),
        (F.col("late_rows") / F.col("rows")).alias("LATE_PAYMENT_RATE"), F.lit(batch_id).cast("long").alias("batch_id"))
    if batch_id > 0:
        previous = changed.sparkSession.read.schema(table.schema).parquet(_table_folder(output, batch_id - 1))
        # Full join, so that the batch's totals are computed once.
        old, new = previous.alias("old"), table.withColumn("_new", F.lit(True)).alias("new")
        table = old.join(new, KEY, "full").select(KEY, *[
            F.when(F.col("_new"), F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c)
            for c in ("MEAN_PAYMENT_DELAY", "LATE_PAYMENT_RATE")], F.lit(batch_id).cast("long").alias("batch_id"))
    table.write.mode("overwrite").parquet(_table_folder(output, batch_id))


def start_installment_rollup_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                                    max_files_per_trigger: int | None = None,
                                    available_now: bool = True) -> StreamingQuery:
    """Start the stream over the Parquet file or folder ``source``."""
    rows = stream_table(spark, source, "installments_payments", max_files_per_trigger)
    totals = running_totals(rows)
    writer = (totals.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: _replace_changed(df, batch_id, output)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_rollup(spark: SparkSession, output: str) -> DataFrame:
    """The latest complete table: SK_ID_CURR, MEAN_PAYMENT_DELAY and LATE_PAYMENT_RATE of each applicant."""
    tables = [spark.read.parquet(folder) for folder in (_table_folder(output, 0), _table_folder(output, 1))
              if path_exists(spark, os.path.join(folder, "_SUCCESS"))]
    if not tables:
        raise ValueError(f"{output} has no complete table yet")
    # Tables without rows come before all others.
    batches = [-1 if (r := t.select("batch_id").first()) is None else r[0] for t in tables]
    return tables[batches.index(max(batches))].drop("batch_id")
