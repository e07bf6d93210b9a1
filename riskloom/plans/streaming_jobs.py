"""Streaming jobs run to completion over a folder of tables.

Each job streams one raw table from its Parquet path, waits until every
available row is processed, and returns the current result table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans import model_jobs
from riskloom.session import scratch_path
from riskloom.sources.tables import table_path
from riskloom.streaming import installments, scoring


def installment_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-applicant delay and late share maintained by a stateful stream over the instalments."""
    run = scratch_path(spark, "instalment-stream")
    query = installments.start_installment_rollup_stream(
        spark, table_path(data_dir, "installments_payments"), os.path.join(run, "output"),
        os.path.join(run, "checkpoint"))
    query.awaitTermination()
    return installments.current_rollup(spark, os.path.join(run, "output"))


def application_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test applicants scored as a stream with the saved default model."""
    run = scratch_path(spark, "scoring-stream")
    model_dir = os.path.join(run, "export")
    model_jobs.export_scores(spark, data_dir, model_dir)
    query = scoring.start_scoring_stream(
        spark, data_dir, table_path(data_dir, "application_test"), model_dir,
        os.path.join(run, "output"), os.path.join(run, "checkpoint"))
    query.awaitTermination()
    return scoring.read_scores(spark, os.path.join(run, "output"))
