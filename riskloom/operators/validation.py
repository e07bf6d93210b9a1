"""Intake checks on the two raw application tables, run before any preparation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY, LABEL = "SK_ID_CURR", "TARGET"
CHECKS = ("rows", "null_keys", "repeated_keys", "keys_in_both", "bad_labels")


class IntakeError(ValueError):
    """Raised when an application table fails a check other than 'rows'."""


def _table_counts(df: DataFrame, with_label: bool) -> DataFrame:
    bad = (F.count_if(F.col(LABEL).isNull() | ~F.col(LABEL).isin(0, 1)) if with_label
           else F.lit(0).cast("bigint"))
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(KEY).isNull()).alias("null_keys"),
                  (F.count(KEY) - F.countDistinct(KEY)).alias("repeated_keys"), bad.alias("bad_labels"))


def intake_validation(train: DataFrame, test: DataFrame) -> DataFrame:
    """(table_name, check_name, failures, passed) for both application tables."""
    in_both = (train.select(KEY).where(F.col(KEY).isNotNull()).distinct()
               .join(test.select(KEY).where(F.col(KEY).isNotNull()).distinct(), KEY, "left_semi")
               .count())
    parts = []
    for name, df, labelled in (("application_train", train, True), ("application_test", test, False)):
        counts = _table_counts(df, labelled).withColumn("keys_in_both", F.lit(in_both).cast("bigint"))
        parts.append(counts.select(F.lit(name).alias("table_name"), F.explode(F.array(*[
            F.struct(F.lit(c).alias("check_name"), F.col(c).cast("bigint").alias("failures"))
            for c in CHECKS])).alias("_e")))
    out = parts[0].unionByName(parts[1]).select("table_name", "_e.check_name", "_e.failures")
    passed = F.when(F.col("check_name") == "rows", F.col("failures") > 0).otherwise(F.col("failures") == 0)
    return out.withColumn("passed", passed)


def require_valid_applications(train: DataFrame, test: DataFrame) -> DataFrame:
    """Run the intake checks and stop with ``IntakeError`` if any check other than 'rows' fails."""
    report = intake_validation(train, test).cache()
    failed = [(r["table_name"], r["check_name"], r["failures"])
              for r in report.where(~F.col("passed") & (F.col("check_name") != "rows")).collect()]
    if failed:
        raise IntakeError(f"application tables failed intake checks: {failed}")
    return report
