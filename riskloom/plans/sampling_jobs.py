"""Seeded sampling jobs over the training applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import metrics
from riskloom.operators import profile as prof
from riskloom.operators import sampling
from riskloom.sources.tables import read_table

KEY, LABEL = "SK_ID_CURR", "TARGET"
SEED = 42
HOLDOUT_SHARE = 0.2
SUBSAMPLE_SIZE = 5000
SAMPLE_SIZE = 1000
FOLDS = 3


def _train(spark, data_dir):
    return read_table(spark, data_dir, "application_train")


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """1,000 training applicants drawn reproducibly without replacement."""
    return sampling.sample_rows(_train(spark, data_dir).select(KEY), KEY, SAMPLE_SIZE, SEED)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 split of training applicants keeping the default share."""
    return sampling.stratified_split(_train(spark, data_dir).select(KEY, LABEL), LABEL, KEY,
                                     HOLDOUT_SHARE, SEED).select(KEY, LABEL, "part")


def stratified_subsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """5,000 training applicants keeping class shares."""
    return sampling.stratified_subsample(_train(spark, data_dir).select(KEY, LABEL), LABEL, KEY,
                                         SUBSAMPLE_SIZE, SEED).select(KEY, LABEL)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three shuffled folds of the training applicants keeping the default share."""
    return sampling.stratified_folds(_train(spark, data_dir).select(KEY, LABEL), LABEL, KEY,
                                     FOLDS, SEED).select(KEY, LABEL, "fold")


BALANCED_CLASS_WEIGHTS_SQL = """
SELECT TARGET, CAST(count(*) AS BIGINT) AS applicants,
  sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM application_train WHERE TARGET IS NOT NULL GROUP BY TARGET
"""


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row weight per class that makes both classes weigh the same."""
    return sampling.balanced_class_weights(_train(spark, data_dir), LABEL)


MAJORITY_BASELINE_SQL = """
WITH c AS (SELECT TARGET, count(*) AS n FROM application_train WHERE TARGET IS NOT NULL GROUP BY TARGET),
t AS (SELECT sum(n) AS total, CAST(ceil(0.2 * sum(n) - 1e-9) AS BIGINT) AS h FROM c),
q AS (SELECT TARGET, n, floor(h * n / total) AS base, h * n / total - floor(h * n / total) AS rem, h FROM c, t),
r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, TARGET) AS rk,
             h - sum(base) OVER () AS extra FROM q),
hq AS (SELECT TARGET, n, base + CASE WHEN rk <= extra THEN 1 ELSE 0 END AS held FROM r),
fitc AS (SELECT TARGET, n - held AS fit_n, held FROM hq)
SELECT CAST(sum(held) AS BIGINT) AS holdout_rows,
  (SELECT held FROM fitc ORDER BY fit_n DESC, TARGET LIMIT 1) / sum(held) AS accuracy,
  0.5 AS auc
FROM fitc
"""


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and AUC of always predicting the fit part's majority class on the holdout."""
    split = sampling.stratified_split(_train(spark, data_dir).select(KEY, LABEL), LABEL, KEY,
                                      HOLDOUT_SHARE, SEED).cache()
    majority = prof.majority_class(split.where(F.col("part") == "fit")).collect()[0]["majority_class"]
    holdout = split.where(F.col("part") == "holdout").withColumns({
        "prediction": F.lit(majority), "score": F.lit(float(majority))})
    acc = metrics.accuracy(holdout, LABEL, "prediction")
    # Constant score: every (positive, negative) pair ties, so the area is one half.
    auc = metrics.roc_auc(holdout, LABEL, "score").collect()
    auc_value = auc[0]["auc"] if auc and auc[0]["auc"] is not None else 0.5
    return acc.select(F.col("rows").alias("holdout_rows"), "accuracy", F.lit(float(auc_value)).alias("auc"))
