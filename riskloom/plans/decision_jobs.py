"""Decision reports driven by a fixed, model-free stand-in risk score.

The stand-in score S = (1 - m)^4, with m the mean of the present external
scores (0.5 when none is present), ranks applicants much like a model would
but needs no training, so these reports can be recomputed anywhere.  The same
operators run on model probabilities in ``model_jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import flag, stand_in_risk_score
from riskloom.operators import metrics
from riskloom.sources.tables import read_table

KEY, LABEL = "SK_ID_CURR", "TARGET"
SWEEP_THRESHOLDS = [0.10, 0.15, 0.20, 0.50]
APPROVAL_THRESHOLD = 0.15
AUDIT_ATTRIBUTES = ["CODE_GENDER", "NAME_EDUCATION_TYPE"]
COST_MISSED_DEFAULT = 5.0
COST_WRONG_DECLINE = 1.0
COST_GRID = [j / 100 for j in range(1, 100)]

_E = "(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"
_M = ("((coalesce({a}, 0) + coalesce({b}, 0) + coalesce({c}, 0)) / "
      "nullif(({a} IS NOT NULL)::INT + ({b} IS NOT NULL)::INT + ({c} IS NOT NULL)::INT, 0))").format(
    a=_E.format(c="EXT_SOURCE_1"), b=_E.format(c="EXT_SOURCE_2"), c=_E.format(c="EXT_SOURCE_3"))
STAND_IN_SCORE_SQL = f"pow(1.0 - coalesce({_M}, 0.5), 4)"


def scored_train(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_table(spark, data_dir, "application_train")
    return train.withColumn("score", stand_in_risk_score())


ROC_AUC_SQL = f"""
WITH s AS (SELECT TARGET AS y, {STAND_IN_SCORE_SQL} AS s FROM application_train WHERE TARGET IS NOT NULL),
c AS (SELECT s, count(*) FILTER (WHERE y = 1) AS p, count(*) FILTER (WHERE y <> 1) AS n FROM s GROUP BY s),
r AS (SELECT p, n, coalesce(sum(n) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM c)
SELECT CAST(sum(p) AS BIGINT) AS positives, CAST(sum(n) AS BIGINT) AS negatives,
  CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (below + n / 2.0)) / (sum(p) * sum(n)) END AS auc
FROM r
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the stand-in score against the default label."""
    s = scored_train(spark, data_dir).where(F.col(LABEL).isNotNull())
    return metrics.roc_auc(s, LABEL, "score").select("positives", "negatives", "auc")


ACCURACY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE (CASE WHEN {STAND_IN_SCORE_SQL} >= 0.5 THEN 1 ELSE 0 END) = TARGET) AS BIGINT) AS correct,
  count(*) FILTER (WHERE (CASE WHEN {STAND_IN_SCORE_SQL} >= 0.5 THEN 1 ELSE 0 END) = TARGET) / count(*) AS accuracy
FROM application_train WHERE TARGET IS NOT NULL
"""


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of training applicants whose decision at cut-off 0.5 matches the label."""
    s = scored_train(spark, data_dir).withColumn("prediction", flag(F.col("score") >= F.lit(0.5)))
    return metrics.accuracy(s, LABEL, "prediction")


def _sweep_sql(thresholds: list[float]) -> str:
    grid = ", ".join(f"({t!r})" for t in thresholds)
    return f"""
WITH s AS (SELECT TARGET AS y, {STAND_IN_SCORE_SQL} AS s FROM application_train WHERE TARGET IS NOT NULL),
t AS (SELECT * FROM (VALUES {grid}) v(threshold))
SELECT threshold,
  CAST(count(*) FILTER (WHERE s >= threshold AND y = 1) AS BIGINT) AS tp,
  CAST(count(*) FILTER (WHERE s >= threshold AND y <> 1) AS BIGINT) AS fp,
  CAST(count(*) FILTER (WHERE s < threshold AND y = 1) AS BIGINT) AS fn,
  CAST(count(*) FILTER (WHERE s < threshold AND y <> 1) AS BIGINT) AS tn
FROM t, s GROUP BY threshold"""


THRESHOLD_SWEEP_SQL = f"""
SELECT *, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall
FROM ({_sweep_sql(SWEEP_THRESHOLDS)})
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision and recall at cut-offs 0.10, 0.15, 0.20 and 0.50."""
    s = scored_train(spark, data_dir).where(F.col(LABEL).isNotNull())
    return metrics.threshold_sweep(s, SWEEP_THRESHOLDS, LABEL, "score")


SCORE_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows, min(s) AS min_score, max(s) AS max_score, avg(s) AS mean_score
FROM (SELECT {STAND_IN_SCORE_SQL} AS s FROM application_test)
"""


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest, highest and mean stand-in score over the applicants to be scored."""
    test = read_table(spark, data_dir, "application_test").withColumn("score", stand_in_risk_score())
    return metrics.score_summary(test)


APPROVAL_RATE_BY_GROUP_SQL = f"""
WITH s AS (SELECT CODE_GENDER, NAME_EDUCATION_TYPE,
             CASE WHEN {STAND_IN_SCORE_SQL} < 0.15 THEN 1.0 ELSE 0.0 END AS ok FROM application_train)
SELECT 'CODE_GENDER' AS attribute, CODE_GENDER AS group_value, CAST(count(*) AS BIGINT) AS applicants,
  avg(ok) AS approval_rate FROM s WHERE CODE_GENDER IS NOT NULL GROUP BY CODE_GENDER
UNION ALL
SELECT 'NAME_EDUCATION_TYPE', NAME_EDUCATION_TYPE, CAST(count(*) AS BIGINT), avg(ok)
FROM s WHERE NAME_EDUCATION_TYPE IS NOT NULL GROUP BY NAME_EDUCATION_TYPE
"""


def _approval_rates(spark, data_dir):
    return metrics.approval_rate_by_group(scored_train(spark, data_dir), AUDIT_ATTRIBUTES, APPROVAL_THRESHOLD)


def approval_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval share at cut-off 0.15 by gender and by education."""
    return _approval_rates(spark, data_dir)


APPROVAL_DISPARITY_SQL = f"""
WITH r AS ({APPROVAL_RATE_BY_GROUP_SQL}),
b AS (SELECT *, max(approval_rate) OVER (PARTITION BY attribute) AS best_rate FROM r)
SELECT attribute, group_value, approval_rate, best_rate, best_rate - approval_rate AS gap,
  CASE WHEN best_rate <> 0 THEN approval_rate / best_rate END AS ratio
FROM b
"""


def approval_disparity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's approval rate against the best-treated group of its attribute."""
    return metrics.approval_disparity(_approval_rates(spark, data_dir))


COST_OPTIMAL_THRESHOLD_SQL = f"""
WITH c AS ({_sweep_sql(COST_GRID)})
SELECT threshold, fn, fp, 5.0 * fn + 1.0 * fp AS cost FROM c
ORDER BY cost, threshold LIMIT 1
"""


def cost_optimal_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut-off in 0.01..0.99 with the lowest cost when a missed default costs 5 and a wrong decline 1."""
    s = scored_train(spark, data_dir).where(F.col(LABEL).isNotNull())
    sweep = metrics.threshold_sweep(s, COST_GRID, LABEL, "score")
    return metrics.cost_optimal_threshold(sweep, COST_MISSED_DEFAULT, COST_WRONG_DECLINE)
