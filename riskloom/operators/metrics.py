"""Evaluation of risk scores and decisions, exact and partition-independent.

``roc_auc`` is the exact Mann-Whitney area (ties count one half).  It never
sorts row-level data in one task: rows are first counted per distinct score,
the distinct scores are cut at their quantiles into ordered buckets of like
size whose negative totals are prefix-summed, and only then is each bucket's
running sum taken with a window partitioned by (group, bucket).

Threshold reports count each row once: a row's position among the sorted
thresholds decides at which thresholds it is declined, so a sweep over any
number of thresholds is one aggregation plus work on a table with one row per
threshold.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import flag
from riskloom.functions.positions import numbered_within

SCORE_BUCKETS = 1024


def with_ordered_buckets(df: DataFrame, value: str, output: str, buckets: int) -> DataFrame:
    """Add the number of the bucket each value falls in, cut at quantiles, so that bucket order is value order."""
    shares = [i / buckets for i in range(1, buckets)]
    cuts = df.agg(F.percentile_approx(F.nanvl(value, F.lit(None)), shares, 10 * buckets)).first()[0] if shares else None
    splits = [-math.inf, *sorted(set(cuts or []) - {-math.inf, math.inf}), math.inf]
    if len(splits) < 3:
        return df.withColumn(output, F.lit(0))
    # Values that are no number get the last bucket, which is their place in Spark's order.
    cut = Bucketizer(splits=splits, inputCol=value, outputCol=output, handleInvalid="keep").transform(df)
    return cut.withColumn(output, F.col(output).cast("int"))


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score",
            group_cols: list[str] | None = None) -> DataFrame:
    """(group..., positives, negatives, auc) with auc NULL when a class is empty.

    Rows with a NULL label or score are ignored; label 1 is positive.
    """
    g = list(group_cols or [])
    rows = scored.where(F.col(label).isNotNull() & F.col(score).isNotNull())
    per_score = rows.groupBy(*g, F.col(score).cast("double").alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg"))
    per_score = with_ordered_buckets(per_score, "_s", "_b", SCORE_BUCKETS)
    per_bucket = per_score.groupBy(*g, "_b").agg(F.sum("_neg").alias("_bneg"))
    w_bucket = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("_off", F.coalesce(F.sum("_bneg").over(w_bucket), F.lit(0))).drop("_bneg")
    joined = per_score.join(offsets, g + ["_b"])
    w_in = Window.partitionBy(*g, "_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("_off") + F.coalesce(F.sum("_neg").over(w_in), F.lit(0))
    contrib = joined.withColumn("_u", F.col("_pos") * (below + F.col("_neg") * 0.5))
    agg = contrib.groupBy(*g).agg(F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"),
                                  F.sum("_u").alias("_u"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_u") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.select(*g, F.col("positives").cast("long"), F.col("negatives").cast("long"), auc.alias("auc"))


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    rows = scored.where(F.col(label).isNotNull())
    return rows.agg(F.count(F.lit(1)).alias("rows"),
                    F.count_if(F.col(label) == F.col(prediction)).alias("correct")).withColumn(
        "accuracy", F.try_divide(F.col("correct").cast("double"), F.col("rows").cast("double")))


def threshold_position(score, thresholds: list[float]) -> F.Column:
    """How many of the (sorted) thresholds are at or below the score."""
    ts = sorted(thresholds)
    expr = F.lit(0)
    for j in range(1, len(ts) + 1):
        # The largest threshold is tested first, so the outermost branch wins.
        expr = F.when(score >= F.lit(float(ts[j - 1])), F.lit(j)).otherwise(expr)
    return expr


def threshold_sweep(scored: DataFrame, thresholds: list[float], label: str = "label",
                    score: str = "score", group_cols: list[str] | None = None) -> DataFrame:
    """Confusion counts, precision and recall per threshold; declined means score >= threshold.

    Returns (group..., threshold, tp, fp, fn, tn, precision, recall).  Rows
    are counted once per (group, threshold position); only that small count
    table is expanded over the thresholds.
    """
    g = list(group_cols or [])
    ts = sorted(float(t) for t in thresholds)
    rows = scored.where(F.col(label).isNotNull()).select(
        *g, threshold_position(F.col(score), ts).alias("_pos"), F.col(label).alias("_y"))
    counts = rows.groupBy(*g, "_pos").agg(F.count_if(F.col("_y") == 1).alias("_p"),
                                          F.count_if(F.col("_y") != 1).alias("_n"))
    grid = F.array(*[F.lit(t) for t in ts])
    expanded = counts.select(*g, "_pos", "_p", "_n",
                             F.posexplode(grid).alias("_j", "threshold"))
    declined = F.col("_pos") > F.col("_j")  # position is 1-based, posexplode 0-based
    res = expanded.groupBy(*g, "threshold").agg(
        F.sum(F.when(declined, F.col("_p")).otherwise(0)).cast("long").alias("tp"),
        F.sum(F.when(declined, F.col("_n")).otherwise(0)).cast("long").alias("fp"),
        F.sum(F.when(~declined, F.col("_p")).otherwise(0)).cast("long").alias("fn"),
        F.sum(F.when(~declined, F.col("_n")).otherwise(0)).cast("long").alias("tn"))
    return res.withColumns({
        "precision": F.coalesce(F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")),
                                F.lit(0.0)),
        "recall": F.coalesce(F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")),
                             F.lit(0.0)),
    })


def score_summary(scored: DataFrame, score: str = "score") -> DataFrame:
    return scored.agg(F.count(F.lit(1)).alias("rows"), F.min(score).alias("min_score"),
                      F.max(score).alias("max_score"), F.avg(score).alias("mean_score"))


def approval_rate_by_group(scored: DataFrame, attributes: list[str], threshold: float,
                           score: str = "score") -> DataFrame:
    """(attribute, group_value, applicants, approval_rate); approved means score below the threshold.

    All attributes are aggregated in one grouping-sets pass; rows whose value
    of an attribute is missing are left out of that attribute.
    """
    approved = flag(F.col(score) < F.lit(float(threshold))).alias("_ok")
    rows = scored.select(*[F.col(a).cast("string").alias(a) for a in attributes], approved)
    grouped = rows.groupingSets([[a] for a in attributes], *attributes).agg(
        F.count(F.lit(1)).alias("applicants"), F.avg(F.col("_ok").cast("double")).alias("approval_rate"),
        *[F.grouping(a).alias(f"_g{i}") for i, a in enumerate(attributes)])
    attr = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for i, a in enumerate(attributes):
        attr = F.when(F.col(f"_g{i}") == 0, F.lit(a)).otherwise(attr)
        value = F.when(F.col(f"_g{i}") == 0, F.col(a)).otherwise(value)
    out = grouped.select(attr.alias("attribute"), value.alias("group_value"), "applicants", "approval_rate")
    return out.where(F.col("group_value").isNotNull())


def approval_disparity(rates: DataFrame) -> DataFrame:
    """Each group's approval rate against the best rate of its attribute: gap and ratio."""
    best = F.max("approval_rate").over(Window.partitionBy("attribute"))
    out = rates.withColumn("best_rate", best)
    return out.select("attribute", "group_value", "approval_rate", "best_rate",
                      (F.col("best_rate") - F.col("approval_rate")).alias("gap"),
                      F.when(F.col("best_rate") != 0, F.col("approval_rate") / F.col("best_rate")).alias("ratio"))


def risk_bands(scored: DataFrame, key: str, label: str = "label", score: str = "score", bands: int = 10) -> DataFrame:
    """Equal-sized bands of rows, riskiest first, with predicted and observed rates.

    Rows are ordered by falling score, ties by key.  They are numbered in ranges of that order, so a score that many
    rows share is spread over several tasks.
    """
    total = max(1, scored.count())
    placed = numbered_within(scored.select(key, label, score, F.lit(0).alias("_all")), "_all",
                             [F.desc(score), F.col(key)], "_place")
    found = placed.groupBy(F.expr(f"int({bands} * (_place - 1) div {total}) + 1").alias("band")).agg(
        F.count(F.lit(1)).alias("applicants"), F.count_if(F.col(label) == 1).alias("defaulters"),
        F.min(score).alias("min_probability"), F.max(score).alias("max_probability"),
        F.avg(score).alias("mean_probability"))
    so_far = F.sum("defaulters").over(Window.orderBy("band"))
    return found.select("*", (F.col("defaulters") / F.col("applicants")).alias("default_rate"),
                        F.try_divide(so_far, F.sum("defaulters").over(Window.partitionBy())).alias("captured_share"))


def decisions_by_group(scored: DataFrame, by: str, attributes: list[str], threshold: float,
                       label: str = "label", score: str = "score") -> DataFrame:
    """Approvals, wrongly declined non-defaulters and AUC per ``by``, attribute and group.

    Rows without a value of an attribute are left out of it; attribute 'ALL' has all rows.
    """
    groups = F.array(F.struct(F.lit("ALL").alias("attribute"), F.lit("ALL").alias("group_value")), *[
        F.struct(F.lit(a).alias("attribute"), F.col(a).alias("group_value")) for a in attributes])
    keys = [by, "attribute", "group_value"]
    rows = scored.select(by, label, score, F.inline(groups)).where(F.col("group_value").isNotNull())
    declined = F.col(score) >= threshold
    rates = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("applicants"), F.avg((~declined).cast("double")).alias("approval_rate"),
        F.avg(F.when(F.col(label) != 1, declined.cast("double"))).alias("wrong_decline_rate"))
    return rates.join(roc_auc(rows, label, score, keys).select(*keys, "auc"), keys)


def cost_optimal_threshold(sweep: DataFrame, cost_fn: float, cost_fp: float) -> DataFrame:
    """The threshold with the lowest cost_fn x fn + cost_fp x fp, ties to the smaller threshold."""
    costed = sweep.withColumn("cost", F.col("fn") * F.lit(float(cost_fn)) + F.col("fp") * F.lit(float(cost_fp)))
    best = costed.agg(F.min_by(F.struct("threshold", "fn", "fp", "cost"),
                               F.struct("cost", "threshold")).alias("b"))
    return best.select("b.threshold", "b.fn", "b.fp", "b.cost")
