"""Distribution drift between the rows a model was fitted on and the rows it scores.

The population stability index (PSI) compares, per feature, the share of
training rows and of scored rows in each bin of the training distribution:

    PSI = sum over bins of (scored share - train share) x ln(scored share / train share)

Bins are cut at the exact training deciles (``functions.stats``), with equal
edges merged, so a feature with few distinct values gets fewer bins.  A value
falls in the bin whose right edge is the first edge at or above it, i.e. bins
are (e_i, e_i+1]; the first bin is open to the left, the last to the right.
A share of 0 is floored at ``SHARE_FLOOR`` so an empty bin gives a large but
finite term.  Missing values are left out of both sides.

The work is one unpivot to (feature, value) rows, a broadcast join with the
edge table (one row per feature, its size fixed by the feature list), a bin
count per (feature, bin) with map-side partial aggregation, and a small
window over at most ten bins per feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import stats

DECILES = [i / 10 for i in range(1, 10)]
SHARE_FLOOR = 1e-4
# Usual reading of the index: below 0.1 stable, from 0.25 a significant shift.
MODERATE_PSI = 0.1
SHIFTED_PSI = 0.25


def decile_edges(train_long: DataFrame) -> DataFrame:
    """(feature, edges): the sorted distinct exact training deciles of each feature."""
    q = stats.exact_quantiles(train_long, ["feature"], "value", DECILES)
    return q.groupBy("feature").agg(F.array_sort(F.collect_set("quantile")).alias("edges"))


def population_stability(train_long: DataFrame, scored_long: DataFrame) -> DataFrame:
    """PSI per feature from two long tables of (feature, value).

    Returns feature, bins, train_rows, scored_rows, psi, max_share_gap (the
    largest absolute difference of bin shares) and level ('stable',
    'moderate' or 'shifted').  Features without training values are left out.
    """
    train_long = train_long.where(F.col("value").isNotNull())
    scored_long = scored_long.where(F.col("value").isNotNull())
    edges = decile_edges(train_long)
    both = (train_long.select("feature", "value", F.lit(1).alias("_train"))
            .unionByName(scored_long.select("feature", "value", F.lit(0).alias("_train"))))
    binned = both.join(edges, "feature").withColumn(
        "bin", F.size(F.filter("edges", lambda e: e < F.col("value"))))
    counts = binned.groupBy("feature", "bin").agg(
        F.count_if(F.col("_train") == 1).alias("_nt"), F.count_if(F.col("_train") == 0).alias("_ns"))
    # Every bin of the training distribution counts, also one no scored row falls in.
    all_bins = edges.select("feature", F.explode(F.sequence(F.lit(0), F.size("edges"))).alias("bin"))
    full = all_bins.join(counts, ["feature", "bin"], "left").fillna(0, ["_nt", "_ns"])
    per_feature = Window.partitionBy("feature")
    shares = (full.withColumn("train_rows", F.sum("_nt").over(per_feature))
              .withColumn("scored_rows", F.sum("_ns").over(per_feature))
              .withColumn("_te", F.col("_nt").cast("double") / F.col("train_rows"))
              .withColumn("_sa", F.coalesce(F.try_divide(F.col("_ns").cast("double"), F.col("scored_rows")),
                                            F.lit(0.0)))
              .withColumn("_e", F.greatest(F.col("_te"), F.lit(SHARE_FLOOR)))
              .withColumn("_a", F.greatest(F.col("_sa"), F.lit(SHARE_FLOOR)))
              .withColumn("_gap", F.abs(F.col("_sa") - F.col("_te"))))
    out = shares.groupBy("feature").agg(
        F.count(F.lit(1)).cast("int").alias("bins"), F.first("train_rows").alias("train_rows"),
        F.first("scored_rows").alias("scored_rows"),
        F.sum((F.col("_a") - F.col("_e")) * F.log(F.col("_a") / F.col("_e"))).alias("psi"),
        F.max("_gap").alias("max_share_gap"))
    level = (F.when(F.col("psi") >= F.lit(SHIFTED_PSI), F.lit("shifted"))
             .when(F.col("psi") >= F.lit(MODERATE_PSI), F.lit("moderate")).otherwise(F.lit("stable")))
    return out.withColumn("level", level).select(
        "feature", "bins", "train_rows", "scored_rows", "psi", "max_share_gap", "level")
