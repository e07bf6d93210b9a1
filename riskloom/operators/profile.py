"""Profiling of raw tables: shape, missingness, class balance, spread and correlation.

Every report is one or two aggregation passes over the table (each column's
statistic is one aggregate expression in the same pass), followed by work on
a result that has one row per column or per class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import pairwise, stats
from riskloom.operators import prepare as prep

LABEL = "TARGET"


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count",
                     F.lit(len(df.columns)).cast("int").alias("column_count"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out if parts else spark.createDataFrame([], "table_name string, row_count bigint, column_count int")


def null_rates(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [prep.null_shares(df).select(F.lit(name).alias("table_name"), "column_name",
                                         "missing_count", "null_share")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_total(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in tables.items():
        cells = sum((F.count_if(F.col(f"`{c}`").isNull()) for c in df.columns), F.lit(0).cast("bigint"))
        parts.append(df.agg(cells.alias("missing_cells")).select(F.lit(name).alias("table_name"),
                                                                 "missing_cells"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_rate_summary(df: DataFrame) -> DataFrame:
    """describe()-style summary of the per-column null shares (a table with one row per column)."""
    shares = prep.null_shares(df)
    return shares.agg(
        F.count("null_share").alias("column_count"),
        F.avg("null_share").alias("mean_share"),
        F.stddev_samp("null_share").alias("std_share"),
        F.min("null_share").alias("min_share"),
        F.percentile("null_share", F.lit(0.25)).alias("q25"),
        F.percentile("null_share", F.lit(0.5)).alias("q50"),
        F.percentile("null_share", F.lit(0.75)).alias("q75"),
        F.max("null_share").alias("max_share"))


def ranked(df: DataFrame, order, n: int, rank_name: str = "rank") -> DataFrame:
    """Top ``n`` rows of a small per-column table by ``order``, numbered from 1."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_missing_columns(df: DataFrame, n: int = 25) -> DataFrame:
    shares = prep.null_shares(df)
    order = [F.col("null_share").desc(), F.col("column_name").asc()]
    return ranked(shares, order, n).select("rank", "column_name", "null_share")


def class_counts(df: DataFrame, label: str = LABEL) -> DataFrame:
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("applicants"))
    total = F.sum("applicants").over(Window.partitionBy())
    return counts.select(label, "applicants", (F.col("applicants") / total).alias("share"))


def majority_class(df: DataFrame, label: str = LABEL) -> DataFrame:
    """(majority_class, majority_share): the most frequent label, ties to the smaller value."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(
        F.min_by(label, F.struct((-F.col("n")).alias("neg"), F.col(label))).alias("majority_class"),
        (F.max("n") / F.sum("n")).alias("majority_share"))


def default_rate(df: DataFrame, label: str = LABEL) -> DataFrame:
    known = df.where(F.col(label).isNotNull())
    return known.agg(F.count(F.lit(1)).alias("rows"),
                     F.bround(F.avg(F.col(label).cast("double")), 4).alias("default_rate"))


def box_stats(df: DataFrame, value: str = "EXT_SOURCE_3", label: str = LABEL) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts of ``value`` per label class."""
    rows = df.where(F.col(label).isNotNull() & F.col(value).isNotNull()).select(label, value)
    q = stats.exact_quantiles(rows, [label], value, [0.25, 0.5, 0.75])
    wide = q.groupBy(label).agg(
        F.first("n").alias("n"),
        F.max(F.when(F.col("prob") == 0.25, F.col("quantile"))).alias("q1"),
        F.max(F.when(F.col("prob") == 0.5, F.col("quantile"))).alias("median"),
        F.max(F.when(F.col("prob") == 0.75, F.col("quantile"))).alias("q3"))
    wide = wide.withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = wide.select(label, (F.col("q1") - 1.5 * F.col("iqr")).alias("_lo"),
                         (F.col("q3") + 1.5 * F.col("iqr")).alias("_hi"))
    # One row per class: safe to broadcast.
    v = F.col(value)
    tails = rows.join(F.broadcast(fences), label).groupBy(label).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("low_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("high_whisker"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("outliers"))
    return wide.join(tails, label).select(label, "n", "q1", "median", "q3", "iqr", "low_whisker",
                                          "high_whisker", "outliers")


def approx_box_stats(df: DataFrame, value: str = "EXT_SOURCE_3", label: str = LABEL,
                     accuracy: int = 1000) -> DataFrame:
    """Sketch-based quartiles per class in one pass; rank error at most n / accuracy."""
    rows = df.where(F.col(label).isNotNull() & F.col(value).isNotNull())
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy(label).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        label, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r of every unordered pair, each over the rows where both are present.

    One scan: each batch is reduced to per-pair sums (see ``functions.pairwise``).
    """
    return pairwise.pairwise_correlations(df, columns)


def target_correlation(df: DataFrame, columns: list[str], label: str = LABEL) -> DataFrame:
    cols = [c for c in columns if c != label]
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, r double")
    wide = df.agg(*[stats.pearson(F.col(c).cast("double"), F.col(label).cast("double")).alias(f"r{i}")
                    for i, c in enumerate(cols)])
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"r{i}").alias("r")) for i, c in enumerate(cols)
    ])).alias("_e"))
    return long.select("_e.column_name", "_e.r")


def top_correlations(correlations: DataFrame, n: int = 10, largest: bool = True) -> DataFrame:
    known = correlations.where(F.col("r").isNotNull())
    order = [F.col("r").desc() if largest else F.col("r").asc(), F.col("column_name").asc()]
    return ranked(known, order, n).select("rank", "column_name", "r")


def correlation_extremes(correlations: DataFrame, n: int = 10) -> DataFrame:
    pos = top_correlations(correlations, n, True).select("column_name", F.lit("positive").alias("side"), "r")
    neg = top_correlations(correlations, n, False).select("column_name", F.lit("negative").alias("side"), "r")
    both = pos.unionByName(neg)
    order = [F.col("r").asc(), F.col("column_name").asc(), F.col("side").asc()]
    return both.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "position", "column_name", "side", "r")


def approx_column_medians(df: DataFrame, columns: list[str], accuracy: int = 1000) -> DataFrame:
    """Exact non-missing counts and sketch medians (rank error at most n / accuracy) in one pass."""
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, non_missing bigint, approx_median double")
    wide = df.agg(*[x for i, c in enumerate(columns) for x in (
        F.count(F.col(c)).alias(f"n{i}"),
        F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(f"m{i}"))])
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("non_missing"),
                 F.col(f"m{i}").cast("double").alias("approx_median"))
        for i, c in enumerate(columns)])).alias("_e"))
    return long.select("_e.column_name", "_e.non_missing", "_e.approx_median")


def approx_level_cardinality(df: DataFrame, columns: list[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-null values per text column, in one pass."""
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, approx_levels bigint")
    wide = df.agg(*[F.approx_count_distinct(c, rsd).alias(f"d{i}") for i, c in enumerate(columns)])
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"d{i}").alias("approx_levels"))
        for i, c in enumerate(columns)])).alias("_e"))
    return long.select("_e.column_name", "_e.approx_levels")
