"""Distributed statistics that Spark has no exact, scalable built-in for.

``exact_quantiles`` returns exact quantiles (linear interpolation between the
sorted values at position (n - 1) p, so p = 0.5 is the usual median that
averages the middle pair) without holding the values of a group in one task,
which is what the built-in ``percentile``/``median`` aggregate does in its
final merge.  It selects ranks by counting ranges:

1. an approximate quantile sketch (``percentile_approx``) per group gives a
   first interval for each wanted rank;
2. the interval is cut into ranges of equal width, and one hash aggregate
   counts the values of each range, below the interval and above it.  The
   range that holds the rank is the next interval, until it has one value.

Each count narrows the interval 65,536 times, so tables of any usual size need
one to three.  An interval that misses its rank costs one more count.
"""

from __future__ import annotations

import math
import sys

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SKETCH_ACCURACY = 10000
BRACKET_HALF_WIDTH = 0.002
FEW_VALUES = 1000  # up to here the first interval is the whole range
RANGES = 1 << 16
BROADCAST_ROWS = 100_000


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str,
                    probs: list[float]) -> DataFrame:
    """Exact interpolated quantiles of ``value_col`` per group.

    NULL values are skipped; NaN counts as larger than every number.  Returns
    ``group_cols + [prob, n, quantile]`` with one row per group that has at
    least one value and per probability.
    """
    spark = df.sparkSession
    if not group_cols:
        out = exact_quantiles(df.withColumn("_g", F.lit(0)), ["_g"], value_col, probs)
        return out.drop("_g")
    g = list(group_cols)
    data = df.select(*g, F.col(value_col).cast("double").alias("_v")).where(F.col("_v").isNotNull())

    sketch_probs = [0.0, 1.0]
    for p in probs:
        sketch_probs += [max(0.0, p - BRACKET_HALF_WIDTH), min(1.0, p + BRACKET_HALF_WIDTH)]
    sketches = data.groupBy(*g).agg(
        F.count("_v").alias("n"), F.percentile_approx("_v", sketch_probs, SKETCH_ACCURACY).alias("sketch"))
    wanted, open_ = [], []
    for row in sketches.collect():  # one row per group, as in the result
        for i, p in enumerate(probs):
            at = 0 if row["n"] <= FEW_VALUES else 2 * i + 2
            open_.append((len(wanted), row["sketch"][at], row["sketch"][at + 1]))
            wanted.append((tuple(row[c] for c in g), float(p), row["n"], (row["n"] - 1) * p))

    found = {}
    while open_:
        intervals = [wanted[w][0] + (w, math.floor(wanted[w][3]) + 1, *_interval(low, high)) for w, low, high in open_]
        open_ = []
        for row in _ranges_of_ranks(data, intervals, g).collect():
            if row["single"]:
                found[row["_wanted"]] = row["low"], row["low"] if row["more"] else row["next"]
            else:
                open_.append((row["_wanted"], row["low"], row["high"]))

    result = []
    for w, (group, p, n, position) in enumerate(wanted):
        # A group whose key has a NULL never joins its intervals.
        if w in found:
            value, following = found[w]
            part = position - math.floor(position)
            result.append(group + (p, n, value + part * (following - value) if part else value))
    return spark.createDataFrame(result, T.StructType([df.schema[c] for c in g] + [
        T.StructField("prob", T.DoubleType()), T.StructField("n", T.LongType()),
        T.StructField("quantile", T.DoubleType())]))


def _interval(low: float, high: float) -> tuple[float, float, float, float]:
    """Finite bounds, a factor that keeps their difference finite, and the scaled width (1 for a single value)."""
    limit = sys.float_info.max
    low, high = (limit if math.isnan(x) else min(max(x, -limit), limit) for x in (low, high))
    scale = 1.0 if math.isfinite(high - low) else 0.5
    return low, high, scale, (high * scale - low * scale) or 1.0


def _ranges_of_ranks(data: DataFrame, intervals: list[tuple], g: list[str]) -> DataFrame:
    """The range that holds each wanted rank: its least and largest value, whether these are one (``single``), whether
    it holds the following rank too (``more``), and the least value after it (``next``)."""
    schema = T.StructType([data.schema[c] for c in g] + [
        T.StructField("_wanted", T.IntegerType()), T.StructField("_rank", T.LongType()),
        *[T.StructField(c, T.DoubleType()) for c in ("_low", "_high", "_scale", "_width")]])
    table = data.sparkSession.createDataFrame(intervals, schema)
    if len(intervals) <= BROADCAST_ROWS:
        table = F.broadcast(table)
    v = F.col("_v")
    inside = F.floor((v * F.col("_scale") - F.col("_low") * F.col("_scale")) / F.col("_width") * RANGES)
    # What is not finite has a range of its own at either end.
    place = (F.when(F.isnan(v), RANGES + 2).when(v == math.inf, RANGES + 1).when(v == -math.inf, -2)
             .when(v < F.col("_low"), -1).when(v > F.col("_high"), RANGES)
             .otherwise(F.least(inside, F.lit(RANGES - 1))))
    counts = (data.join(table, g).groupBy("_wanted", "_rank", place.alias("_place"))
              .agg(F.count("*").alias("_count"), F.min("_v").alias("low"), F.max("_v").alias("high")))
    # At most RANGES + 5 counts stand in one window, whatever the table's size.
    ordered = Window.partitionBy("_wanted").orderBy("_place")
    upto = F.sum("_count").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    return (counts.withColumn("_upto", upto).withColumn("next", F.lead("low").over(ordered))
            .where((F.col("_upto") >= F.col("_rank")) & (F.col("_upto") - F.col("_count") < F.col("_rank")))
            .select("_wanted", "low", "high", (F.col("low") == F.col("high")).alias("single"),
                    (F.col("_upto") > F.col("_rank")).alias("more"), "next"))


def column_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> DataFrame:
    """Exact quantiles of several columns of a wide frame: (column_name, prob, n, quantile)."""
    if not columns:
        return df.sparkSession.createDataFrame(
            [], "column_name string, prob double, n bigint, quantile double")
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns
    ])).alias("_e")).select("_e.column_name", "_e.v")
    return exact_quantiles(long, ["column_name"], "v", probs)


def column_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact medians of the given columns (NULLs skipped); None for a column with no value.

    The result is a fitted statistic of one value per column, so it is
    returned to the driver.
    """
    got = {r["column_name"]: r["quantile"] for r in column_quantiles(df, columns, [0.5]).collect()}
    return {c: got.get(c) for c in columns}


def pearson(x, y):
    """Pearson r over rows where both inputs are present; NULL when fewer than
    two such rows or either input is constant over them.  Clipped to [-1, 1]."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return F.when(F.regr_count(y, x) >= 2, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
