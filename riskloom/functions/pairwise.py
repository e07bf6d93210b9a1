"""Pairwise-complete Pearson correlations of many columns in one scan.

A single wide aggregate with four MLlib-style moment aggregates per pair
grows the plan quadratically in the column count (hundreds of pairs mean
thousands of aggregate buffers).  Instead NumPy reduces the rows of each
partition to one small row per pair: count, means, squared deviations from
these means and their product, over the rows where both columns are present.
The rows of a pair are then merged around their common mean, so no large sums
are subtracted from each other.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SCHEMA = "i int, j int, n double, ma double, mb double, saa double, sbb double, sab double"
CANCELLED = 1e-6  # share of a sum of squares below which its rounding errors count


def _pair_moments(va: np.ndarray, vb: np.ndarray) -> tuple:
    """Rows, means, squared deviations and their product of one pair without gaps."""
    # A constant column has exactly zero deviation, whatever its mean rounds to.
    ma = va[0] if va.min() == va.max() else va.mean()
    mb = vb[0] if vb.min() == vb.max() else vb.mean()
    da, db = va - ma, vb - mb
    return len(va), ma, mb, da @ da, db @ db, da @ db


def _moments(x: np.ndarray) -> np.ndarray:
    """The moments of all pairs of columns, from products of the values with the mask of present ones."""
    left, right = np.triu_indices(x.shape[1], k=1)
    present = ~np.isnan(x)
    some = present.any(axis=0)
    low = np.where(present, x, np.inf).min(axis=0)
    high = np.where(present, x, -np.inf).max(axis=0)
    total = np.where(present, x, 0.0).sum(axis=0)
    # Values are measured from the column's mean, or from its only value.
    centre = np.where(some, np.where(low == high, low, total / np.maximum(present.sum(axis=0), 1)), 0.0)
    with np.errstate(invalid="ignore", over="ignore"):
        values, mask = np.where(present, x - centre, 0.0), present.astype(float)
        n = (mask.T @ mask)[left, right]
        sums, squares = values.T @ mask, (values * values).T @ mask
        rows = np.maximum(n, 1)
        sa, sb = sums[left, right], sums[right, left]
        qa, qb = squares[left, right], squares[right, left]
        saa, sbb = qa - sa * sa / rows, qb - sb * sb / rows
        out = np.array([n, centre[left] + sa / rows, centre[right] + sb / rows, saa, sbb,
                        (values.T @ values)[left, right] - sa * sb / rows])
        # Little is left of these squares after the subtraction, or they overflowed: take the pair's own rows.
        unsure = ((qa > 0) & (saa <= CANCELLED * qa)) | ((qb > 0) & (sbb <= CANCELLED * qb)) | ~np.isfinite(out).all(axis=0)
        for k in np.flatnonzero(unsure & (n > 0)):
            both = present[:, left[k]] & present[:, right[k]]
            out[:, k] = _pair_moments(x[both, left[k]], x[both, right[k]])
    out[:, n == 0] = 0.0
    return out


def _merge(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Moments of two sets of rows together."""
    n = one[0] + other[0]
    share = np.divide(other[0], n, out=np.zeros_like(n), where=n > 0)
    da, db = other[1] - one[1], other[2] - one[2]
    da, db = np.where(one[0] > 0, da, other[1]), np.where(one[0] > 0, db, other[2])
    between = one[0] * share
    return np.array([n, one[1] + da * share, one[2] + db * share, one[3] + other[3] + da * da * between,
                     one[4] + other[4] + db * db * between, one[5] + other[5] + da * db * between])


def pairwise_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_a, column_b, pair_rows, r) for every pair of ``columns`` in code-point order.

    r is NULL when fewer than two rows hold both values or either column is
    constant over them; it is clipped to [-1, 1].
    """
    spark = df.sparkSession
    cols = sorted(columns)
    if len(cols) < 2:
        return spark.createDataFrame([], "column_a string, column_b string, pair_rows bigint, r double")
    d = df.select(*[F.col(c).cast("double").alias(f"c{k}") for k, c in enumerate(cols)])
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    names = [f"c{k}" for k in range(len(cols))]
    left, right = np.triu_indices(len(cols), k=1)

    def reduce_partition(batches):
        total = np.zeros((6, len(left)))
        for pdf in batches:
            if len(pdf):
                total = _merge(total, _moments(pdf[names].to_numpy(dtype=float)))
        result = pd.DataFrame(total.T, columns=["n", "ma", "mb", "saa", "sbb", "sab"])
        result.insert(0, "i", left.astype("int32"))
        result.insert(1, "j", right.astype("int32"))
        yield result[result["n"] > 0]

    parts = d.mapInPandas(reduce_partition, _SCHEMA)
    pair = Window.partitionBy("i", "j")

    # Measured from one part's mean, so equal means give exactly zero.
    sums = (parts.withColumn("base_a", F.min("ma").over(pair)).withColumn("base_b", F.min("mb").over(pair))
            .withColumn("total", F.sum("n").over(pair))
            .withColumn("da", F.col("ma") - F.col("base_a")).withColumn("db", F.col("mb") - F.col("base_b"))
            .withColumn("da", F.col("da") - F.sum(F.col("n") * F.col("da")).over(pair) / F.col("total"))
            .withColumn("db", F.col("db") - F.sum(F.col("n") * F.col("db")).over(pair) / F.col("total"))
            .groupBy("i", "j").agg(
                F.sum("n").alias("n"), F.sum(F.expr("saa + n * da * da")).alias("va"),
                F.sum(F.expr("sbb + n * db * db")).alias("vb"), F.sum(F.expr("sab + n * da * db")).alias("cov")))
    defined = (F.col("n") >= 2) & (F.col("va") > 0) & (F.col("vb") > 0)
    r = F.when(defined, F.greatest(F.lit(-1.0), F.least(
        F.lit(1.0), F.col("cov") / F.sqrt("va") / F.sqrt("vb"))))
    pairs = [(a, b) for a in range(len(cols)) for b in range(a + 1, len(cols))]
    # One row per pair of columns: the full pair list is a small, fixed-size table.
    grid = spark.createDataFrame([(a, b, cols[a], cols[b]) for a, b in pairs],
                                 "i int, j int, column_a string, column_b string")
    out = grid.join(sums.select("i", "j", "n", r.alias("r")), ["i", "j"], "left")
    return out.select("column_a", "column_b", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("pair_rows"), "r")
