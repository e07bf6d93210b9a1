"""Seeded sampling that repeats exactly under any partitioning.

Every row gets a pseudo-random position from ``xxhash64(seed, key)``; ties
(practically impossible) are broken by the key.  A class is cut at wanted
ranks of that order: counts per hash range show which range holds a rank, and
only the keys of those few ranges are sorted.  The rows themselves never move;
each one is compared with the cut points of its class.  Class quotas follow
the largest-remainder rule, so held-out and subsample class counts are fixed
by the class sizes alone.  One number per class is held on the driver.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

_ROWS_PER_BUCKET = 200_000


def seeded_hash(key, seed: int) -> F.Column:
    key = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(int(seed)), key)


def class_sizes(df: DataFrame, label: str) -> dict:
    """Rows per label value (a fitted statistic with one entry per class)."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def _bucket_bits(n: int) -> int:
    """Leading hash bits that cut ``n`` rows into ranges of about 200,000 rows or fewer."""
    return max(0, math.ceil(math.log2(max(n, 1) / _ROWS_PER_BUCKET)))


def _hash_ranges(df: DataFrame, label: str, key: str, seed: int, n: int) -> tuple[DataFrame, DataFrame]:
    """Rows with their hash ``_h`` and its range ``_b``, and per class and range the rows before and in it."""
    bits = _bucket_bits(n)
    hashed = df.withColumn("_h", seeded_hash(key, seed))
    hashed = hashed.withColumn("_b", F.shiftright("_h", 64 - bits) if bits else F.lit(0).cast("long"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    counts = hashed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_c"))
    return hashed, counts.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0)))


def class_ranks(df: DataFrame, label: str, key: str, seed: int, sizes: dict | None = None) -> DataFrame:
    """Add ``_rank``: the 0-based position of each row within its class in seeded hash order."""
    sizes = sizes if sizes is not None else class_sizes(df, label)
    hashed, offsets = _hash_ranges(df, label, key, seed, max(sizes.values(), default=0))
    inner = Window.partitionBy(label, "_b").orderBy("_h", key)
    ranked = hashed.join(offsets.drop("_c"), [label, "_b"]).withColumn(
        "_rank", F.col("_off") + F.row_number().over(inner) - 1)
    return ranked.drop("_h", "_b", "_off")


def _class_table(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """Rows about classes as a table of known size, which Spark broadcasts in joins as long as it is small."""
    columns = list(zip(*rows)) or [()] * len(schema)
    arrow = to_arrow_schema(schema)
    return spark.createDataFrame(pa.table([pa.array(c, f.type) for c, f in zip(columns, arrow)], arrow), schema)


def _pieces(df: DataFrame, label: str, key: str, seed: int, sizes: dict, ranks: dict) -> DataFrame:
    """Add ``_piece``: how many of its class's ``ranks`` are at or below the row's rank in hash order."""
    spark, kind = df.sparkSession, df.schema[label].dataType
    hashed, offsets = _hash_ranges(df.select(label, key), label, key, seed, max(sizes.values(), default=0))
    wanted = _class_table(
        spark, [(c, r) for c, rs in ranks.items() for r in sorted(set(rs)) if r < sizes[c]],
        T.StructType([T.StructField(label, kind), T.StructField("_r", T.LongType())]))
    # A few ranges per class hold the wanted ranks.
    places = offsets.join(wanted, label).where("_r >= _off and _r < _off + _c").select(label, "_b", "_off", "_r").collect()
    places = _class_table(spark, places, T.StructType([T.StructField(label, kind)] + [
        T.StructField(c, T.LongType()) for c in ("_b", "_off", "_r")]))
    inner = Window.partitionBy(label, "_b").orderBy("_h", key)
    ranked = hashed.join(places.select(label, "_b").distinct(), [label, "_b"], "left_semi").withColumn(
        "_i", F.row_number().over(inner) - 1)
    found = {(r[label], r["_r"]): (r["_h"], r[key]) for r in ranked.join(places, [label, "_b"]).where(
        "_i = _r - _off").collect()}
    # A rank past the end of its class has no row, and no row reaches it.
    cuts = [(c, [dict(zip("hk", found[c, r])) for r in rs if (c, r) in found]) for c, rs in ranks.items()]
    point = T.StructType([T.StructField("h", T.LongType()), T.StructField("k", df.schema[key].dataType)])
    table = _class_table(spark, cuts, T.StructType([
        T.StructField(label, kind), T.StructField("_cuts", T.ArrayType(point))]))
    own = F.struct(seeded_hash(key, seed).alias("h"), F.col(key).alias("k"))
    return df.join(table, label).withColumn("_piece", F.size(F.filter("_cuts", lambda cut: own >= cut))).select(
        *df.columns, "_piece")


def largest_remainder_quotas(sizes: dict, total: int) -> dict:
    """Split ``total`` over classes in proportion to their sizes; extras go to the largest remainders."""
    n = sum(sizes.values())
    if n == 0:
        return {c: 0 for c in sizes}
    exact = {c: total * s / n for c, s in sizes.items()}
    quotas = {c: int(math.floor(v)) for c, v in exact.items()}
    left = total - sum(quotas.values())
    order = sorted(sizes, key=lambda c: (-(exact[c] - quotas[c]), c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(df: DataFrame, label: str, key: str, holdout_share: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Add ``part``: 'holdout' for ceil(share x n) rows shared among classes by quota, else 'fit'."""
    known = df.where(F.col(label).isNotNull())
    sizes = class_sizes(known, label)
    n = sum(sizes.values())
    quotas = largest_remainder_quotas(sizes, int(math.ceil(holdout_share * n - 1e-9)))
    pieces = _pieces(known, label, key, seed, sizes, {c: [q] for c, q in quotas.items()})
    return pieces.withColumn("part", F.when(F.col("_piece") == 0, "holdout").otherwise("fit")).drop("_piece")


def stratified_subsample(df: DataFrame, label: str, key: str, size: int, seed: int = 42) -> DataFrame:
    """Exactly ``size`` rows (all when fewer) keeping class shares by quota."""
    known = df.where(F.col(label).isNotNull())
    sizes = class_sizes(known, label)
    if sum(sizes.values()) <= size:
        return known
    quotas = largest_remainder_quotas(sizes, size)
    pieces = _pieces(known, label, key, seed, sizes, {c: [q] for c, q in quotas.items()})
    return pieces.where(F.col("_piece") == 0).drop("_piece")


def stratified_folds(df: DataFrame, label: str, key: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..k-1; within each class fold sizes differ by at most one."""
    known = df.where(F.col(label).isNotNull())
    sizes = class_sizes(known, label)
    pieces = _pieces(known, label, key, seed, sizes, {c: [n * i // k for i in range(1, k)] for c, n in sizes.items()})
    return pieces.withColumnRenamed("_piece", "fold")


def sample_rows(df: DataFrame, key: str, size: int, seed: int = 42) -> DataFrame:
    """Exactly min(size, rows) rows without replacement, each equally likely.

    A top-k by seeded hash: every partition keeps its ``size`` best rows and
    only those are merged.
    """
    return df.orderBy(seeded_hash(key, seed), F.col(key)).limit(size)


def balanced_class_weights(df: DataFrame, label: str) -> DataFrame:
    """(label, applicants, weight) with weight n / (classes x applicants)."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("applicants"))
    w = Window.partitionBy()
    weight = F.sum("applicants").over(w) / (F.count(F.lit(1)).over(w) * F.col("applicants"))
    return counts.select(label, "applicants", weight.cast("double").alias("weight"))


def with_class_weights(df: DataFrame, label: str, weight_col: str = "weight") -> DataFrame:
    """Attach each row's balancing weight n / (classes x class size)."""
    known = df.where(F.col(label).isNotNull())
    sizes = class_sizes(known, label)
    total = sum(sizes.values())
    weights = _class_table(
        df.sparkSession, [(c, total / (len(sizes) * n)) for c, n in sizes.items()],
        T.StructType([T.StructField(label, df.schema[label].dataType), T.StructField(weight_col, T.DoubleType())]))
    return known.join(weights, label).select(*df.columns, weight_col)
