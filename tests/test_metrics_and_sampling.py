"""Metrics edge cases and sampling properties."""

import pytest
from pyspark.sql import functions as F

from riskloom.operators import metrics, sampling


def test_auc_with_ties_and_constant_score(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "label int, score double")
    assert metrics.roc_auc(df).collect()[0]["auc"] == pytest.approx(0.875)
    const = df.withColumn("score", F.lit(0.3))
    assert metrics.roc_auc(const).collect()[0]["auc"] == pytest.approx(0.5)
    one_class = df.where("label = 1")
    assert metrics.roc_auc(one_class).collect()[0]["auc"] is None


def test_auc_matches_pair_count_on_many_scores(spark):
    import numpy as np
    rng = np.random.default_rng(7)
    y = rng.integers(0, 2, 3000)
    s = np.round(rng.normal(size=3000) + y * 0.5, 2)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, s)], "label int, score double")
    pos, neg = s[y == 1], s[y == 0]
    brute = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert metrics.roc_auc(df).collect()[0]["auc"] == pytest.approx(brute, abs=1e-12)


def test_sweep_laws_and_no_decline_precision(spark):
    df = spark.createDataFrame([(0, 0.1), (1, 0.15), (0, 0.2), (1, 0.9)], "label int, score double")
    rows = sorted(metrics.threshold_sweep(df, [0.15, 0.5, 0.95]).collect(), key=lambda r: r["threshold"])
    assert all(r["tp"] + r["fp"] + r["fn"] + r["tn"] == 4 for r in rows)
    assert [r["tp"] + r["fp"] for r in rows] == [3, 1, 0]
    assert rows[-1]["precision"] == 0.0


def test_approval_rate_of_one_in_three(spark):
    df = spark.createDataFrame([("F", 0.1), ("F", 0.15), ("F", 0.2), (None, 0.0)], "g string, score double")
    rows = metrics.approval_rate_by_group(df, ["g"], 0.15).collect()
    assert len(rows) == 1 and rows[0]["approval_rate"] == pytest.approx(1 / 3) and rows[0]["applicants"] == 3


def _labels(spark, neg=90, pos=10):
    return spark.createDataFrame([(i, 1 if i < pos else 0) for i in range(neg + pos)], "k long, y int")


def test_split_quota_and_partition_independence(spark):
    df = _labels(spark)
    a = sampling.stratified_split(df, "y", "k", 0.2, 42)
    held = {r["y"]: r["n"] for r in a.where("part = 'holdout'").groupBy("y").agg(F.count("*").alias("n")).collect()}
    assert held == {0: 18, 1: 2}
    b = sampling.stratified_split(df.repartition(7), "y", "k", 0.2, 42)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    c = sampling.stratified_split(df, "y", "k", 0.2, 7)
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, c.collect()))


def test_folds_are_balanced_disjoint_and_complete(spark):
    df = _labels(spark, 91, 11)
    folds = sampling.stratified_folds(df, "y", "k", 3, 42)
    assert folds.count() == 102 and folds.select("k").distinct().count() == 102
    sizes = folds.groupBy("y", "fold").count().collect()
    for y in (0, 1):
        counts = [r["count"] for r in sizes if r["y"] == y]
        assert max(counts) - min(counts) <= 1


def test_subsample_and_sample_sizes(spark):
    df = _labels(spark, 900, 100)
    sub = sampling.stratified_subsample(df, "y", "k", 500, 42)
    assert sub.count() == 500 and sub.where("y = 1").count() == 50
    assert sampling.stratified_subsample(df, "y", "k", 5000, 42).count() == 1000
    rows = sampling.sample_rows(df, "k", 100, 42)
    assert rows.select("k").distinct().count() == 100
    again = sampling.sample_rows(df.repartition(5), "k", 100, 42)
    assert sorted(r["k"] for r in rows.collect()) == sorted(r["k"] for r in again.collect())


def test_largest_remainder_quotas():
    assert sampling.largest_remainder_quotas({0: 90, 1: 10}, 20) == {0: 18, 1: 2}
    q = sampling.largest_remainder_quotas({0: 5, 1: 5, 2: 5}, 4)
    assert sum(q.values()) == 4 and max(q.values()) - min(q.values()) <= 1


def test_balanced_weights(spark):
    rows = {r["y"]: r["weight"] for r in sampling.balanced_class_weights(_labels(spark), "y").collect()}
    assert rows[0] == pytest.approx(100 / 180) and rows[1] == pytest.approx(5.0)


def test_row_weights_balance_the_classes(spark):
    weighted = sampling.with_class_weights(_labels(spark), "y")
    sums = {r["y"]: r["w"] for r in weighted.groupBy("y").agg(F.sum("weight").alias("w")).collect()}
    assert sums[0] == pytest.approx(50.0) and sums[1] == pytest.approx(50.0)


def test_hash_ranges_stay_small_at_any_size():
    assert sampling._bucket_bits(0) == sampling._bucket_bits(10) == 0
    for n in (10**7, 10**10, 10**13):
        assert n / (1 << sampling._bucket_bits(n)) <= sampling._ROWS_PER_BUCKET


def test_folds_and_splits_over_many_hash_ranges_and_classes(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_ROWS_PER_BUCKET", 20)
    df = spark.range(6000).selectExpr("id as k", "if(id < 3000, 0, id % 1500) as y", "'x' as other")
    ranks = {r["k"]: (r["y"], r["_rank"]) for r in sampling.class_ranks(df, "y", "k", 42).collect()}
    sizes = sampling.class_sizes(df, "y")
    folds = sampling.stratified_folds(df, "y", "k", 3, 42).collect()
    assert len(folds) == 6000 and len(sizes) == 1500
    for r in folds:
        y, rank = ranks[r["k"]]
        assert r["fold"] == sum(rank >= sizes[y] * i // 3 for i in (1, 2))
    assert sampling.stratified_split(df, "y", "k", 0.2, 42).where("part = 'holdout'").count() == 1200


def test_assigning_folds_does_not_shuffle_the_rows(spark):
    folds = sampling.stratified_folds(_labels(spark), "y", "k", 3, 42)
    assert "Exchange hashpartitioning" not in folds._jdf.queryExecution().executedPlan().toString()


def test_auc_of_crowded_scores(spark):
    scores = [0.05 + i * 1e-9 for i in range(3000)]
    df = spark.createDataFrame([(i * 7 % 5 == 0, s) for i, s in enumerate(scores)], "y boolean, score double")
    df = df.selectExpr("int(y) as label", "score")
    positives = [i for i in range(3000) if i * 7 % 5 == 0]
    below = sum(i - k for k, i in enumerate(positives))
    assert metrics.roc_auc(df).first()["auc"] == pytest.approx(below / (len(positives) * (3000 - len(positives))))
    buckets = metrics.with_ordered_buckets(df, "score", "b", 100).groupBy("b").count().toPandas()
    assert len(buckets) == 100 and buckets["count"].max() <= 60
