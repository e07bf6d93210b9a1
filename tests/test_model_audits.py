"""Model audits: calibration bands, left-out attributes, in-fold preparation and the worth of the history."""

import math

import pytest
from pyspark.sql import functions as F

from riskloom.operators import history as hist
from riskloom.operators import metrics
from riskloom.plans import model_jobs
from riskloom.sources.tables import read_table


def test_risk_bands_match_a_plain_sort(spark):
    rows = [(k, float(k % 7 == 0), (k * 37 % 50) / 50) for k in range(103)]  # many tied scores
    got = metrics.risk_bands(spark.createDataFrame(rows, "k long, label double, score double").repartition(5), "k")
    expected = {}
    for i, row in enumerate(sorted(rows, key=lambda r: (-r[2], r[0]))):
        expected.setdefault(10 * i // len(rows) + 1, []).append(row)
    caught, total = 0, sum(r[1] for r in rows)
    found = got.orderBy("band").collect()
    assert [r.band for r in found] == sorted(expected)
    for r in found:
        band = expected[r.band]
        caught += sum(x[1] for x in band)
        assert (r.applicants, r.defaulters) == (len(band), sum(x[1] for x in band))
        assert (r.min_probability, r.max_probability) == (min(x[2] for x in band), max(x[2] for x in band))
        assert math.isclose(r.captured_share, caught / total)


def test_risk_bands_of_no_and_few_rows(spark):
    schema = "k long, label double, score double"
    assert metrics.risk_bands(spark.createDataFrame([], schema), "k").collect() == []
    few = metrics.risk_bands(spark.createDataFrame([(1, 0.0, 0.2), (2, 0.0, 0.4)], schema), "k").orderBy("band").collect()
    assert [(r.band, r.max_probability, r.captured_share) for r in few] == [(1, 0.4, None), (6, 0.2, None)]


def test_zero_only_for_tables_without_rows(spark):
    features = spark.createDataFrame([(1, 5.0, 6.0), (2, 5.0, 6.0)], "SK_ID_CURR long, a double, b double")
    first = spark.createDataFrame([(1, None)], "SK_ID_CURR long, A double")
    second = spark.createDataFrame([(2, 3.0)], "SK_ID_CURR long, B double")
    got = hist.zero_without_history(features, [first, second], {"A": "a", "B": "b"}).orderBy("SK_ID_CURR")
    assert [tuple(r) for r in got.collect()] == [(1, 5.0, 0.0), (2, 0.0, 6.0)]


def test_attribute_exclusion(spark, sf0001):
    rows = model_jobs.attribute_exclusion_audit(spark, sf0001).collect()
    sizes = {}
    for r in rows:
        sizes.setdefault((r.attribute, r.group_value), set()).add(r.applicants)
        assert 0 <= r.approval_rate <= 1 and (r.auc is None or 0 <= r.auc <= 1)
    assert {r.model for r in rows} == {"full", "excluded"} and all(len(n) == 1 for n in sizes.values())
    genders = sum(min(n) for (attribute, _), n in sizes.items() if attribute == "CODE_GENDER")
    assert genders == min(sizes["ALL", "ALL"])


def test_excluded_columns_are_all_levels(spark, sf0001):
    inputs = model_jobs.ModelInputs(spark, sf0001)
    left_out = inputs.preparation.columns_made_from(["CODE_GENDER", "AMT_CREDIT"])
    levels = read_table(spark, sf0001, "application_train").select("CODE_GENDER").dropna().distinct().count()
    assert len(left_out) == levels + 1 and set(left_out) <= set(inputs.feature_cols)


def test_cross_validations_agree(spark, sf0001):
    leak_free = model_jobs.leak_free_cross_validation(spark, sf0001).collect()
    train = read_table(spark, sf0001, "application_train").where(F.col("TARGET").isNotNull()).count()
    assert sum(r.fold_rows for r in leak_free) == train
    value = {r.feature_set: r for r in model_jobs.history_value_comparison(spark, sf0001).collect()}
    assert set(value) == {"application_only", "history_median", "history_zero"}
    assert value["application_only"].gain == 0
    shared = sum(r.shared_auc for r in leak_free) / len(leak_free)
    assert value["history_median"].mean_auc == pytest.approx(shared, abs=1e-9)
