"""Scores, decisions, reasons and stress figures of one exported model agree with each other."""

import pytest

from riskloom.operators import history as hist
from riskloom.plans import model_jobs


@pytest.fixture(scope="module")
def exported(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("export"))
    scores = model_jobs.export_scores(spark, sf0001, folder).toPandas().set_index("SK_ID_CURR")["TARGET"]
    return folder, scores


def test_decisions_and_reasons_use_the_exported_scores(spark, sf0001, exported, tmp_path):
    folder, scores = exported
    got = model_jobs.lending_decision_run(spark, sf0001, folder, str(tmp_path)).toPandas().set_index("SK_ID_CURR")
    assert got.index.is_unique and set(got.index) == set(scores.index)
    assert got["probability"].to_dict() == pytest.approx(scores.to_dict(), rel=1e-12)
    assert ((got["decision"] == "decline") == (got["probability"] >= 0.15)).all()
    assert (got["needs_review"] == got["probability"].between(0.10, 0.20, inclusive="left")).all()
    assert all(len(set(r)) == len(r) <= 4 for r in got["reasons"])
    assert not got.loc[got["decision"] == "approve", "reasons"].map(len).any()
    assert spark.read.parquet(str(tmp_path / "review")).count() == got["needs_review"].sum()
    reasons = model_jobs.adverse_action_reasons(spark, sf0001, folder).toPandas()
    listed = reasons.sort_values("reason_rank").groupby("SK_ID_CURR")["reason_text"].agg(list).to_dict()
    assert {k: list(r) for k, r in got["reasons"].items() if len(r)} == listed


def test_income_shock_starts_from_the_exported_scores(spark, sf0001, exported):
    folder, scores = exported
    rows = {r["income_cut_percent"]: r for r in model_jobs.income_shock_test(spark, sf0001, folder).collect()}
    assert sorted(rows) == [0, 10, 20, 30]
    assert rows[0]["mean_probability"] == pytest.approx(scores.mean())
    assert rows[0]["declined"] == (scores >= 0.15).sum()
    for r in rows.values():
        assert r["applicants"] == len(scores)
        assert r["declined"] == rows[0]["declined"] + r["newly_declined"] - r["no_longer_declined"]


def test_part_payments_and_repeated_deliveries_of_one_instalment(spark):
    previous = spark.createDataFrame([(1, 7), (2, 7)], "SK_ID_PREV long, SK_ID_CURR long")
    paid = [(1, 7, 1.0, 1, -30.0, -31.0, 100.0, 60.0), (1, 7, 1.0, 1, -30.0, -28.0, 100.0, 40.0)]
    rows = spark.createDataFrame(paid + paid[:1], "SK_ID_PREV long, SK_ID_CURR long, NUM_INSTALMENT_VERSION double, "
                                 "NUM_INSTALMENT_NUMBER long, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, "
                                 "AMT_INSTALMENT double, AMT_PAYMENT double")
    got = sorted(map(tuple, hist.loan_repayment(previous, rows).collect()))
    assert got == [(1, 7, 1, 1, 0, 100.0, 100.0), (2, 7, 0, 0, 0, 0.0, 0.0)]


def test_each_rollup_and_the_applicants_are_shuffled_once(spark, sf0001):
    from riskloom.sources.tables import HISTORY_TABLES, read_table
    rollups = hist.history_rollups(*(read_table(spark, sf0001, name) for name in HISTORY_TABLES))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = hist.attach_history(read_table(spark, sf0001, "application_train"), rollups)
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning") == 4
