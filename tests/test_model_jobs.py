"""Model jobs on the smallest tables: result shapes, fixed counts and reuse of the saved feature tables."""

import math

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from riskloom.operators import models
from riskloom.plans import model_jobs, preparation_jobs
from riskloom.sources.tables import read_table


@pytest.fixture(scope="module")
def features_dir(spark, data_root):
    return preparation_jobs.saved_feature_tables(spark, f"{data_root}/sf0.01")


def test_a_second_job_prepares_nothing(spark, sf001, features_dir, monkeypatch):
    def refuse(*_):
        raise AssertionError("the preparation was fitted again")

    monkeypatch.setattr(preparation_jobs, "fit_preparation", refuse)
    inputs = model_jobs.ModelInputs(spark, sf001, with_test=True)
    assert inputs.train.count() == read_table(spark, sf001, "application_train").count()
    assert inputs.test.count() == read_table(spark, sf001, "application_test").count()


@pytest.mark.parametrize("job", ["logistic_regression", "balanced_logistic_regression"])
def test_linear_models_on_the_holdout(spark, sf001, features_dir, job):
    row = getattr(model_jobs, job)(spark, sf001).first()
    rows = read_table(spark, sf001, "application_train").count()
    assert row.holdout_rows == math.ceil(0.2 * rows) and 0 <= row.accuracy <= 1 and 0 <= row.auc <= 1


def test_training_size_curve_grows_class_by_class(spark, sf001, features_dir):
    found = {r.fit_percent: r for r in model_jobs.training_size_curve(spark, "no such folder", features_dir).collect()}
    split = model_jobs.ModelInputs(spark, sf001).split().where("part = 'fit'").groupBy("TARGET").count().collect()
    assert {p: r.fit_rows for p, r in found.items()} == {p: sum(-(-r["count"] * p // 100) for r in split) for p in (10, 25, 50, 100)}
    assert all(0 <= r.holdout_auc <= 1 and r.fit_auc > 0.7 for r in found.values())


def test_offers_are_the_largest_approved_loans(spark, sf001, features_dir, tmp_path):
    model_jobs.export_scores(spark, sf001, str(tmp_path / "model"))
    exported = model_jobs.ExportedModel(spark, sf001, str(tmp_path / "model"))
    applications = read_table(spark, sf001, "application_test")
    declined = {r.SK_ID_CURR: r.score for r in exported.score(applications).where("score >= 0.15").collect()}
    offers = model_jobs.smaller_loan_offers(spark, sf001, str(tmp_path / "model")).collect()
    assert {r.SK_ID_CURR: r.probability for r in offers} == pytest.approx(declined) and len(offers) == len(declined)
    made = {r.SK_ID_CURR: r for r in offers if r.offer_percent is not None}
    for percent in (90, 50):
        cut = applications.withColumns({c: F.col(c) * percent / 100 for c in ("AMT_CREDIT", "AMT_ANNUITY")})
        scores = {r.SK_ID_CURR: r.score for r in exported.score(cut).select("SK_ID_CURR", "score").collect()}
        for key, offer in made.items():
            assert offer.offer_percent != percent or offer.offer_probability == pytest.approx(scores[key])
            assert offer.offer_percent >= percent or scores[key] >= 0.15
    assert all(r.offer_amount == pytest.approx(r.requested_amount * r.offer_percent / 100) for r in made.values())


def test_a_forest_grown_in_parts_votes_with_all_its_trees(spark, monkeypatch):
    rows = spark.range(600).select(F.col("id"), (F.col("id") % 3 == 0).cast("double").alias("label"),
                                   (F.col("id") % 3).cast("double").alias("a"), F.rand(1).alias("b"))  # made up for the test
    rows = models.assemble(rows, ["a", "b"]).checkpoint()
    grown, fit = [], RandomForestClassifier.fit
    monkeypatch.setattr(RandomForestClassifier, "fit", lambda self, *a: grown.append((self.getNumTrees(), self.getSeed())) or fit(self, *a))
    monkeypatch.setattr(models, "FOREST_ROWS", 2400)
    scored = models.fit_and_score(models.random_forest(10), rows, rows.unionByName(rows)).collect()
    assert [trees for trees, _ in grown] == [4, 4, 2] and len({seed for _, seed in grown}) == 3
    assert len(scored) == 1200 and all(0 <= r.score <= 1 and (r.score > 0.5) == (r.label == 1) for r in scored)
