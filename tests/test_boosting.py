"""Histogram boosting and the search over its settings; all rows are made up for the tests."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from riskloom.operators import boosting, metrics
from riskloom.operators import models as mdl
from riskloom.plans import model_jobs


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(1)
    values = np.column_stack([rng.normal(size=(900, 3)), rng.integers(0, 2, 900), np.ones(900)])
    chance = 1 / (1 + np.exp(-(2 * values[:, 0] * values[:, 3] - values[:, 1])))
    return values, (rng.random(900) < chance).astype(float)


def test_first_tree_is_the_best_single_split(rows):
    values, labels = rows
    bins = boosting.bin_features(values)
    assert bins.shape[1] == 4  # the constant column is gone
    fit = np.arange(900) % 3 > 0
    scores = boosting.boosted_scores(bins, labels, fit, 1, 1.0, 1, min_leaf_rows=20)
    share = labels[fit].mean()
    errors = {}
    for feature in range(4):
        for limit in range(int(bins[:, feature].max())):
            left = bins[:, feature] <= limit
            if min((left & fit).sum(), (~left & fit).sum()) >= 20:
                errors[feature, limit] = sum(((labels[s] - labels[s].mean()) ** 2).sum() for s in (left & fit, ~left & fit))
    feature, limit = min(errors, key=errors.get)
    left = bins[:, feature] <= limit
    for side in (left, ~left):
        step = (labels[side & fit] - share).mean() / (share * (1 - share))
        assert np.allclose(scores[side], np.log(share / (1 - share)) + step)


def test_row_limits_and_one_class(rows):
    values, labels = rows
    bins, fit = boosting.bin_features(values), np.ones(900, bool)
    for blocked in ({"min_leaf_rows": 451}, {"min_split_rows": 901}):
        assert len(set(boosting.boosted_scores(bins, labels, fit, 5, 0.1, 3, **blocked))) == 1
    assert len(set(boosting.boosted_scores(bins, np.zeros(900), fit, 5, 0.1, 3))) == 1
    assert boosting.ranking_quality(np.zeros(3), np.arange(3)) is None


def test_search_finds_a_setting_that_ranks_held_out_rows(spark, rows):
    values, labels = rows
    data = (spark.createDataFrame([(v.tolist(), float(y), k % 3) for k, (v, y) in enumerate(zip(*rows))], "v array<double>, label double, fold int")
            .select(array_to_vector("v").alias("features"), "label", "fold"))
    result = mdl.randomized_search(data, [mdl.BoostingSetting(1, 0.01, 2), mdl.BoostingSetting(60, 0.1, 3, 4, 10)])
    assert [t[0] for t in result.trials] == [1, 2] and result.best.n_trees == 60
    assert 0.75 < result.trials[1][2] <= 1


def test_ranking_quality_equals_the_distributed_one(spark):
    labels, scores = np.array([1, 0, 1, 0, 0, 1.0]), np.array([0.5, 0.5, 0.9, 0.1, 0.9, 0.2])
    table = spark.createDataFrame(zip(labels.tolist(), scores.tolist()), "label double, score double")
    assert boosting.ranking_quality(labels, scores) == pytest.approx(metrics.roc_auc(table, "label", "score").first()["auc"])


def test_search_job_saves_the_best_setting_for_the_tuned_jobs(spark, sf0001, tmp_path):
    found = model_jobs.hyperparameter_search(spark, sf0001, str(tmp_path / "search")).orderBy("trial").collect()
    grid = {(s.n_trees, s.learning_rate, s.max_depth, s.min_leaf_rows, s.min_split_rows) for s in mdl.boosting_grid()}
    tried = [tuple(r)[1:6] for r in found]
    assert [r.trial for r in found] == list(range(1, 21)) and len(set(tried)) == 20 and set(tried) <= grid
    best = [r for r in found if r.best]
    assert len(best) == 1 and best[0].trial == min(found, key=lambda r: (-r.mean_auc, r.trial)).trial
    assert model_jobs.load_best_setting(str(tmp_path / "search")).n_trees == best[0].n_trees
