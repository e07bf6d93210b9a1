"""Plan shape of the preparation, approximation error laws, intake stops and model quality."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import validation
from riskloom.plans import model_jobs, preparation_jobs, profile_jobs
from riskloom.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_preparation_plan_has_no_python_or_cartesian_steps(spark, sf0001):
    _, train, _ = preparation_jobs.prepared_tables(spark, sf0001)
    plan = _plan(train)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_history_scan_reads_only_used_columns(spark, sf001):
    from riskloom.plans import history_jobs
    plan = _plan(history_jobs.bureau_rollup(spark, sf001))
    assert "ReadSchema: struct<SK_ID_CURR:bigint,SK_ID_BUREAU:bigint,CREDIT_ACTIVE:string,AMT_CREDIT_SUM_DEBT:double>" in plan


def test_approx_medians_within_rank_error(spark, sf001):
    train = read_table(spark, sf001, "application_train").toPandas()
    got = profile_jobs.approx_column_medians(spark, sf001).collect()
    for r in got:
        values = np.sort(train[r["column_name"]].dropna().to_numpy(dtype=float))
        n = len(values)
        assert r["non_missing"] == n
        if n == 0:
            assert r["approx_median"] is None
            continue
        ranks = np.nonzero(values == r["approx_median"])[0] + 1
        assert np.min(np.abs(ranks - n / 2)) <= 0.01 * n + 1


def test_approx_cardinality_close_to_exact(spark, sf001):
    train = read_table(spark, sf001, "application_train").toPandas()
    rows = profile_jobs.approx_level_cardinality(spark, sf001).collect()
    close = [abs(r["approx_levels"] - train[r["column_name"]].nunique()) <= 0.05 * train[r["column_name"]].nunique()
             for r in rows]
    assert sum(close) >= 0.95 * len(close)


def test_intake_checks_stop_on_repeated_keys(spark):
    train = spark.createDataFrame([(1, 0), (1, 0), (2, 3)], "SK_ID_CURR long, TARGET int")
    test = spark.createDataFrame([(2,), (None,)], "SK_ID_CURR long")
    report = {(r["table_name"], r["check_name"]): r["failures"]
              for r in validation.intake_validation(train, test).collect()}
    assert report[("application_train", "repeated_keys")] == 1
    assert report[("application_train", "bad_labels")] == 1
    assert report[("application_test", "null_keys")] == 1
    assert report[("application_train", "keys_in_both")] == 1
    with pytest.raises(validation.IntakeError):
        validation.require_valid_applications(train, test)


def test_tuned_boosting_beats_chance_on_the_larger_tables(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    row = model_jobs.tuned_model_holdout(spark, data_dir).collect()[0]
    assert row["auc"] >= 0.6
    train_rows = read_table(spark, data_dir, "application_train").count()
    assert row["holdout_rows"] == int(np.ceil(0.2 * train_rows))


def test_search_draws_distinct_grid_settings_and_saves_the_best(spark, tmp_path):
    from riskloom.operators import models as mdl
    from riskloom.plans import model_jobs
    grid = mdl.boosting_grid()
    drawn = mdl.draw_settings(20, 42)
    assert len(grid) == 1440 and len(set(drawn)) == 20 and all(s in grid for s in drawn)
    assert drawn == mdl.draw_settings(20, 42)
    result = mdl.SearchResult([(1, drawn[0], 0.7), (2, drawn[1], 0.75), (3, drawn[2], 0.75)])
    assert result.best == drawn[1]
    model_jobs.save_best_setting(result.best, str(tmp_path))
    assert model_jobs.load_best_setting(str(tmp_path)) == drawn[1]
