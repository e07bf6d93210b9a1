"""Every job that has a SQL statement of its result matches it on the test tables."""

import pytest

from riskloom.plans import decision_jobs, history_jobs, preparation_jobs, profile_jobs, sampling_jobs

from sql_results import assert_frames_match, duck

JOBS = [
    (history_jobs, "bureau_rollup"), (history_jobs, "previous_application_rollup"),
    (history_jobs, "installment_rollup"), (history_jobs, "applicant_history_features"),
    (preparation_jobs, "employment_features"), (preparation_jobs, "external_score_features"),
    (preparation_jobs, "age_features"), (preparation_jobs, "financial_ratios"),
    (preparation_jobs, "drop_sparse_columns"), (preparation_jobs, "missingness_policy"),
    (preparation_jobs, "category_vocabulary"), (preparation_jobs, "one_hot_encode"), (preparation_jobs, "median_impute"),
    (preparation_jobs, "text_mode_fill"), (preparation_jobs, "application_gap_fill"),
    (preparation_jobs, "missingness_patterns"),
    (history_jobs, "previous_loan_repayment"), (history_jobs, "history_link_audit"),
    (history_jobs, "first_late_curve"), (history_jobs, "review_case_files"),
    (profile_jobs, "table_shape"), (profile_jobs, "null_rates"), (profile_jobs, "null_total"),
    (profile_jobs, "null_rate_summary"), (profile_jobs, "top_missing_columns"),
    (profile_jobs, "class_counts"), (profile_jobs, "majority_share"), (profile_jobs, "default_rate"),
    (profile_jobs, "box_stats"), (profile_jobs, "correlation_matrix"), (profile_jobs, "target_correlation"),
    (profile_jobs, "top_positive_correlations"), (profile_jobs, "top_negative_correlations"),
    (profile_jobs, "correlation_extremes"), (profile_jobs, "application_intake_validation"),
    (decision_jobs, "roc_auc"), (decision_jobs, "accuracy"), (decision_jobs, "threshold_sweep"),
    (decision_jobs, "score_summary"), (decision_jobs, "approval_rate_by_group"),
    (decision_jobs, "approval_disparity"), (decision_jobs, "cost_optimal_threshold"),
    (sampling_jobs, "balanced_class_weights"), (sampling_jobs, "majority_baseline"),
]


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, module, name):
    data_dir = request.getfixturevalue(folder)
    got = getattr(module, name)(spark, data_dir).toPandas()
    expected = duck(data_dir).execute(getattr(module, name.upper() + "_SQL")).df()
    keys = [c for c in got.columns if got[c].dtype.kind not in "f"]
    assert_frames_match(got, expected, keys)
