import pytest
from pyspark.sql import functions as F

from riskloom.operators import history as hist


def test_bureau_rollup_edge_rows(spark):
    df = spark.createDataFrame(
        [(1, 10, 100.0, "Active"), (1, 11, None, "Closed"), (1, None, 300.0, None),
         (1, 12, float("nan"), "active"), (2, 13, -5.0, "Active "), (None, 14, 1.0, "Active")],
        "SK_ID_CURR long, SK_ID_BUREAU long, AMT_CREDIT_SUM_DEBT double, CREDIT_ACTIVE string")
    from riskloom.sources.tables import nan_to_null
    rows = {r["SK_ID_CURR"]: r for r in hist.bureau_rollup(nan_to_null(df)).collect()}
    assert set(rows) == {1, 2}
    assert rows[1]["BUREAU_COUNT"] == 3 and rows[1]["BUREAU_MEAN_DEBT"] == 200.0
    assert rows[1]["BUREAU_ACTIVE_COUNT"] == 1
    assert rows[2]["BUREAU_ACTIVE_COUNT"] == 0 and rows[2]["BUREAU_MEAN_DEBT"] == -5.0


def test_previous_and_installment_edges(spark):
    prev = spark.createDataFrame([(1, 1, "Approved"), (1, 2, "Refused"), (1, 3, None), (1, 4, "APPROVED")],
                                 "SK_ID_CURR long, SK_ID_PREV long, NAME_CONTRACT_STATUS string")
    r = hist.previous_application_rollup(prev).collect()[0]
    assert r["PREV_APP_COUNT"] == 4 and r["PREV_APPROVAL_RATE"] == pytest.approx(0.25)
    inst = spark.createDataFrame([(1, 0.0, 5.0), (1, 0.0, 0.0), (1, 0.0, -2.0), (1, 0.0, None)],
                                 "SK_ID_CURR long, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double")
    r = hist.installment_rollup(inst).collect()[0]
    assert r["MEAN_PAYMENT_DELAY"] == pytest.approx(1.0) and r["LATE_PAYMENT_RATE"] == pytest.approx(0.25)


def test_history_fill_uses_train_median_even_for_counts(spark):
    train = spark.createDataFrame([(1,), (2,), (3,)], "SK_ID_CURR long")
    test = spark.createDataFrame([(4,)], "SK_ID_CURR long")
    bureau = spark.createDataFrame(
        [(1, 1, 0.0, "Active")] + [(2, i, 0.0, "Closed") for i in range(4)] + [(9, 9, 0.0, "Active")],
        "SK_ID_CURR long, SK_ID_BUREAU long, AMT_CREDIT_SUM_DEBT double, CREDIT_ACTIVE string")
    prev = spark.createDataFrame([], "SK_ID_CURR long, SK_ID_PREV long, NAME_CONTRACT_STATUS string")
    inst = spark.createDataFrame([], "SK_ID_CURR long, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double")
    out = {(r["SK_ID_CURR"]): r for r in
           hist.applicant_history_features(train, test, bureau, prev, inst).collect()}
    assert out[3]["BUREAU_COUNT"] == 2.5 and out[4]["BUREAU_COUNT"] == 2.5
    assert out[1]["BUREAU_COUNT"] == 1.0 and 9 not in out
    assert out[1]["PREV_APP_COUNT"] is None
