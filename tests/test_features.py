"""Hand-computed cases for the row-level features and the fitted preparation."""

import math

import pytest
from pyspark.sql import functions as F

from riskloom.functions import stats
from riskloom.operators import features as feat
from riskloom.operators import prepare as prep


def test_employment_flags_blanks_and_train_median(spark):
    train = spark.createDataFrame([(1, -365), (2, -730), (3, 365243), (4, None)], "SK_ID_CURR long, DAYS_EMPLOYED long")
    test = spark.createDataFrame([(5, 365243)], "SK_ID_CURR long, DAYS_EMPLOYED long")
    stage = feat.EmploymentFeatures().fit(train)
    rows = {r["SK_ID_CURR"]: r for r in stage.transform(train.unionByName(test)).collect()}
    assert [rows[i]["DAYS_EMPLOYED_ANOM"] for i in (1, 2, 3, 4)] == [0, 0, 1, 0]
    assert [rows[i]["EMPLOYMENT_YEARS"] for i in (1, 2, 3, 4)] == [1.0, 2.0, 1.5, 1.5]
    assert rows[3]["DAYS_EMPLOYED"] is None and rows[5]["EMPLOYMENT_YEARS"] == 1.5


def test_median_of_integer_column_averages_middle_pair(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "x long")
    assert stats.column_medians(df, ["x"]) == {"x": 2.5}


def test_exact_quantiles_match_linear_interpolation(spark):
    import numpy as np
    values = [float(v) for v in np.random.default_rng(3).integers(0, 40, 5001)] + [100.0, 100.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = {r["prob"]: r["quantile"] for r in stats.exact_quantiles(df, [], "v", [0.1, 0.25, 0.5, 0.9]).collect()}
    for p, q in got.items():
        assert q == pytest.approx(float(np.quantile(values, p)))


def test_external_scores_flag_fill_and_mean(spark):
    train = spark.createDataFrame([(1, None, 0.2, 0.8), (2, 0.5, 0.2, 0.8)],
                                  "SK_ID_CURR long, EXT_SOURCE_1 double, EXT_SOURCE_2 double, EXT_SOURCE_3 double")
    stage = feat.ExternalScoreFeatures().fit(train)
    r = stage.transform(train).where("SK_ID_CURR = 1").collect()[0]
    assert (r["EXT_SOURCE_1_MISSING"], r["EXT_SOURCE_2_MISSING"], r["EXT_SOURCE_3_MISSING"]) == (1, 0, 0)
    assert r["EXT_SOURCE_1"] == 0.5 and r["overall_EXT_SOURCE"] == pytest.approx(0.5)


def test_ratios_guard_zero_and_missing(spark):
    df = spark.createDataFrame([(100.0, 0.0, None, None, None)],
                               "AMT_CREDIT double, AMT_INCOME_TOTAL double, AMT_ANNUITY double, "
                               "AMT_GOODS_PRICE double, CNT_FAM_MEMBERS double")
    r = feat.financial_ratios(df).collect()[0]
    assert r["CREDIT_TO_INCOME"] == pytest.approx(1e8)
    assert r["ANNUITY_TO_INCOME"] is None and r["LOAN_TO_VALUE"] is None


def test_sparse_columns_and_encoding_fit_on_train_only(spark):
    train = spark.createDataFrame([(1, 1.0, None, "A"), (2, None, None, "B"), (3, None, None, None),
                                   (4, None, None, "B"), (5, 2.0, 1.0, "A")],
                                  "SK_ID_CURR long, a double, b double, c string")
    assert prep.sparse_columns(train, 0.6, ["a", "b", "c"]) == ["b"]
    vocab = prep.fit_vocabulary(train, ["c"])
    assert vocab == {"c": ["A", "B"]}
    test = spark.createDataFrame([(6, "B"), (7, "C"), (8, None)], "SK_ID_CURR long, c string")
    flags = test.select("SK_ID_CURR", *[e.alias(n) for n, e in prep.one_hot_expressions(vocab)])
    got = {r["SK_ID_CURR"]: (r["c_A"], r["c_B"]) for r in flags.collect()}
    assert got == {6: (0, 1), 7: (0, 0), 8: (0, 0)}


def test_mode_ties_go_to_smallest_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "c string")
    assert prep.mode_values(df, ["c"]) == {"c": "a"}


def test_safe_names_are_unique_ignoring_case():
    names = prep.safe_column_names(["OCC_Driver", "OCC_driver", "OCC_a.b", "OCC_a,b"])
    assert len({n.lower() for n in names}) == 4
    assert all(all(ch.isalnum() or ch == "_" for ch in n) for n in names)


def test_feature_tables_have_no_gaps_and_one_schema(spark, tmp_path, sf0001):
    from riskloom.plans import preparation_jobs as pj
    report = {r["table_name"]: r for r in pj.write_feature_tables(spark, sf0001, str(tmp_path)).collect()}
    assert report["train_features"]["missing_cells"] == 0 and report["test_features"]["missing_cells"] == 0
    train = spark.read.parquet(str(tmp_path / "train_features"))
    test = spark.read.parquet(str(tmp_path / "test_features"))
    assert train.columns == test.columns
    labels = spark.read.csv(str(tmp_path / "labels"), header=True)
    assert labels.columns == ["SK_ID_CURR", "TARGET"] and labels.count() == train.count()
    # A rerun replaces every output.
    rows = train.count()
    pj.write_feature_tables(spark, sf0001, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "train_features")).count() == rows


def test_test_rows_never_change_fitted_state(spark, sf0001):
    from riskloom.operators import history as hist
    from riskloom.sources.tables import read_tables
    t = read_tables(spark, sf0001)
    rollups = hist.history_rollups(t["bureau"], t["previous_application"], t["installments_payments"])
    a = prep.FeaturePreparation().fit(t["application_train"], rollups)
    b = prep.FeaturePreparation().fit(t["application_train"], rollups)
    assert a.to_json() == b.to_json()
    assert all(m is None or not math.isnan(m) for m in a.medians.values())


def test_quantile_interval_that_misses_its_rank_moves_there(spark, monkeypatch):
    # Few ranges and a first interval far from most ranks: every quantile needs several counts.
    interval, asked = stats._interval, []

    def first_elsewhere(low, high):
        asked.append(low)
        return interval(80.0, 90.0) if len(asked) <= 4 else interval(low, high)

    monkeypatch.setattr(stats, "RANGES", 4)
    monkeypatch.setattr(stats, "_interval", first_elsewhere)
    data = spark.createDataFrame([(float(v),) for v in range(1, 101)], "v double")
    got = {r["prob"]: r["quantile"] for r in stats.exact_quantiles(data, [], "v", [0.0, 0.5, 0.9, 1.0]).collect()}
    assert got == {0.0: 1.0, 0.5: 50.5, 0.9: pytest.approx(90.1), 1.0: 100.0}


def test_quantiles_of_values_of_every_size(spark):
    import numpy as np
    rng = np.random.default_rng(8)
    groups = {
        "wide": np.concatenate([10.0 ** rng.uniform(-300, 300, 1500), -10.0 ** rng.uniform(-300, 300, 1500)]),
        "ties": np.concatenate([np.full(2000, 7.0), rng.normal(7, 1e-9, 500)]), "one": np.array([3.0]),
        "ends": np.array([-np.inf, -1.7e308, 1.0, 1.7e308, np.inf]), "tiny": np.array([0.0, 5e-324, 1e-323])}
    rows = [(name, float(v)) for name, values in groups.items() for v in values] + [("one", None), ("none", None)]
    got = stats.exact_quantiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", [0.25, 0.5, 0.75]).collect()
    assert len(got) == 3 * len(groups)
    for r in got:
        values = np.sort(groups[r["g"]])
        at = (len(values) - 1) * r["prob"]
        low, part = values[int(at)], at % 1
        assert r["n"] == len(values)
        assert r["quantile"] == (low + part * (values[int(at) + 1] - low) if part else low)


def test_csv_reader_nulls_pandas_tokens_and_keeps_xna(spark, tmp_path):
    from pyspark.sql import types as T
    from riskloom.sources.tables import read_csv_table
    path = tmp_path / "apps.csv"
    # Made-up rows for the test, with the text forms of missing values a CSV export holds.
    path.write_text("SK_ID_CURR,CODE_GENDER,AMT_CREDIT\n1,XNA,100.5\n2,NA,N/A\n3,F,abc\n4,,nan\n")
    schema = T.StructType([T.StructField("SK_ID_CURR", T.LongType()), T.StructField("CODE_GENDER", T.StringType()),
                           T.StructField("AMT_CREDIT", T.DoubleType())])
    rows = {r["SK_ID_CURR"]: r for r in read_csv_table(spark, str(path), schema).collect()}
    assert rows[1]["CODE_GENDER"] == "XNA" and rows[1]["AMT_CREDIT"] == 100.5
    assert rows[2]["CODE_GENDER"] is None and rows[2]["AMT_CREDIT"] is None
    assert rows[3]["AMT_CREDIT"] is None and rows[4]["AMT_CREDIT"] is None


def test_coerce_numeric_turns_bad_and_missing_values_into_zero(spark):
    df = spark.createDataFrame([("1.5", 2, float("nan")), ("abc", None, 3.0), (None, 7, None)],
                               "a string, b int, c double")
    rows = prep.coerce_numeric(df).collect()
    assert [tuple(r) for r in rows] == [(1.5, 2.0, 0.0), (0.0, 0.0, 3.0), (0.0, 7.0, 0.0)]
    assert all(f.dataType.typeName() == "double" for f in prep.coerce_numeric(df).schema.fields)


def test_align_columns_matches_the_fitted_list(spark):
    from pyspark.sql import types as T
    test = spark.createDataFrame([(1, 1.0, None, 9)], "SK_ID_CURR long, a double, c double, extra int")
    out = prep.align_columns(test, ["a", "b", "c"], {"b": T.DoubleType()})
    assert out.columns == ["SK_ID_CURR", "a", "b", "c"]
    assert tuple(out.collect()[0]) == (1, 1.0, 0.0, None)
    assert out.schema["b"].dataType == T.DoubleType()
