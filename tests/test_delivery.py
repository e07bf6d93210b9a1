"""Loading delivered CSV files."""

import pytest

from riskloom.plans.delivery_jobs import column_contents, load_csv_delivery
from riskloom.sources.tables import RAW_TABLES, read_table


def test_column_contents(spark):
    rows = [(1, 0.0, "a b"), (1, -0.0, "é"), (2, None, None), (2, 1.5, "a b")]
    table = spark.createDataFrame(rows, "n long, x double, t string")
    assert {r[0]: tuple(r)[1:] for r in column_contents(table).collect()} == {
        "n": (4, 0, 2, 6.0), "x": (4, 1, 2, 1.5), "t": (4, 1, 2, 7.0)}
    assert {tuple(r)[1:] for r in column_contents(table.limit(0)).collect()} == {(0, 0, 0, None)}


def _deliver(spark, source, folder, **extra):
    for name in RAW_TABLES:
        table = read_table(spark, source, name)
        if name == "bureau":
            table = table.drop(*extra.get("without", []))
        table.write.csv(f"{folder}/{name}.csv", header=True, escape='"',
                        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def test_loaded_tables_equal_the_delivered_ones(spark, sf0001, tmp_path):
    _deliver(spark, sf0001, tmp_path / "in")
    load_csv_delivery(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    for name in RAW_TABLES:
        loaded, original = read_table(spark, str(tmp_path / "out"), name), read_table(spark, sf0001, name)
        assert loaded.schema == original.schema and loaded.exceptAll(original).isEmpty()
        assert original.exceptAll(loaded).isEmpty()


def test_absent_column_stops_the_load(spark, sf0001, tmp_path):
    _deliver(spark, sf0001, tmp_path / "in", without=["DAYS_CREDIT"])
    with pytest.raises(ValueError, match="DAYS_CREDIT"):
        load_csv_delivery(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_numbers_are_exchanged_as_numbers_without_column_names(spark):
    table = spark.createDataFrame([(2 ** 53, 0.5, "1"), (2 ** 53 + 1, float("nan"), "1.0")], "n long, x double, t string")
    found = column_contents(table)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(at" in plan and "hashpartitioning(column_name" not in plan
    assert {r.column_name: r.distinct_values for r in found.collect()} == {"n": 2, "x": 2, "t": 2}
