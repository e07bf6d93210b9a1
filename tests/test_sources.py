"""Reading raw tables: columns by name, all of them kept, CSV and Parquet alike."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom import session
from riskloom.functions.pairwise import pairwise_correlations
from riskloom.sources.tables import read_table


@pytest.mark.parametrize("kind", ["parquet", "csv"])
def test_reordered_and_extra_columns(spark, sf0001, tmp_path, kind):
    original = read_table(spark, sf0001, "application_test")
    changed = original.select("CODE_GENDER", F.lit(7.5).alias("EXTRA_NUMBER"), F.lit(" a, b ").alias("EXTRA_TEXT"),
                              *[c for c in reversed(original.columns) if c != "CODE_GENDER"])
    path = str(tmp_path / f"application_test.{kind}")
    changed.write.parquet(path) if kind == "parquet" else changed.write.csv(
        path, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    loaded = read_table(spark, str(tmp_path), "application_test")
    assert sorted(loaded.columns) == sorted([*original.columns, "EXTRA_NUMBER", "EXTRA_TEXT"])
    assert loaded.select(original.columns).exceptAll(original).count() == 0
    assert loaded.select("EXTRA_NUMBER", "EXTRA_TEXT").distinct().collect() == [(7.5, " a, b ")]


def test_absent_column_is_an_error(spark, sf0001, tmp_path):
    read_table(spark, sf0001, "bureau").drop("DAYS_CREDIT").write.parquet(str(tmp_path / "bureau.parquet"))
    with pytest.raises(ValueError, match="DAYS_CREDIT"):
        read_table(spark, str(tmp_path), "bureau")


def test_correlation_of_rows_far_from_the_mean(spark):
    # b is present only where a is far from its overall mean.
    rows = [(float(k), None) for k in range(1000)] + [(1e9 + k, -float(k)) for k in range(5)]
    result = pairwise_correlations(spark.createDataFrame(rows, "a double, b double").repartition(4), ["a", "b"]).first()
    assert result.pair_rows == 5 and math.isclose(result.r, -1.0)


def test_correlations_of_many_columns_with_gaps(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 12)) * 10.0 ** np.arange(12) + 1e6
    x[:, 1] = x[:, 0] * 2
    x[rng.random(x.shape) < 0.3] = np.nan
    x[:, 2] = 0.1                                              # constant
    x[:, 3] = np.where(np.isnan(x[:, 4]), np.arange(400), 0.1)  # constant wherever column 4 has a value
    x[1:, 5] = np.nan                                          # one value
    names = [f"c{k:02}" for k in range(12)]
    rows = [tuple(None if np.isnan(v) else float(v) for v in row) for row in x]
    table = spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names)).repartition(3)
    got = pairwise_correlations(table, names).collect()
    assert len(got) == 66
    for r in got:
        a, b = x[:, names.index(r.column_a)], x[:, names.index(r.column_b)]
        both = ~np.isnan(a) & ~np.isnan(b)
        a, b = a[both], b[both]
        assert r.pair_rows == len(a)
        if len(a) < 2 or np.ptp(a) == 0 or np.ptp(b) == 0:
            assert r.r is None
        else:
            assert math.isclose(r.r, np.corrcoef(a, b)[0, 1], abs_tol=1e-9)


def test_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        sparkContext = Context
        conf = {}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_dir(Session)
