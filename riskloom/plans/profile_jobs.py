"""Profiling jobs over the raw tables, run before modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators import prepare as prep
from riskloom.operators import profile as prof
from riskloom.operators import validation
from riskloom.sources.tables import RAW_TABLES, TABLE_SCHEMAS, read_table

KEY, LABEL = "SK_ID_CURR", "TARGET"
_TRAIN = TABLE_SCHEMAS["application_train"]
_FLOATS = {n: {f.name for f in s.fields if isinstance(f.dataType, T.DoubleType)} for n, s in TABLE_SCHEMAS.items()}
_NUMERIC = [f.name for f in _TRAIN.fields if isinstance(f.dataType, T.NumericType)]
_TEXT = [f.name for f in _TRAIN.fields if isinstance(f.dataType, T.StringType)]


def _miss(table: str, c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _FLOATS[table] else f"({c} IS NULL)"


def _clean(table: str, c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c in _FLOATS[table] else c


def _train(spark, data_dir):
    return read_table(spark, data_dir, "application_train")


def _raw(spark, data_dir, names=RAW_TABLES):
    return {n: read_table(spark, data_dir, n) for n in names}


TABLE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST({len(TABLE_SCHEMAS[t].fields)} AS INTEGER) AS column_count FROM {t}" for t in RAW_TABLES)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of each raw input table."""
    return prof.table_shape(_raw(spark, data_dir))


NULL_RATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {_miss(t, c)}) AS BIGINT) AS missing_count, "
    f"count(*) FILTER (WHERE {_miss(t, c)}) / count(*) AS null_share FROM {t}"
    for t in RAW_TABLES for c in TABLE_SCHEMAS[t].names)


def null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and share of every column of every raw table."""
    return prof.null_rates(_raw(spark, data_dir))


NULL_TOTAL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(" + " + ".join(
        f"count(*) FILTER (WHERE {_miss(t, c)})" for c in TABLE_SCHEMAS[t].names)
    + f" AS BIGINT) AS missing_cells FROM {t}" for t in ("application_train", "application_test"))


def null_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per application table."""
    return prof.null_total(_raw(spark, data_dir, ("application_train", "application_test")))


_SHARES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_miss('application_train', c)}) / count(*) AS null_share "
    f"FROM application_train" for c in _TRAIN.names)

NULL_RATE_SUMMARY_SQL = f"""
SELECT CAST(count(null_share) AS BIGINT) AS column_count, avg(null_share) AS mean_share,
  stddev_samp(null_share) AS std_share, min(null_share) AS min_share,
  quantile_cont(null_share, 0.25) AS q25, quantile_cont(null_share, 0.5) AS q50,
  quantile_cont(null_share, 0.75) AS q75, max(null_share) AS max_share
FROM ({_SHARES_SQL})
"""


def null_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of the training columns' missing shares."""
    return prof.null_rate_summary(_train(spark, data_dir))


TOP_MISSING_COLUMNS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY null_share DESC, column_name) AS INTEGER) AS rank,
  column_name, null_share
FROM ({_SHARES_SQL}) ORDER BY null_share DESC, column_name LIMIT 25
"""


def top_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 training columns with the largest missing share."""
    return prof.top_missing_columns(_train(spark, data_dir))


CLASS_COUNTS_SQL = """
SELECT TARGET, CAST(count(*) AS BIGINT) AS applicants, count(*) / sum(count(*)) OVER () AS share
FROM application_train WHERE TARGET IS NOT NULL GROUP BY TARGET
"""


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training applicants per label value and their share."""
    return prof.class_counts(_train(spark, data_dir))


MAJORITY_SHARE_SQL = """
WITH c AS (SELECT TARGET, count(*) AS n FROM application_train WHERE TARGET IS NOT NULL GROUP BY TARGET)
SELECT arg_min(TARGET, (-n, TARGET)) AS majority_class, max(n) / sum(n) AS majority_share FROM c
"""


def majority_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of always predicting the most common label."""
    return prof.majority_class(_train(spark, data_dir))


DEFAULT_RATE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows, round_even(avg(TARGET), 4) AS default_rate
FROM application_train WHERE TARGET IS NOT NULL
"""


def default_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of training applicants who defaulted, to four places."""
    return prof.default_rate(_train(spark, data_dir))


BOX_STATS_SQL = """
WITH v AS (SELECT TARGET, EXT_SOURCE_3 AS x FROM application_train
           WHERE TARGET IS NOT NULL AND EXT_SOURCE_3 IS NOT NULL AND NOT isnan(EXT_SOURCE_3)),
q AS (SELECT TARGET, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY TARGET)
SELECT q.TARGET, CAST(q.n AS BIGINT) AS n, q1, median, q3, q3 - q1 AS iqr,
  min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS low_whisker,
  max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS high_whisker,
  CAST(count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers
FROM q JOIN v USING (TARGET) GROUP BY q.TARGET, q.n, q1, median, q3
"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outliers of the third external score per label class."""
    return prof.box_stats(_train(spark, data_dir))


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quartiles of the third external score per label class."""
    return prof.approx_box_stats(_train(spark, data_dir))


_NUMERIC_CLEAN = ", ".join(f"CAST({_clean('application_train', c)} AS DOUBLE) AS {c}" for c in _NUMERIC)


def _pair_sql(a: str, b: str) -> str:
    return (f"SELECT '{a}' AS column_a, '{b}' AS column_b, CAST(regr_count({b}, {a}) AS BIGINT) AS pair_rows, "
            f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
            f"THEN greatest(-1.0, least(1.0, regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})))) "
            f"END AS r FROM t")


_PAIRS = [(a, b) for i, a in enumerate(sorted(_NUMERIC)) for b in sorted(_NUMERIC)[i + 1:]]
CORRELATION_MATRIX_SQL = (f"WITH t AS (SELECT {_NUMERIC_CLEAN} FROM application_train)\n"
                          + "\nUNION ALL\n".join(_pair_sql(a, b) for a, b in _PAIRS))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson r between every pair of numeric training columns."""
    train = _train(spark, data_dir)
    return prof.correlation_matrix(train, prep.numeric_columns(train, exclude=()))


def _target_sql(c: str) -> str:
    return (f"SELECT '{c}' AS column_name, CASE WHEN regr_count(TARGET, {c}) >= 2 AND regr_sxx(TARGET, {c}) > 0 "
            f"AND regr_syy(TARGET, {c}) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(TARGET, {c}) / "
            f"sqrt(regr_sxx(TARGET, {c}) * regr_syy(TARGET, {c})))) END AS r FROM t")


_TARGET_CORR = (f"WITH t AS (SELECT {_NUMERIC_CLEAN} FROM application_train)\n"
                + "\nUNION ALL\n".join(_target_sql(c) for c in _NUMERIC if c != LABEL))
TARGET_CORRELATION_SQL = _TARGET_CORR

TOP_POSITIVE_CORRELATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY r DESC, column_name) AS INTEGER) AS rank, column_name, r
FROM ({_TARGET_CORR}) WHERE r IS NOT NULL ORDER BY r DESC, column_name LIMIT 10
"""

TOP_NEGATIVE_CORRELATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY r ASC, column_name) AS INTEGER) AS rank, column_name, r
FROM ({_TARGET_CORR}) WHERE r IS NOT NULL ORDER BY r ASC, column_name LIMIT 10
"""

CORRELATION_EXTREMES_SQL = f"""
WITH c AS ({_TARGET_CORR}),
s AS (
  (SELECT column_name, 'positive' AS side, r FROM c WHERE r IS NOT NULL ORDER BY r DESC, column_name LIMIT 10)
  UNION ALL
  (SELECT column_name, 'negative' AS side, r FROM c WHERE r IS NOT NULL ORDER BY r ASC, column_name LIMIT 10))
SELECT CAST(row_number() OVER (ORDER BY r, column_name, side) AS INTEGER) AS position, column_name, side, r
FROM s
"""


def _target_correlations(spark, data_dir):
    train = _train(spark, data_dir)
    return prof.target_correlation(train, prep.numeric_columns(train, exclude=(LABEL,)))


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of each numeric training column with the default label."""
    return _target_correlations(spark, data_dir)


def top_positive_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten columns most positively correlated with default."""
    return prof.top_correlations(_target_correlations(spark, data_dir), 10, True)


def top_negative_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten columns most negatively correlated with default."""
    return prof.top_correlations(_target_correlations(spark, data_dir), 10, False)


def correlation_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongest positive and negative correlations with default, stacked and ordered."""
    return prof.correlation_extremes(_target_correlations(spark, data_dir), 10)


def approx_column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch medians of every numeric training column, with exact non-missing counts."""
    train = _train(spark, data_dir)
    return prof.approx_column_medians(train, prep.numeric_columns(train))


def approx_level_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct levels of every text training column."""
    train = _train(spark, data_dir)
    return prof.approx_level_cardinality(train, prep.string_columns(train))


APPLICATION_INTAKE_VALIDATION_SQL = """
WITH both_keys AS (
  SELECT count(*) AS n FROM (SELECT DISTINCT SK_ID_CURR FROM application_train WHERE SK_ID_CURR IS NOT NULL) a
  JOIN (SELECT DISTINCT SK_ID_CURR FROM application_test WHERE SK_ID_CURR IS NOT NULL) b USING (SK_ID_CURR)),
c AS (
  SELECT 'application_train' AS table_name, count(*) AS rows, count(*) FILTER (WHERE SK_ID_CURR IS NULL) AS null_keys,
    count(SK_ID_CURR) - count(DISTINCT SK_ID_CURR) AS repeated_keys,
    count(*) FILTER (WHERE TARGET IS NULL OR TARGET NOT IN (0, 1)) AS bad_labels FROM application_train
  UNION ALL
  SELECT 'application_test', count(*), count(*) FILTER (WHERE SK_ID_CURR IS NULL),
    count(SK_ID_CURR) - count(DISTINCT SK_ID_CURR), 0 FROM application_test),
l AS (
  SELECT table_name, 'rows' AS check_name, rows AS failures FROM c
  UNION ALL SELECT table_name, 'null_keys', null_keys FROM c
  UNION ALL SELECT table_name, 'repeated_keys', repeated_keys FROM c
  UNION ALL SELECT table_name, 'keys_in_both', (SELECT n FROM both_keys) FROM c
  UNION ALL SELECT table_name, 'bad_labels', bad_labels FROM c)
SELECT table_name, check_name, CAST(failures AS BIGINT) AS failures,
  CASE WHEN check_name = 'rows' THEN failures > 0 ELSE failures = 0 END AS passed
FROM l
"""


def application_intake_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts, missing and repeated keys, keys in both tables and unusable labels."""
    t = _raw(spark, data_dir, ("application_train", "application_test"))
    return validation.intake_validation(t["application_train"], t["application_test"])


def application_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One long table profiling the raw applications before modelling.

    Rows are (section, subject, metric, value): table shapes, each column's
    missing share in both tables, label counts and shares, the third
    external score's box statistics per class, and each numeric column's
    correlation with default.
    """
    t = _raw(spark, data_dir, ("application_train", "application_test"))
    train = t["application_train"]
    schema = "section string, subject string, metric string, value double"
    shape = prof.table_shape(t)
    parts = [
        shape.select(F.lit("shape").alias("section"), F.col("table_name").alias("subject"),
                     F.lit("rows").alias("metric"), F.col("row_count").cast("double").alias("value")),
        shape.select(F.lit("shape"), "table_name", F.lit("columns"), F.col("column_count").cast("double")),
        prof.null_rates(t).select(F.lit("missingness"), F.concat_ws(".", "table_name", "column_name"),
                                  F.lit("null_share"), "null_share"),
        prof.class_counts(train).select(F.lit("class_balance"), F.col(LABEL).cast("string"),
                                        F.lit("applicants"), F.col("applicants").cast("double")),
        prof.class_counts(train).select(F.lit("class_balance"), F.col(LABEL).cast("string"),
                                        F.lit("share"), "share"),
    ]
    box = prof.box_stats(train)
    for m in ("n", "q1", "median", "q3", "iqr", "low_whisker", "high_whisker", "outliers"):
        parts.append(box.select(F.lit("EXT_SOURCE_3_by_class"), F.col(LABEL).cast("string"), F.lit(m),
                                F.col(m).cast("double")))
    parts.append(prof.target_correlation(train, prep.numeric_columns(train, exclude=(LABEL,)))
                 .select(F.lit("correlation_with_default"), "column_name", F.lit("r"), "r"))
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out.toDF(*[f.split()[0] for f in schema.split(", ")])
