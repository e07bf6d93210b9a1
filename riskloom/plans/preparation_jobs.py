"""Jobs that clean, encode and fill the application tables.

Every fitted value (medians, dropped columns, vocabulary) is learned from
``application_train`` only and applied unchanged to ``application_test``.
The SQL constants state the results over views named like the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions import stats
from riskloom.functions.columns import EXTERNAL_SCORES
from riskloom.operators import drift, encoding
from riskloom.operators import features as feat
from riskloom.operators import history as hist
from riskloom.operators import prepare as prep
from riskloom.operators import validation
from riskloom.session import scratch_path, shared_dir
from riskloom.sources import sinks
from riskloom.sources.tables import HISTORY_TABLES, TABLE_SCHEMAS, path_exists, read_table, tables_fingerprint

KEY, LABEL = "SK_ID_CURR", "TARGET"

_TRAIN_SCHEMA = TABLE_SCHEMAS["application_train"]
_TEXT_COLUMNS = [f.name for f in _TRAIN_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
_NUMERIC_COLUMNS = [f.name for f in _TRAIN_SCHEMA.fields
                    if isinstance(f.dataType, T.NumericType) and f.name not in (KEY, LABEL)]
_ALL_COLUMNS = [f.name for f in _TRAIN_SCHEMA.fields]
_FLOAT_COLUMNS = {f.name for f in _TRAIN_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)}


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _FLOAT_COLUMNS else f"({c} IS NULL)"


def _clean_sql(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c in _FLOAT_COLUMNS else c


def _apps(spark, data_dir):
    return read_table(spark, data_dir, "application_train"), read_table(spark, data_dir, "application_test")


def _both(train: DataFrame, test: DataFrame, fn) -> DataFrame:
    return (fn(train).withColumn("split", F.lit("train"))
            .unionByName(fn(test).withColumn("split", F.lit("test"))))


# ---------------------------------------------------------------- row-level features

EMPLOYMENT_FEATURES_SQL = """
WITH a AS (
  SELECT SK_ID_CURR, 'train' AS split, DAYS_EMPLOYED FROM application_train
  UNION ALL SELECT SK_ID_CURR, 'test' AS split, DAYS_EMPLOYED FROM application_test),
b AS (
  SELECT SK_ID_CURR, split,
    CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END AS DAYS_EMPLOYED,
    CAST(CASE WHEN DAYS_EMPLOYED = 365243 THEN 1 ELSE 0 END AS INTEGER) AS DAYS_EMPLOYED_ANOM
  FROM a),
m AS (SELECT median(-CAST(DAYS_EMPLOYED AS DOUBLE) / 365.0) AS m FROM b WHERE split = 'train')
SELECT SK_ID_CURR, split, DAYS_EMPLOYED, DAYS_EMPLOYED_ANOM,
  coalesce(-CAST(DAYS_EMPLOYED AS DOUBLE) / 365.0, m.m) AS EMPLOYMENT_YEARS
FROM b, m
"""


def employment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-employed flag, blanked day offset and filled years of employment."""
    train, test = _apps(spark, data_dir)
    stage = feat.EmploymentFeatures().fit(train)
    cols = [KEY, "DAYS_EMPLOYED", "DAYS_EMPLOYED_ANOM", "EMPLOYMENT_YEARS"]
    out = _both(train, test, lambda d: stage.transform(d).select(*cols))
    return out.select(KEY, "split", *cols[1:])


EXTERNAL_SCORE_FEATURES_SQL = """
WITH a AS (
  SELECT SK_ID_CURR, 'train' AS split, """ + ", ".join(_clean_sql(c) + f" AS {c}" for c in EXTERNAL_SCORES) + """
  FROM application_train
  UNION ALL SELECT SK_ID_CURR, 'test' AS split, """ + ", ".join(_clean_sql(c) + f" AS {c}" for c in EXTERNAL_SCORES) + """
  FROM application_test),
m AS (SELECT median(EXT_SOURCE_1) AS m1, median(EXT_SOURCE_2) AS m2, median(EXT_SOURCE_3) AS m3
      FROM a WHERE split = 'train'),
f AS (
  SELECT SK_ID_CURR, split,
    coalesce(EXT_SOURCE_1, m1) AS EXT_SOURCE_1, coalesce(EXT_SOURCE_2, m2) AS EXT_SOURCE_2,
    coalesce(EXT_SOURCE_3, m3) AS EXT_SOURCE_3,
    CAST(CASE WHEN EXT_SOURCE_1 IS NULL THEN 1 ELSE 0 END AS INTEGER) AS EXT_SOURCE_1_MISSING,
    CAST(CASE WHEN EXT_SOURCE_2 IS NULL THEN 1 ELSE 0 END AS INTEGER) AS EXT_SOURCE_2_MISSING,
    CAST(CASE WHEN EXT_SOURCE_3 IS NULL THEN 1 ELSE 0 END AS INTEGER) AS EXT_SOURCE_3_MISSING
  FROM a, m)
SELECT *,
  (coalesce(EXT_SOURCE_1, 0) + coalesce(EXT_SOURCE_2, 0) + coalesce(EXT_SOURCE_3, 0))
  / nullif((CASE WHEN EXT_SOURCE_1 IS NULL THEN 0 ELSE 1 END) + (CASE WHEN EXT_SOURCE_2 IS NULL THEN 0 ELSE 1 END)
    + (CASE WHEN EXT_SOURCE_3 IS NULL THEN 0 ELSE 1 END), 0) AS overall_EXT_SOURCE
FROM f
"""


def external_score_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing flags, train-median fills and the row mean of the three external scores."""
    train, test = _apps(spark, data_dir)
    stage = feat.ExternalScoreFeatures().fit(train)
    cols = [KEY, *EXTERNAL_SCORES, *feat.EXT_MISSING_FLAGS, "overall_EXT_SOURCE"]
    out = _both(train, test, lambda d: stage.transform(d).select(*cols))
    return out.select(KEY, "split", *cols[1:])


AGE_FEATURES_SQL = """
SELECT SK_ID_CURR, 'train' AS split, DAYS_BIRTH, -CAST(DAYS_BIRTH AS DOUBLE) / 365.0 AS AGE_YEARS
FROM application_train
UNION ALL
SELECT SK_ID_CURR, 'test' AS split, DAYS_BIRTH, -CAST(DAYS_BIRTH AS DOUBLE) / 365.0 AS AGE_YEARS
FROM application_test
"""


def age_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age in years from the birth day offset."""
    train, test = _apps(spark, data_dir)
    out = _both(train, test, lambda d: feat.age_features(d).select(KEY, "DAYS_BIRTH", "AGE_YEARS"))
    return out.select(KEY, "split", "DAYS_BIRTH", "AGE_YEARS")


def _ratio_sql(num: str, den: str) -> str:
    n, d = _clean_sql(num), _clean_sql(den)
    return f"CAST({n} AS DOUBLE) / nullif(CAST({d} AS DOUBLE) + 1e-6, 0)"


_RATIO_SELECT = ", ".join([
    _ratio_sql("AMT_CREDIT", "AMT_INCOME_TOTAL") + " AS CREDIT_TO_INCOME",
    _ratio_sql("AMT_ANNUITY", "AMT_INCOME_TOTAL") + " AS ANNUITY_TO_INCOME",
    _ratio_sql("AMT_CREDIT", "AMT_GOODS_PRICE") + " AS LOAN_TO_VALUE",
    _ratio_sql("AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS") + " AS INCOME_PER_FAMILY_MEMBER"])

FINANCIAL_RATIOS_SQL = (
    "SELECT SK_ID_CURR, 'train' AS split, " + _RATIO_SELECT + " FROM application_train\nUNION ALL\n"
    "SELECT SK_ID_CURR, 'test' AS split, " + _RATIO_SELECT + " FROM application_test")


def financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit, annuity, loan-to-value and per-member income ratios, unfilled."""
    train, test = _apps(spark, data_dir)
    out = _both(train, test, lambda d: feat.financial_ratios(d).select(KEY, *feat.RATIO_FEATURES))
    return out.select(KEY, "split", *feat.RATIO_FEATURES)


# ---------------------------------------------------------------- column decisions

DROP_SPARSE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, avg(CASE WHEN {_missing_sql(c)} THEN 1.0 ELSE 0.0 END) AS null_share, "
    f"avg(CASE WHEN {_missing_sql(c)} THEN 1.0 ELSE 0.0 END) > 0.6 AS dropped FROM application_train"
    for c in _ALL_COLUMNS)


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null share of every training column and whether it exceeds the 60% drop limit."""
    train = read_table(spark, data_dir, "application_train")
    shares = prep.null_shares(train)
    return shares.select("column_name", "null_share",
                         (F.col("null_share") > F.lit(prep.SPARSE_LIMIT)).alias("dropped"))


MISSINGNESS_POLICY_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, avg(CASE WHEN {_missing_sql(c)} THEN 1.0 ELSE 0.0 END) AS null_share, "
    f"avg(CASE WHEN {_missing_sql(c)} THEN 1.0 ELSE 0.0 END) > 0.4 AS over_limit, "
    + ("'Missing'" if c in _TEXT_COLUMNS else "CAST(NULL AS VARCHAR)") + " AS fill_level FROM application_train"
    for c in _ALL_COLUMNS) + ") WHERE null_share > 0"

MISSING_LIMIT = 0.40


def missingness_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with gaps, whether they pass the 40% limit, and the level text gaps take."""
    train = read_table(spark, data_dir, "application_train")
    text = set(prep.string_columns(train))
    shares = prep.null_shares(train).where(F.col("missing_count") > 0)
    text_arr = F.array(*[F.lit(c) for c in sorted(text)]) if text else F.array().cast("array<string>")
    return shares.select(
        "column_name", "null_share", (F.col("null_share") > F.lit(MISSING_LIMIT)).alias("over_limit"),
        F.when(F.array_contains(text_arr, F.col("column_name")), F.lit("Missing")).alias("fill_level"))


def _levels_union_sql(table: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, {c} AS level FROM {table} WHERE {c} IS NOT NULL" for c in _TEXT_COLUMNS)


CATEGORY_VOCABULARY_SQL = """
WITH tr AS (SELECT column_name, level, CAST(count(*) AS BIGINT) AS n FROM (""" + _levels_union_sql(
    "application_train") + """) GROUP BY 1, 2),
te AS (SELECT column_name, level, CAST(count(*) AS BIGINT) AS n FROM (""" + _levels_union_sql(
    "application_test") + """) GROUP BY 1, 2)
SELECT coalesce(tr.column_name, te.column_name) AS column_name, coalesce(tr.level, te.level) AS level,
  tr.n IS NOT NULL AS in_train, coalesce(tr.n, 0) AS train_rows, coalesce(te.n, 0) AS test_rows,
  CASE WHEN tr.n IS NOT NULL THEN tr.column_name || '_' || tr.level END AS encoded_name
FROM tr FULL OUTER JOIN te ON tr.column_name = te.column_name AND tr.level = te.level
"""


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training levels of every text column with train and test counts; test-only values flagged."""
    train, test = _apps(spark, data_dir)
    text = prep.string_columns(train)
    tr = prep.level_counts(train, text).withColumnRenamed("rows", "train_rows")
    te = prep.level_counts(test.select(*[c for c in text if c in test.columns]),
                           [c for c in text if c in test.columns]).withColumnRenamed("rows", "test_rows")
    joined = tr.join(te, ["column_name", "level"], "full")
    in_train = F.col("train_rows").isNotNull()
    return joined.select(
        "column_name", "level", in_train.alias("in_train"),
        F.coalesce("train_rows", F.lit(0)).alias("train_rows"),
        F.coalesce("test_rows", F.lit(0)).alias("test_rows"),
        F.when(in_train, F.concat(F.col("column_name"), F.lit("_"), F.col("level"))).alias("encoded_name"))


ONE_HOT_ENCODE_SQL = """
WITH levels AS (SELECT DISTINCT column_name, level FROM (""" + _levels_union_sql("application_train") + """)),
cells AS (""" + "\nUNION ALL\n".join(
    f"SELECT SK_ID_CURR, '{split}' AS split, '{c}' AS column_name, {c} AS cell FROM application_{split}"
    for split in ("train", "test") for c in _TEXT_COLUMNS) + """)
SELECT SK_ID_CURR, split, column_name || '_' || level AS feature,
  CAST(CASE WHEN cell = level THEN 1 ELSE 0 END AS INTEGER) AS value
FROM cells JOIN levels USING (column_name)
"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 indicators of every training level for each train and test row, in long form."""
    train, test = _apps(spark, data_dir)
    text = prep.string_columns(train)
    levels = encoding.level_table(train, text)
    return _both(train, test, lambda rows: encoding.encoded_cells(rows, [KEY], text, levels)).select(
        KEY, "split", "feature", "value")


MEDIAN_IMPUTE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, "
    f"(SELECT median(CAST({_clean_sql(c)} AS DOUBLE)) FROM application_train) AS median_value, "
    f"(SELECT CAST(count(*) AS BIGINT) FROM application_train WHERE {_missing_sql(c)}) AS train_filled, "
    f"(SELECT CAST(count(*) AS BIGINT) FROM application_test WHERE {_missing_sql(c)}) AS test_filled"
    for c in _NUMERIC_COLUMNS)


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact training median of every numeric column and how many gaps it fills per table."""
    train, test = _apps(spark, data_dir)
    cols = prep.numeric_columns(train)
    medians = stats.column_medians(train, cols)
    tr = prep.null_shares(train, cols).select("column_name", F.col("missing_count").alias("train_filled"))
    test_cols = [c for c in cols if c in test.columns]
    te = prep.null_shares(test, test_cols).select("column_name", F.col("missing_count").alias("test_filled"))
    m = spark.createDataFrame([(c, medians[c]) for c in cols], "column_name string, median_value double")
    return (m.join(tr, "column_name", "left").join(te, "column_name", "left")
            .select("column_name", "median_value", "train_filled",
                    F.coalesce("test_filled", F.lit(0)).alias("test_filled")))


TEXT_MODE_FILL_SQL = """
WITH tr AS (SELECT column_name, level, count(*) AS n FROM (""" + _levels_union_sql("application_train") + """)
            GROUP BY 1, 2),
best AS (SELECT column_name, arg_min(level, (-n, level)) AS mode_value FROM tr GROUP BY 1),
cols AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, "
    f"(SELECT CAST(count(*) AS BIGINT) FROM application_train WHERE {c} IS NULL) AS train_filled, "
    f"(SELECT CAST(count(*) AS BIGINT) FROM application_test WHERE {c} IS NULL) AS test_filled"
    for c in _TEXT_COLUMNS) + """)
SELECT cols.column_name, best.mode_value, cols.train_filled, cols.test_filled
FROM cols LEFT JOIN best USING (column_name)
"""


def text_mode_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent training value of every text column and how many gaps it fills per table."""
    train, test = _apps(spark, data_dir)
    text = prep.string_columns(train)
    modes = prep.mode_values(train, text)
    tr = prep.null_shares(train, text).select("column_name", F.col("missing_count").alias("train_filled"))
    test_cols = [c for c in text if c in test.columns]
    te = prep.null_shares(test, test_cols).select("column_name", F.col("missing_count").alias("test_filled"))
    m = spark.createDataFrame([(c, modes[c]) for c in text], "column_name string, mode_value string")
    return (m.join(tr, "column_name", "left").join(te, "column_name", "left")
            .select("column_name", "mode_value", "train_filled",
                    F.coalesce("test_filled", F.lit(0)).alias("test_filled")))


def _filled_sql(c: str) -> str:
    if c in _TEXT_COLUMNS:
        return (f"coalesce({c}, (SELECT {c} FROM application_train WHERE {c} IS NOT NULL GROUP BY {c} "
                f"ORDER BY count(*) DESC, {c} LIMIT 1)) AS {c}")
    return (f"coalesce(CAST({_clean_sql(c)} AS DOUBLE), "
            f"(SELECT median(CAST({_clean_sql(c)} AS DOUBLE)) FROM application_train)) AS {c}")


APPLICATION_GAP_FILL_SQL = "\nUNION ALL\n".join(
    f"SELECT SK_ID_CURR, '{split}' AS split, "
    + ", ".join(_filled_sql(c) for c in _ALL_COLUMNS if c not in (KEY, LABEL)) + f" FROM application_{split}"
    for split in ("train", "test"))


def application_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both application tables with every gap filled from training values, text kept as text.

    Numbers take the training median and text the most frequent training value.
    """
    train, test = _apps(spark, data_dir)
    numbers, texts = prep.numeric_columns(train), prep.string_columns(train)
    fills = stats.column_medians(train, numbers) | prep.mode_values(train, texts)

    def filled(df: DataFrame, split: str) -> DataFrame:
        def column(c: str) -> F.Column:
            value = F.col(f"`{c}`") if c in df.columns else F.lit(None)
            if c in fills:
                value = F.coalesce(value.cast("double" if c in numbers else "string"), F.lit(fills[c]))
            return value.alias(c)
        return df.select(KEY, F.lit(split).alias("split"), *[column(c) for c in train.columns if c not in (KEY, LABEL)])

    return filled(train, "train").unionByName(filled(test, "test"))


MISSINGNESS_PATTERNS_SQL = """
WITH t AS (SELECT TARGET, concat_ws(',', """ + ", ".join(
    f"CASE WHEN {_missing_sql(c)} THEN '{c}' END" for c in sorted(_ALL_COLUMNS)) + """) AS pattern
  FROM application_train)
SELECT pattern, CAST(CASE WHEN pattern = '' THEN 0 ELSE len(string_split(pattern, ',')) END AS INTEGER) AS missing_columns,
  count(*) AS applicants, count(*) / (SELECT count(*) FROM t) AS share, avg(TARGET) AS default_rate
FROM t GROUP BY pattern
"""


def missingness_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each set of columns that is missing together, with its applicants and their default rate."""
    train = read_table(spark, data_dir, "application_train")
    gaps = F.array_compact(F.array(*[F.when(F.col(f"`{c}`").isNull(), F.lit(c)) for c in sorted(train.columns)]))
    rows = train.count()
    return (train.select(gaps.alias("gaps"), LABEL).groupBy("gaps")
            .agg(F.count(F.lit(1)).alias("applicants"), F.avg(LABEL).alias("default_rate"))
            .select(F.array_join("gaps", ",").alias("pattern"), F.size("gaps").alias("missing_columns"), "applicants",
                    (F.col("applicants") / F.lit(rows)).alias("share"), "default_rate"))


# ---------------------------------------------------------------- whole feature tables

def fit_preparation(train: DataFrame, rollups: list[DataFrame]) -> prep.FeaturePreparation:
    return prep.FeaturePreparation().fit(train, rollups)


def preparation_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Train and test applications and the history rollups, computed once for all that use them.

    The intake checks run first and stop the preparation on missing or
    repeated keys, keys in both tables or unusable labels.
    """
    train, test = _apps(spark, data_dir)
    validation.require_valid_applications(train, test)
    shared_dir(spark)
    rollups = hist.history_rollups(*(read_table(spark, data_dir, name) for name in HISTORY_TABLES))
    return train, test, [rollup.checkpoint() for rollup in rollups]


def prepared_tables(spark: SparkSession, data_dir: str, inputs: tuple | None = None):
    """Fit the preparation on train and return (preparation, train wide, test wide).

    ``inputs`` takes the result of ``preparation_inputs`` where a job has it already.
    """
    train, test, rollups = inputs or preparation_inputs(spark, data_dir)
    preparation = fit_preparation(train, rollups)
    return preparation, preparation.transform(train, rollups), preparation.transform(test, rollups, keep=())


def feature_tables_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the feature tables and return them, one row per applicant and feature.

    The tables go to ``out_dir``, or to a new folder of the shared storage.
    The job stops if a written table has a missing cell.
    """
    out_dir = out_dir or scratch_path(spark, "features")
    gaps = [r["table_name"] for r in write_feature_tables(spark, data_dir, out_dir).collect() if r["missing_cells"]]
    if gaps:
        raise ValueError(f"missing cells in {', '.join(gaps)}")
    saved = prep.FeaturePreparation.from_json(sinks.read_text(os.path.join(out_dir, "preparation.json")))
    train, test = (
        prep.to_long(spark.read.parquet(os.path.join(out_dir, f"{split}_features")).withColumn("split", F.lit(split)),
                     [KEY, "split"], saved.feature_names, saved.column_names) for split in ("train", "test"))
    return train.unionByName(test)


def feature_table_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of every feature between the train and test feature tables.

    Flags features whose test distribution moved away from the training
    deciles the model learned from (see ``operators.drift``).  The training
    table is checkpointed once, as the deciles and the bin counts both read it.
    """
    preparation, train_wide, test_wide = prepared_tables(spark, data_dir)
    shared_dir(spark)
    names, cols = preparation.feature_names, preparation.column_names
    train_wide = train_wide.select(KEY, *cols).checkpoint(eager=True)
    return drift.population_stability(prep.to_long(train_wide, [KEY], names, cols),
                                      prep.to_long(test_wide, [KEY], names, cols))


def write_feature_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Build and write the feature tables, the labels and the fitted preparation.

    Writes ``train_features`` and ``test_features`` (Parquet, one identical
    column list), ``labels`` (CSV with header SK_ID_CURR,TARGET) and
    ``preparation.json``.  Every output is overwritten as a whole, so a rerun
    after a stop replaces it completely.  Returns the report of rows,
    columns and remaining missing cells per written table (missing must be 0).
    """
    preparation, train_wide, test_wide = prepared_tables(spark, data_dir)
    cols = [KEY] + preparation.column_names
    train_path, test_path = os.path.join(out_dir, "train_features"), os.path.join(out_dir, "test_features")
    sinks.write_parquet(train_wide.select(*cols), train_path)
    sinks.write_parquet(test_wide.select(*cols), test_path)
    sinks.write_labels(train_wide.select(KEY, LABEL), os.path.join(out_dir, "labels"))
    sinks.write_text(os.path.join(out_dir, "preparation.json"), preparation.to_json())
    reports = []
    for name, path in (("train_features", train_path), ("test_features", test_path)):
        written = spark.read.parquet(path)
        missing = sum(F.count_if(F.col(c).isNull() | F.isnan(F.col(c))) for c in preparation.column_names)
        r = written.agg(F.count(F.lit(1)).alias("rows"), missing.alias("missing")).collect()[0]
        reports.append((name, r["rows"], len(written.columns), r["missing"]))
    return spark.createDataFrame(reports, "table_name string, rows bigint, columns int, missing_cells bigint")


def saved_feature_tables(spark: SparkSession, data_dir: str) -> str:
    """The folder of the feature tables made from these raw tables; they are built and saved on first use.

    The shared folder keeps a note for each state of the raw tables, so changed tables are prepared anew.
    """
    note = os.path.join(shared_dir(spark), f"feature-tables-{tables_fingerprint(spark, data_dir)}.txt")
    if path_exists(spark, note) and path_exists(spark, os.path.join(sinks.read_text(note), "preparation.json")):
        return sinks.read_text(note)
    out_dir = scratch_path(spark, "features")
    write_feature_tables(spark, data_dir, out_dir)
    sinks.write_text(note, out_dir)
    return out_dir


def label_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training labels keyed by applicant as CSV and read them back."""
    train = read_table(spark, data_dir, "application_train")
    path = scratch_path(spark, "labels")
    sinks.write_labels(train.select(KEY, LABEL), path)
    return sinks.read_labels(spark, path)
