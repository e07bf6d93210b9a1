"""Fitted preparation of the application tables into numeric feature tables.

``FeaturePreparation.fit`` learns, from the training applications only, every
statistic the preparation needs: the employment and external-score medians,
which sparse columns to drop, the vocabulary of every text column, and the
median of every numeric feature after the history rollups are attached.  The
fitted object is small (numbers and level lists), is saved as JSON, and its
``transform`` is a single projection plus one key join, so it applies
unchanged to a batch table, a stream, or any later table.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions import stats
from riskloom.functions.columns import is_numeric, flag
from riskloom.operators import features as feat
from riskloom.operators import history as hist

KEY = "SK_ID_CURR"
LABEL = "TARGET"
SPARSE_LIMIT = 0.60


# ---------------------------------------------------------------- profiling helpers

def null_shares(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column_name, missing_count, rows, null_share) for each column, in one pass."""
    columns = list(columns if columns is not None else df.columns)
    if not columns:
        return df.sparkSession.createDataFrame(
            [], "column_name string, missing_count bigint, rows bigint, null_share double")
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(f"`{c}`").isNull()).alias(f"_m{i}") for i, c in enumerate(columns)]
    wide = df.agg(*aggs)
    long = wide.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing_count"))
        for i, c in enumerate(columns)])).alias("_e"))
    return long.select(
        "_e.column_name", "_e.missing_count", F.col("_rows").alias("rows"),
        F.try_divide(F.col("_e.missing_count").cast("double"), F.col("_rows").cast("double"))
        .alias("null_share"))


def sparse_columns(train: DataFrame, limit: float = SPARSE_LIMIT,
                   columns: list[str] | None = None) -> list[str]:
    """Names of columns whose training null share is strictly above ``limit``."""
    shares = null_shares(train, columns).where(F.col("null_share") > F.lit(limit))
    return [r["column_name"] for r in shares.select("column_name").collect()]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def numeric_columns(df: DataFrame, exclude=(KEY, LABEL)) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in exclude]


def level_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, level, rows): rows holding each non-null value of each text column.

    Values are compared exactly (case, blanks and Unicode form all matter).
    Partial aggregation runs before the shuffle, so a dominant level costs
    one row per partition.
    """
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, level string, rows bigint")
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in columns
    ])).alias("_e")).select("_e.column_name", "_e.level").where(F.col("level").isNotNull())
    return long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("rows"))


def fit_vocabulary(train: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Sorted distinct training levels of each text column, for tables with one column per level.

    ``operators.encoding`` encodes columns with very many levels without bringing them to the driver.
    """
    vocab: dict[str, list[str]] = {c: [] for c in columns}
    for r in level_counts(train, columns).select("column_name", "level").collect():
        vocab[r["column_name"]].append(r["level"])
    # Code-point order, which is also Spark's binary string order.
    return {c: sorted(v) for c, v in vocab.items()}


def encoded_name(column: str, level: str) -> str:
    return f"{column}_{level}"


def one_hot_columns(vocabulary: dict[str, list[str]]) -> list[tuple[str, str, str]]:
    """(column, level, encoded name) for every vocabulary entry, column by column."""
    return [(c, lvl, encoded_name(c, lvl)) for c, levels in vocabulary.items() for lvl in levels]


def one_hot_expressions(vocabulary: dict[str, list[str]]) -> list[tuple[str, F.Column]]:
    """(encoded name, 0/1 expression); a missing or unseen value gives 0 for every level."""
    return [(name, flag(F.col(c) == F.lit(lvl))) for c, lvl, name in one_hot_columns(vocabulary)]


def fill_missing_level(df: DataFrame, columns: list[str], label: str = "Missing") -> DataFrame:
    """Give text gaps an explicit level instead of dropping the column."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(label)) for c in columns})


def mode_values(train: DataFrame, columns: list[str]) -> dict[str, str | None]:
    """Most frequent non-null training value per text column; ties go to the smallest value."""
    counts = level_counts(train, columns)
    best = counts.groupBy("column_name").agg(
        F.min_by("level", F.struct((-F.col("rows")).alias("neg_rows"), F.col("level"))).alias("mode"))
    got = {r["column_name"]: r["mode"] for r in best.collect()}
    return {c: got.get(c) for c in columns}


def coerce_numeric(df: DataFrame, columns: list[str] | None = None, fill_value: float = 0.0) -> DataFrame:
    """Make every listed column (all by default) a double; unparsable, NaN or
    missing values become ``fill_value``.  For scoring frames of unknown origin."""
    columns = list(columns if columns is not None else df.columns)
    return df.withColumns({c: F.coalesce(F.nanvl(F.col(f"`{c}`").try_cast("double"), F.lit(fill_value)),
                                         F.lit(fill_value)) for c in columns})


def align_columns(df: DataFrame, columns: list[str], types: dict[str, T.DataType] | None = None,
                  fill_value=0, keep=(KEY,)) -> DataFrame:
    """Give ``df`` exactly the fitted ``columns`` in their order, after any ``keep`` columns present.

    Columns the frame lacks are added as ``fill_value`` (cast to the fitted
    type when ``types`` gives one); columns not in the list are dropped.
    Existing values, missing ones included, are left as they are.  A pure
    projection: no rows move.
    """
    types = types or {}
    present = set(df.columns)
    lead = [c for c in keep if c in present and c not in columns]
    out = []
    for c in columns:
        if c in present:
            out.append(F.col(f"`{c}`"))
        else:
            value = F.lit(fill_value)
            out.append((value.cast(types[c]) if c in types else value).alias(c))
    return df.select(*[F.col(c) for c in lead], *out)


def safe_column_names(names: list[str]) -> list[str]:
    """Column names usable in any Spark plan or Parquet file, unique ignoring case.

    Characters other than letters, digits and '_' become '_'; a name that
    collides (case-insensitively) with an earlier one gets a numeric suffix.
    """
    out, seen = [], set()
    for name in names:
        base = re.sub(r"[^A-Za-z0-9_]", "_", name)
        candidate, i = base, 2
        while candidate.lower() in seen:
            candidate, i = f"{base}__{i}", i + 1
        seen.add(candidate.lower())
        out.append(candidate)
    return out


# ---------------------------------------------------------------- the fitted preparation

class FeaturePreparation:
    """Raw application row plus history rollups -> gap-free numeric feature row."""

    def __init__(self):
        self.employment = feat.EmploymentFeatures()
        self.external = feat.ExternalScoreFeatures()
        self.dropped: list[str] = []
        self.numeric_inputs: list[str] = []
        self.vocabulary: dict[str, list[str]] = {}
        self.history_columns: list[str] = list(hist.HISTORY_FEATURES)
        self.medians: dict[str, float | None] = {}
        self.feature_names: list[str] = []
        self.column_names: list[str] = []

    # -- stages ------------------------------------------------------------
    def _engineered(self, df: DataFrame) -> DataFrame:
        out = self.external.transform(self.employment.transform(df))
        return feat.financial_ratios(feat.age_features(out))

    def fit(self, train: DataFrame, rollups: list[DataFrame]) -> "FeaturePreparation":
        # Employment and external-score medians come from one pass over train.
        first = stats.column_medians(feat.EmploymentFeatures._blank(train),
                                     ["EMPLOYMENT_YEARS", *self.external.columns])
        self.employment.median_years = first["EMPLOYMENT_YEARS"]
        self.external.medians = {c: first[c] for c in self.external.columns}
        engineered = self._engineered(train).cache()
        candidates = [c for c in engineered.columns if c not in (KEY, LABEL)]
        # Only columns that were delivered can be too sparse; derived features always stay.
        self.dropped = sparse_columns(engineered, SPARSE_LIMIT, [c for c in candidates if c in train.columns])
        kept = [c for c in candidates if c not in self.dropped]
        kept_types = {f.name: f.dataType for f in engineered.schema.fields}
        self.numeric_inputs = [c for c in kept if is_numeric(kept_types[c])]
        text = [c for c in kept if isinstance(kept_types[c], T.StringType)]
        self.vocabulary = fit_vocabulary(engineered, text)
        # The medians take several passes; the join runs once.
        with_history = hist.attach_history(engineered.select(KEY, *self.numeric_inputs), rollups).cache()
        self.medians = stats.column_medians(with_history, self.numeric_inputs + self.history_columns)
        with_history.unpersist()
        engineered.unpersist()
        self.feature_names = (self.numeric_inputs + [n for _, _, n in one_hot_columns(self.vocabulary)]
                              + self.history_columns)
        self.column_names = safe_column_names(self.feature_names)
        return self

    def columns_made_from(self, raw_columns) -> list[str]:
        """Columns of the feature frame that hold or encode one of ``raw_columns``."""
        made = {n for c, _, n in one_hot_columns(self.vocabulary) if c in raw_columns} | set(raw_columns)
        return [column for name, column in zip(self.feature_names, self.column_names) if name in made]

    def _fill(self, name: str) -> F.Column:
        m = self.medians.get(name)
        c = F.col(name).cast("double")
        return F.coalesce(c, F.lit(float(m))) if m is not None else c

    def transform(self, df: DataFrame, rollups: list[DataFrame], keep=(LABEL,)) -> DataFrame:
        """Wide feature frame: SK_ID_CURR, any ``keep`` columns present, then one
        double column per feature (safe names, see ``column_names``)."""
        engineered = self._engineered(df)
        passthrough = [c for c in keep if c in df.columns]
        names = dict(zip(self.feature_names, self.column_names))
        app_cols = ([F.col(KEY)] + [F.col(c) for c in passthrough]
                    + [self._fill(c).alias(names[c]) for c in self.numeric_inputs]
                    + [e.cast("double").alias(names[n]) for n, e in one_hot_expressions(self.vocabulary)])
        app = engineered.select(*app_cols)
        joined = hist.attach_history(app, rollups)
        return joined.select(KEY, *passthrough,
                             *[names[c] for c in self.numeric_inputs],
                             *[names[n] for _, _, n in one_hot_columns(self.vocabulary)],
                             *[self._fill(c).alias(names[c]) for c in self.history_columns])

    # -- persistence -------------------------------------------------------
    def to_json(self) -> str:
        return json.dumps({
            "employment_median": self.employment.median_years,
            "external_medians": self.external.medians,
            "dropped": self.dropped, "numeric_inputs": self.numeric_inputs,
            "vocabulary": self.vocabulary, "history_columns": self.history_columns,
            "medians": self.medians, "feature_names": self.feature_names,
            "column_names": self.column_names,
        })

    @classmethod
    def from_json(cls, text: str) -> "FeaturePreparation":
        d = json.loads(text)
        p = cls()
        p.employment.median_years = d["employment_median"]
        p.external.medians = d["external_medians"]
        p.dropped, p.numeric_inputs = d["dropped"], d["numeric_inputs"]
        p.vocabulary, p.history_columns = d["vocabulary"], d["history_columns"]
        p.medians, p.feature_names, p.column_names = d["medians"], d["feature_names"], d["column_names"]
        return p


def to_long(wide: DataFrame, id_cols: list[str], names: list[str], columns: list[str],
            value_name: str = "value") -> DataFrame:
    """Unpivot feature columns into (id..., feature, value) rows, naming features by display name."""
    return wide.select(*id_cols, F.explode(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.col(c).cast("double").alias(value_name))
        for n, c in zip(names, columns)])).alias("_e")).select(*id_cols, "_e.feature", f"_e.{value_name}")
