"""One-hot encoding of text columns with any number of levels.

The training levels stay a table.  Rows find their levels by joins, and the encoded rows are sparse vectors, so
neither the levels nor a column for each of them ever come to the driver.
"""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.positions import numbered_within
from riskloom.operators.prepare import level_counts


def level_table(train: DataFrame, columns: list[str]) -> DataFrame:
    """(``column_name``, ``level``, ``position``): each column's training levels, numbered from 0 in their sort order."""
    levels = numbered_within(level_counts(train, columns).select("column_name", "level"), "column_name", [F.col("level")], "position")
    return levels.withColumn("position", F.col("position") - 1)


def text_cells(rows: DataFrame, keep: list[str], columns: list[str]) -> DataFrame:
    """One row for each text cell: the ``keep`` columns, ``column_name`` and ``text``; absent columns hold nulls."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), (F.col(f"`{c}`") if c in rows.columns else F.lit(None))
                               .cast("string").alias("text")) for c in columns])
    return rows.select(*keep, F.inline(cells))


def encoded_cells(rows: DataFrame, keep: list[str], columns: list[str], levels: DataFrame) -> DataFrame:
    """The ``keep`` columns, ``feature`` (column and level) and ``value``: 1 for the row's own level, else 0."""
    return text_cells(rows, keep, columns).join(levels, "column_name").select(
        *keep, F.concat("column_name", F.lit("_"), "level").alias("feature"),
        F.coalesce((F.col("text") == F.col("level")).cast("int"), F.lit(0)).alias("value"))


def encoded_vectors(rows: DataFrame, key: str, columns: list[str], levels: DataFrame) -> DataFrame:
    """``key`` and ``levels``, a sparse vector with a 1 at each of the row's levels, columns one after another.

    A missing value and one unseen in training leave all places of their column at 0.  Keys must be unique.
    """
    cells = (text_cells(rows, [key], columns).withColumnRenamed("text", "level")
             .join(levels, ["column_name", "level"], "left"))
    sizes = {r["column_name"]: r["n"] for r in levels.groupBy("column_name").agg(F.count("*").alias("n")).collect()}
    used = [c for c in columns if c in sizes]
    places = cells.groupBy(key).agg(*[
        F.coalesce(F.max(F.when(F.col("column_name") == c, F.col("position"))), F.lit(sizes[c])).cast("double").alias(f"place_{k}")
        for k, c in enumerate(used)])
    # The encoder only needs each column's highest place; the one past it stands for no level and is dropped.
    names, outputs = [f"place_{k}" for k in range(len(used))], [f"flags_{k}" for k in range(len(used))]
    highest = rows.sparkSession.createDataFrame([tuple(float(sizes[c] - 1) for c in used)], names)
    encoder = OneHotEncoder(inputCols=names, outputCols=outputs, handleInvalid="keep", dropLast=True).fit(highest)
    return VectorAssembler(inputCols=outputs, outputCol="levels").transform(encoder.transform(places)).select(key, "levels")
