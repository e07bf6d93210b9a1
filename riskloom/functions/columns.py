"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Missing always means SQL NULL here: the readers convert NaN
to NULL on entry, and ``missing`` also checks NaN for frames built elsewhere.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The day offset stored for applicants who are not employed.
EMPLOYMENT_SENTINEL = 365243
# Added to every ratio denominator, so a zero denominator gives a large finite value.
RATIO_EPSILON = 1e-6
DAYS_PER_YEAR = 365.0


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing(c, data_type: T.DataType | None = None) -> Column:
    """True where the value is NULL, or also NaN when the column is floating point."""
    c = col(c)
    if data_type is not None and isinstance(data_type, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def flag(condition: Column) -> Column:
    """0/1 integer flag; a NULL condition gives 0 (not NULL)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def days_to_years(c) -> Column:
    """Negated day offset in years of 365 days, as a double."""
    return -col(c).cast("double") / F.lit(DAYS_PER_YEAR)


def epsilon_ratio(numerator, denominator) -> Column:
    """numerator / (denominator + 1e-6); NULL when an input is NULL or the shifted denominator is 0."""
    return F.try_divide(col(numerator).cast("double"),
                        col(denominator).cast("double") + F.lit(RATIO_EPSILON))


def row_mean(columns) -> Column:
    """Mean across columns, skipping NULLs; NULL when every input is NULL."""
    cs = [col(c).cast("double") for c in columns]
    total = reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0.0)) for c in cs])
    count = reduce(lambda a, b: a + b, [F.when(c.isNotNull(), F.lit(1)).otherwise(F.lit(0)) for c in cs])
    return F.when(count > 0, total / count)


def fill(c, value) -> Column:
    """Replace NULL by a literal; integer columns are cast to double first."""
    if value is None:
        return col(c).cast("double")
    return F.coalesce(col(c).cast("double"), F.lit(float(value)))


EXTERNAL_SCORES = ("EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3")


def stand_in_risk_score(df_columns=EXTERNAL_SCORES) -> Column:
    """A fixed, model-free risk score: (1 - mean of the present external scores)^4.

    The mean skips missing scores and is 0.5 when all three are missing.  It
    lets the decision reports (AUC, sweeps, approvals, costs) run and be
    checked without a trained model.
    """
    m = F.coalesce(row_mean(df_columns), F.lit(0.5))
    return F.pow(F.lit(1.0) - m, F.lit(4.0))


def is_numeric(data_type: T.DataType) -> bool:
    return isinstance(data_type, T.NumericType)


def is_floating(data_type: T.DataType) -> bool:
    return isinstance(data_type, (T.DoubleType, T.FloatType))
