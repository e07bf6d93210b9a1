"""Row-level feature engineering on the application tables.

Stateless steps are plain projections.  Steps that fill gaps learn their
medians from the training table once (``fit``) and apply them as literals to
any table (``transform``), so adding or changing test rows never changes a
train row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import stats
from riskloom.functions.columns import (
    EMPLOYMENT_SENTINEL, EXTERNAL_SCORES, days_to_years, epsilon_ratio, flag, row_mean,
)

RATIO_FEATURES = ("CREDIT_TO_INCOME", "ANNUITY_TO_INCOME", "LOAN_TO_VALUE", "INCOME_PER_FAMILY_MEMBER")
EXT_MISSING_FLAGS = tuple(f"{c}_MISSING" for c in EXTERNAL_SCORES)


def _lit_or_null(value):
    return F.lit(value).cast("double") if value is not None else F.lit(None).cast("double")


class EmploymentFeatures:
    """DAYS_EMPLOYED_ANOM flag, DAYS_EMPLOYED with the sentinel blanked, and
    EMPLOYMENT_YEARS filled with the training median of the years."""

    def __init__(self, median_years: float | None = None):
        self.median_years = median_years

    @staticmethod
    def _blank(df: DataFrame) -> DataFrame:
        days = F.col("DAYS_EMPLOYED")
        return df.withColumns({
            "DAYS_EMPLOYED_ANOM": flag(days == F.lit(EMPLOYMENT_SENTINEL)),
            "DAYS_EMPLOYED": F.when(days != F.lit(EMPLOYMENT_SENTINEL), days),
        }).withColumn("EMPLOYMENT_YEARS", days_to_years("DAYS_EMPLOYED"))

    def fit(self, train: DataFrame) -> "EmploymentFeatures":
        self.median_years = stats.column_medians(self._blank(train), ["EMPLOYMENT_YEARS"])["EMPLOYMENT_YEARS"]
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        blanked = self._blank(df)
        return blanked.withColumn(
            "EMPLOYMENT_YEARS", F.coalesce(F.col("EMPLOYMENT_YEARS"), _lit_or_null(self.median_years)))


class ExternalScoreFeatures:
    """Missing flags for the three external scores, median fills, and their row mean."""

    def __init__(self, medians: dict[str, float | None] | None = None, columns=EXTERNAL_SCORES):
        self.columns = tuple(columns)
        self.medians = dict(medians or {})

    def fit(self, train: DataFrame) -> "ExternalScoreFeatures":
        self.medians = stats.column_medians(train, list(self.columns))
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        flags = {f"{c}_MISSING": flag(F.col(c).isNull()) for c in self.columns}
        filled = {c: F.coalesce(F.col(c).cast("double"), _lit_or_null(self.medians.get(c)))
                  for c in self.columns}
        return (df.withColumns(flags).withColumns(filled)
                .withColumn("overall_EXT_SOURCE", row_mean(self.columns)))


def age_features(df: DataFrame, drop_original: bool = False) -> DataFrame:
    """AGE_YEARS = -DAYS_BIRTH / 365; optionally drop DAYS_BIRTH."""
    out = df.withColumn("AGE_YEARS", days_to_years("DAYS_BIRTH"))
    return out.drop("DAYS_BIRTH") if drop_original else out


def financial_ratios(df: DataFrame) -> DataFrame:
    """Four affordability ratios with 1e-6 added to each denominator; not filled."""
    return df.withColumns({
        "CREDIT_TO_INCOME": epsilon_ratio("AMT_CREDIT", "AMT_INCOME_TOTAL"),
        "ANNUITY_TO_INCOME": epsilon_ratio("AMT_ANNUITY", "AMT_INCOME_TOTAL"),
        "LOAN_TO_VALUE": epsilon_ratio("AMT_CREDIT", "AMT_GOODS_PRICE"),
        "INCOME_PER_FAMILY_MEMBER": epsilon_ratio("AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS"),
    })


def with_split(train: DataFrame, test: DataFrame, columns: list[str]) -> DataFrame:
    """Stack train and test rows with a 'split' column, keeping the given columns."""
    return (train.select("SK_ID_CURR", F.lit("train").alias("split"), *columns)
            .unionByName(test.select("SK_ID_CURR", F.lit("test").alias("split"), *columns)))
