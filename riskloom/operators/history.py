"""Roll the three history tables up to one row per applicant and attach them.

Each rollup is a single hash aggregation keyed by ``SK_ID_CURR``: Spark
pre-aggregates inside every input partition before the shuffle, so even an
applicant holding a large share of the rows costs one partial row per
partition.  The rollups are joined to the much smaller application tables
with left joins on the same key, so application row counts never change.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import stats
from riskloom.functions.columns import flag
from riskloom.functions.positions import numbered_within

KEY = "SK_ID_CURR"

BUREAU_FEATURES = ("BUREAU_COUNT", "BUREAU_MEAN_DEBT", "BUREAU_ACTIVE_COUNT")
PREVIOUS_FEATURES = ("PREV_APP_COUNT", "PREV_APPROVAL_RATE")
INSTALMENT_FEATURES = ("MEAN_PAYMENT_DELAY", "LATE_PAYMENT_RATE")
HISTORY_FEATURES = BUREAU_FEATURES + PREVIOUS_FEATURES + INSTALMENT_FEATURES


def bureau_rollup(bureau: DataFrame) -> DataFrame:
    """Per applicant: credits with an id, mean outstanding debt, credits marked exactly 'Active'.

    Rows delivered twice count twice.  The debt mean skips missing values and
    keeps negative ones.
    """
    return (bureau.where(F.col(KEY).isNotNull())
            .groupBy(KEY)
            .agg(F.count("SK_ID_BUREAU").alias("BUREAU_COUNT"),
                 F.avg("AMT_CREDIT_SUM_DEBT").alias("BUREAU_MEAN_DEBT"),
                 F.count_if(F.col("CREDIT_ACTIVE") == F.lit("Active")).alias("BUREAU_ACTIVE_COUNT")))


def previous_application_rollup(previous: DataFrame) -> DataFrame:
    """Per applicant: earlier applications with an id and the share approved.

    Only the exact status 'Approved' counts; other spellings and missing
    statuses stay in the denominator.
    """
    approved = flag(F.col("NAME_CONTRACT_STATUS") == F.lit("Approved"))
    return (previous.where(F.col(KEY).isNotNull())
            .groupBy(KEY)
            .agg(F.count("SK_ID_PREV").alias("PREV_APP_COUNT"),
                 F.avg(approved.cast("double")).alias("PREV_APPROVAL_RATE")))


def payment_delay(instalments: DataFrame) -> DataFrame:
    """Add PAYMENT_DELAY (paid day minus due day) and LATE_PAYMENT_FLAG (delay above 0)."""
    delay = F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")
    return (instalments.withColumn("PAYMENT_DELAY", delay)
            .withColumn("LATE_PAYMENT_FLAG", flag(F.col("PAYMENT_DELAY") > 0)))


def installment_rollup(instalments: DataFrame) -> DataFrame:
    """Per applicant: mean delay of dated payments and share of all rows paid late.

    A payment without a date is skipped by the mean but counts as on time in
    the late share.  Row order does not matter.
    """
    with_delay = payment_delay(instalments.where(F.col(KEY).isNotNull()))
    return (with_delay.groupBy(KEY)
            .agg(F.avg("PAYMENT_DELAY").alias("MEAN_PAYMENT_DELAY"),
                 F.avg(F.col("LATE_PAYMENT_FLAG").cast("double")).alias("LATE_PAYMENT_RATE")))


def loan_repayment(previous: DataFrame, instalments: DataFrame) -> DataFrame:
    """How each earlier loan was repaid: instalments due, late and missed, amounts due and paid.

    Payment rows equal in all columns were delivered twice and count once.
    Several rows of one instalment are part payments: it is late if any of
    them came after the due day and missed if none has a payment day.  Loans
    without payment rows get zeros.
    """
    instalment = ["SK_ID_PREV", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT", "AMT_INSTALMENT"]
    each = (instalments.dropDuplicates().groupBy(*instalment)
            .agg(F.count("DAYS_ENTRY_PAYMENT").alias("_dated"), F.sum("AMT_PAYMENT").alias("_paid"),
                 F.count_if(F.col("DAYS_ENTRY_PAYMENT") > F.col("DAYS_INSTALMENT")).alias("_late")))
    figures = each.groupBy("SK_ID_PREV").agg(
        F.count(F.lit(1)).alias("instalments"), F.count_if(F.col("_late") > 0).alias("late_instalments"),
        F.count_if(F.col("_dated") == 0).alias("missed_instalments"),
        F.sum("AMT_INSTALMENT").alias("amount_due"), F.sum("_paid").alias("amount_paid"))
    return (previous.select("SK_ID_PREV", KEY).join(figures, "SK_ID_PREV", "left")
            .fillna(0, [c for c in figures.columns if c != "SK_ID_PREV"]))


def link_audit(applicants: DataFrame, previous: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, check_name, checked, failures, share): how well history rows link to applicants.

    Per table: rows of unknown applicants, rows delivered again, applicants
    without rows.  Tables that name an earlier loan of another table also get
    rows of unknown loans and of loans that belong to someone else.  Rows are
    counted per key before any join.
    """
    known = applicants.select(KEY).where(F.col(KEY).isNotNull()).distinct().withColumn("_known", F.lit(True))
    reports = []

    def report(table: str, figures: DataFrame, checks: dict[str, tuple]) -> None:
        rows = [F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("check_name"),
                         F.coalesce(checked, F.lit(0)).cast("long").alias("checked"),
                         F.coalesce(failures, F.lit(0)).cast("long").alias("failures"))
                for name, (checked, failures) in checks.items()]
        reports.append(figures.agg(F.array(*rows).alias("_r")).select(F.inline("_r")))

    n = F.col("_n")
    for table, df in tables.items():
        counted = df.groupBy(KEY).agg(F.count(F.lit(1)).alias("_n")).join(known, KEY, "full")
        report(table, counted, {
            "unknown_applicant": (F.sum(n), F.sum(F.when(F.col("_known").isNull(), n))),
            "applicant_without_rows": (F.count("_known"), F.count_if(n.isNull()))})
        report(table, df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")), {
            "repeated_row": (F.sum(n), F.sum(n - 1))})
        if "SK_ID_PREV" in df.columns and table != "previous_application":
            owners = previous.select("SK_ID_PREV", KEY).distinct().withColumn("_own", F.lit(True))
            loans = owners.select("SK_ID_PREV").distinct().withColumn("_loan", F.lit(True))
            counted = (df.groupBy("SK_ID_PREV", KEY).agg(F.count(F.lit(1)).alias("_n"))
                       .join(loans, "SK_ID_PREV", "left").join(owners, ["SK_ID_PREV", KEY], "left"))
            report(table, counted, {
                "unknown_loan": (F.sum(n), F.sum(F.when(F.col("_loan").isNull(), n))),
                "other_applicant": (F.sum(n), F.sum(F.when(F.col("_loan") & F.col("_own").isNull(), n)))})
    out = reports[0]
    for other in reports[1:]:
        out = out.unionByName(other)
    return out.withColumn("share", F.try_divide(F.col("failures").cast("double"), F.col("checked").cast("double")))


def history_rollups(bureau: DataFrame, previous: DataFrame, instalments: DataFrame) -> list[DataFrame]:
    """The three rollups, each with one row per applicant."""
    return [bureau_rollup(bureau), previous_application_rollup(previous), installment_rollup(instalments)]


def attach_history(applications: DataFrame, rollups: list[DataFrame]) -> DataFrame:
    """Left-join the rollups to applications, keeping every application row once.

    The rollups are already distributed by the key, so only the applications are shuffled.
    """
    for rollup in rollups:
        applications = applications.join(rollup, KEY, "left")
    return applications


def zero_without_history(features: DataFrame, rollups: list[DataFrame], names: dict[str, str]) -> DataFrame:
    """Set a history table's features to 0 for applicants without any row in it.

    ``names`` gives the column of each history feature in ``features``.
    """
    for rollup in rollups:
        known = rollup.select(KEY, F.lit(True).alias("_known"))
        zeroed = {names[c]: F.when(F.col("_known"), F.col(names[c])).otherwise(0.0) for c in rollup.columns if c != KEY}
        features = features.join(known, KEY, "left").withColumns(zeroed).drop("_known")
    return features


class HistoryImputer:
    """Fills missing history values with exact medians learned from training rows."""

    def __init__(self, medians: dict[str, float | None] | None = None,
                 columns=HISTORY_FEATURES):
        self.columns = tuple(columns)
        self.medians = dict(medians or {})

    def fit(self, train_with_history: DataFrame) -> "HistoryImputer":
        self.medians = stats.column_medians(train_with_history, list(self.columns))
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        filled = {c: (F.coalesce(F.col(c).cast("double"), F.lit(self.medians[c]))
                      if self.medians.get(c) is not None else F.col(c).cast("double"))
                  for c in self.columns}
        return df.withColumns(filled)


def applicant_history_features(train: DataFrame, test: DataFrame, bureau: DataFrame,
                               previous: DataFrame, instalments: DataFrame) -> DataFrame:
    """History features for every train and test applicant, gaps filled from train medians.

    Returns SK_ID_CURR, split ('train' or 'test') and the seven history
    columns as doubles.  History of applicants in neither table is ignored by
    the left joins.
    """
    rollups = history_rollups(bureau, previous, instalments)
    keys = (train.select(KEY, F.lit("train").alias("split"))
            .unionByName(test.select(KEY, F.lit("test").alias("split"))))
    joined = attach_history(keys, rollups).cache()
    imputer = HistoryImputer().fit(joined.where(F.col("split") == "train"))
    out = imputer.transform(joined).select(KEY, "split", *HISTORY_FEATURES)
    return out


def first_late_curve(previous: DataFrame, payments: DataFrame) -> DataFrame:
    """Per contract type and instalment number: loans never late before, those late now, and what share stays punctual.

    A loan is late at a number if any payment of that number came after its due day; it counts up to its first late
    number or else its highest one.  Only counts per type and number are added up in order.
    """
    number = F.col("NUM_INSTALMENT_NUMBER")
    late = F.col("DAYS_ENTRY_PAYMENT") > F.col("DAYS_INSTALMENT")
    types = previous.select("SK_ID_PREV", F.col("NAME_CONTRACT_TYPE").alias("contract_type"))
    steps = (payments.groupBy("SK_ID_PREV", number.alias("instalment_number")).agg(F.coalesce(F.max(late), F.lit(False)).alias("late"))
             .join(types, "SK_ID_PREV"))
    loans = steps.groupBy("SK_ID_PREV", "contract_type").agg(
        F.min(F.when(F.col("late"), F.col("instalment_number"))).alias("first_late"), F.max("instalment_number").alias("highest"))
    ends = loans.groupBy("contract_type", F.coalesce("first_late", "highest").alias("instalment_number")).agg(
        F.count("*").alias("ending"), F.count("first_late").alias("first_late"))
    from_here = Window.partitionBy("contract_type").orderBy(F.desc("instalment_number"))
    curve = (steps.select("contract_type", "instalment_number").distinct()
             .join(ends, ["contract_type", "instalment_number"], "left")
             .select("contract_type", "instalment_number", F.coalesce(F.sum("ending").over(from_here), F.lit(0)).alias("at_risk"),
                     F.coalesce("first_late", F.lit(0)).alias("first_late"))
             .withColumn("late_share", F.try_divide("first_late", "at_risk")))
    return curve.withColumn("punctual_share", F.product(1 - F.col("late_share")).over(
        Window.partitionBy("contract_type").orderBy("instalment_number")))


def case_files(applications: DataFrame, bureau: DataFrame, previous: DataFrame, payments: DataFrame) -> DataFrame:
    """Each applicant's credit history in time order: outside credits, earlier loans, late and missed payments."""
    applicants = applications.select(KEY)

    def entries(rows: DataFrame, kind: str, day: str, source: str, amount: str, status: str | None = None, days_late=None) -> DataFrame:
        return rows.select(KEY, F.col(day).cast("double").alias("day"), F.lit(kind).alias("kind"), F.col(source).cast("long").alias("source_id"),
                           F.col(amount).cast("double").alias("amount"), (F.col(status) if status else F.lit(None).cast("string")).alias("status"),
                           (F.lit(None) if days_late is None else days_late).cast("double").alias("days_late"))

    delay = F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")
    # Only payments that make an entry are compared with each other.
    notable = payments.join(applicants, KEY, "left_semi").where((delay > 0) | F.isnull("DAYS_ENTRY_PAYMENT")).dropDuplicates()
    files = [entries(applications.withColumn("day", F.lit(0)), "application", "day", KEY, "AMT_CREDIT"),
             entries(bureau.join(applicants, KEY, "left_semi").dropDuplicates(["SK_ID_BUREAU"]), "credit", "DAYS_CREDIT", "SK_ID_BUREAU",
                     "AMT_CREDIT_SUM", "CREDIT_ACTIVE"),
             entries(previous.join(applicants, KEY, "left_semi"), "loan", "DAYS_DECISION", "SK_ID_PREV", "AMT_CREDIT", "NAME_CONTRACT_STATUS"),
             entries(notable.where(delay > 0), "late_payment", "DAYS_ENTRY_PAYMENT", "SK_ID_PREV", "AMT_PAYMENT", days_late=delay),
             entries(notable.where(F.isnull("DAYS_ENTRY_PAYMENT")), "missed_payment", "DAYS_INSTALMENT", "SK_ID_PREV", "AMT_INSTALMENT")]
    order = [F.asc_nulls_last(c) for c in ("day", "kind", "source_id", "amount", "days_late")]
    return numbered_within(reduce(DataFrame.unionByName, files), KEY, order, "position").select(
        KEY, F.col("position").cast("int").alias("position"), "day", "kind", "source_id", "amount", "status", "days_late")
