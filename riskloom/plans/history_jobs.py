"""Jobs that roll the history tables up to the applicant.

Each job takes a folder holding the raw tables (``<name>.parquet``).  The SQL
constants state the same results in portable SQL over views named like the
tables; the tests compare each job with its SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import history as hist
from riskloom.sources.tables import HISTORY_TABLES, read_table

BUREAU_ROLLUP_SQL = """
SELECT SK_ID_CURR,
  CAST(count(SK_ID_BUREAU) AS BIGINT) AS BUREAU_COUNT,
  avg(CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END) AS BUREAU_MEAN_DEBT,
  CAST(count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS BIGINT) AS BUREAU_ACTIVE_COUNT
FROM bureau WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
"""

PREVIOUS_APPLICATION_ROLLUP_SQL = """
SELECT SK_ID_CURR,
  CAST(count(SK_ID_PREV) AS BIGINT) AS PREV_APP_COUNT,
  avg(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN 1.0 ELSE 0.0 END) AS PREV_APPROVAL_RATE
FROM previous_application WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
"""

INSTALLMENT_ROLLUP_SQL = """
WITH d AS (
  SELECT SK_ID_CURR,
    CASE WHEN isnan(DAYS_ENTRY_PAYMENT) OR isnan(DAYS_INSTALMENT) THEN NULL
         ELSE DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT END AS delay
  FROM installments_payments WHERE SK_ID_CURR IS NOT NULL)
SELECT SK_ID_CURR, avg(delay) AS MEAN_PAYMENT_DELAY,
  avg(CASE WHEN delay > 0 THEN 1.0 ELSE 0.0 END) AS LATE_PAYMENT_RATE
FROM d GROUP BY SK_ID_CURR
"""

APPLICANT_HISTORY_FEATURES_SQL = """
WITH b AS (""" + BUREAU_ROLLUP_SQL + """),
p AS (""" + PREVIOUS_APPLICATION_ROLLUP_SQL + """),
i AS (""" + INSTALLMENT_ROLLUP_SQL + """),
apps AS (
  SELECT SK_ID_CURR, 'train' AS split FROM application_train
  UNION ALL SELECT SK_ID_CURR, 'test' AS split FROM application_test),
j AS (
  SELECT a.SK_ID_CURR, a.split,
    CAST(b.BUREAU_COUNT AS DOUBLE) AS BUREAU_COUNT, b.BUREAU_MEAN_DEBT,
    CAST(b.BUREAU_ACTIVE_COUNT AS DOUBLE) AS BUREAU_ACTIVE_COUNT,
    CAST(p.PREV_APP_COUNT AS DOUBLE) AS PREV_APP_COUNT, p.PREV_APPROVAL_RATE,
    i.MEAN_PAYMENT_DELAY, i.LATE_PAYMENT_RATE
  FROM apps a LEFT JOIN b USING (SK_ID_CURR) LEFT JOIN p USING (SK_ID_CURR)
  LEFT JOIN i USING (SK_ID_CURR)),
m AS (
  SELECT median(BUREAU_COUNT) AS m1, median(BUREAU_MEAN_DEBT) AS m2, median(BUREAU_ACTIVE_COUNT) AS m3,
    median(PREV_APP_COUNT) AS m4, median(PREV_APPROVAL_RATE) AS m5,
    median(MEAN_PAYMENT_DELAY) AS m6, median(LATE_PAYMENT_RATE) AS m7
  FROM j WHERE split = 'train')
SELECT SK_ID_CURR, split,
  coalesce(BUREAU_COUNT, m1) AS BUREAU_COUNT, coalesce(BUREAU_MEAN_DEBT, m2) AS BUREAU_MEAN_DEBT,
  coalesce(BUREAU_ACTIVE_COUNT, m3) AS BUREAU_ACTIVE_COUNT, coalesce(PREV_APP_COUNT, m4) AS PREV_APP_COUNT,
  coalesce(PREV_APPROVAL_RATE, m5) AS PREV_APPROVAL_RATE,
  coalesce(MEAN_PAYMENT_DELAY, m6) AS MEAN_PAYMENT_DELAY,
  coalesce(LATE_PAYMENT_RATE, m7) AS LATE_PAYMENT_RATE
FROM j, m
"""


PREVIOUS_LOAN_REPAYMENT_SQL = """
WITH p AS (
  SELECT DISTINCT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER,
    CASE WHEN NOT isnan(NUM_INSTALMENT_VERSION) THEN NUM_INSTALMENT_VERSION END AS version,
    CASE WHEN NOT isnan(DAYS_INSTALMENT) THEN DAYS_INSTALMENT END AS due_day,
    CASE WHEN NOT isnan(DAYS_ENTRY_PAYMENT) THEN DAYS_ENTRY_PAYMENT END AS paid_day,
    CASE WHEN NOT isnan(AMT_INSTALMENT) THEN AMT_INSTALMENT END AS due,
    CASE WHEN NOT isnan(AMT_PAYMENT) THEN AMT_PAYMENT END AS paid
  FROM installments_payments),
i AS (
  SELECT SK_ID_PREV, due, sum(paid) AS paid, coalesce(bool_or(paid_day > due_day), false) AS late,
    count(paid_day) = 0 AS missed
  FROM p GROUP BY SK_ID_PREV, version, NUM_INSTALMENT_NUMBER, due_day, due),
l AS (
  SELECT SK_ID_PREV, count(*) AS n, count(*) FILTER (WHERE late) AS late, count(*) FILTER (WHERE missed) AS missed,
    sum(due) AS due, sum(paid) AS paid
  FROM i GROUP BY SK_ID_PREV)
SELECT a.SK_ID_PREV, a.SK_ID_CURR, coalesce(n, 0) AS instalments, coalesce(late, 0) AS late_instalments,
  coalesce(missed, 0) AS missed_instalments, coalesce(due, 0) AS amount_due, coalesce(paid, 0) AS amount_paid
FROM previous_application a LEFT JOIN l USING (SK_ID_PREV)
"""


def _link_checks_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, 'unknown_applicant' AS check_name, (SELECT count(*) FROM {table}) AS checked,
  (SELECT count(*) FROM {table} t WHERE NOT EXISTS (SELECT 1 FROM apps a WHERE a.SK_ID_CURR = t.SK_ID_CURR)) AS failures
UNION ALL SELECT '{table}', 'repeated_row', (SELECT count(*) FROM {table}),
  (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))
UNION ALL SELECT '{table}', 'applicant_without_rows', (SELECT count(*) FROM apps),
  (SELECT count(*) FROM apps a WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE a.SK_ID_CURR = t.SK_ID_CURR))"""


HISTORY_LINK_AUDIT_SQL = """
WITH apps AS (SELECT SK_ID_CURR FROM application_train WHERE SK_ID_CURR IS NOT NULL
              UNION SELECT SK_ID_CURR FROM application_test WHERE SK_ID_CURR IS NOT NULL),
checks AS (""" + "\nUNION ALL".join(map(_link_checks_sql, HISTORY_TABLES)) + """
UNION ALL SELECT 'installments_payments', 'unknown_loan', (SELECT count(*) FROM installments_payments),
  (SELECT count(*) FROM installments_payments i
   WHERE NOT EXISTS (SELECT 1 FROM previous_application p WHERE p.SK_ID_PREV = i.SK_ID_PREV))
UNION ALL SELECT 'installments_payments', 'other_applicant', (SELECT count(*) FROM installments_payments),
  (SELECT count(*) FROM installments_payments i
   WHERE EXISTS (SELECT 1 FROM previous_application p WHERE p.SK_ID_PREV = i.SK_ID_PREV)
   AND NOT EXISTS (SELECT 1 FROM previous_application p
                   WHERE p.SK_ID_PREV = i.SK_ID_PREV AND p.SK_ID_CURR = i.SK_ID_CURR)))
SELECT *, CASE WHEN checked > 0 THEN failures / checked END AS share FROM checks
"""


def bureau_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outside credits per applicant: count, mean debt, active count."""
    return hist.bureau_rollup(read_table(spark, data_dir, "bureau"))


def previous_application_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier applications per applicant: count and approved share."""
    return hist.previous_application_rollup(read_table(spark, data_dir, "previous_application"))


def installment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instalment payments per applicant: mean delay and late share."""
    return hist.installment_rollup(read_table(spark, data_dir, "installments_payments"))


def applicant_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven history columns for every train and test applicant, filled from train medians."""
    t = {n: read_table(spark, data_dir, n) for n in
         ("application_train", "application_test", "bureau", "previous_application",
          "installments_payments")}
    return hist.applicant_history_features(
        t["application_train"], t["application_test"], t["bureau"],
        t["previous_application"], t["installments_payments"])


def previous_loan_repayment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instalments due, late and missed, and amounts due and paid, of every earlier loan."""
    return hist.loan_repayment(read_table(spark, data_dir, "previous_application"),
                               read_table(spark, data_dir, "installments_payments"))


def history_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the history tables link to applicants and to each other, and what came twice."""
    tables = {name: read_table(spark, data_dir, name, keep_nan=True) for name in HISTORY_TABLES}
    applicants = read_table(spark, data_dir, "application_train").select(hist.KEY).unionByName(
        read_table(spark, data_dir, "application_test").select(hist.KEY))
    return hist.link_audit(applicants, tables["previous_application"], tables)


FIRST_LATE_CURVE_SQL = """
WITH steps AS (
  SELECT p.SK_ID_PREV, NAME_CONTRACT_TYPE AS contract_type, NUM_INSTALMENT_NUMBER AS n,
    coalesce(bool_or(NOT isnan(DAYS_ENTRY_PAYMENT) AND NOT isnan(DAYS_INSTALMENT) AND DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT), false) AS late
  FROM installments_payments i JOIN previous_application p ON i.SK_ID_PREV = p.SK_ID_PREV GROUP BY ALL),
loans AS (SELECT SK_ID_PREV, contract_type, max(n) AS highest, min(n) FILTER (WHERE late) AS first_late FROM steps GROUP BY ALL),
counts AS (
  SELECT s.contract_type, s.n AS instalment_number,
    count(*) FILTER (WHERE l.highest >= s.n AND (l.first_late IS NULL OR l.first_late >= s.n)) AS at_risk,
    count(*) FILTER (WHERE l.first_late = s.n) AS first_late
  FROM (SELECT DISTINCT contract_type, n FROM steps) s JOIN loans l ON l.contract_type = s.contract_type GROUP BY ALL)
SELECT *, first_late / nullif(at_risk, 0) AS late_share,
  product(1 - first_late / nullif(at_risk, 0)) OVER (PARTITION BY contract_type ORDER BY instalment_number) AS punctual_share
FROM counts
"""


def first_late_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """At which instalment earlier loans are first paid late, per contract type."""
    return hist.first_late_curve(read_table(spark, data_dir, "previous_application"),
                                 read_table(spark, data_dir, "installments_payments"))


def _real_sql(column: str) -> str:
    return f"CASE WHEN NOT isnan(CAST({column} AS DOUBLE)) THEN CAST({column} AS DOUBLE) END"


REVIEW_CASE_FILES_SQL = f"""
WITH a AS (SELECT * FROM application_test),
payments AS (
  SELECT DISTINCT SK_ID_PREV, SK_ID_CURR, {_real_sql("NUM_INSTALMENT_VERSION")} AS version, NUM_INSTALMENT_NUMBER,
    {_real_sql("DAYS_INSTALMENT")} AS due, {_real_sql("DAYS_ENTRY_PAYMENT")} AS paid,
    {_real_sql("AMT_INSTALMENT")} AS amount_due, {_real_sql("AMT_PAYMENT")} AS amount_paid
  FROM installments_payments WHERE SK_ID_CURR IN (SELECT SK_ID_CURR FROM a)),
entries AS (
  SELECT SK_ID_CURR, 0.0::DOUBLE AS day, 'application' AS kind, SK_ID_CURR AS source_id, {_real_sql("AMT_CREDIT")} AS amount,
    NULL::VARCHAR AS status, NULL::DOUBLE AS days_late FROM a
  UNION ALL SELECT SK_ID_CURR, any_value(DAYS_CREDIT), 'credit', SK_ID_BUREAU, any_value({_real_sql("AMT_CREDIT_SUM")}),
    any_value(CREDIT_ACTIVE), NULL FROM bureau WHERE SK_ID_CURR IN (SELECT SK_ID_CURR FROM a) GROUP BY SK_ID_CURR, SK_ID_BUREAU
  UNION ALL SELECT SK_ID_CURR, DAYS_DECISION, 'loan', SK_ID_PREV, {_real_sql("AMT_CREDIT")}, NAME_CONTRACT_STATUS, NULL
    FROM previous_application WHERE SK_ID_CURR IN (SELECT SK_ID_CURR FROM a)
  UNION ALL SELECT SK_ID_CURR, paid, 'late_payment', SK_ID_PREV, amount_paid, NULL, paid - due FROM payments WHERE paid > due
  UNION ALL SELECT SK_ID_CURR, due, 'missed_payment', SK_ID_PREV, amount_due, NULL, NULL FROM payments WHERE paid IS NULL)
SELECT SK_ID_CURR, CAST(row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY day NULLS LAST, kind, source_id NULLS LAST,
  amount NULLS LAST, days_late NULLS LAST) AS INTEGER) AS position, day, kind, source_id, amount, status, days_late
FROM entries
"""


def review_case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credit history of every new applicant in time order, for human reviewers."""
    return hist.case_files(*(read_table(spark, data_dir, name) for name in ("application_test", *HISTORY_TABLES)))
