"""Declared schemas of the raw credit tables and their readers.

Columns are matched by name.  Declared ones get their declared type and must
be there; all others are kept as well.  Floating point NaN becomes SQL NULL on
entry, so that "missing" means exactly one thing in every later step.  Column
pruning and filters still reach the Parquet scan, because all of this is a
plain projection.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.sources.csv_records import csv_records, parsed_records

KEY = "SK_ID_CURR"
LABEL = "TARGET"


_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
          "string": T.StringType()}


def _schema(spec: str) -> T.StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


# Column lists of the raw tables, in file order.
_APPLICATION_TAIL = (
    "NAME_CONTRACT_TYPE string, CODE_GENDER string, FLAG_OWN_CAR string, FLAG_OWN_REALTY string, "
    "CNT_CHILDREN bigint, AMT_INCOME_TOTAL double, AMT_CREDIT double, AMT_ANNUITY double, "
    "AMT_GOODS_PRICE double, NAME_TYPE_SUITE string, NAME_INCOME_TYPE string, NAME_EDUCATION_TYPE string, "
    "NAME_FAMILY_STATUS string, NAME_HOUSING_TYPE string, REGION_POPULATION_RELATIVE double, "
    "DAYS_BIRTH bigint, DAYS_EMPLOYED bigint, DAYS_REGISTRATION double, DAYS_ID_PUBLISH bigint, "
    "OWN_CAR_AGE double, OCCUPATION_TYPE string, CNT_FAM_MEMBERS double, REGION_RATING_CLIENT int, "
    "REGION_RATING_CLIENT_W_CITY int, WEEKDAY_APPR_PROCESS_START string, HOUR_APPR_PROCESS_START bigint, "
    "ORGANIZATION_TYPE string, EXT_SOURCE_1 double, EXT_SOURCE_2 double, EXT_SOURCE_3 double, "
    "APARTMENTS_AVG double, COMMONAREA_AVG double, LANDAREA_AVG double, FLOORSMAX_AVG double, "
    "EMERGENCYSTATE_MODE string, OBS_30_CNT_SOCIAL_CIRCLE double, DEF_30_CNT_SOCIAL_CIRCLE double, "
    "DAYS_LAST_PHONE_CHANGE double, FLAG_DOCUMENT_3 bigint, AMT_REQ_CREDIT_BUREAU_YEAR double"
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "application_train": _schema("SK_ID_CURR bigint, TARGET int, " + _APPLICATION_TAIL),
    "application_test": _schema("SK_ID_CURR bigint, " + _APPLICATION_TAIL),
    "bureau": _schema(
        "SK_ID_CURR bigint, SK_ID_BUREAU bigint, CREDIT_ACTIVE string, CREDIT_CURRENCY string, "
        "DAYS_CREDIT bigint, CREDIT_DAY_OVERDUE bigint, DAYS_CREDIT_ENDDATE double, "
        "AMT_CREDIT_MAX_OVERDUE double, AMT_CREDIT_SUM double, AMT_CREDIT_SUM_DEBT double, "
        "CREDIT_TYPE string, DAYS_CREDIT_UPDATE bigint"),
    "previous_application": _schema(
        "SK_ID_PREV bigint, SK_ID_CURR bigint, NAME_CONTRACT_TYPE string, AMT_ANNUITY double, "
        "AMT_APPLICATION double, AMT_CREDIT double, AMT_GOODS_PRICE double, NAME_CONTRACT_STATUS string, "
        "DAYS_DECISION bigint, NAME_CASH_LOAN_PURPOSE string, NAME_GOODS_CATEGORY string, "
        "CNT_PAYMENT double, NAME_YIELD_GROUP string, SELLERPLACE_AREA bigint"),
    "installments_payments": _schema(
        "SK_ID_PREV bigint, SK_ID_CURR bigint, NUM_INSTALMENT_VERSION double, NUM_INSTALMENT_NUMBER bigint, "
        "DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double"),
    "reason_codes": _schema("reason_code string, feature string, direction string, reason_text string"),
}

APPLICATION_TABLES = ("application_train", "application_test")
HISTORY_TABLES = ("bureau", "previous_application", "installments_payments")
RAW_TABLES = APPLICATION_TABLES + HISTORY_TABLES


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column (one projection)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(f"`{f.name}`"), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def require_columns(present: list[str], schema: T.StructType, source: str) -> None:
    """Stop when a declared column is absent."""
    absent = [name for name in schema.names if name not in present]
    if absent:
        raise ValueError(f"{source} lacks the columns {', '.join(absent)}")


def read_table(spark: SparkSession, data_dir: str, name: str, keep_nan: bool = False) -> DataFrame:
    """Read one raw table from ``<data_dir>/<name>.parquet``, or else from ``<name>.csv``.

    Declared columns come first, in their declared order, then all others.  ``keep_nan`` leaves
    NaN as it is, to compare rows as delivered.
    """
    path, schema = table_path(data_dir, name), TABLE_SCHEMAS.get(name, T.StructType())
    if not path_exists(spark, path) and path_exists(spark, csv_path := os.path.join(data_dir, f"{name}.csv")):
        return read_csv_table(spark, csv_path, schema, line_breaks=True)
    raw = spark.read.parquet(path)
    require_columns(raw.columns, schema, path)
    declared = [F.col(f.name) if raw.schema[f.name].dataType == f.dataType
                else F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    rows = raw.select(*declared, *[F.col(f"`{c}`") for c in raw.columns if c not in schema.names])
    return rows if keep_nan else nan_to_null(rows)


def read_tables(spark: SparkSession, data_dir: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}


# Fields that mean "missing" in delivered files; 'XNA' is a value.
CSV_NULL_TOKENS = ("", "#N/A", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = False) -> DataFrame:
    """Read a CSV file, matching its columns to ``schema`` by the names in its header.

    Every field is first read as text and the missing-value tokens are nulled;
    then each declared field is cast to its type.  Unparseable numbers become
    null.  Text stays as delivered, outer blanks included.  A column that is not
    declared becomes a number if all its values are numbers.  ``line_breaks``
    allows quoted text over several lines (see ``sources.csv_records``).
    """
    if line_breaks:
        raw = parsed_records(csv_records(spark, path)).drop("record_text", "damaged_record")
    else:
        raw = spark.read.csv(path, header=True, inferSchema=False, escape='"')
    require_columns(raw.columns, schema, path)
    return typed_columns(raw, schema)


def typed_columns(raw: DataFrame, schema: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Text columns of a CSV file as typed ones, and the ``keep`` columns as they are."""
    tokens = F.array(*[F.lit(t) for t in CSV_NULL_TOKENS])

    def cleaned(name: str) -> F.Column:
        return F.when(~F.array_contains(tokens, F.col(f"`{name}`")), F.col(f"`{name}`"))

    def number(name: str, kind: T.DataType) -> F.Column:
        bare = F.trim(F.col(f"`{name}`"))
        return F.when(~F.array_contains(tokens, bare), bare).try_cast(kind)

    others = [c for c in raw.columns if c not in schema.names and c not in keep]
    texts = set()
    if others:
        unread = raw.agg(*[F.count_if(cleaned(c).isNotNull() & number(c, T.DoubleType()).isNull()).alias(str(k))
                           for k, c in enumerate(others)]).first()
        texts = {c for k, c in enumerate(others) if unread[k]}
    kinds = {f.name: f.dataType for f in schema.fields} | {c: T.StringType() if c in texts else T.DoubleType() for c in others}
    return nan_to_null(raw.select(*[
        (cleaned(c) if isinstance(kind, T.StringType) else number(c, kind)).alias(c) for c, kind in kinds.items()], *keep))


def path_exists(spark: SparkSession, path: str) -> bool:
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(sc._jsc.hadoopConfiguration()).exists(hpath)


def tables_fingerprint(spark: SparkSession, data_dir: str, names=RAW_TABLES) -> str:
    """A digest of the tables' files: their paths, sizes and times of change."""
    sc = spark.sparkContext
    found = []
    for name in names:
        parquet = table_path(data_dir, name)
        path = sc._jvm.org.apache.hadoop.fs.Path(parquet if path_exists(spark, parquet) else os.path.join(data_dir, f"{name}.csv"))
        files = path.getFileSystem(sc._jsc.hadoopConfiguration()).listFiles(path, True)
        while files.hasNext():
            file = files.next()
            found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:32]


def is_directory(spark: SparkSession, path: str) -> bool:
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table with its declared schema, NaN turned to NULL.

    ``path`` is a folder of Parquet files, or a single Parquet file, which is
    then picked out of its folder by name.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if not is_directory(spark, path):
        folder, file_name = os.path.split(path.rstrip("/"))
        reader = reader.option("pathGlobFilter", file_name)
        path = folder
    return nan_to_null(reader.parquet(path))
