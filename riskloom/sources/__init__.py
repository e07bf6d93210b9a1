"""Readers and writers for the credit tables."""

from riskloom.sources.tables import (
    TABLE_SCHEMAS, APPLICATION_TABLES, HISTORY_TABLES, RAW_TABLES,
    read_table, read_tables, read_csv_table, nan_to_null,
)
