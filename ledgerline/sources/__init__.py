"""Reading source tables and export files; all-or-nothing table writes."""

from ledgerline.sources.csv_files import normalize_columns, read_sales_csv
from ledgerline.sources.tables import (
    RAW_COLUMNS,
    RAW_SCHEMA,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    new_work_folder,
    pin,
    read_raw,
    read_source,
    read_table,
    shared_work_folder,
    table_exists,
    write_table,
)

__all__ = [
    "RAW_COLUMNS",
    "RAW_SCHEMA",
    "RECORD_COLUMNS",
    "RECORD_SCHEMA",
    "new_work_folder",
    "normalize_columns",
    "pin",
    "read_sales_csv",
    "read_raw",
    "read_source",
    "read_table",
    "shared_work_folder",
    "table_exists",
    "write_table",
]
