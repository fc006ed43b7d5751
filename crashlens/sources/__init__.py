"""Table loading, CSV scans, answer sinks and shared storage locations."""

from crashlens.sources.csv import (
    read_answer_table,
    read_answer_value,
    scan_csv,
    write_answer_table,
    write_answer_value,
)
from crashlens.sources.tables import (
    REQUIRED_COLUMNS,
    TABLE_NAMES,
    CrashTables,
    MissingColumnError,
    check_columns,
    load_crash_tables,
    read_table,
    table_summary,
)

__all__ = [
    "REQUIRED_COLUMNS",
    "TABLE_NAMES",
    "CrashTables",
    "MissingColumnError",
    "check_columns",
    "load_crash_tables",
    "read_answer_table",
    "read_answer_value",
    "read_table",
    "scan_csv",
    "table_summary",
    "write_answer_table",
    "write_answer_value",
]
