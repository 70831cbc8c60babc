"""Sources: schema-checked readers of the provider tables and a database reader."""

from .tables import (
    SchemaMismatch,
    TableFolder,
    normalize_transactions,
    read_checked,
    scan_daily_reports,
    scan_transactions,
    tag_provider,
    union_transactions,
)

__all__ = [
    "SchemaMismatch",
    "TableFolder",
    "normalize_transactions",
    "read_checked",
    "scan_daily_reports",
    "scan_transactions",
    "tag_provider",
    "union_transactions",
]
