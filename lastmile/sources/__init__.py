"""Table readers, raw JSON record scans, feed decoding and file sinks."""

from lastmile.sources.tables import (
    dashboard_hub,
    key_accounts,
    listed_hubs,
    read_table,
)
from lastmile.sources.files import scan_json_records, validate_input, write_csv

__all__ = [
    "dashboard_hub",
    "key_accounts",
    "listed_hubs",
    "read_table",
    "scan_json_records",
    "validate_input",
    "write_csv",
]
