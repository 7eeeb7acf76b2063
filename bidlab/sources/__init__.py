"""Sources and sinks: declared schemas, readers, writers, ingest and export."""

from bidlab.sources.ingest import ingest_bids, validate_bids
from bidlab.sources.readers import (
    load_bids,
    load_holidays,
    load_scores,
    read_holiday_rows,
    table_path,
)
from bidlab.sources.schemas import BIDS_SCHEMA, CLEAN_BIDS_SCHEMA, HOLIDAYS_SCHEMA, SCORES_SCHEMA
from bidlab.sources.storage import output_path, shared_dir
from bidlab.sources.writers import export_csv, read_csv_export, register_table, write_table

__all__ = [
    "BIDS_SCHEMA",
    "CLEAN_BIDS_SCHEMA",
    "HOLIDAYS_SCHEMA",
    "SCORES_SCHEMA",
    "export_csv",
    "ingest_bids",
    "load_bids",
    "load_holidays",
    "load_scores",
    "output_path",
    "read_csv_export",
    "read_holiday_rows",
    "register_table",
    "shared_dir",
    "table_path",
    "validate_bids",
    "write_table",
]
