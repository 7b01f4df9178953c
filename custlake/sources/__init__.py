"""Readers of landed data and catalog-backed partitioned sinks."""

from custlake.sources.catalog import Lake, fresh_dir, shared_dir
from custlake.sources.csv import read_raw_csv, read_typed_csv
from custlake.sources.tables import read_changelog, read_feed, read_load_log, read_silver, read_table

__all__ = [
    "Lake",
    "fresh_dir",
    "read_changelog",
    "read_feed",
    "read_load_log",
    "read_raw_csv",
    "read_silver",
    "read_table",
    "read_typed_csv",
    "shared_dir",
]
