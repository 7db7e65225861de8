"""Readers for the raw inputs and a small store for the tables the jobs write."""

from ledgerframe.sources.raw import RAW_SCHEMAS, read_raw, read_raw_csv
from ledgerframe.sources.store import TableStore

__all__ = ["RAW_SCHEMAS", "read_raw", "read_raw_csv", "TableStore"]
