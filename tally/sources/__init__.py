"""Declared schemas, table readers and result writers."""

from tally.sources.schemas import SCHEMAS
from tally.sources.tables import EXACT_CSV, read_csv, read_table

__all__ = [
    "EXACT_CSV",
    "SCHEMAS",
    "read_csv",
    "read_table",
]
