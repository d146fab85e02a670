"""Sources and sinks: declared extract schemas, readers, table writes, views
and the run log that makes loads resumable."""

from starloom.sources.extracts import EXTRACT_SCHEMAS, read_extract, read_seed_csv, union_extracts
from starloom.sources.store import TableStore

__all__ = ["EXTRACT_SCHEMAS", "read_extract", "read_seed_csv", "union_extracts", "TableStore"]
