"""Source schemas, readers and sinks."""

from reportkit.sources.schemas import DOCUMENT_TABLES, SCHEMAS, SOURCE_TABLES, string_columns
from reportkit.sources.tables import MissingColumnError, conform, load, load_many

__all__ = [
    "DOCUMENT_TABLES", "SCHEMAS", "SOURCE_TABLES", "string_columns",
    "MissingColumnError", "conform", "load", "load_many",
]
