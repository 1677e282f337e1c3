"""Sources and sinks: schema-checked source reads and the warehouse store."""

from shopfloor.sources.files import (
    SourceSchemaError,
    ingest_sources,
    read_source,
    read_sources,
    source_path,
)

__all__ = ["SourceSchemaError", "ingest_sources", "read_source", "read_sources", "source_path"]
