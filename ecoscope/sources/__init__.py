"""Typed sources of the test service's exports."""

from ecoscope.sources.tables import SCHEMAS, read, read_stream, schema, table_path

__all__ = ["SCHEMAS", "read", "read_stream", "schema", "table_path"]
