"""Declared input schemas, table loading, bronze ingest and table sinks."""
