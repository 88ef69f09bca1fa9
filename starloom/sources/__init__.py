"""Readers for the operational source tables, with their declared schemas."""

from starloom.sources.tables import SCHEMAS, read_table, read_tables

__all__ = ["SCHEMAS", "read_table", "read_tables"]
