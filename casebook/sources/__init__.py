"""Reading and writing the registry: table scans, JSON landing of request
logs, JSON exports, catalog DDL and JDBC."""

from casebook.sources.tables import Registry, read_back, write_table

__all__ = ["Registry", "read_back", "write_table"]
