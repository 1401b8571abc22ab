"""Readers and writers: declared schemas for the car-sharing tables, CSV in and out."""

from ridewise.sources.tables import SCHEMAS, read_table, table_path
