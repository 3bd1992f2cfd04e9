"""Readers and writers: Parquet tables, text files and reports."""

from lexiband.sources.tables import TABLES, read_table

__all__ = ["TABLES", "read_table"]
