"""Readers for landed files and tables: delimited text, JSON, Parquet, ZIP archives, JDBC."""


__all__ = ["archives", "files", "text"]
