"""Generic DataFrame operators: relational, reshaping, windows and quality checks."""


__all__ = ["incremental", "quality", "relational", "reshape", "windows"]
