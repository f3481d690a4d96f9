"""Scalar column functions and SQL expression text."""
