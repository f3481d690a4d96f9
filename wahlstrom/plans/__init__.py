"""Data products and reports, each a composition of the generic operators.

Every module offers DataFrame-to-DataFrame functions for its products and
``run_<name>(spark, tables_root)`` functions that read the landed tables from
a folder, run the product end to end (writing what it publishes under a new
lake folder) and return the resulting DataFrame.
"""
