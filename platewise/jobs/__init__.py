"""Runnable jobs: each takes a session and the folder of raw tables.

A job reads the raw Parquet tables it needs from ``root`` (one file per
table, named after it), runs its analysis and returns the result as a lazy
DataFrame.  Jobs whose purpose is to keep a table write it to the catalog
and return the stored table.
"""
