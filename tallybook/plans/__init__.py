"""Whole jobs over a folder of Parquet tables.

Each job function takes ``(spark, tables_dir, **parameters)`` and returns a
DataFrame; jobs with file outputs write them under ``out_dir`` (by default a new
folder under the session's shared folder) and return what they wrote, read back.
"""
