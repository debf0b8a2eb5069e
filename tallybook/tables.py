"""Loading the Parquet tables a job reads.

A tables folder holds one ``<name>.parquet`` per table.  Readers take the folder
as an argument; column pruning and filters reach the Parquet scan because every
job selects its columns right after loading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))
