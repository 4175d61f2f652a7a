"""Table access by name inside a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily scan ``<folder>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(table_path(folder, name))


def write_tables(tables: dict[str, DataFrame], path: str) -> None:
    """Write the tables that belong to a report side by side, each to its own new folder under ``path``."""
    for name, table in tables.items():
        table.write.parquet(f"{path.rstrip('/')}/{name}")
