"""Intermediate tables of the corpus jobs, written to the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlens.session import work_dir


def written(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` once and read it back: later steps neither recompute it nor depend on executors' disks.

    Parquet files are written and read in groups of at least 100 rows, which must fit into memory. A table with
    rows of several megabytes therefore needs ``rows_per_file``; 0 sets no limit.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
