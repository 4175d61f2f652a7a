"""Exactly-once bookkeeping for jobs that rewrite a table per batch.

A job writes each new version of its tables into a fresh folder (never reused,
so nothing is overwritten) and only then
appends one commit row (version, batch id, high-water mark, paths) to a JSON
commit log. Readers take the highest committed version, so a job that stops
before its commit leaves the previous version in force, and a rerun of the
same batch (a replayed micro-batch, or a repeated scheduled run) either finds
the batch already committed and skips it, or redoes it from the same inputs.
All folders live under a root on the shared file system, typically inside the
session's checkpoint folder.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMIT_SCHEMA = "version bigint, batch_id bigint, high_water string, paths map<string,string>"


@dataclass
class Commit:
    version: int
    batch_id: int
    high_water: str | None
    paths: dict[str, str]


class CommitLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def latest(self) -> Commit | None:
        try:
            log = self.spark.read.schema(_COMMIT_SCHEMA).json(self.log_path)
            row = log.orderBy(F.col("version").desc()).limit(1).collect()
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise
        if not row:
            return None
        r = row[0]
        return Commit(int(r["version"]), int(r["batch_id"]), r["high_water"], dict(r["paths"] or {}))

    def version_path(self, version: int, name: str) -> str:
        """A folder that no earlier attempt used: a retried version never overwrites older files."""
        return f"{self.root}/v{version:010d}-{uuid.uuid4().hex[:12]}/{name}"

    def committed_paths(self, prefix: str) -> list[str]:
        """Every committed path whose name starts with ``prefix``, oldest first."""
        try:
            log = self.spark.read.schema(_COMMIT_SCHEMA).json(self.log_path)
            rows = log.select("version", F.explode("paths").alias("k", "v")).where(F.col("k").startswith(prefix))
            return [r["v"] for r in rows.orderBy("version").collect()]
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return []
            raise

    def commit(self, version: int, batch_id: int, high_water: str | None, paths: dict[str, str]) -> None:
        row = self.spark.createDataFrame([(version, batch_id, high_water, paths)], _COMMIT_SCHEMA)
        row.coalesce(1).write.mode("append").json(self.log_path)

    def read(self, commit: Commit | None, name: str, schema: str) -> DataFrame:
        """The committed table ``name``, or an empty table with ``schema`` before the first commit."""
        if commit is None or name not in commit.paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(commit.paths[name])
