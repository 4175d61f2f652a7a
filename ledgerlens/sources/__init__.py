"""Readers for the Parquet tables the jobs consume."""

from ledgerlens.sources.tables import read_table

__all__ = ["read_table"]
