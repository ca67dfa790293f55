"""Parquet tables in a folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``. Later column selections and
    filters are pushed into the Parquet scan by the optimizer."""
    return spark.read.parquet(table_path(base_dir, name))


def table_stream_path(base_dir: str, name: str) -> str:
    """The table's path as a glob, which the streaming file source accepts
    whether the table is a single file or a folder of files."""
    return f"{base_dir.rstrip('/')}/{{{name}.parquet}}"
