"""Reading delivered tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one delivered table. Column pruning and filters reach the Parquet scan."""
    return spread(spark.read.parquet(table_path(tables_dir, name)))


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least as many partitions as the cluster has task slots.

    A large delivery arrives as many files and row groups, so its scan is already
    split and this returns it unchanged. A table stored as one row group would be
    read, parsed and pre-aggregated by a single task; then its rows are dealt out
    round-robin first. The partition count is known from planning alone.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots)
