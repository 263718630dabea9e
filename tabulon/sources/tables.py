"""Parquet tables of a data folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str, spread: bool = False) -> DataFrame:
    """Read table ``name`` from ``folder``.

    Catalyst prunes columns and pushes filters into the scan. A Parquet row
    group cannot be split, so a table written as a few large row groups scans
    in a few tasks; with ``spread`` such a scan is redistributed round-robin
    over the session's default parallelism, so heavy row-wise work after it
    (parsing free text) uses every core. It costs a shuffle, so it is meant
    for jobs whose per-row work outweighs moving the row. Well-laid-out large
    tables already scan in enough tasks and are left as they are.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            return df.repartition(cores)
    return df
