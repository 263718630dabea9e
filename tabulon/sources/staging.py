"""Intermediate tables on shared storage.

A written table cuts the lineage: a lost executor costs the tasks it was running,
not the stages before. Unlike a checkpoint it is compressed and read by column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabulon.session import scratch_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the session's checkpoint folder and read it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
