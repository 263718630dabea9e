"""Latest version of each key.

Keeps, per key, the row with the greatest version column. The rank filter is
planned with a map-side group limit, so copies of a key are cut down before
the shuffle. Rows equal in key and version must be equal in all columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Per ``keys``, the row with the greatest ``version``."""
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")
