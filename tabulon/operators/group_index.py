"""Row numbers that restart for every group, in a given order.

Builds on the global row index: rows are numbered in (group, order) order, then each
group's first number is subtracted. Group sizes come from one aggregate that is joined
back; a null group is numbered like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.operators.row_index import with_row_index


def with_group_row_index(
    df: DataFrame, group: str, order_by: Sequence[Column | str], name: str = "row_index"
) -> DataFrame:
    """``df`` with a 0-based ``name`` per ``group`` and the group's size as ``group_rows``."""
    indexed, _ = with_row_index(df, [group, *order_by], name="__global")
    sizes = indexed.groupBy(F.col(group).alias("__group")).agg(
        F.count(F.lit(1)).alias("group_rows"), F.min("__global").alias("__start"))
    joined = indexed.join(sizes, F.col(group).eqNullSafe(F.col("__group")))
    return joined.withColumn(name, (F.col("__global") - F.col("__start")).cast("bigint")).drop(
        "__global", "__start", "__group")
