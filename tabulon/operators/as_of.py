"""As-of join: to each row, the latest entry at or before its time.

Rows and entries meet in a window per key and month, so a key that holds much of a table
is spread over its months. The entry in force when a month begins comes from one row per
key and month, which are few.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_entry(rows: DataFrame, entries: DataFrame, keys: Sequence[str], time: str, order: Sequence[str]) -> DataFrame:
    """Add ``entry`` to ``rows``: the struct of the matching row of ``entries``, or null.

    An entry matches when all ``keys`` are equal (null equals nothing) and the first of its
    ``order`` columns is at or before the row's ``time``; the greatest by ``order`` wins.
    Entries without a time match nothing.
    """
    known = F.lit(True)
    for key in keys:
        known &= F.col(key).isNotNull()
    rest = [c for c in entries.columns if c not in (*keys, *order)]
    row, entry = F.struct(*rows.columns), F.struct(*order, *rest)
    dated = entries.where(known & F.col(order[0]).isNotNull()).select(*keys, F.col(order[0]).alias("__at"), entry.alias("entry"))
    keyed = rows.where(known & F.col(time).isNotNull()).select(*keys, F.col(time).alias("__at"), row.alias("__row"))
    both = keyed.unionByName(dated, allowMissingColumns=True).withColumn("__month", F.trunc("__at", "month"))

    by_month = [*keys, "__month"]
    earlier = Window.partitionBy(*keys).orderBy("__month").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy(*by_month).agg(F.max("entry").alias("last")).select(
        *by_month, F.last("last", ignorenulls=True).over(earlier).alias("__carried"))
    # At equal times entries come before rows, so that the rows see them.
    so_far = Window.partitionBy(*by_month).orderBy("__at", F.col("__row").isNotNull(), "entry").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("entry", F.last("entry", ignorenulls=True).over(so_far)).where(F.col("__row").isNotNull())
    matched = found.join(carried, by_month, "left").select("__row.*", F.coalesce("entry", "__carried").alias("entry"))
    others = rows.where(~known | F.col(time).isNull())
    return matched.unionByName(others, allowMissingColumns=True)
