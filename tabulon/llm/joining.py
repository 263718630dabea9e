"""Joining results that exist once per key back to rows, of which one key may hold a large part."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than this share of the rows counts as frequent, so there are at most a thousand of them.
FREQUENT_SHARE = 0.001


def join_once_per_key(rows: DataFrame, results: DataFrame, key: str, copies: str, total: int, how: str = "inner") -> DataFrame:
    """Join ``results``, one row per ``key`` with the number of its ``copies``, to ``rows``.

    ``total`` is the sum of all copies. Rows with a frequent key stay where they are and are
    sent that key's result; only the others are dealt by key. ``how`` is ``inner`` or ``left``.
    """
    frequent = F.col(copies) > max(1.0, FREQUENT_SHARE * total)
    few = results.where(frequent)
    if not few.take(1):
        return rows.join(results, key, how)
    few = F.broadcast(few)
    others = rows.join(few.select(key), key, "left_anti").join(results.where(~frequent), key, how)
    return rows.join(few, key).unionByName(others)
