"""Values at given places of an order, and scores from them, over tables of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.operators.row_index import with_row_index


def rank_scores(df: DataFrame, value: str, key: str, scores: int) -> Column:
    """A score from 1 to ``scores`` for ``value``: 1 plus the whole part of ``scores`` times the share of smaller values.

    The share passes a step for exactly the values above the one at that place of the order, so
    ``scores - 1`` values are all that is fetched. ``key`` tells equal values apart while they are ordered.
    """
    ordered, total = with_row_index(df.select(value, key), [value])
    places = [-(-step * total // scores) - 1 for step in range(1, scores)] if total else []
    limits = dict(ordered.where(F.col("row_index").isin(places)).select("row_index", value).collect())
    return sum(((F.col(value) > F.lit(limits[place])).cast("int") for place in places), F.lit(1))
