"""First known value per group in an explicit order.

``first`` after a shuffle is not deterministic, so the order is always spelled
out: the value kept is the smallest ``(order..., value)`` among the rows where
the value is not null. Each attribute is chosen on its own, so two columns of
one result row may come from different input rows. ``min`` over a struct is a
regular aggregate with a map-side partial step, so a hot key never gathers all
its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_key(value: Column, order: Sequence[Column]) -> Column:
    """Aggregate expression: the smallest ``(order..., value)`` struct among rows where
    ``value`` is not null. Partial results merge with ``min``; field ``v`` is the value."""
    key = F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order)], value.alias("v"))
    return F.min(F.when(value.isNotNull(), key))


def first_non_null(value: Column, order: Sequence[Column], name: str) -> Column:
    """Aggregate expression: the first non-null ``value`` by ``order``, then by value."""
    return first_key(value, order).getField("v").alias(name)
