"""Consecutive row numbers in a given order, without a single-task window.

An unpartitioned ``row_number()`` window moves every row to one task. Instead:

1. range-partition on the order and sort within each partition,
2. tag each row with ``monotonically_increasing_id()``, whose high bits are the
   partition number and low bits the position inside the partition,
3. checkpoint, so range bounds and positions are fixed from here on and a lost
   executor cannot reshuffle rows between the two passes,
4. count rows per partition (one small row per partition reaches the driver),
5. add each partition's running offset to the in-partition position.

The result keeps the range partitioning and the in-partition order.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.session import checkpoint_root

_POSITION_BITS = 33


def _as_columns(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def with_row_index(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "row_index",
    partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """Return ``df`` with a 0-based ``name`` column in ``order_by`` order, and the row count.

    Rows that tie on ``order_by`` take consecutive numbers ordered by a hash of
    the whole row, so a heavily repeated order value is spread over several
    range partitions instead of landing in one task.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    order = [*_as_columns(order_by), F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("__pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("__pos"), _POSITION_BITS)
    counts = sorted(
        (r["p"], r["n"]) for r in tagged.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    total = sum(c for _, c in counts)
    first = [0] * (1 + max((p for p, _ in counts), default=0))
    for (p, _), start in zip(counts, accumulate((c for _, c in counts), initial=0)):
        first[p] = start
    # Parsed once as a constant; an array finds a partition's offset by its number.
    offsets = F.split(F.lit(",".join(map(str, first))), ",").cast("array<bigint>")
    local = F.col("__pos").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    indexed = tagged.withColumn(name, (F.get(offsets, part.cast("int")) + local).cast("bigint")).drop("__pos")
    return indexed, total
