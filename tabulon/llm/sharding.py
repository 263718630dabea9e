"""Spread documents over shards by a consistent-hash ring with bounded loads.

Every shard owns several points of a ring. A document belongs to the first point
clockwise from the hash of its id; when that shard is full, it continues clockwise
to the next shard with room. Adding a shard therefore moves few documents, and no
shard exceeds its capacity.

Who overflows must not depend on the order in which tasks finish, so documents
queue by a second hash. All documents on the same arc of the ring with the same
place in the queue share their fate up to a cut, so it is enough to place counts:
one aggregate gives the documents per arc and queue place (a table whose size is
set by the ring, not by the data), these are dealt to shards, and each document
finds its shard by its rank inside its cell.

Defined results: a null id is a key like any other; repeated rows are separate
documents; an empty table gives no rows.
"""

from __future__ import annotations

import bisect
import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POINTS_PER_SHARD = 16
QUEUE_PLACES = 64

_SLOT_BITS = 14


def ring_arcs(shards: int, points: int = POINTS_PER_SHARD) -> tuple[list[int], list[list[int]]]:
    """The arc of every ring slot, and for each arc the shards in clockwise order."""
    ring = sorted(
        (int.from_bytes(hashlib.blake2b(f"{shard}/{i}".encode(), digest_size=8).digest(), "big") >> (64 - _SLOT_BITS), shard)
        for shard in range(shards) for i in range(points)
    )
    places = [place for place, _ in ring]
    arcs = [bisect.bisect_left(places, slot) % len(ring) for slot in range(1 << _SLOT_BITS)]
    owners = [shard for _, shard in ring]
    return arcs, [list(dict.fromkeys(owners[i:] + owners[:i])) for i in range(len(ring))]


def capacities(documents: int, shards: int, slack: float) -> list[int]:
    """Documents each shard may hold: counts at most one apart, or all ``slack`` times the mean."""
    if slack > 1:
        return [-int(-documents * slack // shards)] * shards
    return [documents // shards + (shard < documents % shards) for shard in range(shards)]


def deal(cells: list[tuple[int, int, int]], order: list[list[int]], room: list[int]) -> list[tuple]:
    """Place cells of ``(arc, place, documents)`` in queue order.

    Returns pieces ``(arc, place, first rank, end rank, shard, first slot)``.
    """
    left, used, pieces = list(room), [0] * len(room), []
    for arc, place, documents in sorted(cells, key=lambda cell: (cell[1], cell[0])):
        rank = 0
        for shard in order[arc]:
            take = min(documents - rank, left[shard])
            if take:
                pieces.append((arc, place, rank, rank + take, shard, used[shard]))
                left[shard] -= take
                used[shard] += take
                rank += take
            if rank == documents:
                break
    return pieces


def assign_shards(documents: DataFrame, key: Column, shards: int, slack: float = 1.0) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 in each shard) to ``documents``.

    With ``slack`` 1 the shards' counts are at most one apart; a higher value lets
    shards differ by that factor and moves fewer documents when shards are added.
    """
    spark = documents.sparkSession
    arcs, order = ring_arcs(shards)
    slot = F.shiftrightunsigned(F.xxhash64(F.lit("ring"), key), 64 - _SLOT_BITS).cast("int")
    rows = documents.withColumns({
        "__arc": F.get(F.split(F.lit(",".join(map(str, arcs))), ",").cast("array<int>"), slot),
        "__queue": F.xxhash64(F.lit("queue"), *[F.col(f"`{name}`") for name in documents.columns]),
    }).withColumn("__place", F.pmod("__queue", F.lit(QUEUE_PLACES)).cast("int"))
    cells = [tuple(row) for row in rows.groupBy("__arc", "__place").count().collect()]
    room = capacities(sum(cell[2] for cell in cells), shards, slack)
    pieces = spark.createDataFrame(
        deal(cells, order, room),
        "arc int, place int, first bigint, end bigint, shard int, first_slot bigint",
    )
    rank = F.row_number().over(Window.partitionBy("__arc", "__place").orderBy("__queue")) - 1
    ranked = rows.withColumn("__rank", rank)
    mine = (
        (F.col("__arc") == F.col("arc")) & (F.col("__place") == F.col("place"))
        & (F.col("__rank") >= F.col("first")) & (F.col("__rank") < F.col("end"))
    )
    return ranked.join(pieces, mine).select(
        *[ranked[f"`{name}`"] for name in documents.columns],
        "shard", (F.col("first_slot") + F.col("__rank") - F.col("first")).cast("bigint").alias("slot"),
    )
