"""Exact highest inner products by reading sorted lists without random access.

Vectors are dealt to shards. A shard keeps one list per component, sorted by value. A
query reads all lists in step, from the end that its own component favours. What it has
read of a vector gives a lower and an upper bound of the vector's score: components not
yet read lie between the list's last value read and its far end. Reading stops when no
vector outside the best few can still reach them, and only those few are scored in full.
Bounds of a block of queries against a shard are two matrix products.

Defined results: vectors that are null, empty, or hold a null or non-finite component
take no part. A query never meets a row with its own id. Equal scores go to the smaller
id. With fewer candidates than asked for, all are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.session import ship_package
from tabulon.sources.staging import staged

SHARD_VECTORS = 8192
BLOCK_QUERIES = 1024

_DEPTHS = (0.5, 0.75, 0.9, 1.0)
_FEW = 8


def usable(vector: str) -> "F.Column":
    """Whether every component of a vector is a finite number."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def packed(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Rows of ``id`` and ``vector`` as blocks of about ``rows``: ``block``, ``width``, ``ids``, ``values``."""
    blocks = max(1, -(-vectors.count() // rows))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = TaskContext.get().partitionId(), {}
        for batch in batches:
            sizes = np.diff(batch["vector"].offsets.to_numpy())
            ids, flat = batch["id"].to_numpy(), batch["vector"].flatten().to_numpy()
            for width in np.unique(sizes):
                mine = sizes == width
                held.setdefault(int(width), []).append((ids[mine], flat[np.repeat(mine, sizes)].reshape(-1, width)))
        for width, parts in held.items():
            ids, values = (np.concatenate(p) for p in zip(*parts))
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([block], pa.int32()), "width": pa.array([width], pa.int32()),
                "ids": [ids.astype("<i8").tobytes()], "values": [values.astype("<f8").tobytes()]})

    return staged(vectors.repartition(blocks).mapInArrow(
        pack, "block int, width int, ids binary, values binary"), name)


def top_scores(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best ``vectors`` for each of ``queries``, both of whole-numbered ``id`` and ``vector``.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``.
    """
    ship_package(vectors.sparkSession)
    shards = packed(vectors, SHARD_VECTORS, "score-shards")
    blocks = packed(queries, BLOCK_QUERIES, "score-queries")
    last = shards.agg(F.max("block")).first()[0] or 0
    # Every block of queries passes by every shard; a task holds one shard and a few blocks.
    asked = blocks.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(last)))).withColumn("asked", F.lit(True))
    met = shards.withColumn("asked", F.lit(False)).unionByName(asked).repartitionById(last + 1, F.col("block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, shard = None, ()
        for batch in batches:
            for row in range(batch.num_rows):
                width, is_asked, ids, values = (column[row].as_py() for column in batch.columns)
                vectors = np.frombuffer(ids, "<i8"), np.frombuffer(values, "<f8").reshape(-1, width)
                if not is_asked:
                    held, shard = width, vectors
                elif held == width:
                    yield from _search_shard(*shard, *vectors, k)

    found = met.sortWithinPartitions("width", "asked").select("width", "asked", "ids", "values").mapInArrow(
        search, "query_id bigint, id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")


def _search_shard(ids: np.ndarray, values: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    # Whole numbers of this size are exact in single precision too.
    small = np.abs(values).max() * max(1, np.abs(queries).max()) * values.shape[1] < 1 << 24
    kind = np.float32 if small else np.float64
    values, queries = values.astype(kind), queries.astype(kind)
    signed = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
    ascending = np.sort(values, axis=0)
    rank = np.argsort(np.argsort(values, axis=0, kind="stable"), axis=0)
    count, open_ = len(ids), np.arange(len(query_ids))
    for depth in _DEPTHS:
        read = min(count, max(k, int(count * depth)))
        high, low = rank >= count - read, rank < read
        most = np.hstack([np.where(high, values, ascending[count - read]), np.where(low, values, ascending[read - 1])])
        least = np.hstack([np.where(high, values, ascending[0]), np.where(low, values, ascending[-1])])
        own = query_ids[open_, None] == ids
        lower = signed[open_] @ least.T
        lower[own] = -np.inf
        bar = np.partition(lower, count - k, axis=1)[:, count - k] if count >= k else np.full(len(open_), -np.inf)
        can = (signed[open_] @ most.T >= bar[:, None]) & ~own
        ready = (can.sum(1) <= _FEW * k) | (read == count)
        at, candidates = np.nonzero(can[ready])
        asked = open_[ready][at]
        score = np.einsum("ij,ij->i", queries[asked], values[candidates])
        order = np.lexsort((ids[candidates], -score, asked))
        asked, candidates, score = asked[order], candidates[order], score[order]
        best = np.arange(len(asked)) - np.searchsorted(asked, asked) < k
        yield pa.RecordBatch.from_pydict({
            "query_id": query_ids[asked[best]], "id": ids[candidates[best]], "score": score[best].astype(np.int64)})
        open_ = open_[~ready]
        if not len(open_):
            return
