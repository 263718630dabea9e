"""Near-duplicate vectors by searching small-world graphs.

Vectors with the same label are compared. Equal vectors are one from the start. The
others are dealt to shards of bounded size, and each shard builds a navigable
small-world graph once. All vectors of a label search every shard of it. A beam is
widened while it is filled with links only, and for all queries of a block until an audit
passes: some of them are compared with the whole shard, and the search has to find their
nearest vectors, linked or not, and their links. Every link is confirmed by its cosine in double precision. Links
are counted where they are found; only those that join two groups are passed on.

Defined results: vectors that are null, zero, or hold a null or non-finite component, and
vectors without a label, are linked with nothing. Rows may repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.neighbor_graph import NeighborGraph
from tabulon.operators.components import connected_components
from tabulon.session import ship_package
from tabulon.sources.staging import staged

LEAST_COSINE = 0.98
SHARD_VECTORS = 8192
BEAM = 64

_AUDITED = 128
_LEAST_RECALL = 0.995
#: Share of the audited queries whose nearest vector must be found; it is far harder to find than a link.
_LEAST_NEAREST = 0.9


def near_duplicate_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
    least_cosine: float = LEAST_COSINE,
) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id``, the smallest id among linked vectors."""
    ship_package(vectors.sparkSession)
    rows = vectors.select(
        F.col(vec_id).cast("bigint").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"),
        F.col(label).alias("label"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("label").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0)
    # Adding zero turns -0.0 into 0.0, so that equal vectors are equal keys.
    rows = rows.withColumn("vector", F.when(usable, F.transform("vector", lambda x: x + F.lit(0.0))))
    distinct = staged(rows.where("vector is not null").groupBy("label", "vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    width = F.size("vector").alias("width")
    shards = distinct.groupBy("label", width).agg(F.ceil(F.count("*") / SHARD_VECTORS).cast("int").alias("shards"))
    dealt = distinct.withColumn("width", width).join(shards, ["label", "width"]).withColumn(
        "shard", F.pmod(F.xxhash64("vector"), F.col("shards")))
    label_type = rows.schema["label"].dataType.simpleString()
    graphs = staged(dealt.select("label", "width", "shard", "id", "copies", "vector").groupBy("label", "width", "shard").applyInArrow(
        _build_shard, f"label {label_type}, width int, shard bigint, ids binary, copies binary, vectors binary, graph binary"), "graphs")
    asked = graphs.select("label", "width", F.col("ids").alias("asked_ids"), F.col("vectors").alias("asked_vectors"))
    pairs = graphs.join(asked, ["label", "width"]).select("width", "ids", "copies", "vectors", "graph", "asked_ids", "asked_vectors")
    found = staged(pairs.repartition(F.xxhash64("ids", "asked_ids")).mapInArrow(
        _searcher(least_cosine), "id bigint, links bigint, other bigint"), "vector-links")
    groups = connected_components(found.where("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b")))
    counted = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = distinct.join(counted, "id").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "label", "vector", (F.col("links") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    return rows.join(named, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))


def _build_shard(key: tuple, table: pa.Table) -> pa.Table:
    order = np.argsort(table["id"].to_numpy(), kind="stable")
    vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(order), -1)[order]
    # Scaling by the largest component first keeps very large and very small vectors finite.
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = np.stack(NeighborGraph(vectors).layers)
    return pa.table({
        "label": table["label"][:1], "width": table["width"][:1], "shard": table["shard"][:1],
        "ids": [table["id"].to_numpy()[order].astype("<i8").tobytes()],
        "copies": [table["copies"].to_numpy()[order].astype("<i8").tobytes()],
        "vectors": [vectors.astype("<f8").tobytes()], "graph": [graph.astype("<i4").tobytes()]})


def _searcher(least_cosine: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                width, *data = (column[row].as_py() for column in batch.columns)
                ids, copies, vectors, links, asked_ids, asked = (
                    np.frombuffer(part, kind) for part, kind in zip(data, ("<i8", "<i8", "<f8", "<i4", "<i8", "<f8")))
                graph = NeighborGraph(vectors.reshape(-1, width), links)
                at, to = shard_links(graph, vectors.reshape(-1, width), asked.reshape(-1, width), least_cosine,
                                     own=np.array_equal(ids, asked_ids))
                total = np.bincount(at, copies[to], len(asked_ids)).astype(np.int64)
                joins = spanning_pairs(asked_ids[at], ids[to])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([asked_ids, joins[:, 0]])),
                    pa.array(np.concatenate([total, np.zeros(len(joins), np.int64)])),
                    pa.array(np.concatenate([np.zeros(len(asked_ids), np.int64), joins[:, 1]]),
                             mask=np.arange(len(asked_ids) + len(joins)) < len(asked_ids)),
                ], names=["id", "links", "other"])
    return search


def shard_links(graph: NeighborGraph, vectors: np.ndarray, asked: np.ndarray, least: float,
                own: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a query and a shard's vector that the searches find and the cosine confirms.

    ``own`` says that the shard asks for its own vectors; each is then linked with itself.
    """
    audited = np.unique(np.linspace(0, len(asked) - 1, _AUDITED).astype(int))
    cosines = asked[audited] @ vectors.T
    truth = cosines >= least
    beam = _beam_for_nearest(graph, asked, audited, cosines, own)
    while True:
        at, to = _search_widening(graph, vectors, asked, least, beam)
        found = np.zeros(truth.shape, bool)
        place = np.searchsorted(audited, at)
        place[place == len(audited)] = 0
        mine = audited[place] == at
        found[place[mine], to[mine]] = True
        if beam == len(vectors) or (found & truth).sum() >= _LEAST_RECALL * truth.sum():
            missed = np.setdiff1d(np.arange(len(asked)), at[at == to]) if own else np.zeros(0, int)
            return np.concatenate([at, missed]), np.concatenate([to, missed])
        beam = min(2 * beam, len(vectors))


def _beam_for_nearest(graph: NeighborGraph, asked: np.ndarray, audited: np.ndarray, cosines: np.ndarray, own: bool) -> int:
    """The first beam that finds the nearest vector, other than itself, of most audited queries."""
    beam, itself = min(BEAM, len(graph.vectors) - 1), audited[:, None] if own else -1
    nearest = np.where(np.arange(cosines.shape[1]) == itself, -np.inf, cosines).max(1)
    while beam < cosines.shape[1]:
        ids, near = graph.search(asked[audited], beam)
        if (np.where(ids == itself, -np.inf, near).max(1) >= nearest - 1e-5).mean() >= _LEAST_NEAREST:
            break
        beam = min(2 * beam, cosines.shape[1])
    return beam


def _search_widening(graph, vectors, asked, least, beam) -> tuple[np.ndarray, np.ndarray]:
    """Search with a beam that grows for the queries whose beam holds nothing but links."""
    queries, at, to = np.arange(len(asked)), [], []
    while len(queries):
        found, near = graph.search(asked[queries], beam)
        full = (near[:, -1] >= least) & (beam < len(vectors))
        row, column = np.nonzero((near >= least - 1e-4) & ~full[:, None])
        candidates = found[row, column]
        for first in range(0, len(row), 1 << 16):
            part = slice(first, first + (1 << 16))
            a, b = queries[row[part]], candidates[part]
            sure = np.einsum("nd,nd->n", asked[a], vectors[b]) >= least
            at.append(a[sure])
            to.append(b[sure])
        queries, beam = queries[full], min(4 * beam, len(vectors))
    return np.concatenate([*at, np.zeros(0, int)]), np.concatenate([*to, np.zeros(0, int)])


def spanning_pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Pairs that join the same groups as all pairs of ``a`` and ``b``: each node with its group's smallest."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return np.column_stack([nodes[moved], nodes[root[moved]]])
