"""Near-duplicate documents by bottom-k sketches of their word shingles.

Every shingle gets one hash, and the ``SKETCH`` smallest hashes of a document are its
sketch. Two documents that share most shingles share most of their sketches:

1. Documents with equal shingle sets are one set from here on, however many there are.
2. Sketch values that occur in one set only link nothing and are dropped. A set keeps
   taking part while enough of its sketch is left to belong to a near duplicate.
3. Its smallest remaining values put it on inverted lists. Lists with equal members are
   read once. A long list is dealt into blocks, twice, and the sets of a block meet. That joins
   the copies of one text, however many, to one group. Only sets outside the largest group
   of a long list then meet the sets of its other blocks.
4. On a list, the sketch of the union of two sets estimates their similarity and
   dismisses most pairs. What is left is decided by the full sets. Only links that join
   two groups are passed on, so a list of ``n`` copies yields ``n - 1`` links.
5. Linked sets are joined to components.

Defined results: a text with fewer words than a shingle is one shingle of all its words.
Null texts and texts without words have no shingles and are linked with nothing. Rows
may repeat; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.operators.components import connected_components
from tabulon.session import ship_package
from tabulon.sources.staging import staged

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
SKETCH = 32

#: A near duplicate shares about 80 percent of its sketch; under this share it is not looked at.
_LEAST_SHARED = 0.4
#: Inverted lists a set is put on. Near duplicates miss each other on all with odds of about 0.2^8.
_LISTS = 8
_BLOCK_SETS = 2000
_BLOCK_SHINGLES = 4_000_000
_BATCH_BYTES = 1 << 22
#: Values compared for an estimate, and how far below the limit it may be (over four deviations).
_ESTIMATE = 128
_MARGIN = 0.16


def near_duplicates(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
    least_percent: int = LEAST_PERCENT,
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id among linked documents."""
    ship_package(documents.sparkSession)
    rows = documents.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    sketches = staged(rows.mapInArrow(_sketcher(words), _SKETCHES), "sketches")
    sets = staged(
        sketches.where("n_shingles > 0").groupBy("set").agg(
            F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")),
        "shingle-sets")
    lists = staged(_lists(sets), "inverted-lists")
    full = staged(_full_sets(rows, sets, lists, words), "full-sets")
    groups = connected_components(_links(_blocks(lists), full, least_percent))
    if not lists.where("blocks > 1").isEmpty():
        groups = staged(groups, "groups-within-blocks")
        across = _links(_blocks_across(lists, groups), full, least_percent)
        groups = connected_components(across.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    grouped = sets.select("set", "first_id").join(groups.withColumnRenamed("node", "set"), "set")
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("group_id"))
    found = grouped.join(smallest, "component").select("set", "group_id")
    named = staged(sets.select("set", "first_id").join(found, "set", "left").select(
        "set", F.coalesce("group_id", "first_id").alias("group_id")), "set-groups")
    return sketches.select("doc_id", "n_shingles", "set").join(named, "set", "left").select(
        "doc_id", "n_shingles", F.coalesce("group_id", "doc_id").alias("component_id"))


def _lists(sets: DataFrame) -> DataFrame:
    """Which sets are on which inverted list (``value``, ``set``), and the ``blocks`` it needs."""
    retained = sets.select("set", "n_shingles", F.explode("sketch").alias("value"))
    shared = retained.groupBy("value").count().where("count > 1").select("value")
    enough = F.size("values") >= F.ceil(F.least("n_shingles", F.lit(SKETCH)) * _LEAST_SHARED)
    listed = staged(
        retained.join(shared, "value").groupBy("set", "n_shingles").agg(F.sort_array(F.collect_list("value")).alias("values"))
        .where(enough).select("set", "n_shingles", F.explode(F.slice("values", 1, _LISTS)).alias("value")), "listed-sets")
    lists = (
        listed.groupBy("value").agg(
            F.count("*").alias("sets"), F.sum("n_shingles").alias("shingles"),
            F.bit_xor(F.xxhash64("set")).alias("mark"), F.bit_xor(F.xxhash64("set", F.lit(1))).alias("mark2"))
        .where("sets > 1").groupBy("sets", "shingles", "mark", "mark2").agg(F.min("value").alias("value"))
    )
    blocks = F.ceil(F.greatest(F.col("sets") / _BLOCK_SETS, F.col("shingles") / _BLOCK_SHINGLES)).cast("int")
    return listed.join(lists.select("value", blocks.alias("blocks")), "value").select("value", "set", "blocks")


def _dealt(blocks: str, turn: Column) -> Column:
    """A block by the hash of the set; every ``turn`` deals differently."""
    return F.pmod(F.xxhash64("set", turn), F.col(blocks)).cast("int")


def _blocks(lists: DataFrame) -> DataFrame:
    """Every set in one block of each of its lists, or in two if the list has several."""
    turns = F.sequence(F.lit(0), F.when(F.col("blocks") > 1, 1).otherwise(0))
    dealt = lists.select("value", "set", "blocks", F.explode(turns).alias("part"))
    return dealt.select("value", "part", _dealt("blocks", F.col("part")).alias("block"), "set", F.col("set").alias("group"))


def _blocks_across(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """The sets outside the largest group of a long list, in parts, with every block of that list."""
    known = groups.select(F.col("node").alias("set"), "component")
    members = staged(lists.where("blocks > 1").join(known, "set", "left").select(
        "value", "set", "blocks", F.coalesce("component", "set").alias("group")), "long-lists")
    largest = members.groupBy("value", "group").count().groupBy("value").agg(
        F.max_by("group", F.struct("count", "group")).alias("largest"),
        (1 - F.max("count") / F.sum("count")).alias("outside")).where("outside > 0")
    parted = members.join(largest, "value").withColumn("parts", F.ceil(F.col("outside") * F.col("blocks")).cast("int"))
    own = parted.select("*", _dealt("parts", F.lit(2)).alias("part"), _dealt("blocks", F.lit(3)).alias("block"))
    key = ["value", "part", "block", "set", "group"]
    everyone = own.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(key)
    others = F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block"))
    return everyone.unionByName(own.where(~F.col("group").eqNullSafe(F.col("largest"))).withColumn("block", F.explode(others)).select(key))


def _full_sets(rows: DataFrame, sets: DataFrame, lists: DataFrame, words: int) -> DataFrame:
    """All shingles of every set that is on a list."""
    wanted = sets.join(lists.select("set").distinct(), "set").select(F.col("first_id").alias("doc_id")).distinct()
    return rows.join(wanted, "doc_id").mapInArrow(_shingler(words), "set binary, shingles binary").dropDuplicates(["set"])


def _links(blocks: DataFrame, full: DataFrame, least_percent: int) -> DataFrame:
    """Links between similar sets of a block, as few as join its groups."""
    return blocks.join(full, "set").groupBy("value", "part", "block").applyInArrow(_linker(least_percent), "a binary, b binary")


_SKETCHES = "doc_id bigint, n_shingles bigint, set binary, sketch array<bigint>"
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word in lower-cased text."""
    letters = np.flatnonzero(~_SPACES[data])
    if not len(letters):
        return np.zeros(0, np.uint64), letters
    first = np.flatnonzero(np.diff(letters, prepend=-2) > 1)
    place = np.arange(len(letters)) - np.repeat(first, np.diff(first, append=len(letters)))
    powers = np.full(place.max() + 1, 0x9E3779B97F4A7C15, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    hashes = np.add.reduceat((data[letters].astype(np.uint64) + np.uint64(1)) * powers[place], first)
    return _mix(hashes), letters[first]


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    out: list[np.ndarray] = []
    at = 0
    while at < len(texts):
        parts, size = [], 0
        while at + len(parts) < len(texts) and (not parts or size < _BATCH_BYTES):
            parts.append((texts[at + len(parts)] or "").encode("utf-8", "surrogatepass").lower() + b"\n")
            size += len(parts[-1])
        hashes, starts = _word_hashes(np.frombuffer(b"".join(parts), np.uint8))
        ends = np.searchsorted(starts, np.cumsum([len(part) for part in parts]))
        shingles = hashes[:max(0, len(hashes) - words + 1)]
        for step in range(1, words):
            shingles = _mix(shingles + np.uint64(step)) + hashes[step:step + len(shingles)]
        shingles = _mix(shingles)
        first = 0
        for end in ends.tolist():
            if end - first >= words:
                out.append(np.unique(shingles[first:end - words + 1]))
            elif end > first:
                whole = np.uint64(end - first)
                for word in hashes[first:end]:
                    whole = _mix(np.array([whole]) + word)[0]
                out.append(np.array([whole]))
            else:
                out.append(np.zeros(0, np.uint64))
            first = end
        at += len(parts)
    return out


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _sketcher(words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                sets = shingle_sets(part["text"].to_pylist(), words)
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(map(_digest, sets), pa.binary()),
                    pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64())),
                ], names=["doc_id", "n_shingles", "set", "sketch"])
    return sketch


def _shingler(words: int):
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                sets = [s for s in shingle_sets(batch["text"].slice(at, 1000).to_pylist(), words) if len(s)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(map(_digest, sets), pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
                    names=["set", "shingles"])
    return shingle


def _linker(least_percent: int):
    def link(table: pa.Table) -> pa.Table:
        names = table["set"].to_pylist()
        groups = np.array(table["group"].combine_chunks().dictionary_encode().indices)
        pairs = spanning_links([np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()], least_percent, groups)
        return pa.table({"a": pa.array([names[a] for a, _ in pairs], pa.binary()),
                         "b": pa.array([names[b] for _, b in pairs], pa.binary())})
    return link


def spanning_links(sets: list[np.ndarray], least_percent: int, groups: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that join the same groups as all pairs with a similarity of ``least_percent`` or more.

    Sets of the same number in ``groups`` are known to belong together.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    kinds, codes, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.arange(_ESTIMATE)
    inside = place < sizes[:, None]
    sketch = np.where(inside, codes[np.minimum(starts[:, None] + place, len(codes) - 1)], len(kinds))
    # Beyond a full sketch nothing is known; a set that fits into its sketch is known entirely.
    reach = np.where(sizes > _ESTIMATE, sketch[:, -1], len(kinds) - 1)
    central = np.add.reduceat(uses[codes], starts) / sizes
    group = np.arange(len(sets)) if groups is None else groups.copy()
    waiting, links = np.ones(len(sets), bool), []
    marked = np.zeros(len(kinds) + 1, bool)
    for i in np.argsort(-central, kind="stable"):
        waiting[i] = False
        others = np.flatnonzero(waiting & (group != group[i]) & (np.minimum(sizes, sizes[i]) * 100
                                                                 >= np.maximum(sizes, sizes[i]) * least_percent))
        if not len(others):
            continue
        mine = codes[starts[i]:starts[i] + sizes[i]]
        marked[mine] = True
        limit = np.minimum(reach[i], reach[others])
        known = sketch[others] <= limit[:, None]
        common = (marked[sketch[others]] & known).sum(1)
        union = np.searchsorted(mine, limit, "right") + known.sum(1) - common
        others = others[common >= (least_percent / 100 - _MARGIN) * union]
        if len(others):
            lengths = sizes[others]
            first = np.cumsum(lengths) - lengths
            at = np.arange(lengths.sum()) + np.repeat(starts[others] - first, lengths)
            common = np.add.reduceat(marked[codes[at]].astype(np.int64), first)
            linked = others[common * 100 >= (sizes[i] + lengths - common) * least_percent]
            joined, which = np.unique(group[linked], return_index=True)
            links += [(int(i), int(j)) for j in linked[which]]
            group[np.isin(group, joined)] = group[i]
        marked[mine] = False
    return links
