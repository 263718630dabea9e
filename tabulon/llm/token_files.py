"""Compressed files of token ids in the order of the documents' ids.

The ids of all documents are counted, and a canonical Huffman code of bounded length is
built from the counts: a table as large as the vocabulary, whatever the amount of text.
A file set has two Parquet tables. ``codes`` holds the code length of every id, which
is all a canonical code needs. ``blocks`` holds blocks of coded documents in ascending
order of ``part`` and ``block``; each block can be read by itself, and its marks give
bits at which decoding can start.

Defined results: a null or empty text is the end id alone. A null document id comes
first. Rows that repeat are written as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.llm.huffman import Codebook, code_lengths
from tabulon.llm.tokens import END_ID, text_batches, text_encoder
from tabulon.session import ship_package
from tabulon.sources.staging import staged

BLOCK_TOKENS = 1 << 18
#: Documents in one range of ids, which one task sorts.
PART_DOCUMENTS = 20_000


def write_documents(
    documents: DataFrame, path: str, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
) -> None:
    """Encode every text, append the end id, and write all ids below ``path``."""
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    encoded = staged(_encoded(rows, tokenizer), "token-ids")
    ids = encoded.where("ids is not null").select("doc_id", "ids")
    counts = encoded.where("uses is not null").select(F.explode("uses").alias("id", "uses"))
    used = counts.groupBy("id").agg(F.sum("uses").alias("uses")).toPandas()
    totals = np.zeros(int(used["id"].max()) + 1 if len(used) else 1, np.int64)
    totals[used["id"]] = used["uses"]
    lengths = code_lengths(totals)
    spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths) if n], "id int, length int") \
        .coalesce(1).write.parquet(f"{path}/codes")
    bounds = _range_bounds(rows)
    coded = ids.mapInArrow(_coder(Codebook(lengths), bounds), _CODED)
    blocks = coded.repartition(len(bounds) + 1, "part").sortWithinPartitions("part", F.asc_nulls_first("doc_id"), "bits")
    blocks.mapInArrow(_join_blocks, _BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files: ``doc_id``, ``start``, ``n_tokens`` and its ``ids`` (little-endian, 32 bits)."""
    ship_package(spark)
    codes = spark.read.parquet(f"{path}/codes").toPandas()
    lengths = np.zeros(int(codes["id"].max()) + 1 if len(codes) else 1, np.uint8)
    lengths[codes["id"]] = codes["length"]
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    parts = sorted(tuple(row) for row in blocks.groupBy("part").agg(F.sum("tokens")).collect())
    starts = spark.createDataFrame(
        list(zip([part for part, _ in parts], accumulate((n for _, n in parts), initial=0))), "part int, part_start bigint")
    before = F.sum("tokens").over(Window.partitionBy("part").orderBy("block")) - F.col("tokens")
    places = blocks.select("part", "block", before.alias("before")).join(starts, "part")
    placed = blocks.join(places.select("part", "block", (F.col("part_start") + F.col("before")).alias("start")), ["part", "block"])
    return placed.select("start", "doc_ids", "sizes", "byte_sizes", "marks", "bits").mapInArrow(
        _decoder(lengths), "doc_id bigint, start bigint, n_tokens bigint, ids binary")


_ENCODED = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("uses", pa.map_(pa.int32(), pa.int64()))])


def _encoded(rows: DataFrame, tokenizer: str) -> DataFrame:
    """The ids of every document, and one more row per task that says how often it used each id."""
    end = np.array([END_ID], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        totals = np.zeros(1, np.int64)
        for part in text_batches(batches):
            ids = [found + end for found in encoder.encode(part["text"].to_pylist())]
            uses = np.bincount(np.frombuffer(b"".join(ids), "<u4"), minlength=len(totals))
            uses[:len(totals)] += totals
            totals = uses
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(map(_narrow, ids), pa.binary()), pa.nulls(len(ids), _ENCODED.field("uses").type)],
                schema=_ENCODED)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pylist(
            [{"doc_id": None, "ids": None, "uses": list(zip(used.tolist(), totals[used].tolist()))}], _ENCODED)

    return rows.mapInArrow(encode, "doc_id bigint, ids binary, uses map<int, bigint>")


def _narrow(ids: bytes) -> bytes:
    """Ids as two planes of 16 bits; the upper one is left out while it is all zero."""
    low, high = np.frombuffer(ids, "<u2").reshape(-1, 2).T
    return low.tobytes() + (b"\1" + high.tobytes() if high.any() else b"")


def _wide(planes: bytes) -> np.ndarray:
    if len(planes) % 2 == 0:
        return np.frombuffer(planes, "<u2").astype(np.int64)
    half = len(planes) // 2
    return np.frombuffer(planes[:half], "<u2") + (np.frombuffer(planes[half + 1:], "<u2").astype(np.int64) << 16)


def _range_bounds(rows: DataFrame) -> list[int]:
    """Document ids that cut the table into ranges of about ``PART_DOCUMENTS``."""
    parts = -(-rows.count() // PART_DOCUMENTS)
    if parts < 2:
        return []
    shares = [i / parts for i in range(1, parts)]
    bounds = rows.agg(F.percentile_approx("doc_id", shares, 100 * parts)).first()[0] or []
    return sorted(set(bounds))


_CODED = "part int, doc_id bigint, size bigint, bits binary, marks binary"
_BLOCKS = ("part int, block int, tokens bigint, doc_ids array<bigint>, sizes array<bigint>, "
           "byte_sizes array<bigint>, marks binary, bits binary")


def _coder(book: Codebook, bounds: list[int]):
    edges = np.array(bounds, np.int64)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_encoder.cache_clear()  # all texts are encoded; the words' memory is free for what follows
        for part in text_batches(batches, "ids"):
            ids = [_wide(planes) for planes in part["ids"].to_pylist()]
            sizes = np.array([len(found) for found in ids])
            bits, marks = book.encode(np.concatenate(ids), sizes)
            keys = pc.fill_null(part["doc_id"], np.iinfo(np.int64).min).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.searchsorted(edges, keys), pa.int32()), part["doc_id"], pa.array(sizes, pa.int64()),
                 pa.array(bits, pa.binary()), pa.array(marks, pa.binary())],
                names=["part", "doc_id", "size", "bits", "marks"])
    return code


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join coded documents, sorted within each part, to blocks of about ``BLOCK_TOKENS``."""
    part, block, held, tokens = None, 0, [], 0
    schema = pa.schema([
        ("part", pa.int32()), ("block", pa.int32()), ("tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
        ("sizes", pa.list_(pa.int64())), ("byte_sizes", pa.list_(pa.int64())), ("marks", pa.binary()), ("bits", pa.binary())])

    def joined() -> pa.RecordBatch:
        keys, sizes, bits, marks = zip(*held)
        return pa.RecordBatch.from_pylist([{
            "part": part, "block": block, "tokens": tokens, "doc_ids": keys, "sizes": sizes,
            "byte_sizes": [len(b) for b in bits], "marks": b"".join(marks), "bits": b"".join(bits)}], schema)

    for batch in batches:
        for row in zip(*[column.to_pylist() for column in batch.columns]):
            if held and (row[0] != part or tokens >= BLOCK_TOKENS):
                yield joined()
                block, held, tokens = (block + 1 if row[0] == part else 0), [], 0
            part = row[0]
            held.append((row[1], row[2], row[3], row[4]))
            tokens += row[2]
    if held:
        yield joined()


def _decoder(lengths: np.ndarray):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(lengths)
        for batch in batches:
            for row in range(len(batch)):
                start, keys, sizes, n_bytes, marks, bits = (column[row].as_py() for column in batch.columns)
                sizes = np.array(sizes)
                ids = book.decode(bits, sizes, np.array(n_bytes), np.frombuffer(marks, "<u8")).astype("<u4").tobytes()
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(start + ends - sizes), pa.array(sizes, pa.int64()),
                     pa.array([ids[4 * (end - size):4 * end] for end, size in zip(ends.tolist(), sizes.tolist())], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])
    return decode
