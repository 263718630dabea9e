"""Pack documents into as few token sequences of a fixed length as possible.

Documents are dealt to partitions by hash and each partition packs its own by
best-fit decreasing: the longest piece first, each into the fullest sequence that has
room. A lower bound from dual feasible functions then shows how many sequences the
partition needs at least. Where the bound is met, only the emptiest sequence is
unpacked; elsewhere every sequence with a gap is. These documents are dealt anew, so
that partitions exchange what they could not fit, and packed again, until one
partition holds the rest.

Defined results: a null or empty text is one piece that holds the end id alone. Rows
may repeat; every row is packed. An empty table gives no sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.tokens import END_ID, text_batches, text_encoder
from tabulon.session import ship_package
from tabulon.sources.staging import staged

SEQUENCE_TOKENS = 4096
PARTITION_PIECES = 50_000

_ROUNDS = 8


def token_pieces(
    documents: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """The token ids of every document with an end id, cut into pieces only where it is too long."""
    ship_package(documents.sparkSession)
    rows = documents.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for part in text_batches(batches):
            found = []
            for key, ids in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"].to_pylist())):
                ids += end
                for piece, first in enumerate(range(0, len(ids), tokens * 4)):
                    data = ids[first:first + tokens * 4]
                    found.append((key, piece, first // 4, len(data) // 4, zlib.crc32(data)))
            columns = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return rows.mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that ``lengths`` need.

    For each limit ``k`` a piece longer than ``capacity - k`` counts as a full sequence and
    one shorter than ``k`` as nothing; no packing can then beat the sum. ``k = 0`` is the
    plain sum of lengths.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    number, tokens = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    k = np.arange(capacity // 2 + 1)
    below = np.where(k > 0, tokens[k - 1], 0)
    sums = (number[-1] - number[capacity - k]) * capacity + tokens[capacity - k] - below
    return int(-(-sums.max() // capacity)) if len(lengths) else 0


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: the sequence and offset of each piece, and each sequence's fill."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    fill: list[int] = []
    with_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    gaps = 0  # bit g is set while some sequence has a gap of g tokens
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        room = gaps >> length
        if room:
            gap = length + (room & -room).bit_length() - 1
            chosen = with_gap[gap].pop()
            if not with_gap[gap]:
                gaps ^= 1 << gap
        else:
            gap, chosen = capacity, len(fill)
            fill.append(0)
        sequence[item], offset[item] = chosen, fill[chosen]
        fill[chosen] += length
        if gap > length:
            with_gap[gap - length].append(chosen)
            gaps |= 1 << (gap - length)
    return sequence, offset, np.array(fill, np.int64)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, partition_pieces: int = PARTITION_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, whose ``length`` is from 1 to ``capacity``."""
    ship_package(pieces.sparkSession)
    names = pieces.columns
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields]
                       + ["sequence_id bigint", "offset bigint", "packed boolean"])
    done, rest, before = [], pieces, None
    for turn in range(_ROUNDS):
        count = rest.count()
        parts = max(1, -(-count // partition_pieces))
        last = parts == 1 or turn == _ROUNDS - 1 or count == before
        before = count

        part = F.pmod(F.xxhash64(F.lit(turn), *[F.col(f"`{name}`") for name in names]), F.lit(parts))
        result = staged(rest.withColumn("__part", part).groupBy("__part").applyInArrow(_part_packer(capacity, turn, last), schema), "packed")
        done.append(result.where("packed").drop("packed"))
        if last:
            break
        rest = result.where("not packed").select(*names)
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def _part_packer(capacity: int, turn: int, last: bool):
    """Packs one partition and marks the pieces whose sequence is final."""
    def pack_part(key: tuple, table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        sequence, offset, fill = best_fit(lengths, capacity)
        final = (fill == capacity) | last
        if len(fill) == fewest_sequences(lengths, capacity):
            final |= np.arange(len(fill)) != fill.argmin()
        first = (turn << 58) + (key[0].as_py() << 26)
        return (
            table.drop_columns(["__part"]).append_column("sequence_id", pa.array(first + sequence))
            .append_column("offset", pa.array(offset)).append_column("packed", pa.array(final[sequence]))
        )
    return pack_part
