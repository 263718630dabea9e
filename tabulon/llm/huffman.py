"""Canonical Huffman codes of bounded length for numpy arrays of symbols.

Each message starts at a full byte. Marks give the bit where every ``STRIDE``-th symbol
of a message begins, so that all stretches between marks are decoded side by side.
"""

from __future__ import annotations

import numpy as np

LONGEST_CODE = 18
STRIDE = 256


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code length of each symbol under the limit (package-merge); 0 if it never occurs."""
    symbols = np.flatnonzero(counts)
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    lengths = np.zeros(len(counts), np.uint8)
    if len(symbols) < 2:
        lengths[symbols] = 1
        return lengths
    weights = counts[symbols].astype(np.int64)
    merged, levels = weights, [np.ones(len(weights), bool)]
    for _ in range(longest - 1):
        packages = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([weights, packages])
        order = np.argsort(both, kind="stable")
        merged = both[order]
        levels.append(order < len(weights))
    chosen = 2 * len(weights) - 2
    for single in reversed(levels):
        singles = int(single[:chosen].sum())
        lengths[symbols[:singles]] += 1
        chosen = 2 * (chosen - singles)
    return lengths


class Codebook:
    """The canonical code that belongs to an array of code lengths."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        used = np.flatnonzero(self.lengths)
        self.order = used[np.argsort(self.lengths[used], kind="stable")]
        self.longest = int(self.lengths.max(initial=1))
        share = 1 << (self.longest - self.lengths[self.order])
        self.codes = np.zeros(len(lengths), np.int64)
        self.codes[self.order] = (np.cumsum(share) - share) >> (self.longest - self.lengths[self.order])
        self._share = share

    def encode(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        """Code messages that lie one after another in ``symbols``: their bits and their marks."""
        length = self.lengths[symbols]
        ends = np.cumsum(sizes)
        bit = np.concatenate([[0], np.cumsum(length)])
        starts = bit[ends - sizes]
        n_bytes = -(-(bit[ends] - starts) // 8)
        first_byte = np.cumsum(n_bytes) - n_bytes
        inside = bit[:-1] - np.repeat(starts, sizes)
        at = inside + np.repeat(first_byte * 8, sizes)
        word, shifted = at >> 5, self.codes[symbols] << (64 - length - (at & 31)).astype(np.int64)
        shifted = shifted.view(np.uint64)
        n_words = int(n_bytes.sum()) // 4 + 2
        words = np.bincount(word, (shifted >> np.uint64(32)).astype(float), n_words + 1)
        words += np.bincount(word + 1, (shifted & np.uint64(0xFFFFFFFF)).astype(float), n_words + 1)
        data = words.astype(">u4").tobytes()
        place = np.arange(len(symbols)) - np.repeat(ends - sizes, sizes)
        marked = np.flatnonzero((place % STRIDE == 0) & (place > 0))
        marks = inside[marked].astype("<u8").tobytes()
        n_marks = np.maximum(sizes - 1, 0) // STRIDE
        last_mark = np.cumsum(n_marks)
        return (
            [data[a:a + n] for a, n in zip(first_byte.tolist(), n_bytes.tolist())],
            [marks[a * 8:b * 8] for a, b in zip((last_mark - n_marks).tolist(), last_mark.tolist())],
        )

    def decode(self, data: bytes, sizes: np.ndarray, n_bytes: np.ndarray, marks: np.ndarray) -> np.ndarray:
        """The symbols of messages that lie one after another in ``data``."""
        table = np.repeat(self.order.astype(np.uint32), self._share)
        raw = np.frombuffer(data + bytes(8), np.uint8).astype(np.uint32)
        window = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
        n_lanes = -(-sizes // STRIDE)
        message = np.repeat(np.arange(len(sizes)), n_lanes)
        lane = np.arange(len(message)) - np.repeat(np.cumsum(n_lanes) - n_lanes, n_lanes)
        at = ((np.cumsum(n_bytes) - n_bytes) * 8)[message]
        at[lane > 0] += marks.astype(np.int64)
        left = np.minimum(sizes[message] - lane * STRIDE, STRIDE)
        place = (np.cumsum(sizes) - sizes)[message] + lane * STRIDE
        out = np.zeros(int(sizes.sum()), np.uint32)
        order = np.argsort(-left, kind="stable")
        at, place, left = at[order], place[order], left[order]
        active = np.searchsorted(-left, -np.arange(STRIDE), side="left")
        length, shift = self.lengths, np.uint32(32 - self.longest)
        for step in range(STRIDE):
            n = active[step]
            if not n:
                break
            bits = (window[at[:n] >> 3] << (at[:n] & 7).astype(np.uint32)) >> shift
            found = table[np.minimum(bits, len(table) - 1)]
            out[place[:n] + step] = found
            at[:n] += length[found]
        return out
