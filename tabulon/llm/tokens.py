"""Token ids of whole texts, with the ids of common words kept by the worker.

A tokenizer whose file splits text at word borders before merging gives a word the
same ids wherever it stands. For such files the different words of a batch of plain Latin
texts are encoded once, cut by the file's own pattern; every other text, and every other
kind of tokenizer, is encoded as a whole by the library. Long texts are cut at white space,
so that a worker's memory depends neither on the length of a text nor on its words.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END_ID = 1
#: Characters of one piece of a text, and of the pieces whose words are looked up together.
PIECE_CHARS, BATCH_CHARS = 1 << 20, 1 << 21

#: Bytes of words whose ids are kept. The common ones come first; once full, others are encoded in each batch.
_KEPT_BYTES = 6 << 20
_POINTS = pa.array([".", ",", ";", ":", "!", "?", ")"])
#: Code points of plain Latin text. Lower case and white space mean the same to Python and
#: the library there, and no composed form exists. The rest of texts are encoded whole.
_PLAIN = [(0x09, 0x0A), (0x0D, 0x0D), (0x20, 0x7E), (0xA0, 0x24F), (0x2010, 0x2027), (0x20AC, 0x20AC)]
_SPECIAL_MARK = "<|"
_GAP = re.compile("[ \n]")
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_WORD_END = "</w>"


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self._whole = Tokenizer.from_file(path)
        self._known = _WordIds(pa.array([""]), np.zeros(0, np.uint32), np.zeros(1, np.int64))
        self._pattern = None
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
        normalizers = [n["type"] for n in (spec.get("normalizer") or {}).get("normalizers", [])]
        if (normalizers == _NORMALIZERS and [s["type"] for s in steps] == ["Split", "ByteLevel"]
                and steps[0]["behavior"] == "Removed" and steps[0]["invert"]
                and spec["model"].get("end_of_word_suffix") == _WORD_END):
            import regex

            self._pattern = regex.compile(steps[0]["pattern"]["Regex"])
            self._split = Tokenizer(self._whole.model)  # shares the model's memory
            self._split.pre_tokenizer = pre_tokenizers.Sequence([
                pre_tokenizers.WhitespaceSplit(),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ])
            self._split_ascii = Tokenizer(self._whole.model)  # its bytes stand for themselves
            self._split_ascii.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
            self._plain = np.zeros(0x110000, bool)
            for first, last in _PLAIN:
                self._plain[first:last + 1] = True
            self._ends = np.zeros(self._whole.get_vocab_size(), bool)
            self._ends[[i for token, i in self._whole.get_vocab().items() if token.endswith(_WORD_END)]] = True

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text without special tokens; a null text has none."""
        out: list[list[bytes]] = [[] for _ in texts]
        held: list[tuple[int, str]] = []
        chars = 0
        for i, text in enumerate(texts):
            for piece in self._pieces(text or ""):
                if chars + len(piece) > BATCH_CHARS:
                    self._encode_pieces(held, out)
                    held, chars = [], 0
                held.append((i, piece))
                chars += len(piece)
        self._encode_pieces(held, out)
        return [b"".join(ids) for ids in out]

    def _pieces(self, text: str) -> Iterator[str]:
        """The text, cut before white space where it is long and the tokenizer does not look across that."""
        at = 0
        while self._pattern is not None and len(text) - at > PIECE_CHARS and (gap := _GAP.search(text, at + PIECE_CHARS)):
            yield text[at:gap.start()]
            at = gap.start()
        yield text[at:]

    def _encode_pieces(self, pieces: list[tuple[int, str]], out: list[list[bytes]]) -> None:
        plain = [bool(piece) and self._is_plain(piece) for _, piece in pieces]
        words = iter(self._encode_plain([piece for (_, piece), is_plain in zip(pieces, plain) if is_plain]))
        for (i, piece), is_plain in zip(pieces, plain):
            out[i].append(next(words) if is_plain else self._encode_whole(piece))

    def _encode_whole(self, text: str) -> bytes:
        return np.array(self._whole.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _is_plain(self, text: str) -> bool:
        if self._pattern is None or _SPECIAL_MARK in text:
            return False
        return bool(self._plain[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")].all())

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        """Encode every different part of every different word once and lay out the ids by the places of the words."""
        if not texts:
            return []
        words = pc.utf8_split_whitespace(pa.array([text.lower() for text in texts]))
        coded = words.flatten().dictionary_encode()
        parts = self._parts(coded.dictionary)
        coded_parts = parts.flatten().dictionary_encode()
        ids, ends = self._part_ids(coded_parts.dictionary).of(coded_parts.indices.to_numpy())
        by_word = _WordIds(coded.dictionary, ids, np.diff(ends[parts.offsets.to_numpy()]))
        ids, ends = by_word.of(coded.indices.to_numpy())
        data, borders = ids.tobytes(), (4 * ends[words.offsets.to_numpy()]).tolist()
        return [data[a:b] for a, b in zip(borders, borders[1:])]

    def _parts(self, words: pa.StringArray) -> pa.ListArray:
        """Each word as the parts that the tokenizer sees: most are letters alone, or letters and a point."""
        stem, last = pc.utf8_slice_codeunits(words, 0, -1), pc.utf8_slice_codeunits(words, -1)
        letters = pc.utf8_is_alpha(words)
        pointed = pc.and_(pc.utf8_is_alpha(stem), pc.is_in(last, _POINTS))
        spaced = pc.if_else(letters, words, pc.binary_join_element_wise(stem, last, " "))
        others = pc.invert(pc.or_(letters, pointed))
        cut = [" ".join(self._pattern.findall(word)) for word in words.filter(others).to_pylist()]
        return pc.split_pattern(pc.replace_with_mask(spaced, others, pa.array(cut, pa.string())), " ")

    def _part_ids(self, parts: pa.StringArray) -> _WordIds:
        known = self._known
        at = pc.fill_null(pc.index_in(parts, known.words), -1).to_numpy().copy()
        is_ascii = pc.string_is_ascii(parts).to_numpy(zero_copy_only=False)
        for split, kind in ((self._split_ascii, is_ascii), (self._split, ~is_ascii)):
            places = np.flatnonzero((at < 0) & kind)
            if len(places):
                new = parts.take(pa.array(places))
                ids = np.array(split.encode_batch_fast([" ".join(new.to_pylist())], add_special_tokens=False)[0].ids, np.uint32)
                ends = np.flatnonzero(self._ends[ids]) + 1
                at[places] = len(known.words) + np.arange(len(places))
                known = _WordIds(pa.concat_arrays([known.words, new]), np.concatenate([known.ids, ids]),
                                 np.concatenate([known.sizes, np.diff(ends, prepend=0)]))
        if known.words.nbytes <= _KEPT_BYTES:
            self._known = known
        return _WordIds(parts, known.ids, known.sizes[at], known.starts[at])


class _WordIds:
    """The ids of words one after the other, with the number of ids that each word has."""

    def __init__(self, words: pa.StringArray, ids: np.ndarray, sizes: np.ndarray, starts: np.ndarray | None = None):
        self.words, self.ids, self.sizes = words, ids, sizes
        self.starts = np.cumsum(sizes) - sizes if starts is None else starts

    def of(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words at ``places``, and the borders between them."""
        sizes = self.sizes[places]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.repeat(self.starts[places] - ends[:-1], sizes) + np.arange(ends[-1])], ends


def text_batches(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BATCH_CHARS`` bytes of text; a longer text is a batch of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(sizes + 1)
        at = 0
        while at < len(batch):
            end = int(np.searchsorted(ends, ends[at] - sizes[at] + BATCH_CHARS))
            yield batch.slice(at, max(1, end - at))
            at = max(at + 1, end)


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file; kept for its next tasks."""
    return TextEncoder(path)
