"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are bound into
one vector: each letter's vector is rotated by its place and the three are multiplied.
The sum of a text's bound vectors is its profile; the sum of the profiles of a
language's texts is that language's prototype. A text gets the language whose
prototype has the largest cosine with its profile.

Profiles are sums, so texts of any length use a fixed amount of memory, and learning
is one aggregate. Prototypes are learned from at most ``texts_per_language`` labelled
texts of each language, chosen by a hash of their id.

Defined results: a text without a letter, or null, is ``und`` with score 0. Without
any labelled text everything is ``und``. Rows may repeat, and labels may be null.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.session import ship_package

UNDETERMINED = "und"
DIMENSIONS = 1024
TEXTS_PER_LANGUAGE = 2000
#: Prototypes are sent to every task, so the number of labels must be bounded.
MOST_LANGUAGES = 10_000

_SEED = 20_240
_LETTERS = 256
_BLOCK_TEXTS = 64
_BLOCK_LETTERS = 1 << 20
_SLICES = 8


@functools.lru_cache(maxsize=1)
def _letter_numbers() -> np.ndarray:
    """Letter number of every code point: 0 for all that is not a letter."""
    return np.array([1 + i % (_LETTERS - 1) if chr(i).isalpha() else 0 for i in range(0x110000)], np.uint8)


@functools.lru_cache(maxsize=4)
def _letter_vectors(dimensions: int) -> list[np.ndarray]:
    """The letters' random vectors, rotated for the first, second and third place."""
    vectors = np.random.default_rng(_SEED).choice(np.array([-1, 1], np.int8), (_LETTERS, dimensions))
    return [np.roll(vectors, place, axis=1) for place in (2, 1, 0)]


def _trigrams(text: str | None) -> np.ndarray:
    """Three letters in a row as one number each; a gap between words counts as one letter."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letters = np.concatenate([[0], _letter_numbers()[points], [0]]).astype(np.uint32)
    letters = letters[np.concatenate([[True], (letters[1:] != 0) | (letters[:-1] != 0)])]
    if len(letters) < 3:
        return np.zeros(0, np.uint32)
    return (letters[:-2] << 16) | (letters[1:-1] << 8) | letters[2:]


def profiles(texts: list[str | None], dimensions: int = DIMENSIONS) -> np.ndarray:
    """The profile of each text; all zeros for a text without a letter."""
    out = np.zeros((len(texts), dimensions), np.float32)
    rows, grams, letters = [], [], 0
    for row, text in enumerate(texts):
        found = _trigrams(text)
        for start in range(0, len(found), _BLOCK_LETTERS):
            part = found[start:start + _BLOCK_LETTERS]
            rows.append(row)
            grams.append(part)
            letters += len(part)
            if len(rows) == _BLOCK_TEXTS or letters >= _BLOCK_LETTERS:
                _bundle(out, rows, grams)
                rows, grams, letters = [], [], 0
    if rows:
        _bundle(out, rows, grams)
    return out


def _bundle(out: np.ndarray, rows: list[int], grams: list[np.ndarray]) -> None:
    """Add the bound vectors of each row's trigrams to its profile."""
    kinds, places = np.unique(np.concatenate(grams), return_inverse=True)
    first, second, third = _letter_vectors(out.shape[1])
    owner = np.repeat(np.arange(len(rows)), [len(g) for g in grams])
    counts = np.bincount(owner * len(kinds) + places, minlength=len(rows) * len(kinds))
    counts = counts.reshape(len(rows), len(kinds)).astype(np.float32)
    sums = np.zeros((len(rows), out.shape[1]), np.float32)
    for at in range(0, len(kinds), 4096):
        part = kinds[at:at + 4096]
        bound = first[part >> 16] * second[(part >> 8) & 255] * third[part & 255]
        sums += counts[:, at:at + 4096] @ bound.astype(np.float32)
    np.add.at(out, rows, sums)


def _unit(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, length, out=np.zeros_like(vectors), where=length > 0)


def learn_prototypes(
    labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
    texts_per_language: int = TEXTS_PER_LANGUAGE, dimensions: int = DIMENSIONS,
) -> dict[str, np.ndarray]:
    """Unit prototype of every language that labels a text with a letter."""
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().limit(MOST_LANGUAGES + 1).collect()}
    if len(sizes) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} distinct language labels")
    if not sizes:
        return {}
    shares = rows.sparkSession.createDataFrame(
        [(name, min(1.0, texts_per_language / size)) for name, size in sizes.items()], "lang string, share double")
    place = F.xxhash64(F.lit("learn"), "doc_id", "text")
    chosen = rows.join(F.broadcast(shares), "lang").where(
        F.shiftrightunsigned(place, 11).cast("double") / float(1 << 53) <= F.col("share"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch["lang"].to_pylist(), object)
            vectors = _unit(profiles(batch["text"].to_pylist(), dimensions))
            for name in set(names):
                sums[name] = sums.get(name, 0) + vectors[names == name].sum(0, dtype=np.float64)
        if sums:
            yield pa.RecordBatch.from_pydict({"lang": list(sums), "profile": [v.tolist() for v in sums.values()]})

    # A bounded number of texts per language is dealt to a bounded number of tasks.
    parts = (
        chosen.select("lang", "text").repartition(_SLICES, F.xxhash64("text"))
        .mapInArrow(add_up, "lang string, profile array<double>").collect()
    )
    sums: dict[str, np.ndarray] = {}
    for row in parts:
        sums[row["lang"]] = sums.get(row["lang"], 0) + np.array(row["profile"])
    return {name: _unit(v[None].astype(np.float32))[0] for name, v in sorted(sums.items()) if v.any()}


def predict_language(
    documents: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text",
    keep: dict[str, Column] | None = None,
) -> DataFrame:
    """``lang_pred`` and ``score`` for every row of ``documents``, after the columns in ``keep``."""
    ship_package(documents.sparkSession)
    names = [*prototypes, UNDETERMINED]
    dimensions = len(next(iter(prototypes.values()))) if prototypes else DIMENSIONS
    matrix = np.array([*prototypes.values(), np.zeros(dimensions)], np.float32).T
    rows = documents.select(F.col(text).alias("__text"), *[c.alias(name) for name, c in (keep or {}).items()])
    kept = [f for f in rows.schema.fields if f.name != "__text"]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["lang_pred string", "score double"])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = profiles(batch.column(0).to_pylist(), dimensions)
            cosines = _unit(found) @ matrix
            cosines[:, -1] = np.where(found.any(1), -2, 2)
            best = cosines.argmax(1)
            score = np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(float)
            score[best == len(names) - 1] = 0
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array([names[i] for i in best], pa.string()), pa.array(score)],
                names=[*[f.name for f in kept], "lang_pred", "score"])

    return rows.mapInArrow(predict, schema)
