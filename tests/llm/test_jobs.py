"""The jobs with their own settings over whole tables, against plain versions."""

import base64
import hashlib
import itertools
import zlib
from collections import Counter

import numpy as np
import pytest
from frames import data_dir
from tokenizers import Tokenizer

from tabulon.llm import jobs

WHITE_SPACE = " \t\n\x0b\f\r"


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


@pytest.fixture(scope="module")
def documents(spark, folder):
    return {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def vectors(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    return {r["vec_id"]: (np.array(r["embedding"], float), r["label"]) for r in rows
            if r["embedding"] and None not in r["embedding"] and np.isfinite(r["embedding"]).all()}, {r["vec_id"] for r in rows}


@pytest.fixture(scope="module")
def token_ids(documents):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    return {i: np.array([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1], "<u4") for i, r in documents.items()}


def groups(nodes, links):
    """The smallest member of each node's group."""
    group = {node: node for node in nodes}
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        if low != high:
            group = {node: low if g == high else g for node, g in group.items()}
    return group


def test_document_languages(spark, folder, documents):
    found = {r["doc_id"]: r for r in jobs.document_languages(spark, folder).collect()}
    assert found.keys() == documents.keys()
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r["score"] <= 1 for i, r in found.items())
    labelled = [i for i, r in found.items() if r["held_out"] and documents[i]["lang"] and any(c.isalpha() for c in documents[i]["text"] or "")]
    assert np.mean([found[i]["lang_pred"] == documents[i]["lang"] for i in labelled]) > 0.97
    assert all((r["lang_pred"] == "und") == (not any(c.isalpha() for c in documents[i]["text"] or "")) for i, r in found.items())


def test_duplicate_documents(spark, folder, documents):
    sets = {}
    for i, r in documents.items():
        words = "".join(c.lower() if "A" <= c <= "Z" else " " if c in WHITE_SPACE else c for c in r["text"] or "").split(" ")
        words = [word for word in words if word]
        sets[i] = {tuple(words[at:at + 4]) for at in range(max(1, len(words) - 3))} if words else set()
    holders = {}
    for i, shingles in sets.items():
        for shingle in shingles:
            holders.setdefault(shingle, []).append(i)
    shared = Counter(pair for held in holders.values() for pair in itertools.combinations(held, 2))
    links = [(a, b) for (a, b), n in shared.items() if 100 * n >= 80 * (len(sets[a]) + len(sets[b]) - n)]
    group = groups(sets, links)
    found = {r["doc_id"]: tuple(r)[1:4] for r in jobs.duplicate_documents(spark, folder).select("doc_id", "n_shingles", "component_id", "kept").collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_nearest_vectors(spark, folder, vectors):
    known, _ = vectors
    ids = np.array(sorted(known))
    steps = np.floor(64 * np.array([known[i][0] for i in ids])).astype(int)
    want = set()
    for at in np.flatnonzero(ids % 20 == 0):
        scores = sorted((-int(score), int(i)) for i, score in zip(ids, steps @ steps[at]) if i != ids[at])[:20]
        want |= {(int(ids[at]), rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in jobs.nearest_vectors(spark, folder).collect()} == want


def test_duplicate_vectors(spark, folder, vectors):
    known, every = vectors
    unit = {i: v / np.linalg.norm(v) for i, (v, label) in known.items() if label is not None and v.any()}
    links = [(a, b) for a, b in itertools.combinations(sorted(unit), 2) if known[a][1] == known[b][1] and unit[a] @ unit[b] >= 0.98]
    counts, group = Counter(itertools.chain(*links)), groups(every, links)
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in jobs.duplicate_vectors(spark, folder).collect()}
    assert found == {i: (counts[i], group[i], group[i] == i) for i in every}


def test_document_shards(spark, folder, documents):
    found = jobs.document_shards(spark, folder).collect()
    slots = {shard: [] for shard in range(24)}
    for r in found:
        text = (documents[r["doc_id"]]["text"] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"]) == (len(text) + 8, zlib.crc32(text), "rows")
        slots[r["shard"]].append(r["slot"])
    assert len(found) == len(documents) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(held) == list(range(len(held))) for held in slots.values())


def test_token_archive(spark, folder, token_ids):
    found = {r["doc_id"]: tuple(r)[1:] for r in jobs.token_archive(spark, folder).collect()}
    start, want = 0, {}
    for i in sorted(token_ids):
        want[i] = (start, len(token_ids[i]), zlib.crc32(token_ids[i].tobytes()))
        start += len(token_ids[i])
    assert found == want


def test_packed_sequences(spark, folder, token_ids):
    found, places = jobs.packed_sequences(spark, folder).collect(), {}
    for r in found:
        part = token_ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert r["start"] == 4096 * r["piece"] and len(part) == r["length"] and zlib.crc32(part.tobytes()) == r["ids_crc32"]
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert sum(r["length"] for r in found) == sum(map(len, token_ids.values()))
    for held in places.values():
        ends = list(itertools.accumulate((n for _, n in sorted(held)), initial=0))
        assert ends[-1] <= 4096 and ends[:-1] == [at for at, _ in sorted(held)]
    assert len(places) <= 1.01 * sum(map(len, token_ids.values())) / 4096 + 1


def test_page_jobs(spark, folder):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    last = {payload: i for i, payload in sorted(pages.items())}
    found = {r["page_id"]: tuple(r)[1:] for r in jobs.page_archive(spark, folder).collect()}
    assert found == {i: (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                         *(("response", None) if last[payload] == i else ("revisit", last[payload]))) for i, payload in pages.items()}
    texts = jobs.page_texts(spark, folder).collect()
    assert {r["page_id"] for r in texts} == pages.keys()
    assert all(r["n_chars"] == len(r["text"]) and (b"<article>" not in pages[r["page_id"]] or r["n_chars"]) for r in texts)


def test_whitened_vectors(spark, folder, vectors):
    known, _ = vectors
    steps = {i: np.floor(256 * v).astype(int) for i, (v, _) in known.items()}
    fit = np.unique(np.array(list(steps.values())), axis=0)
    found = jobs.whitened_vectors(spark, folder).collect()
    assert len(found) == 4 * len(steps) and found[0]["identity_error"] < 1e-9
    assert all(r["n"] == len(fit) and r["deviation"] == ((len(fit) * steps[r["vec_id"]] - fit.sum(0)) ** 2).sum() for r in found)
