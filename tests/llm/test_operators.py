"""The text and vector operators against direct versions, on small rows made up for the tests."""

import itertools
import json
import os
import random
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulon.llm import (
    jobs, language_id, license_scan, main_text, mixing, near_duplicates, packing, sharding, stages, token_files, top_scores,
    vector_duplicates,
)
from tabulon.llm.huffman import Codebook, code_lengths
from tabulon.llm.license_notices import NOTICES
from tabulon.llm.neighbor_graph import NeighborGraph
from tabulon.llm.tokens import TextEncoder

WORDS = ["sun", "rain", "wind", "Hail", "snow", "fog,", "ice", "dew", "mist.", "storm", "été", "don't"]


def made_up_text(rng, size):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(size))


@pytest.fixture(scope="module")
def documents(spark):
    """Texts made up for the tests, with copies, near copies, nulls, blanks and one long text."""
    rng = random.Random(5)
    texts = [made_up_text(rng, rng.randrange(1, 60)) for _ in range(60)]
    base = made_up_text(rng, 200).split()
    for i in range(12):
        texts.append(" ".join(base[:i * 4] + ["changed"] + base[i * 4 + 1:]))
    texts += [texts[0]] * 5 + [None, "", "  \n", "one", "ONE", "a b c", made_up_text(rng, 9000)]
    rows = [(i, t, ["en", "de", None][i % 3], [None, "a", "b", "c"][i % 4], i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, size int")


@pytest.mark.parametrize("block", [None, 4])
def test_near_duplicates_match_all_pairs(documents, monkeypatch, block):
    if block:  # every list with more sets is long
        monkeypatch.setattr(near_duplicates, "_BLOCK_SETS", block)
    rows = documents.collect()
    sets = {}
    for r in rows:
        words = (r["text"] or "").encode().lower().split()
        sets[r["doc_id"]] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(documents).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_copies_on_a_long_list_meet_once_or_twice(spark):
    # Made-up sets: 500 on one list in 25 blocks, all but 10 of them known to be one group.
    sets = spark.range(500).select(F.lit(1).alias("value"), F.col("id").cast("string").cast("binary").alias("set"), F.lit(25).alias("blocks"))
    known = sets.where("int(string(set)) >= 10").select(F.col("set").alias("node"), F.lit(b"10").alias("component"))
    assert near_duplicates._blocks(sets).count() == 1000
    met = near_duplicates._blocks_across(sets, known)
    assert met.count() == 500 + 10 * 24
    pairs = {(a, b) for row in met.groupBy("part", "block").agg(F.collect_list("set").alias("sets")).collect()
             for a in row["sets"] if int(a) < 10 for b in row["sets"]}
    assert len(pairs) == 10 * 500
    everyone = sets.select(F.col("set").alias("node"), F.lit(b"0").alias("component"))
    assert near_duplicates._blocks_across(sets, everyone).count() == 0


def test_only_the_near_copy_among_rows_with_one_id_is_dropped(spark):
    rng = random.Random(6)
    first, other, third = (made_up_text(rng, 60) for _ in range(3))
    rows = [(1, first), (5, first + " end"), (5, other), (5, other), (7, other + " end"), (None, third), (None, third + " end")]
    kept = stages.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "").collect()
    assert len(kept) == 3 and {(1, first), (5, other)} < {tuple(r) for r in kept}


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert sharding.assign_shards(none.select("doc_id"), F.col("doc_id"), 4).count() == 0
    assert language_id.learn_prototypes(none) == {}
    assert license_scan.scan(none, NOTICES).count() == 0
    assert packing.pack(packing.token_pieces(none, jobs.tokenizer_path())).count() == 0
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert vector_duplicates.near_duplicate_vectors(vectors).count() == 0
    numbers = spark.createDataFrame([], "id bigint, vector array<double>")
    assert top_scores.top_scores(numbers, numbers, 3).count() == 0
    assert main_text.extract(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def test_encoder_equals_the_library():
    encoder = TextEncoder(jobs.tokenizer_path())
    texts = ["İstanbul Σας", "a\x1cb", "don't 'S x²½ 3.5 <|endoftext|> hi", "é é ﬁ", "  ", "", "ŉ ǅ ß ẞ", "\xa0a\xadb…€"]
    want = encoder._whole.encode_batch(texts, add_special_tokens=False)
    assert encoder.encode(texts) == [np.array(e.ids, "<u4").tobytes() for e in want]
    assert encoder.encode([None]) == [b""]


def test_packing_covers_every_token_once(documents):
    encoder = TextEncoder(jobs.tokenizer_path())
    ids = {r["doc_id"]: encoder.encode([r["text"]])[0] + b"\x01\0\0\0" for r in documents.collect()}
    pieces = packing.token_pieces(documents, jobs.tokenizer_path(), tokens=100)
    rows = packing.pack(pieces, capacity=100, partition_pieces=40).collect()
    for r in rows:
        part = ids[r["doc_id"]][4 * r["start"]:4 * (r["start"] + r["length"])]
        assert zlib.crc32(part) == r["ids_crc32"] and r["start"] == 100 * r["piece"]
    assert sum(r["length"] for r in rows) * 4 == sum(map(len, ids.values()))
    by_sequence = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert by_sequence.setdefault(r["sequence_id"], 0) == r["offset"]
        by_sequence[r["sequence_id"]] += r["length"]
    assert max(by_sequence.values()) <= 100
    # Partitions are tiny here; each may end with one sequence that is not full.
    assert len(by_sequence) <= 1.01 * packing.fewest_sequences(np.array([r["length"] for r in rows]), 100) + 1


def test_lower_bound_never_exceeds_the_best_packing():
    rng = random.Random(1)
    for _ in range(40):
        lengths = [rng.randrange(1, 11) for _ in range(5)]
        best = min(
            len(set(bins)) for bins in itertools.product(range(5), repeat=5)
            if all(sum(n for n, b in zip(lengths, bins) if b == k) <= 10 for k in range(5)))
        assert packing.fewest_sequences(np.array(lengths), 10) <= best


def test_huffman_round_trip_and_length_limit():
    rng = np.random.default_rng(2)
    for kinds in (1, 2, 5000):
        ids = (rng.zipf(1.3, 20_000) % kinds).astype(np.int64)
        lengths = code_lengths(np.bincount(ids), 14)
        assert lengths.max() <= 14 and (2.0 ** -lengths[lengths > 0].astype(float)).sum() <= 1
        sizes = np.array([1, 255, 256, 257, 20_000 - 769])
        book = Codebook(lengths)
        bits, marks = book.encode(ids, sizes)
        back = book.decode(b"".join(bits), sizes, np.array([len(b) for b in bits]), np.frombuffer(b"".join(marks), "<u8"))
        assert (back == ids).all()


def test_token_files_round_trip(spark, documents, tmp_path):
    encoder = TextEncoder(jobs.tokenizer_path())
    token_files.write_documents(documents, str(tmp_path), jobs.tokenizer_path())
    got = {r["doc_id"]: r for r in token_files.read_documents(spark, str(tmp_path)).collect()}
    start = 0
    for row in sorted(documents.collect(), key=lambda r: r["doc_id"]):
        ids = encoder.encode([row["text"]])[0] + b"\x01\0\0\0"
        found = got[row["doc_id"]]
        assert (bytes(found["ids"]), found["start"], found["n_tokens"]) == (ids, start, len(ids) // 4)
        start += len(ids) // 4


def test_shards_are_even_gapless_and_stable(spark):
    docs = spark.range(1001).select(F.col("id").alias("doc_id"))
    rows = sharding.assign_shards(docs, F.col("doc_id"), 7).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(map(len, slots.values())) == [143] * 7
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    before = {r["doc_id"]: r["shard"] for r in sharding.assign_shards(docs, F.col("doc_id"), 7, slack=1.3).collect()}
    after = {r["doc_id"]: r["shard"] for r in sharding.assign_shards(docs, F.col("doc_id"), 8, slack=1.3).collect()}
    assert sum(before[i] != after[i] for i in before) < 400


def test_mix_reaches_targets_without_exceeding_repeats(documents):
    sized = jobs.sized_documents(documents)
    plan = {r["source"]: r for r in mixing.mixing_plan(sized, jobs.weighted_sources(sized)).collect()}
    joined = sized.collect()
    total = sum(r["size"] for r in joined)
    assert abs(sum(p["target"] for p in plan.values()) - total) < 1e-6 * total
    assert {source: round(p["target"], 6) for source, p in plan.items()} == plain_targets(joined)
    for source, p in plan.items():
        taken, left = 0, []
        for r in joined:
            if r["source"] == source:
                once_more = any(
                    rule["least"] <= r["size"] <= rule["most"] and rule["low"] <= r["hash"] < rule["high"] for rule in p["rules"])
                taken += r["size"] * (p["repeats"] + once_more)
                left += [r["size"]] if r["size"] and not once_more else []
                assert p["repeats"] + once_more <= 3
        assert taken <= p["target"] + 1e-6
        assert p["target"] - taken < min(left, default=1) or not left  # nothing that fits is left out


def plain_targets(documents):
    """Shares of all words by weights 5, 2, 1 in the order of the sources, at most three times a source's words."""
    sizes = {}
    for r in documents:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    full: set = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[name] for name in full)
        share = rest / sum(weights[name] for name in names if name not in full)
        above = {name for name in names if name not in full and share * weights[name] > 3 * sizes[name]}
        if not above:
            return {name: round(float(3 * sizes[name] if name in full else share * weights[name]), 6) for name in names}
        full |= above


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(3)
    kinds = {"aa": ["kata", "mika", "taka", "kami"], "bb": ["strong", "thorn", "north", "worth"]}  # made-up languages
    rows = [(i, " ".join(rng.choice(kinds[k]) for _ in range(8)), k) for i, k in enumerate(["aa", "bb"] * 60)]
    df = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 34 !", None)], "doc_id bigint, text string, lang string")
    prototypes = language_id.learn_prototypes(df.where("doc_id < 60"))
    found = language_id.predict_language(df, prototypes, keep={"doc_id": F.col("doc_id"), "lang": F.col("lang")}).collect()
    assert all(r["lang_pred"] == r["lang"] and 0 < r["score"] <= 1 for r in found if r["doc_id"] < 900)
    assert all(r["lang_pred"] == "und" and r["score"] == 0 for r in found if r["doc_id"] >= 900)


def test_license_notices_by_line_and_paragraph(spark):
    rows = [(1, "Some words.\nReleased under the MIT License.\nMore words."), (2, None), (3, ""), (4, "license"),
            (5, "LICENSED under the Apache License,  Version 2.0"), (6, "under the tree we read the version of a story")]
    found = license_scan.scan(spark.createDataFrame(rows + rows[:1], "doc_id int, text string"), NOTICES).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(1, "MIT"), (5, "Apache-2.0")]
    assert all(r["dice"] == 1 for r in found)


def test_license_notices_anywhere_in_a_text(spark):
    header = "\n".join(["#!/bin/sh", "# Copyright (c) Example Authors", "#"] + [
        "# " + " ".join(NOTICES["MIT"][2].split()[i:i + 9]) for i in range(0, 70, 9)] + ["#", "echo some code that goes on"])
    rows = [(1, "This made-up tool reads tables and is fast. It was written in spring. Released under the MIT License. Have fun with it."),
            (2, header), (3, "The tree under the hill was released. The licence of the poet is another matter, and MIT is a school.")]
    found = license_scan.scan(spark.createDataFrame(rows, "doc_id int, text string"), NOTICES).collect()
    assert sorted((r["doc_id"], r["license"], r["dice"]) for r in found) == [(1, "MIT", 1), (2, "MIT", 1)]


def test_only_the_best_licence_of_a_passage_counts(spark):
    bsd2, bsd3 = NOTICES["BSD-2-Clause"][-1], NOTICES["BSD-3-Clause"][-1]
    texts = {
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": {"CC-BY-NC-4.0"},
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License.": {"CC-BY-3.0"},
        "Released under the GNU General Public License, version 2.": {"GPL-2.0"},
        "Released under the GNU General Public License, version 9 of a made-up series.": {"GPL-1.0-or-later"},
        "Released under the GNU Lesser General Public License, version 2.1. Some parts: Released under the MIT License.":
            {"LGPL-2.1", "MIT"},
        "Released under the Apache License 1.1.": set(),
        bsd2 + ' THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS"': {"BSD-2-Clause"},
        bsd3.replace("the copyright holder nor", "Example Authors nor"): {"BSD-3-Clause"},
    }
    texts |= {notice: {name} for name, notices in NOTICES.items() for notice in notices}
    rows = list(enumerate(texts))
    found = license_scan.scan(spark.createDataFrame(rows, "doc_id int, text string"), NOTICES).collect()
    got = {text: {r["license"] for r in found if r["doc_id"] == i} for i, text in rows}
    assert got == texts


def test_main_text_follows_the_host(spark):
    page = ("<html><head><title>T</title><script>var p='<p>';</script></head><body><div class='top nav'><a href='/'>Home</a></div>"
            "<div class='post-{0}'><h1>Title {0}</h1><p>First  &amp; long paragraph of this made-up article, number {0}.<p>Second one,"
            " which has a <b>bold</b><br>word.</p>{1}</div><div class='comments'><p>A long reader comment that is not part of it.</p></div>"
            "<aside><p>Some sidebar text which is long enough to count as text.</p></aside><footer>End</footer></body></html>")
    rows = [(i, f"http://a.example/{i}", page.format(i, "")) for i in range(4)]
    rows += [(8, "http://a.example/8", None), (9, None, "<p>Only this paragraph, on no host.</p>")]
    found = main_text.extract(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    texts = {r["page_id"]: r["text"] for r in found}
    assert texts[2] == ("Title 2\nFirst & long paragraph of this made-up article, number 2.\n"
                        "Second one, which has a bold word.")
    assert texts[8] == "" and texts[9] == "Only this paragraph, on no host."


LONG = "This made-up paragraph has enough words to count as the running text of an article, and then some more."


def test_articles_keep_lists_tables_and_bylines(spark):
    page = (f"<html><body><article><h1>Title</h1><div>By Ann Lee</div><p>{LONG}</p><ul><li>One<li>Two</ul>"
            f"<table><tr><td>Cell<td>7</table><p>{LONG}</p></article></body></html>")
    rows = [(i, url, page) for i, url in enumerate(["http://a.example/1", "http://a.example/2", None])]
    found = main_text.extract(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert [r["text"] for r in found] == ["\n".join(["Title", "By Ann Lee", LONG, "One", "Two", "Cell", "7", LONG])] * 3


@pytest.mark.parametrize("tag", ["article", "div"])
def test_boilerplate_of_any_class_is_left_out(spark, tag):
    box = "<div class='box'><p>Our offer of the week is a made-up one.</p></div>"
    rows = [(i, f"http://a.example/{i}", f"<body>{box if i < 3 else ''}<{tag} class='x'><h1>T</h1><p>{LONG}</p><p>{LONG}</p></{tag}></body>")
            for i in range(4)]
    found = main_text.extract(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert [r["text"] for r in found] == [f"T\n{LONG}\n{LONG}"] * 4


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><body><p>{}</p></body></html>",
    "<html><head><title>T</title><meta charset='utf-8'><p>{}</p></html>",
    "<body><div class='content sidebar-right'><article><p>{}</p></article></div><div class='sidebar'><p>A made-up text at the side.</p></div></body>",
    "<body><div class='content-with-sidebar'><p>{}</p></div></body>",
    "<body><form id='page'><div class='main-menu-left'><p>{}</p></div></form></body>",
    "<body><div class='content sidebar-right'><article><p>{}</p></article></div><div class='comments'><article><p>A comment. {}</p></article></div></body>",
    "<body><article><p>{}</p></article><div class='comments'><article><p>A made-up comment. {}</p></article></div></body>",
])
def test_articles_in_misleading_containers_are_kept(page):
    assert main_text.article_text(page.replace("{}", LONG), None) == LONG


@pytest.mark.parametrize("page, want", [
    ("<body><div class='post'><h1>Title</h1><div class='body'><p>{0}</p><p>{0}</p></div></div></body>", "Title\n{0}\n{0}"),
    ("<body><div class='post'><p>A lead paragraph.</p><div class='inner'>" + "<p>{0}</p>" * 8 + "</div></div></body>",
     "A lead paragraph." + "\n{0}" * 8),
    ("<body><h1>Title</h1><div class='x'><p>{0}</p><p>{0}</p><p>{0}</p></div><p>Some made-up rights are reserved by nobody.</p></body>",
     "Title\n{0}\n{0}\n{0}"),
    ("<body><article><p>{0}</p><section class='social-impact'><h2>Impact</h2><p>{0}</p></section>"
     "<div class='related-stories'><a href='/'>Another made-up story that is worth reading</a></div>"
     "<div class='newsletter-box'><p>Get our made-up newsletter each week.</p></div></article></body>", "{0}\nImpact\n{0}"),
])
def test_articles_come_back_whole(spark, page, want):
    rows = [(i, f"http://a.example/{i}", page.replace("{0}", LONG)) for i in range(3)]
    found = main_text.extract(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert [r["text"] for r in found] == [want.replace("{0}", LONG)] * 3


def test_deeply_nested_pages_come_back_whole_in_time():
    page = "".join(f"<div>{LONG} {i} " for i in range(20_000))
    started = time.process_time()
    assert main_text.article_text(page, None) == "\n".join(f"{LONG} {i}" for i in range(20_000))
    assert time.process_time() - started < 10  # by the square of the depth it would take minutes


def made_up_vectors(count, width=8):
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(count // 10, width))
    vectors = centers[rng.integers(len(centers), size=count)] + 0.05 * rng.normal(size=(count, width))
    rows = [(i, [float(x) for x in v], int(i % 2)) for i, v in enumerate(vectors)]
    rows += [(count + i, rows[0][1], 0) for i in range(5)]
    return rows + [(count + 10, None, 0), (count + 11, [0.0] * width, 0), (count + 12, [float("nan")] * width, 1),
                   (count + 13, rows[0][1], None), (count + 14, [None] * width, 1)]


def test_vector_duplicates_match_all_pairs(spark):
    rows = made_up_vectors(600)
    group, links = {r[0]: r[0] for r in rows}, {r[0]: 0 for r in rows}
    usable = [r for r in rows if r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    unit = {r[0]: np.array(r[1]) / np.linalg.norm(r[1]) for r in usable}
    for a, b in itertools.combinations(usable, 2):
        if a[2] == b[2] and unit[a[0]] @ unit[b[0]] >= 0.98:
            links[a[0]] += 1
            links[b[0]] += 1
            low, high = sorted((group[a[0]], group[b[0]]))
            if low != high:
                group = {i: low if g == high else g for i, g in group.items()}
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in vector_duplicates.near_duplicate_vectors(df).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == group
    assert sum(r["n_links"] for r in got.values()) >= 0.99 * sum(links.values())
    assert all(r["n_links"] <= links[i] for i, r in got.items())


def test_rare_links_between_shards_are_found(monkeypatch):
    rng = np.random.default_rng(6)
    vectors, asked = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in rng.normal(size=(2, 3000, 32)))
    audited = set(np.linspace(0, 2999, 128).astype(int).tolist())
    linked = [i for i in range(5, 3000, 97) if i not in audited]  # the audit sees none of them
    asked[linked] = vectors[::-1][linked]
    graph = NeighborGraph(vectors)
    monkeypatch.setattr(vector_duplicates, "BEAM", 1)
    at, to = vector_duplicates.shard_links(graph, vectors, asked, 0.98)
    assert sorted(zip(at.tolist(), to.tolist())) == [(i, 2999 - i) for i in linked]
    at, to = vector_duplicates.shard_links(graph, vectors, vectors, 0.98, own=True)
    assert sorted(zip(at.tolist(), to.tolist())) == [(i, i) for i in range(3000)]


def test_top_scores_are_exact(spark):
    rows = [(r[0], [float(int(x * 8)) for x in r[1]]) for r in made_up_vectors(300) if r[1] and None not in r[1] and np.isfinite(r[1]).all()]
    df = spark.createDataFrame(rows, "id bigint, vector array<double>")
    got = {(r["query_id"], r["rank"]): (r["id"], r["score"]) for r in top_scores.top_scores(df, df.where("id % 50 = 0"), 5).collect()}
    for query, vector in rows:
        if query % 50 == 0:
            scores = sorted((-int(np.dot(vector, v)), i) for i, v in rows if i != query)[:5]
            assert [got[query, k + 1] for k in range(5)] == [(i, -s) for s, i in scores]


def test_top_scores_send_no_copied_queries_to_all_executors(spark):
    df = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(200)], "id bigint, vector array<double>")
    plan = top_scores.top_scores(df, df, 5)._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan


def test_tokenizer_file_is_found_by_the_environment():
    assert json.load(open(jobs.tokenizer_path(), encoding="utf-8"))["model"]["type"] == "BPE"
    assert jobs.tokenizer_path().startswith(os.environ["TOKENIZER_DIR"])
