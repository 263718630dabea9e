"""Token ids of long and odd texts, made up for the tests, and the memory that they take."""

import os
import subprocess
import sys

import numpy as np
import pyarrow as pa

from tabulon.llm import jobs, tokens
from tabulon.llm.tokens import TextEncoder, text_batches


def test_texts_cut_into_pieces_have_the_ids_of_the_whole(monkeypatch):
    monkeypatch.setattr(tokens, "PIECE_CHARS", 7)
    monkeypatch.setattr(tokens, "BATCH_CHARS", 20)
    encoder = TextEncoder(jobs.tokenizer_path())
    texts = ["It's a made-up text, isn't it?  12.50 euros... (or so)\n\nEnd!", "ΟΔΟΣ ΣΑΣ αΣ é a ́b İstanbul <|endoftext|> hi",
             "Same same SAME", "Same same SAME", "", None, "nospaceinthisverylongword " * 3, " \n lead and trail \t "]
    want = [np.array(encoder._whole.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    assert encoder.encode(texts) == want and encoder.encode(texts) == want


def test_batches_hold_few_characters_and_every_row():
    rows = pa.RecordBatch.from_pydict({"text": ["a" * 900_000, None, "b" * 5_000_000, "", "c", "d" * 2_000_000, "e" * 500_000]})
    parts = list(text_batches([rows, rows.slice(0, 0)]))
    assert [text for part in parts for text in part["text"].to_pylist()] == rows["text"].to_pylist()
    assert all(part.num_rows == 1 or part["text"].nbytes <= 2 * tokens.BATCH_CHARS for part in parts)


def test_a_long_text_of_new_words_takes_little_memory():
    script = """
import random, resource, sys
from tabulon.llm.tokens import TextEncoder
encoder, rng = TextEncoder(sys.argv[1]), random.Random(1)
encoder.encode(["warm up"])
words = " ".join("".join(rng.choices("abcdefghij", k=8)) for _ in range(1_200_000))
before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
for _ in range(2):
    encoder.encode([words])
print(resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before)
"""
    found = subprocess.run([sys.executable, "-c", script, jobs.tokenizer_path()], capture_output=True, text=True, check=True,
                           env={**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)})
    assert int(found.stdout) < 400_000  # kilobytes; the text and its ids alone take 30,000
