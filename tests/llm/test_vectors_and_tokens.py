"""Linked vectors against all pairs, and token operators against the tokenizers library."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer as Library

from moundlab.llm import attribution, chunks, neighbours
from moundlab.llm.tokenizer import Tokenizer, read_vocabulary, tokenizer_path


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    parts = ["the cat", " sat", "\n\n", "  ", "don't", " 12345", "é", "\U0001f600", "\t", "!!!", "a" * 700, " ", "　", "<|endoftext|>", "x\r\n"]
    shared = " ".join(rng.choice(["alpha", "beta", "gamma,", "delta.\n"]) for _ in range(2000))
    made = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 400))) for _ in range(60)]
    return [None, "", " ", "\n", "日本語" * 2000, "z" * 5000, " " * 5000, shared, "x" + shared, shared + shared[100:], *made]


@pytest.fixture(scope="module")
def library():
    tokenizer = Library.from_file(tokenizer_path())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_chunked_encoding_equals_whole_encoding(spark, texts, library):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as ids", "2 as shares")
    encoded = chunks.encode(docs, tokenizer_path())
    want = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["ids"] for r in encoded.collect()} == want
    decoded = {r["doc_id"]: r["text"] for r in chunks.decode(encoded, tokenizer_path()).collect()}
    assert decoded == {i: library.decode(ids, skip_special_tokens=False) for i, ids in want.items()}
    assert chunks.encode(docs.limit(0), tokenizer_path()).count() == 0


@pytest.mark.parametrize("rule", ["first", "last"])
def test_line_counts_add_up_and_follow_the_rule(spark, texts, library, rule):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {}
    for r in attribution.count_tokens(docs, tokenizer_path(), rule=rule).collect():
        got.setdefault(r["doc_id"], {})[r["section"]] = r["n_tokens"]
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        want = dict.fromkeys(range(len(lines)), 0)
        for start, end in library.encode(t or "", add_special_tokens=False).offsets:
            at = start if rule == "first" else max(start, end - 1)
            want[(t or "")[:at].count("\n")] += 1
        assert got[i] == want, t


def test_linked_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 40)
    rng = np.random.RandomState(8)
    centres = rng.normal(size=(25, 8))
    points = [(centres[rng.randint(25)] + rng.normal(size=8) * 0.15).tolist() for _ in range(500)]
    points += [points[0]] * 60 + [None, [0.0] * 8, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7, [], [2 * x for x in points[0]]]
    ids = rng.permutation(5000)[: len(points)].tolist()
    labels = [None if k % 50 == 7 else "hot" if k % 3 else "other" for k in range(len(points))]
    rows = list(zip(ids, points, labels))
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in neighbours.linked_vectors(frame).collect()}

    good = [k for k, p in enumerate(points) if labels[k] and p and None not in p and np.isfinite(p).all() and any(p)]
    v = np.array([points[k] for k in good], dtype=np.float32).astype(np.float64)
    v /= np.linalg.norm(v, axis=1)[:, None]
    near = (v @ v.T >= 0.93) & np.array([[labels[a] == labels[b] for b in good] for a in good])
    np.fill_diagonal(near, False)
    root = np.array([ids[k] for k in good])
    while True:
        lower = np.minimum(root, np.where(near, root[None, :], 10**9).min(axis=1))
        if (lower == root).all():
            break
        root = lower
    want = {i: (0, i) for i in ids} | {ids[k]: (int(near[j].sum()), int(root[j])) for j, k in enumerate(good)}
    assert got == want
    assert neighbours.linked_vectors(frame.limit(0)).count() == 0


def test_long_white_space_encodes_as_in_the_library(library):
    tokenizer = Tokenizer(read_vocabulary(tokenizer_path()))
    for space in (" ", "\n", " \u00a0\n"):
        run = space * (2_000_000 // len(space))
        for text in (run, f"a{run}b", f"a.{run}<|endoftext|>{run[:20000]}\n.", f"{run} 's"):
            want = library.encode(text, add_special_tokens=False).ids
            assert tokenizer.encode(text).tolist() == want
            assert chunks.ChunkEncoder(tokenizer).encode(text).tolist() == want
