"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from moundlab.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def all_pairs(counts):
    out = {}
    for w, n in counts.items():
        others = sorted((-counts[v], v) for v in counts if v != w and near(v, w))
        form = others[0][1] if others and -others[0][0] >= 10 * n else None
        out[w] = [form, None, n, len(others), counts[form] if form else None]
    for w in out:
        root = w
        while out[root][0]:
            root = out[root][0]
        out[w][1] = root
    return {w: tuple(v) for w, v in out.items()}


def made_up_words(seed, n):
    """Words that are often one edit apart, some of very few letters or with equal letters in another order."""
    rng = random.Random(seed)
    words = ["".join(rng.choice(letters) for _ in range(rng.choice([7, 7, 8, 9, 40]))) for letters in ["ab", "etaoinsrhé", "acgt"] for _ in range(n)]
    for w in list(words):
        i = rng.randrange(len(w))
        words.append(rng.choice([w[:i] + w[i + 1 :], w[:i] + rng.choice("abeÿ÷") + w[i:], w[:i] + "e" + w[i + 1 :]]))
    return words


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    texts = [None, "", "short", "Straße9Zeichen zeichen"]
    for w in made_up_words(1, 150):
        texts.append(f"{w} " * rng.choice([1, 2, 3, 25, 300]) + w.upper())
    docs = spark.createDataFrame([(t, "x", i) for i, t in enumerate(texts)], "text string, word string, n int").repartition(5)
    counts = Counter(w for t in texts for w in re.findall("[a-zA-ZÀ-ÿ]+", (t or "").encode().lower().decode()) if len(w) >= 7)
    want = all_pairs({w: n for w, n in counts.items() if n > 1})
    got = {r["word"]: tuple(r)[1:] for r in spelling.group_variants(docs).collect()}
    assert got == want
    assert any(v[0] and v[1] != v[0] for v in want.values())
    assert spelling.group_variants(docs.limit(0)).count() == 0


def test_small_leaves_and_blocks_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(spelling, "LEAF_LETTERS", 200)
    monkeypatch.setattr(spelling, "_BLOCK", 4)
    counts = {w: i + 1 for i, w in enumerate(dict.fromkeys(made_up_words(3, 120)))}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r["word"]: (r["n_near"], r["form"]) for r in spelling.near_words(words, group_rows=20).collect()}
    near_to = {w: sorted((-counts[v], v) for v in counts if v != w and near(v, w)) for w in counts}
    assert got == {w: (len(v), v[0][1]) for w, v in near_to.items() if v}
