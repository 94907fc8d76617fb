"""The filter audit against a plain simulation that runs every order document by document."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from moundlab.llm import interactions

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def simulate(docs, labels):
    """{(part, order, step): figures}, by removing documents one filter at a time."""
    texts = {i: t or "" for i, t, _ in docs}

    def fails(i, text):
        w, capitals = WORDS.findall(text), len(re.findall("[A-Z]", text))
        bad = {"A": len(w) < 100, "B": 100 * len(set(w)) < 80 * len(w), "C": 100 * capitals > 10 * len(text)}
        return {f for f, b in bad.items() if b} | ({"D"} if set("#$%&*|") & set(text) else set()) | ({"E"} if any(j < i and t == text for j, t in texts.items()) else set())

    parts = {}
    for i, t, lang in docs:
        parts.setdefault(lang or "", []).append((i, fails(i, t or "")))
    out = {}
    for part, rows in parts.items():
        total = Counter()
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone, stay = [r for r in left if f in r[1]], [r for r in left if f not in r[1]]
                total[f] += len(gone)
                lost = [sum(labels.get(i, (0, 0))[k] for i, _ in gone) for k in (0, 1)]
                failing = [r for r in rows if f in r[1]]
                out[part, "".join(order), step] = [len(stay), len(gone), len(failing) - len(gone), sum(x == {f} for _, x in rows), *lost]
                left = stay
        for (p, order, step), figures in out.items():
            if p == part:
                figures.append(total[order[step - 1]])
    return out


def test_audit_equals_a_simulation_of_every_order(spark):
    rng = random.Random(5)
    texts = [None, "", "", "A#", " \n"]
    for _ in range(60):
        pool = [f"{rng.choice('abc')}{i}" for i in range(rng.choice([20, 90, 200]))]
        text = " ".join(rng.choice(pool) if rng.random() < 0.3 else w for w in pool)
        texts.append(rng.choice([text, text.upper(), text + " | x", rng.choice(texts)]))
    docs = [(i, t, rng.choice(["de", "en", None])) for i, t in enumerate(texts)]
    labels = {i: (rng.randint(0, 1), rng.randint(0, 1)) for i in range(0, len(docs), 2)}
    table = spark.createDataFrame([(*d, "x", False) for d in docs], "doc_id long, text string, lang string, part string, A boolean")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    failures = interactions.with_labels(interactions.text_failures(table), marks)
    got = {(r["part"], r["filter_order"], r["step"]): list(r)[4:] for r in interactions.audit(failures).collect()}
    assert got == simulate(docs, labels)
    assert interactions.audit(interactions.with_labels(interactions.text_failures(table.limit(0)), marks)).count() == 0


def test_a_repeated_row_is_no_copy_of_itself(spark):
    table = spark.createDataFrame([(1, "same", "en"), (1, "same", "en"), (2, "same", "en")], "doc_id long, text string, lang string")
    assert sorted((r["id"], r["E"]) for r in interactions.text_failures(table).collect()) == [(1, False), (1, False), (2, True)]
