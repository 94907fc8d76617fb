"""The quality classifier: its score against the sum over all pairs, held-out accuracy, and odd tables."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from moundlab.llm import classifier


def made_up_documents(seed, n):
    """(doc_id, text, n_chars, label): documents of label 0 shout, repeat themselves or mix two vocabularies that stand apart otherwise."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        kinds = ["sea", "hill"]
        kind, label = rng.choice(kinds), int(rng.random() < 0.7)
        text = [f"{kind}{rng.randrange(60)}" for _ in range(rng.randint(20, 200))]
        if not label:
            bad = rng.randrange(3)
            if bad == 0:
                text = [w.upper() + "!!" for w in text]
            elif bad == 1:
                text = [text[0]] * len(text)
            else:
                text = [f"{rng.choice(kinds)}{rng.randrange(60)}" for _ in text]
        rows.append((i, " ".join(text), len(" ".join(text)), label))
    return rows


def test_score_equals_the_sum_over_all_pairs_of_features():
    random_ = np.random.RandomState(1)
    weights = random_.normal(0, 1, (len(classifier.STATISTICS) + classifier.WORD_FEATURES, 1 + classifier.FACTORS))
    hashed, statistics = [[5, 9, 5, 70], []], random_.rand(2, len(classifier.STATISTICS))
    x = classifier.Features.of(pa.array(hashed, pa.list_(pa.int32())), pa.array(statistics.tolist()))
    got = classifier.FactorisationMachine(0.3, weights)._sums(x)[2]
    for i, h in enumerate(hashed):
        v = dict(enumerate(statistics[i]))
        length = sum(h.count(w) ** 2 for w in set(h)) ** 0.5
        v |= {len(classifier.STATISTICS) + w: h.count(w) / length for w in set(h)}
        pairs = sum(v[a] * v[b] * (weights[a, 1:] @ weights[b, 1:]) for a in v for b in v if a < b)
        assert np.isclose(got[i], 0.3 + sum(weights[a, 0] * v[a] for a in v) + pairs)


def test_held_out_documents_are_told_apart_and_reruns_agree(spark):
    rows = made_up_documents(4, 1500)
    docs = spark.createDataFrame([(*r[:3], "x") for r in rows], "doc_id long, text string, n_chars long, words string").repartition(7)
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows if r[0] % 3], "id long, label int")
    got = dict(map(tuple, classifier.classify(docs, labels).collect()))
    right = [(got[i] >= 0.5) == bool(label) for i, _, _, label in rows if i % 3 == 0]
    assert np.mean(right) > 0.9
    assert got == dict(map(tuple, classifier.classify(docs.repartition(3), labels.repartition(2)).collect()))


def test_odd_texts_and_missing_labels(spark):
    odd = [(1, None), (1, None), (2, ""), (3, " \n"), (4, "word " * 200_000), (None, "no id")]
    docs = spark.createDataFrame(odd, "doc_id long, text string")
    none = spark.createDataFrame([(1, None), (99, 1)], "id long, label int")
    assert [r["score"] for r in classifier.classify(docs, none).collect()] == [0.5] * 6
    one = spark.createDataFrame([(2, 1), (2, 0), (4, 1)], "id long, label int")
    scores = [r["score"] for r in classifier.classify(docs, one).collect()]
    assert len(scores) == 6 and all(0 <= s <= 1 for s in scores)
    assert classifier.classify(docs.limit(0), one).count() == 0
