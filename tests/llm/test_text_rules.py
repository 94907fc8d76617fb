"""Quality rules, similar documents and source mixing against plain Python on small tables."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from moundlab.llm import jaccard, mixing, quality

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, source string, text string, measures string, id string"


def table(spark, rows):
    """Documents with two further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "m", "i") for r in rows], SCHEMA)


def made_up_texts(seed, n, alphabet="abcdefgh"):
    rng = random.Random(seed)
    words = [rng.choice(alphabet) * rng.randint(1, 3) for _ in range(40)]
    return [" ".join(rng.choice(words) for _ in range(rng.randint(0, 60))) for _ in range(n)]


def measures(text):
    text = text or ""
    w = WORDS.findall(text)
    windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
    seen = Counter(windows)
    covered = {i + k for i, x in enumerate(windows) if seen[x] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_quality_measures_equal_a_plain_count(spark):
    odd = [None, "", " \n\t ", "one", "a b c d e\na b c d e\n\na b c d e", " x \U0001f600y #$|", "x " * 3000, "a b c d e f a b c d e"]
    texts = odd + made_up_texts(3, 60, "ab")
    rows = [(i, ["s1", "s2", None][i % 3], t) for i, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in quality.judge(table(spark, rows)).collect()}
    for i, _, t in rows:
        m, want = got[i]["measures"], measures(t)
        assert tuple(m[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want, t
        assert got[i]["base_failed"] == (want[0] < 10 or 100 * want[4] > 20 * want[0])


def test_a_host_of_mostly_poor_documents_goes_and_others_stay(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(i, "bad", good if i == 0 else "too short") for i in range(60)]
    rows += [(100 + i, f"good{i % 5}", f"{good} {i}") for i in range(200)] + [(500, None, good)]
    docs = table(spark, rows)
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(100, 300)) | {500}
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_symbols_and_duplicate_lines_reject_a_document_of_a_good_host(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(i, "host", f"{good} {i}") for i in range(20)]
    rows += [(100, "host", good.replace(" ", "# ")), (101, "host", good + "\nyes" * 4), (102, None, good.replace(" ", "# "))]
    docs = table(spark, rows)
    judged = {r["doc_id"]: r for r in quality.judge(docs).collect()}
    assert not any(r["base_failed"] for r in judged.values()) and all(r["host_kept"] for r in judged.values())
    assert {i for i, r in judged.items() if r["kept"]} == set(range(20))
    assert {r["doc_id"] for r in quality.keep_good(docs).collect()} == set(range(20))


def shingles(text):
    w = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()


def smallest_reachable(ids, links):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def test_similar_documents_equal_all_pairs_compared(spark):
    rng = random.Random(5)
    texts = [None, "", "  ", "a", "A", "a b", "a b c", "A B c"]
    for _ in range(12):
        words = [f"w{rng.randint(0, 500)}" for _ in range(rng.choice([8, 25, 60, 150, 400]))]
        for _ in range(8):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = f"w{rng.randint(0, 500)}"
    texts += [texts[20].upper(), texts[30]]
    ids = rng.sample(range(10_000), len(texts))
    sets = {i: shingles(t) for i, t in zip(ids, texts)}
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    assert 20 < len(links)
    want = smallest_reachable(ids, links)
    docs = table(spark, [(i, "s", t) for i, t in zip(ids, texts)])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.similar_components(docs).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in ids}
    assert jaccard.similar_components(docs.limit(0)).count() == 0


def test_fine_groups_never_bound_an_overlap_too_low():
    rng = np.random.RandomState(6)
    pool = rng.randint(0, 2**63, 5000).astype(np.uint64)
    for _ in range(200):
        a, b = (np.unique(rng.choice(pool, rng.randint(1, 4000))) for _ in range(2))
        bound = jaccard.overlap_bound(jaccard.fine_groups(a), len(a), jaccard.fine_groups(b), len(b))
        assert len(np.intersect1d(a, b)) <= bound <= min(len(a), len(b))


def test_one_document_of_each_group_stays_and_one_of_a_repeated_row(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(5, "s", text), (3, "s", text + " x"), (3, "s", text + " x"), (9, "t", None), (9, "t", None), (8, "s", "other words"), (7, "s", "")]
    kept = jaccard.one_of_each(table(spark, rows), n=5, percent=80)
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == [(3, text + " x"), (7, ""), (8, "other words"), (9, None)]


@pytest.fixture(scope="module")
def sources(spark):
    rng = random.Random(9)
    rows = [(i, "hot" if i % 3 else rng.choice(["a", "b", "c", None]), rng.choice(["x " * rng.randint(1, 80), "y " * 5, "", None])) for i in range(3000)]
    return rows, table(spark, rows)


def test_every_source_comes_near_its_target(spark, sources):
    rows, docs = sources
    size = {i: len(WORDS.findall(t or "")) for i, _, t in rows}
    taken = Counter(r["doc_id"] for r in mixing.mix(docs).select("doc_id").collect())
    assert max(taken.values()) <= 3
    per_source, got = Counter(), Counter()
    for i, s, _ in rows:
        per_source[s] += size[i]
        got[s] += taken[i] * size[i]
    want = mixing.targets(dict(per_source), mixing.cyclic_weights(list(per_source)))
    assert abs(sum(want.values()) - sum(per_source.values())) < 1e-6
    for s in per_source:
        assert abs(got[s] - want[s]) <= 80, (s, got[s], want[s])
    again = Counter(r["doc_id"] for r in mixing.mix(docs.repartition(7)).select("doc_id").collect())
    assert again == taken


def test_targets_stop_at_three_times_the_size():
    got = mixing.targets({"a": 10, "b": 1000, None: 0}, {"a": 1, "b": 2, None: 3})
    assert got == {"a": 30.0, "b": 980.0, None: 0.0}


def test_mixing_an_empty_table(spark, sources):
    assert mixing.mix(sources[1].limit(0)).count() == 0
