"""Grouping spelling variants: words one edit apart, the rarer pointing at the far commoner one.

A word's letter counts are its point. One inserted or deleted letter moves one count
by one, one replaced letter moves one count up and another down, so near words lie
at most one step up and one step down apart. The points of the words of one length
are kept in a k-d tree, and a search skips every box that needs more steps than that:
words are searched among those of their own length and those one letter longer.

The tree is grown in two parts. Its top, fitted on a bounded sample of the words,
deals all words to leaves of a bounded number of letters. Each leaf is a group that
one task finishes: it grows the tree further over the leaf's own words, searches it for
every word whose steps reach the leaf, and verifies the order of letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundlab.llm.store import Workspace

#: Runs of letters; every one of them is a single byte in Latin-1.
RUN = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS = 7
MIN_COUNT = 2
#: A word is taken for a variant of a near word that occurs this many times as often.
DOMINANCE = 10
#: Words that the top of the tree is fitted on, at most.
SAMPLE = 200_000
#: Letters of a leaf's own words, on average.
LEAF_LETTERS = 200_000
_LETTERS = 32
#: Words longer than this stay out of the sample, which bounds its size.
_LONG = 256
#: Distinct words a task counts before it passes them on.
_FLUSH = 300_000
_CUTS = 64
_BLOCK = 256
_PAIRS = 4_000_000


def letter_counts(spelled: np.ndarray) -> np.ndarray:
    """(words x 32) counts of the letters of equally long words, given as (words x length) Latin-1 bytes.

    Letters that agree in their low five bits share a count, which can only bring points closer.
    """
    n = len(spelled)
    at = np.arange(n)[:, None] * _LETTERS + (spelled & (_LETTERS - 1))
    return np.bincount(at.ravel(), minlength=n * _LETTERS).reshape(n, _LETTERS)


class LetterTree:
    """A k-d tree over the letter counts of words of one length.

    The 64 cuts (letter, count) that divide the words best are chosen once. A word's
    code has a bit for each cut it lies above, so one step changes at most one bit.
    Inner nodes test one bit; leaves hold at most ``leaf_words`` words, unless these
    agree in every cut.
    """

    def __init__(self, counts: np.ndarray, leaf_words: int):
        share = [(abs(2 * above - len(counts)), letter, least) for letter in range(_LETTERS) for least, above in _above(counts[:, letter])]
        best = sorted(share)[:_CUTS]
        self.letter = np.array([c[1] for c in best], dtype=np.intp)
        self.least = np.array([c[2] for c in best], dtype=np.int64)
        self.nodes: list[tuple[int, int]] = []
        self.leaves = 0
        bits = counts[:, self.letter] >= self.least
        self._grow(bits, np.arange(len(counts)), leaf_words)

    def _grow(self, bits: np.ndarray, rows: np.ndarray, leaf_words: int) -> None:
        """Append the nodes of ``rows`` in depth-first order: (bit, index of the upper child) or (-1, leaf number)."""
        at = len(self.nodes)
        self.nodes.append((-1, self.leaves))
        if len(rows) > leaf_words:
            above = bits[rows].sum(axis=0)
            bit = int(np.abs(2 * above - len(rows)).argmin()) if len(above) else 0
            if len(above) and 0 < above[bit] < len(rows):
                up = bits[rows, bit]
                self._grow(bits, rows[~up], leaf_words)
                self.nodes[at] = (bit, len(self.nodes))
                self._grow(bits, rows[up], leaf_words)
                return
        self.leaves += 1

    def encode(self, counts: np.ndarray) -> np.ndarray:
        """The 64-bit code of every point."""
        bits = np.zeros((len(counts), _CUTS), dtype=bool)
        bits[:, : len(self.letter)] = counts[:, self.letter] >= self.least
        return np.packbits(bits, axis=1, bitorder="little").view(np.uint64).ravel()

    def search(self, codes: np.ndarray, up: int, down: int, onward: bool = False) -> Iterator[tuple[int, np.ndarray]]:
        """(leaf, rows of ``codes``) for every leaf within ``up`` steps up and ``down`` steps down of the rows.

        With ``onward``, a row reaches its own leaf and later ones only, so that of two
        near points in different leaves exactly one finds the other.
        """
        full = up + down
        todo = [(0, np.arange(len(codes)), np.full(len(codes), up, np.int8), np.full(len(codes), down, np.int8))]
        while todo:
            at, rows, ups, downs = todo.pop()
            if not len(rows):
                continue
            bit, link = self.nodes[at]
            if bit < 0:
                yield link, rows
                continue
            above = (codes[rows] >> np.uint64(bit)) & np.uint64(1) == 1
            low = ~above | (downs > 0) & (not onward or ups + downs < full)
            high = above | (ups > 0)
            todo.append((at + 1, rows[low], ups[low], downs[low] - above[low]))
            todo.append((link, rows[high], ups[high] - ~above[high], downs[high]))


def _above(counts: np.ndarray) -> list[tuple[int, int]]:
    """(count, points with at least that count) for every count that divides the points."""
    values, points = np.unique(counts, return_counts=True)
    return list(zip(values[1:].tolist(), points[::-1].cumsum()[::-1][1:].tolist()))


def _spelled(words: list[bytes]) -> np.ndarray:
    """Equally long words as a (words x length) array of bytes."""
    return np.frombuffer(b"".join(words), dtype=np.uint8).reshape(len(words), -1)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether row i of ``a`` becomes row i of ``b`` by replacing one letter, or by inserting one if ``b`` is one longer."""
    n = a.shape[1]
    if b.shape[1] == n:
        return (a != b).sum(axis=1) == 1
    differs, shifted = a != b[:, :n], a != b[:, 1:]
    first = np.where(differs.any(axis=1), differs.argmax(axis=1), n)
    last = np.where(shifted.any(axis=1), n - shifted[:, ::-1].argmax(axis=1), 0)
    return first >= last


class Leaf:
    """A leaf's own words, searchable by their letter counts."""

    def __init__(self, own: list[bytes]):
        self.spelled = _spelled(own)
        counts = letter_counts(self.spelled)
        self.tree = LetterTree(counts, _BLOCK)
        self.codes = self.tree.encode(counts)
        self.members = dict(self.tree.search(self.codes, 0, 0))
        self.block = np.empty(len(own), dtype=np.int64)
        for leaf, rows in self.members.items():
            self.block[rows] = leaf

    def near(self, others: list[bytes] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs one edit apart as (rows of ``others``, rows of the leaf's own words), once each.

        The others are as long as the own words or one letter shorter; None pairs the own words with each other.
        """
        if others is None:
            spelled, codes = self.spelled, self.codes
        else:
            spelled = _spelled(others)
            codes = self.tree.encode(letter_counts(spelled))
        down = int(spelled.shape[1] == self.spelled.shape[1])
        for leaf, found in self.tree.search(codes, 1, down, onward=others is None):
            held = self.members[leaf]
            step = max(1, _PAIRS // len(held))
            for start in range(0, len(found), step):
                rows = found[start : start + step]
                i, j = np.nonzero(np.bitwise_count(codes[rows][:, None] ^ self.codes[held][None, :]) <= 1 + down)
                i, j = rows[i], held[j]
                if others is None:
                    once = (i < j) | (self.block[i] != leaf)
                    i, j = i[once], j[once]
                size = max(1, 8 * _PAIRS // self.spelled.shape[1])
                for at in range(0, len(i), size):
                    a, b = i[at : at + size], j[at : at + size]
                    good = one_edit(spelled[a], self.spelled[b])
                    yield a[good], b[good]


def count_words(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """(word, n) for every word of the whole texts with at least ``min_letters`` letters, A-Z in lower case; null text has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

        seen: Counter[str] = Counter()
        for batch in batches:
            for body in batch.column(0):
                words = RUN.findall((body.as_py() or "").encode().lower().decode())
                seen.update(w for w in words if len(w) >= min_letters)
                if len(seen) > _FLUSH:
                    yield table()
                    seen.clear()
        yield table()

    return docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _top(words: DataFrame, total: int) -> dict[int, LetterTree]:
    """The top of the tree for every length, fitted on at most ``SAMPLE`` of the words."""
    drawn = words.where(F.length("word") <= _LONG).orderBy(F.xxhash64("word"), "word").limit(SAMPLE).select("word").toArrow().column(0).to_pylist()
    by_length: dict[int, list[bytes]] = {}
    for word in drawn:
        by_length.setdefault(len(word), []).append(word.encode("latin-1"))
    share = min(1.0, SAMPLE / max(1, total))
    return {n: LetterTree(letter_counts(_spelled(held)), max(16, int(share * LEAF_LETTERS / n))) for n, held in by_length.items()}


def _dealt(words: DataFrame, top: dict[int, LetterTree]) -> DataFrame:
    """(length, leaf, side, word, n): every word in its own leaf (side 0) and in each leaf that it must search.

    Side 1 searches words of its own length, side 2 those one letter longer. Words too
    long for the sample have one leaf for each length.
    """
    tree = words.sparkSession.sparkContext.broadcast(top)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("word").to_pylist()
            by_length: dict[int, list[int]] = {}
            for i, word in enumerate(found):
                by_length.setdefault(len(word), []).append(i)
            for n, rows in by_length.items():
                counts = letter_counts(_spelled([found[i].encode("latin-1") for i in rows]))
                for length, side in ((n, 0), (n, 1), (n + 1, 2)):
                    grown = tree.value.get(length)
                    if grown is None:
                        reached = [(0, np.arange(len(rows)))] if side != 1 else []
                    else:
                        codes = grown.encode(counts)
                        reached = list(grown.search(codes, int(side > 0), int(side == 1), onward=side == 1))
                    if side == 0:
                        home = np.zeros(len(rows), dtype=np.int64)
                        for leaf, members in reached:
                            home[members] = leaf
                    for leaf, members in reached:
                        members = members[home[members] != leaf] if side == 1 else members
                        part = batch.take(pa.array(np.asarray(rows)[members]))
                        same = [pa.array(np.full(len(members), v, dtype=np.int32)) for v in (length, leaf, side)]
                        yield pa.RecordBatch.from_arrays([*same, part.column("word"), part.column("n")], ["length", "leaf", "side", "word", "n"])

    return words.select("word", "n").mapInArrow(run, "length int, leaf int, side int, word string, n long")


def _near_in_leaf(table: pa.Table) -> pa.Table:
    """(word, n_near, rank, form) of the words of one group that have near words in it; rank is minus the form's count."""
    words = np.array([w.encode("latin-1") for w in table.column("word").to_pylist()], dtype=object)
    n, side, block = (table.column(c).to_numpy() for c in ("n", "side", "block"))
    first, second = table.column("x")[0].as_py(), table.column("y")[0].as_py()
    order = np.array(sorted(range(len(words)), key=lambda i: (-n[i], words[i])), dtype=np.int64)
    place = np.empty(len(words), dtype=np.int64)
    place[order] = np.arange(len(words))
    near, best = np.zeros(len(words), dtype=np.int64), np.full(len(words), len(words))

    def take(found: Iterator[tuple[np.ndarray, np.ndarray]], others: np.ndarray, own: np.ndarray) -> None:
        for i, j in found:
            a, b = others[i], own[j]
            for p, q in ((a, b), (b, a)):
                np.add.at(near, p, 1)
                np.minimum.at(best, p, place[q])

    for mine, theirs in dict.fromkeys([(first, second), (second, first)]):
        own = np.flatnonzero((side == 0) & (block == mine))
        if not len(own):
            continue
        leaf = Leaf(words[own].tolist())
        if first == second:
            take(leaf.near(), own, own)
        for sides in ([1] if mine == theirs or mine > theirs else [0, 1], [2]):
            others = np.flatnonzero(np.isin(side, sides) & (block == theirs))
            if len(others):
                take(leaf.near(words[others].tolist()), others, own)
    some = np.flatnonzero(near)
    form = order[best[some]]
    text = table.column("word")
    return pa.table({"word": text.take(pa.array(some)), "n_near": pa.array(near[some]), "rank": pa.array(-n[form]), "form": text.take(pa.array(form))})


def near_words(words: DataFrame, group_rows: int = 500_000) -> DataFrame:
    """(word, n_near, form, form_n) of every word in ``words`` (word, n) that has others one edit away.

    ``n_near`` counts these, and ``form`` is the one with the largest n; of equal ones, the
    first in code-point order. A leaf that the tree cannot divide, as of very many words
    with equal letters, is dealt into blocks, and each pair of blocks is a group.
    """
    ws = Workspace(words.sparkSession, "near-words")
    dealt = ws.store(_dealt(words, _top(words, words.count())), "dealt")
    crowded = ws.store(dealt.groupBy("length", "leaf").agg(F.ceil(F.count("*") / group_rows).cast("int").alias("blocks")).where("blocks > 1"), "crowded")
    blocks = F.coalesce("blocks", F.lit(1))
    placed = dealt.join(crowded, ["length", "leaf"], "left").withColumn("block", F.pmod(F.xxhash64("word"), blocks).cast("int"))
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).withColumns({"x": F.least("block", "other"), "y": F.greatest("block", "other")})
    found = paired.drop("blocks", "other").groupBy("length", "leaf", "x", "y").applyInArrow(_near_in_leaf, "word string, n_near long, rank long, form string")
    best = F.min(F.struct("rank", "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.rank")).alias("form_n"))


def group_variants(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, dominance: int = DOMINANCE) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word that the texts of ``docs`` hold ``min_count`` times or more.

    ``form`` is the commonest near word (see ``near_words``) if it occurs at least
    ``dominance`` times as often, else null, and ``root`` is where following the forms
    ends, the word itself if it has none. Counts grow along the forms, so these have no
    cycles and are short. Only the text column is read; repeated rows count again, null
    and empty texts hold no words, and without words there are no rows.
    """
    ws = Workspace(docs.sparkSession, "spelling")
    words = ws.store(count_words(docs, text, min_letters).where(F.col("n") >= min_count), "words")
    found = words.join(near_words(words), "word", "left")
    variant = F.col("form_n") >= dominance * F.col("n")
    known = ws.store(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(variant, F.col("form")).alias("form"), F.when(variant, F.col("form_n")).alias("form_n")), "forms")
    roots = ws.store(known.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = ws.store(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        roots = step.drop("moved")
        if step.where("moved").isEmpty():
            break
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
