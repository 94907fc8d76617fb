"""Joining documents whose word n-gram sets overlap, by an index of group counts.

The n-grams of a document are hashed into groups, and the group counts are its
point. Two sets that differ in at most d n-grams have counts at most d apart, so
when the groups are dealt into more than d parts, at least one part has equal counts
in both. The fullest parts of a set, d + 1 of them, are its entries in the index, and d
follows from its size.
A point keeps one bit per group, set when the group has an n-gram, and a single
count of the n-grams beyond the first of their groups.
Documents that share an entry are compared with the best connected one among them.
What is left is a two-level tree: boxes around the points of each component in an
entry, then the points. The sum of coordinate minima bounds the overlap of two boxes
or points. Long documents fill all groups of a point, so the pairs left are bounded
again on as many groups as a document has n-grams, and only what passes there is
verified on the sets themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundlab.llm.components import components
from moundlab.llm.store import Workspace

NGRAM = 3
PERCENT = 90
GROUPS = 2048
_WORDS = [f"w{i}" for i in range(GROUPS // 64)]
_POINT = ["n", "rest", *_WORDS]
_CELLS = 2**16
_RANDOM = np.random.RandomState(71)
_BYTE = _RANDOM.randint(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_CELL = _RANDOM.randint(0, 2**63, _CELLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Hashed sets of the word n-grams of whole texts, letters A-Z read as lower case."""

    def __init__(self, n: int = NGRAM):
        self.n = n
        self._up = self._down = np.ones(1, dtype=np.uint64)

    def _powers(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Powers of the base and of its inverse modulo 2**64."""
        if len(self._up) < size:
            steps = [np.full(2 * size, b, dtype=np.uint64) for b in (_BASE, pow(_BASE, -1, 2**64))]
            for s in steps:
                s[0] = 1
            self._up, self._down = (np.multiply.accumulate(s) for s in steps)
        return self._up, self._down

    def __call__(self, text: str | None) -> np.ndarray:
        """The distinct n-gram hashes in order; one for a text of fewer words, none for one without words."""
        data = np.frombuffer((text or "").encode(), dtype=np.uint8)
        edge = np.flatnonzero(np.diff(np.concatenate([[True], _SPACE[data], [True]])))
        starts, ends = edge[::2], edge[1::2]
        if not len(starts):
            return np.zeros(0, dtype=np.uint64)
        up, down = self._powers(len(data) + 1)
        total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_BYTE[data] * up[: len(data)], dtype=np.uint64)])
        words = _mix((total[ends] - total[starts]) * down[starts])
        k = min(self.n, len(words))
        grams = np.full(len(words) - k + 1, k, dtype=np.uint64)
        for i in range(k):
            grams = _mix(grams + words[i : len(words) - k + 1 + i])
        return np.unique(grams)


def bands(percent: int = PERCENT, most: int = 2**40) -> np.ndarray:
    """Lower bounds of size bands; sets that can be similar lie in the same band or in adjacent ones."""
    out = [1]
    while out[-1] < most:
        out.append(max(2 * out[-1], out[-1] * 100 // percent + 1))
    return np.array(out)


def entries(grams: np.ndarray, limits: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The index entries of one set: a hash of (band, part, counts of the part's groups) for its band and, near its lower end, the one below.

    Similar sets of a and b n-grams differ in at most (a + b) * (100 - percent) / (100 + percent)
    of them, and so in no more parts. With all parts in one fixed order, fullest first, one of
    the first parts of a set, one more than can differ, is also among the first parts of
    every set similar to it. Only these become entries: they are few, and unrelated sets
    seldom share a full part. Sets to which only equal ones are similar need none.
    A hash has 48 bits: entries are most of what is stored and shuffled, and the few sets
    that meet by chance are compared like others.
    """
    size, out = len(grams), []
    home = int(np.searchsorted(limits, size, side="right")) - 1
    for band, largest in ((home, size * 100 // percent), (home - 1, int(limits[home]) - 1)):
        differing = (size + largest) * (100 - percent) // (100 + percent)
        if band >= 0 and 100 * largest >= percent * size and differing:
            most = int(limits[band + 1] - 1) * (100 - percent) // percent
            parts = most + 1 + most // 8
            part = ((grams >> np.uint64(20)) % np.uint64(parts)).astype(np.intp)
            counts = np.zeros(parts, dtype=np.uint64)
            np.add.at(counts, part, _CELL[(grams & np.uint64(_CELLS - 1)).astype(np.intp)])
            keys = _mix(counts + _mix(np.arange(parts, dtype=np.uint64) + np.uint64(band << 40))) >> np.uint64(16)
            missing = (2**16 - 1 - np.minimum(np.bincount(part, minlength=parts), 2**16 - 1)).astype(np.uint64)
            first = np.partition((missing << np.uint64(48)) | keys, differing)[: differing + 1]
            out.append(first & np.uint64(2**48 - 1))
    return np.concatenate(out) if out else np.zeros(0, dtype=np.uint64)


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    flat = np.concatenate([np.zeros(0, dtype=np.int64), *[v.astype(np.int64) for v in values]])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat).cast(kind))


def fine_groups(grams: np.ndarray) -> bytes:
    """One bit for each of as many groups as the set has n-grams, rounded up to a power of two: set where a group has an n-gram."""
    groups = 1 << max(6, (len(grams) - 1).bit_length())
    filled = np.zeros(groups, dtype=bool)
    filled[((grams >> np.uint64(8)) & np.uint64(groups - 1)).astype(np.intp)] = True
    return np.packbits(filled, bitorder="little").tobytes()


def overlap_bound(fine_a: bytes, n_a: int, fine_b: bytes, n_b: int) -> int:
    """The most n-grams that two sets can share by their fine groups; the longer list is folded to the length of the shorter."""
    if len(fine_a) > len(fine_b):
        return overlap_bound(fine_b, n_b, fine_a, n_a)
    a, b = np.frombuffer(fine_a, dtype=np.uint8), np.frombuffer(fine_b, dtype=np.uint8)
    b = np.bitwise_or.reduce(b.reshape(-1, len(a)), axis=0)
    rest = min(n_a - int(np.bitwise_count(a).sum()), n_b - int(np.bitwise_count(b).sum()))
    return int(np.bitwise_count(a & b).sum()) + rest


def _sets(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """(id, n, whole, point, rest, fine, entries) per row: set size, a hash of the set, its points and its index entries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle, limits = Shingler(n), bands(percent)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = [shingle(t) for t in part.column("text").to_pylist()]
                whole = np.array([_mix(s * np.uint64(3)).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64)
                filled = np.zeros((len(sets), GROUPS), dtype=bool)
                for i, s in enumerate(sets):
                    filled[i, (s >> np.uint64(50)).astype(np.intp) % GROUPS] = True
                size = np.array([len(s) for s in sets], dtype=np.int64)
                points = np.packbits(filled, axis=1, bitorder="little").view(np.int64)
                found = [entries(s, limits, percent) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(size), pa.array(whole), _lists(list(points), pa.int64()), pa.array(size - filled.sum(axis=1)), pa.array([fine_groups(s) for s in sets], pa.binary()), _lists(found, pa.int64())],
                    ["id", "n", "whole", "point", "rest", "fine", "entries"],
                )

    return docs.mapInArrow(run, "id bigint, n bigint, whole bigint, point array<bigint>, rest bigint, fine binary, entries array<bigint>")


def _grams(docs: DataFrame, n: int) -> DataFrame:
    """(id, grams) with the hashed n-gram set of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = Shingler(n)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                yield pa.RecordBatch.from_arrays([part.column("id"), _lists([shingle(t) for t in part.column("text").to_pylist()], pa.int64())], ["id", "grams"])

    return docs.mapInArrow(run, "id bigint, grams array<bigint>")


def _side(df: DataFrame, side: str) -> DataFrame:
    """``df`` with its point's columns named for one side of a pair, and declared free of nulls so that comparing them stays short."""
    return df.select(*[F.coalesce(c, F.lit(0)).alias(f"{c}_{side}") if c in _POINT else F.col(c) for c in df.columns])


def _may_overlap(percent: int) -> Column:
    """Whether the summed coordinate minima of sides a and b, points or boxes, allow the overlap that similar sets of these sizes need."""
    minima = reduce(lambda x, y: x + y, [F.bit_count(F.col(f"{w}_a").bitwiseAND(F.col(f"{w}_b"))) for w in _WORDS]) + F.least("rest_a", "rest_b")
    return (100 + percent) * minima >= percent * (F.col("n_a") + F.col("n_b"))


def _spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to all shuffle partitions: few bytes, but many pairs to compare."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def similar_components(docs: DataFrame, id_col: str = "doc_id", text: str = "text", n: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """(id, n_shingles, component_id) per row; linked rows, directly or through others, share the smallest id among them.

    Rows link when their n-gram sets overlap in at least ``percent`` of their union.
    All such links count; none is missed by the index. Texts without words have an
    empty set and stay alone, shorter texts count as one n-gram, and an empty table
    gives no rows. Ids are integers; rows repeated under one id give a row each, with the
    same component. Equal sets are found by size and a 64-bit hash and go on as one, so
    groups of copies cost one row.
    """
    ws = Workspace(docs.sparkSession, "jaccard")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    sets = ws.store(_sets(rows, n, percent), "sets")
    words = [F.get("point", F.lit(i)).alias(w) for i, w in enumerate(_WORDS)]
    equal = sets.where("n > 0").select("id", "n", "whole", "rest", "fine", *words).groupBy("n", "whole")
    classes = ws.store(equal.agg(F.min("id").alias("rep"), *[F.min(c).alias(c) for c in [*_POINT[1:], "fine"]]), "classes")
    sizes = ws.store(sets.select("id", "n", "whole"), "sizes")

    index = sets.select("id", "entries").join(classes.select(F.col("rep").alias("id")), "id", "left_semi").select("id", F.explode("entries").alias("entry"))
    # One shuffle of the entries finds those with several members and keeps the members.
    shared = index.withColumn("members", F.count("*").over(Window.partitionBy("entry"))).where("members > 1")
    members = ws.store(shared.select("entry", "id"), "members")
    ws.drop(sets)
    weights = members.groupBy("id").agg(F.count("*").alias("weight"))
    centres = members.join(weights, "id").groupBy("entry").agg(F.max(F.struct("weight", "id")).getField("id").alias("centre"))
    points = classes.select(F.col("rep").alias("id"), *_POINT)
    fine = classes.select(F.col("rep").alias("id"), "n", "fine")
    stars = members.join(ws.store(centres, "centres"), "entry").where("id != centre").select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct()
    links = _verified(ws, _bounded(stars, points, percent), fine, rows, n, percent)
    label = components(links)

    placed = ws.store(members.join(label, F.col("id") == F.col("node"), "left").select("entry", "id", F.coalesce("component", "id").alias("c")), "placed")
    ws.drop(members)
    open_entries = placed.groupBy("entry").agg(F.min("c").alias("low"), F.max("c").alias("high")).where("low != high").select("entry")
    left = ws.store(placed.join(ws.store(open_entries, "open"), "entry").join(points, "id"), "left")
    ws.drop(placed)
    largest = [F.max("rest").alias("rest"), *[F.bit_or(w).alias(w) for w in _WORDS]]
    sides = left.groupBy("entry", "c").agg(F.struct(F.count("*"), "c").alias("place"), F.min("n").alias("n"), *largest)
    boxes = ws.store(sides, "boxes")
    close = _spread(_side(boxes.withColumnRenamed("place", "place2").withColumnRenamed("c", "c2"), "b"), "entry").join(_side(boxes, "a"), "entry")
    near = ws.store(close.where((F.col("place") < F.col("place2")) & _may_overlap(percent)).select("entry", "c", "c2"), "near")
    ws.drop(boxes)
    # The smaller component of a pair comes first, so that only pairs within the bound become rows.
    one = near.join(_side(left.withColumnRenamed("id", "a"), "a"), ["entry", "c"]).drop("c")
    both = _spread(one, "entry", "c2").join(_side(left.withColumnsRenamed({"id": "b", "c": "c2"}), "b"), ["entry", "c2"])
    more = _verified(ws, both.where(_may_overlap(percent)).select("a", "b").distinct(), fine, rows, n, percent)
    ws.drop(left)
    if not more.isEmpty():
        label = components(links.union(more))

    named = classes.join(label, F.col("rep") == F.col("node"), "left").select("n", "whole", F.coalesce("component", "rep").alias("component_id"))
    joined = sizes.join(ws.store(named, "named"), ["n", "whole"], "left")
    ws.drop(classes)
    return joined.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def _bounded(pairs: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """The pairs whose points allow enough overlap."""
    a, b = (_side(points.withColumnRenamed("id", s), s) for s in "ab")
    return pairs.join(a, "a").join(b, "b").where(_may_overlap(percent)).select("a", "b")


def _verified(ws: Workspace, pairs: DataFrame, fine: DataFrame, rows: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs whose sets overlap in at least ``percent`` of their union, stored in ``ws``.

    Sets are made only for documents whose fine groups allow the overlap with another one.
    """

    @F.arrow_udf("boolean")
    def may_overlap(fa: pa.Array, na: pa.Array, fb: pa.Array, nb: pa.Array) -> pa.Array:
        four = zip(*(c.to_pylist() for c in (fa, na, fb, nb)))
        return pa.array([(100 + percent) * overlap_bound(*x) >= percent * (x[1] + x[3]) for x in four], pa.bool_())

    bounded = pairs.join(fine.toDF("a", "na", "fa"), "a").join(fine.toDF("b", "nb", "fb"), "b")
    likely = ws.store(bounded.where(may_overlap("fa", "na", "fb", "nb")).select("a", "b"), "likely")
    compared = ws.store(likely.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared")
    grams = ws.store(_grams(rows.join(compared, "id", "left_semi").dropDuplicates(["id"]), n), "grams")
    both = likely.join(grams.toDF("a", "ga"), "a").join(grams.toDF("b", "gb"), "b")
    common = F.size(F.array_intersect("ga", "gb"))
    links = ws.store(both.where((100 + percent) * common >= percent * (F.size("ga") + F.size("gb"))).select("a", "b"), "links")
    ws.drop(grams)
    return links


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text: str = "text", n: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each group of linked rows, the one with the smallest id.

    Of rows repeated under one id, one stays.
    """
    ws = Workspace(docs.sparkSession, "jaccard")
    groups = ws.store(similar_components(docs, id_col, text, n, percent).select(F.col(id_col).alias("_id"), "component_id"), "groups")
    same = F.col(f"`{id_col}`") == F.col("_id")
    kept = docs.join(ws.store(groups.where("_id != component_id").select("_id"), "dropped"), same, "left_anti")
    repeated = ws.store(groups.groupBy("_id").count().where("count > 1").select("_id"), "repeated")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, same, "left_anti").unionByName(kept.join(repeated, same, "left_semi").dropDuplicates([id_col]))
