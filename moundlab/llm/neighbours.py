"""All pairs of embeddings above a cosine threshold, by dual traversal of a cover tree.

The tree's centres are fitted on a sample of bounded size: each level covers its
points with balls of half the radius of the level above, as long as the balls would
hold enough vectors to be worth it. Every vector is then filed under its leaf, and
each leaf's true covering radius is measured over all of its vectors. Two nodes are
visited together only if their centres are closer than both radii and the distance
that the threshold stands for; leaves that meet are compared vector by vector, in
blocks, so no pair above the threshold is missed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundlab.llm.components import components
from moundlab.llm.store import Workspace

COSINE = 0.93
#: Vectors from which the centres are fitted, about, over all labels.
SAMPLE = 4096
#: Vectors in a block; two blocks are compared by one task.
BLOCK = 2048


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


class Tree:
    """Nested balls over unit vectors. Nodes are numbered; a node without children is a leaf."""

    def __init__(self, points: np.ndarray, least: int):
        self.centres, self.children = [], []
        self._grow(points, 2.0, least)

    def _grow(self, points: np.ndarray, radius: float, least: int) -> int:
        node = len(self.centres)
        self.centres.append(points[0])
        self.children.append([])
        while len(points) > least and radius > 0.05:
            radius /= 2
            chosen, distance = [0], np.linalg.norm(points - points[0], axis=1)
            while distance.max() > radius and len(chosen) <= len(points) // least:
                chosen.append(int(distance.argmax()))
                distance = np.minimum(distance, np.linalg.norm(points - points[chosen[-1]], axis=1))
            if distance.max() > radius:
                break
            if len(chosen) > 1:
                nearest = (points @ points[chosen].T).argmax(axis=1)
                for k, c in enumerate(chosen):
                    own = points[nearest == k]
                    self.children[node].append(self._grow(np.concatenate([points[c : c + 1], own]), radius, least))
                break
        return node

    def meet(self, radii: dict[int, float], reach: float) -> list[tuple[int, int]]:
        """The pairs of leaves, each with itself too, that may hold vectors within ``reach`` of each other."""
        cover = dict(radii)
        for node in range(len(self.centres) - 1, -1, -1):
            if self.children[node]:
                cover[node] = max((np.linalg.norm(self.centres[node] - self.centres[c]) + cover[c] for c in self.children[node] if c in cover), default=-math.inf)
        todo, out = [(0, 0)], []
        while todo:
            a, b = todo.pop()
            if a not in cover or b not in cover or np.linalg.norm(self.centres[a] - self.centres[b]) > cover[a] + cover[b] + reach:
                continue
            if not self.children[a] and not self.children[b]:
                out.append((a, b))
            elif a == b:
                below = self.children[a]
                todo += [(x, y) for i, x in enumerate(below) for y in below[i:]]
            elif self.children[a] and (not self.children[b] or cover[a] >= cover[b]):
                todo += [(c, b) for c in self.children[a]]
            else:
                todo += [(a, c) for c in self.children[b]]
        return out


def file_points(centres: np.ndarray, children: list[list[int]], points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(leaf, distance to its centre) of each point, going to the nearest child on every level."""
    leaf = np.zeros(len(points), dtype=np.int64)
    for node, below in enumerate(children):
        here = np.flatnonzero(leaf == node) if below else []
        if len(here):
            leaf[here] = np.array(below)[(points[here] @ centres[below].T).argmax(axis=1)]
    return leaf, np.linalg.norm(points - centres[leaf], axis=1)


def _compare(group: pa.Table, cosine: float) -> pa.Table:
    """Of one pair of blocks: a row (a, null, number of linked vectors) per linked vector and rows (a, b, 0) that connect them."""
    ids, copies = group.column("id").to_numpy(), group.column("copies").to_numpy()
    vectors = group.column("v").combine_chunks()
    points = _unit(vectors.values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1))
    side = group.column("side").to_numpy()
    left, right = np.flatnonzero(side != 2), np.flatnonzero(side != 1)
    i, j = np.nonzero(points[left] @ points[right].T >= cosine)
    i, j = left[i], right[j]
    i, j = i[i != j], j[i != j]
    if not len(i):
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
    if (side == 0).all():
        counts = np.bincount(i, copies[j], len(ids))
    else:
        counts = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    root = np.arange(len(ids))
    while True:
        before = root.copy()
        np.minimum.at(root, i, root[j])
        np.minimum.at(root, j, root[i])
        if (root == before).all():
            break
    linked, joined = np.flatnonzero(counts), np.flatnonzero(root != np.arange(len(ids)))
    return pa.table(
        {
            "a": pa.array(np.concatenate([ids[linked], ids[joined]]), pa.int64()),
            "b": pa.concat_arrays([pa.nulls(len(linked), pa.int64()), pa.array(ids[root[joined]], pa.int64())]),
            "n": pa.array(np.concatenate([counts[linked], np.zeros(len(joined))]).astype(np.int64)),
        }
    )


def _usable(v: Column) -> Column:
    """Not null or zero, and every component finite."""
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def linked_vectors(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = COSINE) -> DataFrame:
    """(id, n_links, component_id) per row: how many other rows of its label lie at ``cosine`` or above, and the smallest id reachable.

    Rows with a null label, or a vector that is null, zero or not finite, link with
    nothing, and neither do vectors of different lengths. Equal vectors link with
    each other and are compared once. Ids are integers without repeats; an empty
    table gives no rows.
    """
    spark = vectors.sparkSession
    ws = Workspace(spark, "neighbours")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector).alias("v"), F.col(label).cast("string").alias("label"))
    good = rows.where(F.col("label").isNotNull() & _usable(F.col("v"))).withColumn("label", F.concat_ws("|", F.size("v").cast("string"), "label"))
    distinct = ws.store(good.groupBy("label", "v").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct")

    share = min(1.0, SAMPLE / max(1, distinct.count()))
    sample = distinct.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000).select("label", "v").collect()
    by_label: dict[str, list] = {}
    for r in sample:
        by_label.setdefault(r["label"], []).append(r["v"])
    trees = {k: Tree(_unit(np.array(v, dtype=np.float64)), max(2, int(BLOCK * share))) for k, v in sorted(by_label.items())}
    shared = spark.sparkContext.broadcast({k: (np.array(t.centres), t.children) for k, t in trees.items()})

    def run(batches):
        for batch in batches:
            names = np.array(batch.column("label").to_pylist(), dtype=object)
            leaf, distance = np.full(len(names), -1), np.zeros(len(names))
            for name in set(names) & set(shared.value):
                here = np.flatnonzero(names == name)
                points = batch.column("v").take(pa.array(here)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(here), -1)
                leaf[here], distance[here] = file_points(*shared.value[name], _unit(points))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("id", "label", "copies", "v")], pa.array(leaf, pa.int64()), pa.array(distance)], ["id", "label", "copies", "v", "leaf", "distance"])

    element = distinct.schema["v"].dataType.simpleString()
    filed = ws.store(distinct.select("id", "label", "copies", "v").mapInArrow(run, f"id bigint, label string, copies bigint, v {element}, leaf bigint, distance double"), "filed")
    leaves = ws.store(filed.groupBy("label", "leaf").agg(F.max("distance").alias("radius"), F.ceil(F.count("*") / BLOCK).alias("blocks")), "leaves")

    radii: dict[str, dict[int, float]] = {}
    for r in leaves.where("leaf >= 0").collect():
        radii.setdefault(r["label"], {})[r["leaf"]] = r["radius"]
    reach = math.sqrt(2 - 2 * cosine) + 1e-9
    met = [(name, a, b) for name, tree in trees.items() for a, b in tree.meet(radii.get(name, {}), reach)]
    meeting = spark.createDataFrame(met, "label string, leaf bigint, other bigint").union(leaves.where("leaf < 0").select("label", "leaf", F.col("leaf").alias("other")))

    pairs = meeting.join(leaves.select("label", "leaf", "blocks"), ["label", "leaf"]).join(leaves.select("label", F.col("leaf").alias("other"), F.col("blocks").alias("others")), ["label", "other"])
    pairs = pairs.withColumn("x", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).withColumn("y", F.explode(F.sequence(F.lit(0).cast("long"), F.col("others") - 1)))
    pairs = pairs.where("leaf != other or x <= y").withColumn("pair", F.struct("label", "leaf", "x", "other", "y"))
    same = (F.col("leaf") == F.col("other")) & (F.col("x") == F.col("y"))
    sides = pairs.select("label", "leaf", F.col("x").alias("block"), "pair", F.when(same, 0).otherwise(1).alias("side")).union(
        pairs.where(~same).select("label", F.col("other").alias("leaf"), F.col("y").alias("block"), "pair", F.lit(2).alias("side"))
    )
    blocked = filed.join(leaves.select("label", "leaf", "blocks"), ["label", "leaf"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    work = blocked.join(ws.store(sides, "sides"), ["label", "leaf", "block"]).select("pair", "id", "copies", "side", "v")
    found = ws.store(work.groupBy("pair").applyInArrow(lambda t: _compare(t, cosine), "a bigint, b bigint, n bigint"), "found")

    label_of = components(found.where("b is not null").select("a", "b"))
    counts = found.where("b is null").groupBy(F.col("a").alias("rep")).agg(F.sum("n").alias("n"))
    classes = distinct.select("label", "v", F.col("id").alias("rep"), "copies").join(counts, "rep", "left").join(label_of, F.col("rep") == F.col("node"), "left")
    named = classes.select("label", "v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id"))
    linked = good.join(ws.store(named, "named"), ["label", "v"]).select("id", "n_links", "component_id")
    alone = rows.where(F.col("label").isNull() | ~_usable(F.col("v"))).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(alone).withColumnRenamed("id", id_col)
