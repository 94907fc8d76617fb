"""Connected components of a table of links, as repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundlab.llm.store import Workspace


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Every round points each node at the smallest node next to it, follows these
    pointers to their ends, and replaces nodes by the ends. At least half of the
    nodes that still have links disappear in a round. A node with very many links
    is reduced to one row per task before the shuffle, and joins on it are split.
    """
    ws = Workspace(links.sparkSession, "components")
    links = ws.store(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "links")
    label = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        pointer = ws.store(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "pointers")
        while True:
            onward = pointer.select(F.col("node").alias("root"), F.col("root").alias("further"))
            pointer = ws.store(pointer.join(onward, "root").select("node", F.col("further").alias("root"), (F.col("further") != F.col("root")).alias("moved")), "pointers")
            if pointer.where("moved").isEmpty():
                break
            pointer = pointer.drop("moved")
        pointer = pointer.drop("moved")
        ends = pointer.select(F.col("node").alias("component"), F.col("root"))
        if label is None:
            label = pointer.withColumnRenamed("root", "component")
        else:
            label = ws.store(label.join(ends, "component", "left").select("node", F.coalesce("root", "component").alias("component")), "labels")
        a = pointer.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        b = pointer.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        links = links.join(a, "a").join(b, "b").where("ra != rb").select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct()
        links = ws.store(links, "links")
    return label if label is not None else links.select(F.col("a").alias("node"), F.col("b").alias("component"))
