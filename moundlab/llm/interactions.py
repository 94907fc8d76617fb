"""How text filters interact: what each one removes in every order they can run in.

Documents are reduced to which filters they fail, so the table of distinct failure
masks stays small however large the corpus is. For one part of the corpus, the step
at which a mask is removed under an order is a min-plus product: the mask matrix
holds 0 where a filter fails and a step past the end elsewhere, the position matrix
holds the step of each filter in each order (the inverse permutation), and the
smallest sum over the filters is the step of removal. The masks' document counts,
scattered to these steps, give every figure of the audit.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundlab.llm.store import Workspace
from moundlab.llm.text import words

MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10
MARKS = "#$%&*|"
TEXT_FILTERS = ("A", "B", "C", "D", "E")
_AUDIT = "part string, filter_order string, step int, filter string, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def text_failures(docs: DataFrame, id_col: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """(id, part, A, B, C, D, E) for every row of ``docs``: whether its whole text fails each filter.

    A: too few words. B: too few distinct words, case-sensitive. C: too many of the
    letters A-Z. D: any of ``MARKS``. E: the same text stands under a smaller id
    anywhere in the table. Null text counts as empty and a null part as the empty
    string. Rows repeated under one id fail E only if a smaller id has their text.
    Other columns of ``docs`` are not read.
    """
    ws = Workspace(docs.sparkSession, "filter-failures")
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    split = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"), body.alias("text"), words(body).alias("w"))
    n, capitals = F.size("w"), F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))
    flags = {
        "A": n < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct("w")) < MIN_DISTINCT_PERCENT * n,
        "C": 100 * capitals > MAX_CAPITAL_PERCENT * F.length("text"),
        "D": F.length(F.translate("text", MARKS, "")) < F.length("text"),
    }
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    measured = ws.store(split.select("id", "part", digest, *[c.alias(f) for f, c in flags.items()]), "measured")
    first = measured.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copied = ws.store(first.select("digest", "first"), "copied")
    later = F.coalesce(F.col("id") > F.col("first"), F.lit(False)).alias("E")
    return measured.join(copied, "digest", "left").select("id", "part", *flags, later)


def removal_steps(fails: np.ndarray, position: np.ndarray) -> np.ndarray:
    """The step, from 0, at which each mask is removed under each order; the number of filters if never.

    ``fails`` is (masks x filters), ``position`` (orders x filters).
    """
    n = fails.shape[1]
    wait = np.where(fails, 0, n)
    return np.minimum((wait[:, None, :] + position[None, :, :]).min(axis=2), n)


def audit_part(fails: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """(orders, figures) of one part from its masks and their (documents, good, toxic) counts; figures are (orders x steps)."""
    n = fails.shape[1]
    orders = np.array(list(permutations(range(n))))
    each = np.arange(len(orders))[:, None]
    position = np.empty_like(orders)
    position[each, orders] = np.arange(n)
    steps = removal_steps(fails, position)
    lost = np.zeros((weights.shape[1], len(orders), n + 1), dtype=np.int64)
    for total, weight in zip(lost, weights.T):
        np.add.at(total, (each.T, steps), weight[:, None])
    removed = lost[0, :, :n]
    failing = (fails * weights[:, :1]).sum(axis=0)
    alone = (fails * weights[:, :1])[fails.sum(axis=1) == 1].sum(axis=0)
    shapley = np.zeros(n, dtype=np.int64)
    np.add.at(shapley, orders, removed)
    figures = {
        "kept": weights[:, 0].sum() - removed.cumsum(axis=1),
        "removed": removed,
        "redundant": failing[orders] - removed,
        "unique_fails": alone[orders],
        "good_lost": lost[1, :, :n],
        "toxic_lost": lost[2, :, :n],
        "shapley": shapley[orders],
    }
    return orders, figures


def audit(failures: DataFrame, filters: Sequence[str] = TEXT_FILTERS, part: str = "part", good: str = "good", toxic: str = "toxic") -> DataFrame:
    """One row per part, order of ``filters`` and step of that order, zeros included.

    ``filters`` names boolean columns (true: the row fails; null counts as passing)
    and ``good`` and ``toxic`` mark rows whose loss is counted. Counts are rows:
    ``kept`` after the step and ``removed`` in it; ``redundant`` fail the step's filter
    but went earlier; ``unique_fails`` fail that filter only; ``shapley`` sums what the
    filter removes over all orders. The work grows with the factorial of the number of
    filters, not with the rows. An empty table gives no rows.
    """
    names = list(filters)
    flags = [F.coalesce(F.col(f"`{f}`"), F.lit(False)).alias(f"f{i}") for i, f in enumerate(names)]
    marks = [F.coalesce(F.col(f"`{c}`"), F.lit(False)).cast("long").alias(m) for c, m in ((good, "good"), (toxic, "toxic"))]
    rows = failures.select(F.col(f"`{part}`").alias("part"), *flags, *marks)
    masks = rows.groupBy("part", *[f"f{i}" for i in range(len(names))]).agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))

    def run(key: tuple, table: pa.Table) -> pa.Table:
        fails = np.stack([table.column(f"f{i}").to_numpy() for i in range(len(names))], axis=1).astype(bool)
        weights = np.stack([table.column(c).to_numpy() for c in ("n", "good", "toxic")], axis=1).astype(np.int64)
        orders, figures = audit_part(fails, weights)
        columns = {
            "part": pa.array([key[0].as_py()] * orders.size, pa.string()),
            "filter_order": pa.array(["".join(names[i] for i in order) for order in orders for _ in order]),
            "step": pa.array(np.tile(np.arange(1, len(names) + 1, dtype=np.int32), len(orders))),
            "filter": pa.array([names[i] for i in orders.ravel()]),
        }
        return pa.table(columns | {c: pa.array(v.ravel()) for c, v in figures.items()})

    return masks.groupBy("part").applyInArrow(run, _AUDIT)


def with_labels(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """``failures`` with ``good`` and ``toxic`` from ``labels`` (doc_id, quality, toxic); false for rows without a label.

    A label repeated for one id counts once, and marks the row if any of its copies does.
    """
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return failures.join(marks, "id", "left")
