"""Mixing sources to target weights by hash thresholds.

Each source gets a target number of words. A document belongs to the mix a whole
number of times: as often as the whole source fits into its target, and once more
if its hash lies below the source's threshold. Thresholds come from histograms:
words are summed by source and hash bucket, the bucket in which the budget runs
out is found, and only that bucket is split further. The document on the boundary
may be long, so what it would have filled goes to a second threshold over the
shorter documents after it. No documents are sorted, and the choice for a row
depends on its id, its size and the thresholds alone, so reruns agree.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moundlab.llm.store import Workspace
from moundlab.llm.text import n_words

MAX_COPIES = 3
#: Hashes are 63-bit numbers, split into 512 buckets at each of seven levels.
BITS, LEVEL_BITS = 63, 9
#: Tables of one row per source are broadcast up to this many sources.
BROADCAST_SOURCES = 10_000


def mix_hash(id_col: Column, seed: int = 17) -> Column:
    """A 63-bit hash of a row's id."""
    return F.shiftrightunsigned(F.xxhash64(id_col, F.lit(seed)), 1)


def targets(sizes: dict[str | None, int], weights: dict[str | None, float], max_copies: int = MAX_COPIES) -> dict[str | None, float]:
    """Share the sum of ``sizes`` by weight; a source stops at ``max_copies`` times its size and the others share its excess."""
    left, free, out = float(sum(sizes.values())), set(sizes), {}
    while free:
        total = sum(weights[s] for s in free)
        share = {s: left * weights[s] / total for s in free}
        full = {s for s in free if share[s] > max_copies * sizes[s]}
        if not full:
            return out | share
        out |= {s: float(max_copies * sizes[s]) for s in full}
        left -= sum(out[s] for s in full)
        free -= full
    return out


def cyclic_weights(sources: list[str | None], cycle: tuple[float, ...] = (1, 2, 3)) -> dict[str | None, float]:
    """Weights for sources in code-point order, null last, repeating ``cycle``."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def _rows(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table from values held here, one row per source."""
    table = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))
    return F.broadcast(table) if len(rows) <= BROADCAST_SOURCES else table


def thresholds(sized: DataFrame, goals: dict[str | None, float]) -> dict[str | None, tuple[int, float]]:
    """Per source, the hash below which all documents fit into the goal, and the words then still missing.

    ``sized`` has (source, hash, size). Every level reads only the rows in the
    boundary bucket of the level before, and brings one row per source here.
    """
    spark = sized.sparkSession
    state = {s: {"low": 0, "before": 0, "goal": g} for s, g in goals.items() if g > 0}
    found: dict[str | None, tuple[int, float]] = {s: (0, 0.0) for s in goals}
    for shift in range(BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        if not state:
            break
        bounds = _rows(spark, [{"s": s, **x} for s, x in state.items()], "s string, low bigint, before bigint, goal double")
        inside = sized.join(bounds, F.col("source").eqNullSafe(F.col("s"))).where(F.shiftright("hash", shift + LEVEL_BITS) == F.shiftright("low", shift + LEVEL_BITS))
        buckets = inside.groupBy("s", "goal", "before", F.shiftright("hash", shift).alias("bucket")).agg(F.sum("size").alias("words"), F.min("hash").alias("least"), F.max("hash").alias("most"))
        upto = F.col("before") + F.sum("words").over(Window.partitionBy("s").orderBy("bucket"))
        boundary = buckets.withColumn("upto", upto).where((F.col("upto") >= F.col("goal")) & (F.col("upto") - F.col("words") < F.col("goal"))).collect()
        reached = {r["s"] for r in boundary}
        found |= {s: (2**BITS - 1, 0.0) for s in state if s not in reached}
        state = {}
        for r in boundary:
            before = r["upto"] - r["words"]
            if r["least"] == r["most"]:
                found[r["s"]] = (r["least"], r["goal"] - before)
            else:
                state[r["s"]] = {"low": r["bucket"] << shift, "before": before, "goal": r["goal"]}
    return found


def plan(docs: DataFrame, id_col: str = "doc_id", text: str = "text", source: str = "source", weights: dict[str | None, float] | None = None) -> tuple[DataFrame, DataFrame]:
    """(sized rows, one row per source with its target, whole copies and thresholds).

    A source is part of the mix's own configuration, so its totals are handled
    one row per source here; documents are only ever summed. Without ``weights``
    sources weigh 1, 2, 3, repeating. Null text has size 0, a null source is a
    source, rows with equal ids are taken alike, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    ws = Workspace(spark, "mixing")
    narrow = docs.select(F.col(id_col).alias("id"), F.col(source).cast("string").alias("source"), n_words(F.col(text)).alias("size"))
    sized = ws.store(narrow.withColumn("hash", mix_hash(F.col("id"))), "sizes")
    sizes = {r["source"]: r["n"] for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    target = targets(sizes, weights or cyclic_weights(list(sizes)))
    whole = {s: min(MAX_COPIES, int(target[s] // n)) if n else 0 for s, n in sizes.items()}
    first = thresholds(sized, {s: target[s] - whole[s] * n for s, n in sizes.items()})
    gaps = _rows(spark, [{"g": s, "from": h, "gap": gap} for s, (h, gap) in first.items() if gap > 0], "g string, from bigint, gap double")
    short = sized.join(gaps, F.col("source").eqNullSafe(F.col("g"))).where((F.col("hash") >= F.col("from")) & (F.col("size") <= F.col("gap")))
    second = thresholds(short.select("source", "hash", "size"), {s: gap for s, (_, gap) in first.items()})
    rows = [
        {"s": s, "source_size": n, "target": target[s], "whole": whole[s], "threshold": first[s][0], "gap": first[s][1], "gap_threshold": second[s][0]}
        for s, n in sizes.items()
    ]
    return sized, _rows(spark, rows, "s string, source_size bigint, target double, whole bigint, threshold bigint, gap double, gap_threshold bigint")


def copies(row_hash: Column, size: Column) -> Column:
    """How often the mix takes a row, given its source's plan columns."""
    fills = (size <= F.col("gap")) & (row_hash < F.col("gap_threshold"))
    return F.col("whole") + ((row_hash < F.col("threshold")) | fills).cast("long")


def mix(docs: DataFrame, id_col: str = "doc_id", text: str = "text", source: str = "source", weights: dict[str | None, float] | None = None) -> DataFrame:
    """The mixed rows of ``docs``: rows left out are gone, rows taken several times repeat. Columns stay as they are."""
    _, sources = plan(docs, id_col, text, source, weights)
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    joined = row.join(sources, F.col(f"row.`{source}`").cast("string").eqNullSafe(F.col("s")))
    times = copies(mix_hash(F.col(f"row.`{id_col}`")), n_words(F.col(f"row.`{text}`")))
    return joined.select("row", F.explode(F.array_repeat(F.lit(1), times.cast("int"))).alias("copy")).select("row.*")
