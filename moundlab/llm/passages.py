"""Removing passages that were already seen, by hashing normalised text.

The earliest occurrence, by document id and then by place, is the one that stays. A
passage is removed where it repeats earlier text in one of two ways:

- Any ``min_words`` words in a row that stood in the same order before, wherever they
  start and end. Equal windows of words have the same key, the least hash among the
  shorter windows inside them, so neighbouring windows of one key form a run. Runs
  that equal an earlier run are copies as a whole, and only runs that share a key
  and differ are compared window by window.
- Whole sentences and lines that each stood somewhere before. Short ones such as
  greetings repeat by chance, so they are removed only in unbroken runs of at least
  ``min_words`` words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moundlab.llm.jaccard import _mix
from moundlab.llm.store import Workspace

MIN_WORDS = 30
#: So many words of a sentence agree by chance next to a repeated passage; they stay with their sentence.
CHANCE = 2
#: Windows in one run at most, so that a text of one repeated word does not become one long row.
_RUN = 64
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: A unit ends after a sentence's closing mark followed by white space, at a line's end, or at the end of the text.
_UNIT = re.compile(r"\S(?:[^\n.!?]|[.!?](?!\s))*[.!?]?")


def units(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, unit, at, start, end, words, digest) of every unit of every text; ``at`` counts the words before it, positions are in characters, end exclusive."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = []
                for row, value in enumerate(part.column("text").to_pylist()):
                    before = 0
                    for k, m in enumerate(_UNIT.finditer(value or "")):
                        words = m[0].lower().split()
                        found.append((row, k, before, m.start(), m.end(), len(words), xxhash.xxh3_64_intdigest(" ".join(words)) - 2**63))
                        before += len(words)
                table = np.array(found, dtype=np.int64).reshape(-1, 7)
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(table[:, 0])), *[pa.array(table[:, k]) for k in range(1, 7)]], ["id", "unit", "at", "start", "end", "words", "digest"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, unit bigint, at bigint, start bigint, end bigint, words bigint, digest bigint")


@cache
def _letters() -> np.ndarray:
    """A number per code point, the same for both cases of a letter and 0 for white space."""
    folded = (0 if c.isspace() else ord(c.casefold() if len(c.casefold()) == 1 else c.lower()[0]) + 1 for c in map(chr, range(0x110000)))
    return np.fromiter(folded, dtype=np.uint64, count=0x110000)


def _windows(values: np.ndarray, size: int, join) -> np.ndarray:
    """``join`` over every ``size`` neighbouring values, from pairs of windows half as long or overlapping."""
    step = 1
    while 2 * step <= size:
        values, step = join(values[:-step], values[step:]), 2 * step
    return values if step == size else join(values[: step - size], values[size - step :])


def _runs(text: str, size: int) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]] | None:
    """The runs of windows of ``size`` words of one text, and the windows; None for a text of fewer words."""
    raw = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    codes = _letters()[raw]
    edge = np.flatnonzero(np.diff(np.concatenate([[True], codes == 0, [True]])))
    starts, ends = edge[::2], edge[1::2]
    if len(starts) < size:
        return None
    chars = np.arange(len(raw), dtype=np.uint64)
    chars[starts[0] :] -= np.repeat(starts, np.diff(np.append(starts, len(raw)))).astype(np.uint64)
    words = _mix(np.add.reduceat(np.where(codes == 0, np.uint64(0), _mix(codes + (chars << np.uint64(21)))), starts))

    chain = lambda a, b: _mix(a * _ODD + b)
    part = max(1, size // 2)
    windows = _windows(words, size, chain)
    keys = _windows(_windows(words, part, chain), size - part + 1, np.minimum)
    count = np.arange(len(windows))
    begin = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    inside = (count - np.repeat(begin, np.diff(np.append(begin, len(windows))))) % _RUN
    at = np.flatnonzero(inside == 0)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]

    # Words up to the next sentence from each window's start, and from the last sentence to its end, if they are few.
    breaks = np.isin(raw[ends - 1], [33, 46, 63]) | (np.add.reduceat(raw == 10, starts, dtype=np.int64) > 0)
    order = np.arange(len(starts) + 1)
    first = np.concatenate([[True], breaks[:-1], [True]])
    after = np.minimum.accumulate(np.where(first, order, len(starts))[::-1])[::-1]
    before = np.maximum.accumulate(np.where(first, order, 0))
    low, high = after[count], before[count + size]
    low = np.where((low - count <= CHANCE) & (low < count + size), low, count)
    high = np.where((count + size - high <= CHANCE) & (high > low), high, count + size)
    last = np.append(at[1:], len(windows)) - 1
    runs = {
        "at": at, "to": last + size, "low": low[at], "high": high[last], "start": starts[low[at]], "end": ends[high[last] - 1], "key": keys[at],
        "digest": _mix(np.add.reduceat(_mix(windows + inside.astype(np.uint64)), at)), "again": np.logical_or.reduceat(np.isin(windows, twice), at) if len(twice) else np.zeros(len(at)),
    }
    return runs, {"run": count - inside, "at": count, "to": count + size, "low": low, "high": high, "start": starts[low], "end": ends[high - 1], "window": windows}


_BOUNDS = ("at", "to", "low", "high", "start", "end")


def _by_text(docs: DataFrame, columns: tuple[str, ...], find) -> DataFrame:
    """(id, columns) of the rows that ``find`` gives for each row of ``docs``: a dict of arrays, or None."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                found = [(row, f) for row, values in enumerate(part.to_pylist()) if (f := find(values))]
                if found:
                    ids = part.column("id").take(pa.array(np.repeat([row for row, _ in found], [len(f["at"]) for _, f in found])))
                    yield pa.RecordBatch.from_arrays([ids, *[pa.array(np.concatenate([f[c].astype(np.int64) for _, f in found])) for c in columns]], ["id", *columns])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, " + ", ".join(f"{c} bigint" for c in columns))


def word_runs(rows: DataFrame, size: int = MIN_WORDS) -> DataFrame:
    """(id, at, to, low, high, start, end, key, digest, again) of every run of windows of ``size`` words in (id, text).

    The run covers the words from ``at`` to ``to``; without words that agree by chance
    it goes from ``low`` to ``high``, in characters from ``start`` to ``end``. ``again``
    is 1 when one of its windows repeats within the text.
    """
    return _by_text(rows, (*_BOUNDS, "key", "digest", "again"), lambda r: (f := _runs(r["text"], size)) and f[0])


def run_windows(rows: DataFrame, size: int = MIN_WORDS) -> DataFrame:
    """(id, at, to, low, high, start, end, window) of the single windows in the runs of (id, text, runs) that begin at ``runs``."""

    def find(r: dict) -> dict[str, np.ndarray] | None:
        found = _runs(r["text"], size)
        return found and {c: v[np.isin(found[1]["run"], r["runs"])] for c, v in found[1].items()}

    return _by_text(rows, (*_BOUNDS, "window"), find)


def _repeated_units(ws: Workspace, all_units: DataFrame, min_words: int) -> DataFrame:
    """(id, at, to, low, high, start, end, source) of unbroken runs of repeated units."""
    place = F.struct("id", "unit")
    first = all_units.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").select(F.col("digest").alias("d"), "first")
    later = all_units.join(ws.store(first, "first"), F.col("digest") == F.col("d")).where(place != F.col("first"))
    repeats = ws.store(later.select("id", "unit", "at", "start", "end", "words", F.col("first.id").alias("first_id")), "repeats")
    ws.drop(all_units)
    run = F.col("unit") - F.row_number().over(Window.partitionBy("id").orderBy("unit"))
    runs = repeats.withColumn("run", run).groupBy("id", "run").agg(
        F.min("at").alias("at"), F.max(F.col("at") + F.col("words")).alias("to"), F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("first_id", "unit").alias("first_id")
    )
    source = F.struct(F.col("first_id").alias("id"), F.lit(None).cast("bigint").alias("at"))
    return runs.where(F.col("to") - F.col("at") >= min_words).select("id", "at", "to", F.col("at").alias("low"), F.col("to").alias("high"), "start", "end", source.alias("source"))


def _repeated_words(ws: Workspace, rows: DataFrame, min_words: int) -> DataFrame:
    """(id, at, to, low, high, start, end, source) of stretches made of windows that stood earlier.

    Single windows are hashed anew from the texts that need them, which takes far less room than to store all.
    """
    place, columns = F.struct("id", "at"), ["id", *_BOUNDS, "source"]
    runs = ws.store(word_runs(rows, min_words), "runs")
    differ = (F.max("again") > 0) | (F.min("digest") != F.max("digest"))
    shared = runs.groupBy("key").agg(F.count("*").alias("n"), differ.alias("open")).where("n > 1 or open").select("key", "open")
    near = ws.store(runs.join(ws.store(shared, "shared"), "key").drop("key", "again"), "near")
    ws.drop(runs)
    first = ws.store(near.groupBy("digest").agg(F.min(place).alias("source"), F.first("open").alias("open")), "first-runs")
    copies = near.drop("open").join(first, "digest").where(place != F.col("source")).select(columns)

    opened = first.where("open").groupBy(F.col("source.id").alias("id")).agg(F.collect_list("source.at").alias("runs"))
    single = ws.store(run_windows(rows.join(ws.store(opened, "open-runs"), "id"), min_words), "windows")
    earliest = single.groupBy("window").agg(F.min(place).alias("source"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = single.join(ws.store(earliest, "first-windows"), "window").where(place != F.col("source"))
    again = ws.store(again.select(columns), "again")
    ws.drop(single)

    # The first run equal to a copy may itself begin with a window that stood earlier.
    earlier = again.select(F.struct("id", "at").alias("source"), F.col("source").alias("earlier")).distinct()
    return copies.join(earlier, "source", "left").withColumn("source", F.coalesce("earlier", "source")).select(columns).union(again)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Every passage to remove: id, start, end, n_words and first_id, the row that holds the earliest copy of its beginning.

    Passages that touch or overlap are one. At its edges a passage leaves out up to
    ``CHANCE`` words of a sentence that it does not cover otherwise.

    Grouping sends one row per task and digest, and the first occurrences of
    repeated digests are joined back to the text, where a digest that fills
    much of the corpus is split between tasks. Null and empty texts have no words;
    rows with the same id count as one document, and an empty table gives no rows.
    """
    ws = Workspace(docs.sparkSession, "passages")
    by_unit = _repeated_units(ws, ws.store(units(docs, id_col, text), "units"), min_words)
    by_word = _repeated_words(ws, docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).where(F.col("text").isNotNull()), min_words)
    ordered = Window.partitionBy("id").orderBy("at", "to")
    apart = F.col("at") > F.max("to").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    pieces = by_unit.union(by_word).withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
    pieces = pieces.withColumn("passage", F.sum("apart").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    passages = pieces.groupBy("id", "passage").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), (F.max("high") - F.min("low")).alias("n_words"), F.min_by("source", F.struct("low", F.col("source.at").isNull(), "source")).getField("id").alias("first_id")
    )
    return passages.select(F.col("id").alias(id_col), "start", "end", "n_words", "first_id")


def remove_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the given passages, plus ``removed``: an array of (start, end) in the original text, null where nothing was cut."""
    spans = passages.groupBy(F.col(id_col).alias("_passage_id")).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"))
    joined = docs.join(spans, F.col(f"`{id_col}`") == F.col("_passage_id"), "left").drop("_passage_id")
    bounds = F.concat(F.array(F.struct(F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("end"))), F.col("removed"))
    body = F.col(f"`{text}`")
    kept = F.transform(bounds, lambda x, k: F.substring(body, (x["end"] + 1).cast("int"), (F.coalesce(F.get(F.col("removed"), k)["start"], F.length(body)) - x["end"]).cast("int")))
    return joined.withColumn(text, F.when(F.col("removed").isNull(), body).otherwise(F.array_join(kept, "")))
