"""Quality rules judged per document and per host.

Every document is measured with SQL functions over its whole text. Rule failures
are then summed by host, and each host's failure rate is shrunk towards the rate
of all hosts with a beta prior fitted to the hosts themselves, so a host with a
handful of documents is not judged on luck. A host whose shrunk rate passes
``max_host_failure`` takes all its documents with it; every other document is kept
if it fails no rule itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundlab.llm.store import Workspace
from moundlab.llm.text import SPACE, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_SYMBOLS_PER_WORD = 0.5
MAX_DUPLICATE_LINES = 0.5
MAX_HOST_FAILURE = 0.5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def _without(text: Column, chars: str) -> Column:
    return F.length(F.translate(text, chars, ""))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Two structs per row: ``doc`` with the row's own columns and ``measures`` with counts over its whole text.

    ``n_repeat_words`` counts the words inside any five-word window that occurs
    at least twice in the text. Windows are compared by a 64-bit hash; only texts
    in which two windows agree are sorted to find where. Null text counts as empty.
    """
    keep = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    base = docs.select(
        keep,
        words(body).alias("w"),
        F.filter(F.split(body, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACE))) > 0).alias("lines"),
        (F.length(body) - _without(body, SYMBOLS)).alias("n_symbols"),
        _without(body, SPACE).alias("word_chars"),
    )
    counted = base.select(
        "doc",
        "n_symbols",
        "word_chars",
        F.size("w").alias("n_words"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("w", lambda x: F.xxhash64(x)).alias("h"),
    )
    windows = counted.withColumn(
        "g",
        F.when(
            F.col("n_words") >= WINDOW,
            F.transform(F.sequence(F.lit(0), F.col("n_words") - WINDOW), lambda i: F.xxhash64(*[F.get("h", i + k) for k in range(WINDOW)])),
        ),
    )
    ordered = windows.withColumn(
        "s", F.when(F.size(F.array_distinct("g")) < F.size("g"), F.sort_array(F.transform("g", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    )
    twice = ordered.withColumn(
        "p",
        F.sort_array(
            F.transform(
                F.filter(
                    F.transform("s", lambda x, j: F.struct(x["i"].alias("i"), ((x["h"] == F.get("s", j - 1)["h"]) | F.coalesce(x["h"] == F.get("s", j + 1)["h"], F.lit(False))).alias("twice"))),
                    lambda x: x["twice"],
                ),
                lambda x: x["i"],
            )
        ),
    )
    covered = F.aggregate(
        F.transform("p", lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get("p", k + 1) - x, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b
    )
    done = twice.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)))
    return done.select("doc", F.struct(*[F.col(c).cast("long").alias(c) for c in MEASURES]).alias("measures"))


def base_failed(m: Column) -> Column:
    """Too few words, or too many words in repeated five-word windows."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def any_failed(m: Column) -> Column:
    """The base rules, many symbols per word, or mostly duplicate lines: what rejects a document and counts against its host."""
    return base_failed(m) | (m["n_symbols"] > MAX_SYMBOLS_PER_WORD * m["n_words"]) | (m["n_dup_lines"] > MAX_DUPLICATE_LINES * m["n_lines"])


def host_verdicts(measured: DataFrame, max_host_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """(host, documents, failures, shrunk_rate, host_kept) for every non-null ``source`` of the measured rows.

    The beta prior comes from the mean and the variance of the hosts' own rates
    (method of moments), a single row. Without spread between hosts, or with one
    host, the prior is weak: one document's worth of the overall rate.
    """
    by_host = (
        measured.where(F.col("source").isNotNull())
        .groupBy(F.col("source").alias("host"))
        .agg(F.count("*").alias("documents"), F.sum(any_failed(F.col("measures")).cast("long")).alias("failures"))
    )
    rate = F.col("failures") / F.col("documents")
    prior = by_host.agg((F.sum("failures") / F.sum("documents")).alias("m"), F.var_samp(rate).alias("v")).first()
    mean, spread = prior["m"] or 0.0, prior["v"] or 0.0
    weight = max(1.0, mean * (1 - mean) / spread - 1) if spread > 0 else 1.0
    shrunk = (F.col("failures") + mean * weight) / (F.col("documents") + weight)
    return by_host.withColumn("shrunk_rate", shrunk).withColumn("host_kept", F.col("shrunk_rate") <= max_host_failure)


def judge(docs: DataFrame, id_col: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Measures and verdict of every row of ``docs``: id, measures, base_failed, host_kept, kept.

    Only the id, text and host columns are read, so other columns cannot clash.
    Rows with a null host have no host verdict and stand on their own measures. A
    repeated row gets the same verdict each time; an empty table gives no rows.
    """
    ws = Workspace(docs.sparkSession, "quality")
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"), F.col(host).alias("source"))
    measured = ws.store(measure(narrow).select("doc.id", "doc.source", "measures"), "measures")
    verdicts = ws.store(host_verdicts(measured), "hosts")
    m = F.col("measures")
    joined = measured.join(verdicts.select("host", "host_kept"), F.col("source") == F.col("host"), "left")
    host_kept = F.coalesce("host_kept", F.lit(True))
    return joined.select(F.col("id").alias(id_col), "measures", base_failed(m).alias("base_failed"), host_kept.alias("host_kept"), (~any_failed(m) & host_kept).alias("kept"))


def keep_good(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns only.

    All rules are applied to each row as it is read, and only the small table
    of host verdicts is joined, so texts are not shuffled to meet their verdicts.

    A filter on the measures alone would be pushed below the steps that compute
    them, where each array is evaluated anew for every element. The row number in
    the condition keeps the filter above those steps.
    """
    ws = Workspace(docs.sparkSession, "quality")
    measured = ws.store(measure(docs.select(F.col(text).alias("text"), F.col(host).alias("source"))).select("doc.source", "measures"), "measures")
    bad = ws.store(host_verdicts(measured).where(~F.col("host_kept")).select("host"), "bad-hosts")
    good = measure(docs, text).select("doc", "measures", F.monotonically_increasing_id().alias("row")).where(~any_failed(F.col("measures")) & (F.col("row") >= 0))
    return good.join(bad, F.col(f"doc.`{host}`") == F.col("host"), "left_anti").select("doc.*")
