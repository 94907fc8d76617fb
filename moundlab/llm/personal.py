"""Finding and redacting personal data: exact patterns, plus boosted trees over looser candidates.

E-mail addresses, IP addresses, card numbers and phone numbers that match their
strict pattern are always redacted. Looser generators propose further spans, which
may overlap and may stand for several kinds; gradient-boosted trees score each
proposal from its format and the characters around it. They learn from the corpus
itself: positive examples are the strict matches and the same values written in ways
that no strict pattern covers, such as phone numbers without their "+". A proposal
that could be of the kind but has no strict match is unlabelled, not wrong: it weighs
little in the fit and is no error when the threshold per kind is set, on all
proposals that the trees were not fitted on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundlab.llm.store import Workspace

KINDS = ("email", "ip", "card", "phone")
#: Strict patterns. Lookbehinds start a match only where the leftmost one can start, so a long run of characters is read once.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Looser patterns, and the kinds that a match is proposed for.
LOOSE = {"address": (r"(?<![^\s@])[^\s@]++@[^\s@]++", ("email",)), "number": (r"[+(]{0,2}[0-9][0-9\x20()./-]{5,}[0-9]", ("ip", "card", "phone"))}
CONTEXT = 24
CUES = {"email": "mail|contact|write", "ip": "ip|host|server|address", "card": "card|visa|credit|pay", "phone": "phone|call|tel|fax|mobile"}
#: Other ways to write a strict match: (pattern, replacement).
VARIANTS = {"card": [(r"[\x20-]", ".")], "phone": [(r"^\+", ""), (r"^\+[0-9]{1,3}[\x20.-]", "")]}
#: Proposals that the trees are fitted on, about; all others set the thresholds.
FIT_ROWS = 10_000
#: Weight of an unlabelled proposal in the fit, which counts it as a negative example.
UNLABELLED = 0.2
#: At a threshold, the least share of positives among labelled proposals, and the share of all rewritten positives that reaches it.
PRECISION = 0.98
RECALL = 0.9
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each non-negative number of an array, it and all before it combined.

    In each round every element takes in the one twice as far back as in the round
    before, so an array of n elements needs log n rounds. An accumulator that grows
    by one element a step would be copied in every step.
    """
    rounds = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1)).cast("int"))
    earlier = lambda acc, k: F.slice(F.concat(F.array_repeat(F.lit(0), F.call_function("shiftleft", F.lit(1), k)), acc), F.lit(1), F.size(acc))
    return F.aggregate(rounds, values, lambda acc, k: F.zip_with(acc, earlier(acc, k), combine))


def _placed(found: str, between: str) -> Column:
    """(start, end, value, before, after) of matches, from the matches and the stretches of text around them.

    The arrays are zipped rather than looked up by position: a lookup inside the
    function would have the text split again for every match.
    """
    gaps = F.zip_with(found, between, lambda m, b: F.struct(m.alias("value"), F.length(b).alias("gap"), F.lower(F.right(b, F.lit(CONTEXT))).alias("before")))
    steps = F.zip_with(gaps, F.slice(between, 2, 2**30), lambda g, b: F.struct(g["value"].alias("value"), g["gap"].alias("gap"), g["before"].alias("before"), F.left(b, F.lit(1)).alias("after")))
    matches = F.filter(steps, lambda x: x["value"].isNotNull())
    ends = _running(F.transform(matches, lambda x: x["gap"] + F.length(x["value"])), lambda a, b: a + b)
    return F.zip_with(matches, ends, lambda x, end: F.struct((end - F.length(x["value"])).alias("start"), end.alias("end"), x["value"].alias("value"), x["before"].alias("before"), x["after"].alias("after")))


def _scan(docs: DataFrame, text: str, carry: list[str]) -> DataFrame:
    """Per row a number, a struct ``doc`` of the carried columns, strict spans ``base`` and loose spans ``loose``, all read from the whole text."""
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc"), body.alias("body"))
    rows = rows.select("*", F.contains("body", F.lit("@")).alias("has_at"), F.col("body").rlike("[0-9]").alias("has_digit"))
    patterns = STRICT | {k: p for k, (p, _) in LOOSE.items()}
    empty = F.array().cast("array<string>")
    searched = {k: F.col("has_at" if k in ("email", "address") else "has_digit") for k in patterns}
    rows = rows.select(
        "row", "doc",
        *[F.when(searched[k], F.regexp_extract_all("body", F.lit(p), F.lit(0))).otherwise(empty).alias(f"found_{k}") for k, p in patterns.items()],
        *[F.when(searched[k], F.split("body", p, -1)).otherwise(empty).alias(f"between_{k}") for k, p in patterns.items()],
    )
    rows = rows.select("row", "doc", *[_placed(f"found_{k}", f"between_{k}").alias(k) for k in patterns])

    def strict(k: str) -> Column:
        valid = F.filter(k, lambda s: _valid(k, s["value"]))
        return F.transform(valid, lambda s: F.struct(F.lit(KINDS.index(k)).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    def loose(k: str) -> Column:
        return F.transform(k, lambda s: F.struct(F.lit(k).alias("source"), s.alias("span")))

    return rows.select("row", "doc", F.concat(*map(strict, KINDS)).alias("base"), F.concat(*map(loose, LOOSE)).alias("loose"))


def _compared(scanned: DataFrame) -> DataFrame:
    """One row per loose span with ``known``, the kinds of the strict spans that overlap it.

    Of the strict spans that start before a loose span ends, one overlaps it if the
    greatest end lies behind the loose span's start.
    """
    base = scanned.select("row", F.explode("base").alias("b")).select("row", F.col("b.start").alias("at"), F.lit(1).alias("turn"), "b.kind", F.col("b.end").alias("until"))
    loose = scanned.select("row", F.explode("loose").alias("l")).select("row", F.col("l.span.end").alias("at"), F.lit(0).alias("turn"), "l.source", "l.span.*")
    before = Window.partitionBy("row").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = [F.max(F.when(F.col("kind") == i, F.col("until"))).over(before).alias(f"end_{k}") for i, k in enumerate(KINDS)]
    known = F.array_compact(F.array(*[F.when(F.col(f"end_{k}") > F.col("start"), i) for i, k in enumerate(KINDS)]))
    return base.unionByName(loose, allowMissingColumns=True).select("*", *ends).where("turn = 0").select("row", "source", "start", "end", "value", "before", "after", known.alias("known"))


def _proposals(scanned: DataFrame) -> DataFrame:
    """One row per loose span and kind with its features, and further rows, ``made``, for strict matches written in other ways.

    ``known`` says that a strict span of the kind overlaps, ``open`` that the span
    could be of the kind though no strict span of any kind overlaps.
    """
    kinds = F.create_map(*[x for k, (_, names) in LOOSE.items() for x in (F.lit(k), F.array(*[F.lit(KINDS.index(n)) for n in names]))])
    spans = _compared(scanned).select("*", F.explode(kinds[F.col("source")]).alias("kind"))
    possible = F.element_at(F.array(*[F.lit(False) if k == "ip" else _valid(k, F.col("value")) for k in KINDS]), F.col("kind") + 1)
    known = F.array_contains("known", F.col("kind"))
    spans = spans.select("row", "kind", "start", "end", "value", "before", "after", known.alias("known"), ((F.size("known") == 0) & possible).alias("open"))

    rewritten = F.lit(None).cast("array<string>")
    for k, ways in VARIANTS.items():
        others = F.array(*[F.regexp_replace("value", pattern, to) for pattern, to in ways])
        rewritten = F.when(F.col("known") & (F.col("kind") == KINDS.index(k)), F.array_except(others, F.array("value"))).otherwise(rewritten)
    written = F.concat(F.array("value"), F.coalesce(rewritten, F.array().cast("array<string>")))
    split = F.pmod(F.xxhash64("value", "before"), F.lit(1_000_000)) / 1_000_000
    spans = spans.select("row", "kind", "start", "end", "before", "after", "known", "open", split.alias("split"), F.posexplode(written).alias("way", "value"))

    count = lambda pattern: F.regexp_count("value", F.lit(pattern)).cast("double")
    cue = F.element_at(F.array(*[F.col("before").rlike(CUES[k]) for k in KINDS]), F.col("kind") + 1)
    features = {
        **{f"is_{k}": (F.col("kind") == i).cast("double") for i, k in enumerate(KINDS)},
        "length": F.length("value").cast("double"), "digits": count("[0-9]"), "runs": count("[0-9]+"), "dots": count(r"\."), "letters": count("[A-Za-z]"),
        "breaks": count(r"[\x20-]"), "brackets": count("[()]"), "plus": count(r"^\+"), "cue": cue.cast("double"),
        "joined_before": F.col("before").rlike(r"\S$").cast("double"), "joined_after": F.col("after").rlike(r"\S").cast("double"),
    }
    return spans.select("row", "kind", "start", "end", "known", "open", (F.col("way") > 0).alias("made"), "split", F.array(*features.values()).alias("features"))


def _limits(held: DataFrame) -> DataFrame:
    """(kind, limit): the least score per kind that is accepted, from scored proposals that the trees have not seen.

    Down to the limit, ``PRECISION`` of the labelled proposals are positive. It is
    no lower than the score that ``RECALL`` of the positives reach, rewritten ones
    where the kind has them, and no lower than one half.
    """
    n = lambda condition: F.sum(F.when(condition, 1).otherwise(0))
    scores = held.groupBy("kind", "p").agg(n(F.col("known")).alias("hits"), n(~F.col("known") & ~F.col("open")).alias("errors"), n(F.col("made")).alias("made"))
    above, whole = Window.partitionBy("kind").orderBy(F.desc("p")), Window.partitionBy("kind")
    share = lambda c: F.sum(c).over(above) / F.nullif(F.sum(c).over(whole), F.lit(0))
    reached = scores.select(
        "kind", "p", (F.sum("hits").over(above) / F.nullif(F.sum(F.col("hits") + F.col("errors")).over(above), F.lit(0))).alias("precision"), F.coalesce(share("made"), share("hits")).alias("recall")
    )
    exact = F.min(F.when(F.col("precision") >= PRECISION, F.col("p")))
    usual = F.max(F.when(F.col("recall") >= RECALL, F.col("p")))
    return reached.groupBy("kind").agg(exact.alias("exact"), usual.alias("usual")).where("exact is not null and usual is not null").select("kind", F.greatest("exact", "usual", F.lit(0.5)).alias("limit"))


def _accepted(ws: Workspace, proposals: DataFrame) -> DataFrame | None:
    """(row, kind, start, end) of the proposals that the trees accept beyond the strict spans; None if there is nothing to learn from."""
    counts = proposals.agg(F.count("*").alias("n"), F.avg(F.col("known").cast("double")).alias("share")).first()
    if not counts["n"] or counts["share"] in (0.0, 1.0):
        return None
    width = len(proposals.first()["features"])
    vectors = VectorAssembler(inputCols=[f"f{i}" for i in range(width)], outputCol="vector")
    weight = F.when(F.col("open"), UNLABELLED).otherwise(1.0)
    wide = vectors.transform(proposals.select("*", F.col("known").cast("double").alias("label"), weight.alias("weight"), *[F.get("features", F.lit(i)).alias(f"f{i}") for i in range(width)]))
    fitted = min(1 / 3, FIT_ROWS / counts["n"])
    sample = wide.where(F.col("split") < fitted)
    if sample.select("label").distinct().count() < 2:
        return None
    trees = GBTClassifier(featuresCol="vector", labelCol="label", weightCol="weight", maxIter=8, maxDepth=4, seed=11, checkpointInterval=-1).fit(sample)
    scored = ws.store(trees.transform(wide).select("row", "kind", "start", "end", "known", "open", "made", "split", F.round(vector_to_array("probability")[1], 2).alias("p")), "scored")
    limits = _limits(scored.where(F.col("split") >= fitted))
    return scored.where("open").join(limits, "kind").where(F.col("p") >= F.col("limit")).select("row", "kind", "start", "end")


def find_spans(docs: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """(doc, base, spans) per row: the carried columns, the strict spans, and these with the accepted proposals.

    Spans are (kind, start, end) with the kind as a position in ``KINDS``, in code
    points with the end exclusive, sorted. Null text counts as empty; repeated rows
    are judged alike; without rows, or without any strict match to learn from,
    only strict spans are returned.
    """
    ws = Workspace(docs.sparkSession, "personal")
    scanned = ws.store(_scan(docs, text, carry or docs.columns), "scanned")
    more = _accepted(ws, ws.store(_proposals(scanned.select("row", "base", "loose")), "proposals"))
    base = F.sort_array("base")
    if more is None:
        return scanned.select("doc", base.alias("base"), base.alias("spans"))
    extra = ws.store(more.groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("extra")), "extra")
    both = F.when(F.col("extra").isNull(), base).otherwise(F.sort_array(F.concat("base", "extra")))
    return scanned.join(extra, "row", "left").select("doc", base.alias("base"), both.alias("spans"))


def span_list(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets, such as ``[email]``. Null texts stay null.

    Of spans that overlap, the first names the kind and all are taken out.
    """
    spans = F.sort_array(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    found = find_spans(docs, text).select("doc", F.col(f"doc.`{text}`").alias("body"), spans.alias("spans"))
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    done = F.concat(F.array(F.lit(0)), _running(F.transform("spans", lambda s: s["end"]), lambda a, b: F.greatest(a, b)))
    cut = lambda s, at: F.when(s.isNull(), F.substring("body", at + 1, F.length("body"))).when(s["start"] >= at, F.concat(F.substring("body", at + 1, s["start"] - at), F.get(names, s["kind"]))).otherwise("")
    clean = F.when(F.size("spans") > 0, F.array_join(F.zip_with("spans", done, cut), "")).otherwise(F.col("body"))
    return found.select(*[clean.alias(c) if c == text else F.col(f"doc.`{c}`") for c in docs.columns])
