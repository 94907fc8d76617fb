"""Rebuilding reply threads from quoted text, and chat formatting without the quotes.

Each message is split into runs of lines of one quote level ("> > " is level two).
Quoted runs are normalised and hashed, and joined to the earliest message of the
conversation that says the same in its own words. A run that quotes only part of a
message is found by its paragraphs and lines. The link of the outermost quotes
is the message replied to. Following these links by pointer jumping gives every
message its first message, its depth and the number of messages below it. From these
numbers comes its place in the conversation: each reply follows its message, with all
replies below it, before the next reply to the same message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundlab.llm.store import Workspace

#: The template of one message; ``%s`` are the role and the text without quotes.
TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
#: Marks of the template. A space after "<" keeps message text from opening or closing a turn.
_TEMPLATE_MARK = r"<(?=\|im_(?:start|end)\|>)"
#: Most places of a conversation in one row; longer conversations go on in further rows.
PART = 1000
#: Turns of one parent that are numbered together.
_STRETCH = 1024
_MARKS = r"^(?:[\x20\t]*>)+"


def _digest(text: Column) -> Column:
    """A 64-bit hash of the text in lower case with single spaces; null for blank text."""
    plain = F.btrim(F.regexp_replace(F.lower(text), r"\s+", " "))
    return F.when(F.length(plain) > 0, F.xxhash64(plain))


def _parts(text: Column) -> Column:
    """Digests of the text as a whole, of its paragraphs and of its lines."""
    return F.array_distinct(F.transform(F.concat(F.array(text), F.split(text, r"\n[\x20\t\r]*\n"), F.split(text, "\n")), _digest))


def quote_runs(text: Column) -> Column:
    """array<struct<level, text>>: runs of lines of the same quote level, markers removed."""
    lines = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"),
        lambda x: F.struct(F.length(F.regexp_replace(F.regexp_extract(x, _MARKS, 0), "[^>]", "")).alias("level"), F.regexp_replace(x, _MARKS + r"\x20?", "").alias("text")),
    )
    run = lambda level, body: F.struct(level.alias("level"), body.alias("text"))
    state = lambda done, last: F.struct(done.alias("done"), last.alias("last"))
    return F.aggregate(
        lines,
        state(F.array().cast("array<struct<level:int,text:string>>"), F.lit(None).cast("struct<level:int,text:string>")),
        lambda a, x: F.when(a["last"].isNull(), state(a["done"], run(x["level"], x["text"])))
        .when(a["last"]["level"] == x["level"], state(a["done"], run(x["level"], F.concat_ws("\n", a["last"]["text"], x["text"]))))
        .otherwise(state(F.concat(a["done"], F.array(a["last"])), run(x["level"], x["text"]))),
        lambda a: F.concat(a["done"], F.array(a["last"])),
    )


def _threads(ws: Workspace, nodes: DataFrame) -> DataFrame:
    """(thread, turn, parent, root, depth, size) of every message; ``size`` counts it and all messages below it.

    Each round doubles the distance looked back. A message's size so far, up to that
    distance below it, is added to that of the message which stands exactly so far above.
    """
    ahead = ws.store(nodes.select("thread", "turn", "parent", F.coalesce("parent", "turn").alias("root"), F.col("parent").isNotNull().cast("long").alias("depth"), F.lit(1).cast("long").alias("size")), "threads")
    distance = 1
    while not ahead.where(F.col("depth") == distance).isEmpty():
        below = ahead.where(F.col("depth") == distance).groupBy("thread", F.col("root").alias("turn")).agg(F.sum("size").alias("below"))
        above = ahead.where("depth > 0").select("thread", F.col("turn").alias("root"), F.col("root").alias("higher"), F.col("depth").alias("more"))
        joined = ahead.join(above, ["thread", "root"], "left").join(below, ["thread", "turn"], "left")
        ahead = ws.store(
            joined.select(
                "thread", "turn", "parent", F.coalesce("higher", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), (F.col("size") + F.coalesce("below", F.lit(0))).alias("size")
            ),
            "threads",
        )
        distance *= 2
    return ahead


def _places(ws: Workspace, threads: DataFrame) -> DataFrame:
    """(thread, turn, root, depth, place) of every message: its place in reply order, from 0.

    A message stands behind its parent by one place and the sizes of the earlier
    replies to the same parent; these steps are summed up to the first message.
    Replies to one parent are summed by stretches of turns first, so that no task
    holds all replies of a parent.
    """
    keyed = threads.withColumn("stretch", F.floor(F.col("turn") / _STRETCH))
    siblings = ["thread", "parent"]
    earlier = Window.partitionBy(*siblings).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = keyed.groupBy(*siblings, "stretch").agg(F.sum("size").alias("sum")).select(F.col("thread").alias("t"), F.col("parent").alias("p"), F.col("stretch").alias("s"), F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy(*siblings, "stretch").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    steps = keyed.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
    steps = steps.join(stretches, F.col("thread").eqNullSafe(F.col("t")) & F.col("parent").eqNullSafe(F.col("p")) & (F.col("stretch") == F.col("s")))
    step = F.col("before") + F.col("inside") + F.col("parent").isNotNull().cast("long")
    ahead = ws.store(steps.select("thread", "turn", "root", "depth", "parent", step.alias("place")), "steps")
    while not ahead.where("parent is not null").isEmpty():
        above = ahead.select("thread", F.col("turn").alias("parent"), F.col("parent").alias("higher"), F.col("place").alias("more"))
        ahead = ws.store(ahead.join(above, ["thread", "parent"], "left").select("thread", "turn", "root", "depth", F.col("higher").alias("parent"), (F.col("place") + F.coalesce("more", F.lit(0))).alias("place")), "steps")
    return ahead.drop("parent")


def reply_order(messages: DataFrame, thread: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per message: thread, turn, role, body, quotes, linked_quotes, reply_to, root, depth, place, formatted.

    ``body`` is the text without quotes. ``quotes`` counts quoted runs at any level
    and ``linked_quotes`` those found in an earlier message, as a whole or in part. A
    message has said every part quoted from it, so of the messages that said the parts
    first, the latest is the nearest to the original. Sorting by thread and ``place``
    gives the conversation in reply order. A message without a known original starts
    its own branch, and branches stand in the order of their first turns. Null texts are
    empty; repeated rows repeat in the result, at the same place; rows with a null
    thread or turn are kept without links and place. Marks of the template inside a
    message are broken up by a space.
    """
    ws = Workspace(messages.sparkSession, "quotations")
    rows = messages.select(F.col(thread).alias("thread"), F.col(turn).cast("long").alias("turn"), F.col(role).alias("role"), quote_runs(F.col(text)).alias("runs"))
    own = F.transform(F.filter("runs", lambda r: r["level"] == 0), lambda r: r["text"])
    said = ws.store(rows.select("thread", "turn", "role", own.alias("own"), F.filter("runs", lambda r: r["level"] > 0).alias("quoted")).withColumn("body", F.btrim(F.array_join("own", "\n"), F.lit(" \n"))), "messages")

    spoken = said.select("thread", "turn", F.explode(F.array_union(F.array(_digest(F.col("body"))), F.flatten(F.transform("own", _parts)))).alias("digest"))
    first = spoken.where("digest is not null and turn is not null").groupBy("thread", "digest").agg(F.min("turn").alias("source"))
    quotes = said.select("thread", "turn", F.explode("quoted").alias("q")).select("thread", "turn", "q.level", _digest(F.col("q.text")).alias("quote"), F.explode(_parts(F.col("q.text"))).alias("digest")).distinct()
    found = quotes.join(ws.store(first, "originals"), ["thread", "digest"]).where("source < turn")
    whole = F.max(F.when(F.col("digest") == F.col("quote"), F.col("source")))
    found = found.groupBy("thread", "turn", "level", "quote").agg(F.coalesce(whole, F.max("source")).alias("source"))
    links = ws.store(found.groupBy("thread", "turn").agg(F.count("*").alias("linked_quotes"), F.max(F.when(F.col("level") == 1, F.col("source"))).alias("parent")), "links")
    nodes = said.where("thread is not null and turn is not null").select("thread", "turn").distinct().join(links, ["thread", "turn"], "left")
    places = _places(ws, _threads(ws, nodes))

    placed = ws.store(places.join(links, ["thread", "turn"], "left"), "placed")
    plain = F.regexp_replace("body", _TEMPLATE_MARK, "< ")
    speaker = F.regexp_replace(F.coalesce("role", F.lit("user")), r"<\||\|>|\s", "")
    return said.join(placed, ["thread", "turn"], "left").select(
        F.col("thread").alias(thread), F.col("turn").alias(turn), F.col("role").alias(role), "body", F.size("quoted").alias("quotes"), F.coalesce("linked_quotes", F.lit(0)).alias("linked_quotes"),
        F.col("parent").alias("reply_to"), F.coalesce("root", "turn").alias("root"), F.coalesce("depth", F.lit(0)).alias("depth"), "place",
        F.format_string(TEMPLATE, speaker, plain).alias("formatted"),
    )


def conversations(ordered: DataFrame, thread: str = "conv_id", turn: str = "turn") -> DataFrame:
    """(thread, part, turns, replies_to, formatted): conversations in reply order as one text, from the rows of ``reply_order``.

    A row holds ``PART`` places, so all but very long conversations have one row,
    part 0. Of equal rows one is taken; different messages of the same turn stand side by
    side. Messages without a place are left to ``reply_order``.
    """
    part = F.floor(F.col("place") / PART).alias("part")
    rows = ordered.where("place is not null").select(F.col(thread), part, F.struct("place", F.col(turn).alias("turn"), "reply_to", "formatted").alias("m"))
    joined = rows.groupBy(thread, "part").agg(F.sort_array(F.collect_set("m")).alias("m"))
    return joined.select(thread, "part", F.col("m.turn").alias("turns"), F.col("m.reply_to").alias("replies_to"), F.array_join("m.formatted", "").alias("formatted"))
