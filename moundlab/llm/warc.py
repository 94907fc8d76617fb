"""Writing pages as WARC archives and reading archives back with verified record boundaries.

An archive is read in pieces that start wherever the version line of a record
occurs. A payload may hold that line too, so a piece is only a candidate: it names
the offset at which its successor must begin, taken from its own Content-Length.
Following these offsets from the start of the file keeps exactly the true records.
Stretches in which each candidate leads to the next one are first joined into a
single pointer; pointer jumping then doubles the distance covered in every round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moundlab.llm.store import Workspace

VERSION_LINE = "WARC/1.1\r\n"
#: Shorter payloads are always stored in full; a revisit record would not be smaller.
MIN_SHARED_BYTES = 100
_RECORD = r"<urn:page:([^>]*)>"


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))


def write_archives(pages: DataFrame, path: str, date: str, id_col: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Write one WARC record per row of ``pages`` as gzip-compressed files under the new folder ``path``.

    Of rows with equal payloads of at least 100 bytes the one with the smallest id
    is a response, and the others are revisit records that refer to it. A null
    payload is an empty one and a null url an empty header; line breaks in a url are
    dropped. ``date`` is the WARC-Date of all records. Rows must have distinct ids.
    """
    ws = Workspace(pages.sparkSession, "warc-write")
    body = F.coalesce(F.col(payload).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"[\r\n]", "").alias("url"), body.alias("body"))
    rows = rows.select("*", F.octet_length("body").alias("bytes"), F.sha2("body", 256).alias("digest"))
    shared = rows.where(F.col("bytes") >= MIN_SHARED_BYTES).groupBy(F.col("digest").alias("d")).agg(F.min("id").alias("first"), F.count("*").alias("n"))
    joined = rows.join(ws.store(shared.where("n > 1").drop("n"), "shared"), F.col("digest") == F.col("d"), "left")
    revisit = F.col("first").isNotNull() & (F.col("first") != F.col("id"))
    record = F.concat(
        F.lit(VERSION_LINE),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.format_string("<urn:page:%s>", F.col("id").cast("string"))),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, F.concat(_header("WARC-Refers-To", F.format_string("<urn:page:%s>", F.col("first").cast("string"))), _header("Payload-Length", F.col("bytes")))).otherwise(""),
        _header("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes"))),
        F.lit("\r\n"),
        F.when(revisit, "").otherwise(F.col("body")),
        F.lit("\r\n"),
    )
    joined.select(record.alias("value")).write.option("lineSep", "\r\n").option("compression", "gzip").text(path)


def _field(name: str) -> Column:
    return F.nullif(F.regexp_extract("head", rf"(?i)(?:^|\r\n){name}: *([^\r\n]*)", 1), F.lit(""))


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """Every stretch of an archive between two version lines, with the headers it seems to start with."""
    raw = spark.read.option("lineSep", VERSION_LINE).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"), "value"
    )
    read = raw.select("*", F.octet_length("value").alias("bytes"), F.substring_index("value", "\r\n\r\n", 1).alias("head"))
    read = read.select("*", (F.octet_length("head") + 4).alias("skip"), _field("Content-Length").try_cast("long").alias("length"))
    whole = F.col("bytes") >= F.col("skip") + F.col("length")
    payload = F.substring(F.col("value").cast("binary"), F.col("skip") + 1, F.col("length").cast("int"))
    return read.select(
        "file", "block", "place", "value", "bytes", "skip", "length", F.when(whole, F.sha2(payload, 256)).alias("digest"),
        _field("WARC-Type").alias("record_type"), _field("WARC-Record-ID").alias("record_id"), _field("WARC-Refers-To").alias("refers_to"),
        _field("WARC-Payload-Digest").alias("stated_digest"), _field("Payload-Length").try_cast("long").alias("stated_length"),
    )


def _candidates(pieces: DataFrame) -> DataFrame:
    """Offsets of the version lines (``at``), of each one's successor (``next``), and the pointer out of its unbroken stretch (``leaves``)."""
    size = len(VERSION_LINE)
    in_file = Window.partitionBy("file").orderBy("block", "place")
    end = F.sum(F.col("bytes") + size).over(in_file)
    placed = pieces.drop("value").withColumn("at", end - F.col("bytes") - 2 * size).where(F.col("at") >= 0)
    placed = placed.withColumn("next", F.col("at") + size + F.col("skip") + F.col("length") + 4)
    by_place = Window.partitionBy("file").orderBy("at")
    broken = F.when(F.lag("next").over(by_place) == F.col("at"), 0).otherwise(1)
    stretches = placed.withColumn("broken", broken).withColumn("stretch", F.sum("broken").over(by_place))
    whole = Window.partitionBy("file", "stretch").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return stretches.withColumn("leaves", F.last("next").over(whole)).drop("broken")


def _landings(ws: Workspace, candidates: DataFrame) -> DataFrame:
    """(file, at) of the candidates at which the chain from the file's start enters a stretch."""
    exits = candidates.select("file", F.col("leaves").alias("at")).distinct()
    jump = ws.store(candidates.where("at = 0").unionByName(candidates.join(exits, ["file", "at"], "left_semi")).select("file", "at", "leaves").distinct(), "pointers")
    nodes = jump.select("file", "at")
    reached, n = ws.store(jump.where("at = 0").select("file", "at"), "reached"), 0
    while (now := reached.count()) > n:
        n = now
        onward = jump.select("file", F.col("at").alias("leaves"), F.col("leaves").alias("further"))
        ahead = reached.join(jump, ["file", "at"]).select("file", F.col("leaves").alias("at")).join(nodes, ["file", "at"], "left_semi")
        reached = ws.store(reached.union(ahead).distinct(), "reached")
        jump = ws.store(jump.join(onward, ["file", "leaves"]).select("file", "at", F.col("further").alias("leaves")), "pointers")
    return reached


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The true records of all archives under ``path``: file, at, record_type, record_id, refers_to, payload_bytes, payload_digest.

    Length and digest are those of the bytes read; a revisit record, which has no
    payload of its own, gives what it states of the payload it refers to. Payloads
    that contain version lines are put together from their pieces.
    """
    ws = Workspace(spark, "warc-read")
    pieces = ws.store(_pieces(spark, path), "pieces")
    candidates = ws.store(_candidates(pieces), "candidates")
    enters = _landings(ws, candidates).withColumnRenamed("at", "entry")
    true = candidates.join(enters.join(candidates.select("file", F.col("at").alias("entry"), "stretch"), ["file", "entry"]).groupBy("file", "stretch").agg(F.min("entry").alias("entry")), ["file", "stretch"])
    records = ws.store(true.where("at >= entry"), "records")

    split = records.where(F.col("digest").isNull()).select("file", F.col("at").alias("record"), F.col("next").alias("until"), F.col("skip").alias("header"), F.col("length").alias("size"))
    parts = ws.store(candidates.join(split, "file").where("at >= record and at < until").select("file", "block", "place", "at", "record", "header", "size"), "parts")
    texts = parts.join(pieces.select("file", "block", "place", "value"), ["file", "block", "place"])
    joined = texts.groupBy("file", "record", "header", "size").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("parts"))
    full = F.array_join(F.transform("parts", lambda x: x["value"]), VERSION_LINE).cast("binary")
    mended = joined.select("file", F.col("record").alias("at"), F.sha2(F.substring(full, F.col("header") + 1, F.col("size").cast("int")), 256).alias("mended"))

    revisit = F.col("record_type") == "revisit"
    digest = F.when(revisit, F.regexp_extract("stated_digest", "^sha256:(.*)$", 1)).otherwise(F.coalesce("digest", "mended"))
    return records.join(ws.store(mended, "mended"), ["file", "at"], "left").select(
        "file", "at", "record_type", F.regexp_extract("record_id", _RECORD, 1).alias("record_id"), F.regexp_extract("refers_to", _RECORD, 1).alias("refers_to"),
        F.when(revisit, F.col("stated_length")).otherwise(F.col("length")).alias("payload_bytes"), digest.alias("payload_digest"),
    )
