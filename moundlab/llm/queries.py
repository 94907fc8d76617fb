"""Entry points of the text operators over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundlab.llm import attribution, chunks, classifier, interactions, jaccard, mixing, neighbours, passages, personal, quality, warc
from moundlab.llm.store import Workspace
from moundlab.llm.tokenizer import tokenizer_path
from moundlab.sources.readers import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-text measures, base rules and the host-aware verdict of every document."""
    judged = quality.judge(_table(spark, folder, "documents"))
    measures = [F.col("measures")[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *measures, "base_failed", "kept", "host_kept")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources at weights 1, 2, 3 takes."""
    sized, sources = mixing.plan(_table(spark, folder, "documents"))
    taken = (F.col("size") * mixing.copies(F.col("hash"), F.col("size"))).alias("taken")
    return sized.join(sources, F.col("source").eqNullSafe(F.col("s"))).select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and the text they decode to, as digests."""
    path = tokenizer_path()
    encoded = chunks.encode(_table(spark, folder, "documents"), path)
    decoded = chunks.decode(encoded.withColumn("token_ids", F.col("ids")), path)
    joined = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(joined, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def tokens_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of every line of every document, from one encoding of the whole text."""
    return attribution.count_tokens(_table(spark, folder, "documents"), tokenizer_path())


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that stand earlier in the corpus already, with their original offsets."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its WARC record states it after the archives were written and read back."""
    archives = Workspace(spark, "archives").path("warc")
    warc.write_archives(_table(spark, folder, "pages"), archives, date=datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    records = warc.read_archives(spark, archives)
    return records.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-equal documents that every document belongs to, by three-word shingles at 90%."""
    return jaccard.similar_components(_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding within its label at cosine 0.93; one vector of each group is kept."""
    linked = neighbours.linked_vectors(_table(spark, folder, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the strict matches, and all spans to redact."""
    found = personal.find_spans(_table(spark, folder, "documents"), carry=["doc_id"])
    kinds = found.select("*", F.transform("base", lambda s: s["kind"]).alias("kinds"))
    counts = [(F.size("kinds") - F.size(F.array_remove("kinds", i))).cast("long").alias(f"n_{k}") for i, k in enumerate(personal.KINDS)]
    return kinds.select("doc.doc_id", *counts, F.sha2(personal.span_list("base"), 256).alias("base_sha256"), personal.span_list("spans").alias("spans"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove per language, in every order they can run in."""
    failures = interactions.text_failures(_table(spark, folder, "documents"))
    return interactions.audit(interactions.with_labels(failures, _table(spark, folder, "labels"))).drop("filter")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality, learnt from two thirds of the labels; the rest is held out to judge the scores."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = _table(spark, folder, "labels").where(~held_out).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    scored = classifier.classify(_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
