"""From raw documents to training tokens, one stored table per stage.

STAGES lists (name, function); each function takes the session, the documents kept
so far and the folder of input tables, and returns the documents it leaves. The last
stage returns token ids instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moundlab.llm import chunks, jaccard, mixing, personal, quality
from moundlab.llm.store import Workspace
from moundlab.llm.tokenizer import tokenizer_path
from moundlab.sources.readers import table_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, on their own and with their host."""
    return quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by 80% or more."""
    return jaccard.one_of_each(docs, n=5, percent=80)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return personal.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents taken as often as the mix of sources asks for."""
    return mixing.mix(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    return chunks.encode(docs, tokenizer_path())


STAGES = [
    ("quality rules", drop_poor_documents),
    ("n-gram Jaccard join", drop_near_copies),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("BPE encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each stage's result is written and read back before the next."""
    ws = Workspace(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = ws.store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
