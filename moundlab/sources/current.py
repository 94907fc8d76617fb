"""From landed pulls to one current row per pitch, and per game.

A pitch can be landed several times: repeated loads copy rows exactly, and
fix pulls carry revised values. The current version of a pitch is the row with
the latest ``pulled_at``, then the greatest ``source_file``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moundlab.sources.schema import PITCH_KEY, nan_to_null


#: Rows of a partition in ``dealt``: whole pitch rows can be sorted three times over in a task's memory.
PARTITION_ROWS = 250_000


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` to partitions whose number grows with its rows, so that their size does not.

    Rows are counted first; for a table on disk that reads no data. What groups or orders
    rows within ``keys`` needs no further shuffle.
    """
    return df.repartition(8 + df.count() // PARTITION_ROWS, *keys)


def latest_first():
    """Version order of a pitch: latest pull time first, then greatest pull name."""
    return (F.col("pulled_at").desc(), F.col("source_file").desc())


def latest_per_key(df: DataFrame, key=PITCH_KEY, order=None) -> DataFrame:
    """Keep the first row per ``key`` under ``order``.

    ``row_number() = 1`` lets Spark insert a partial group limit before the
    shuffle, so only one candidate row per key and map task crosses the network.
    """
    w = Window.partitionBy(*key).orderBy(*(order or latest_first()))
    return df.withColumn("_version_rank", F.row_number().over(w)).filter(F.col("_version_rank") == 1).drop("_version_rank")


def current_pitches(pitches: DataFrame, nan_as_null: bool = True) -> DataFrame:
    """One row per pitch key: its latest landed version, NaN read as null."""
    cur = latest_per_key(pitches)
    return nan_to_null(cur) if nan_as_null else cur


def current_games(games: DataFrame) -> DataFrame:
    """One row per game: the latest reported state, with its number of distinct reports."""
    latest = latest_per_key(games, key=("game_pk",), order=(F.col("updated_at").desc(),))
    versions = games.groupBy("game_pk").agg(F.count_distinct("updated_at").alias("versions"))
    return latest.join(versions, "game_pk")


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Collapse rows equal in every column (null equals null, NaN equals NaN) and count them.

    Grouping keys are normalised by Spark, so NaN groups with NaN. Partial
    aggregation folds copies together inside each map task before the shuffle.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
