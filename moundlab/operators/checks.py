"""Checks of landed data: schema rules, repeated keys, pull contents, game coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundlab.sources.current import dealt
from moundlab.sources.schema import PITCH_KEY

HAND_VALUES = ("L", "R")


def validation_reasons() -> "F.Column":
    """Reasons a raw pitch row breaks the schema rules, in a fixed order."""
    key_null = F.col("game_pk").isNull() | F.col("at_bat_number").isNull() | F.col("pitch_number").isNull()
    bad_key = key_null | (F.col("at_bat_number") < 1) | (F.col("pitch_number") < 1)
    bad_count = ~F.coalesce(F.col("balls").between(0, 3) & F.col("strikes").between(0, 2), F.lit(False))
    bad_hand = (F.col("p_throws").isNotNull() & ~F.col("p_throws").isin(*HAND_VALUES)) | (
        F.col("stand").isNotNull() & ~F.col("stand").isin(*HAND_VALUES)
    )
    checks = [
        ("bad_key", F.coalesce(bad_key, F.lit(True))),
        ("bad_count", bad_count),
        ("bad_hand", bad_hand),
        ("no_description", F.col("description").isNull()),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())


def validate_pitches(pitches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (passing rows, failing rows with their ``reasons``)."""
    checked = pitches.withColumn("reasons", validation_reasons())
    passing = checked.filter(F.size("reasons") == 0).drop("reasons")
    failing = checked.filter(F.size("reasons") > 0)
    return passing, failing


def _normalised(c: str, dtype) -> "F.Column":
    if dtype in ("double", "float"):
        return F.col(c) + F.lit(0.0)
    return F.col(c)


def duplicate_pitch_keys(pitches: DataFrame) -> DataFrame:
    """Pitch keys landed more than once, how many pulls landed them, and whether values disagree.

    Every row's values outside the key, the pull name and the pull time are
    reduced to a 64-bit hash (NaN hashes as NaN, -0.0 as 0.0; which values are null
    counts too, as a null adds nothing to the hash itself), and a key's rows
    differ when the hash has more than one value. Only the key, the pull name and the
    hash are shuffled, before anything is aggregated: nearly every key is landed once,
    so partial results would be as many as the rows.
    """
    skip = set(PITCH_KEY) | {"source_file", "pulled_at"}
    dtypes = dict(pitches.dtypes)
    content = [_normalised(c, dtypes[c]) for c in pitches.columns if c not in skip]
    h = F.xxhash64(*content, *[c.isNull() for c in content])
    rows = dealt(pitches.select(*PITCH_KEY, "source_file", h.alias("content")), *PITCH_KEY)
    agg = rows.groupBy(*PITCH_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source_file").alias("versions"),
        (F.min("content") != F.max("content")).alias("differing"),
    )
    return agg.filter(F.col("rows") > 1)


def pull_summary(pitches: DataFrame) -> DataFrame:
    """What each landed pull holds: rows, distinct pitches and its span of game dates."""
    return pitches.groupBy("source_file").agg(
        F.max("pulled_at").alias("pulled_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(*PITCH_KEY).alias("distinct_pitches"),
        F.min("game_date").alias("first_game_date"),
        F.max("game_date").alias("last_game_date"),
    )


def orphan_pitch_games(pitches: DataFrame, games: DataFrame) -> DataFrame:
    """Games present in only one of the pitch table and the game feed, with their row counts.

    Both sides are counted per game before the full outer join, so the join
    moves one row per game.
    """
    p = pitches.groupBy("game_pk").agg(F.count(F.lit(1)).alias("p_rows"))
    g = games.groupBy("game_pk").agg(F.count(F.lit(1)).alias("g_rows"))
    both = p.join(g, "game_pk", "full")
    return both.filter(F.col("p_rows").isNull() | F.col("g_rows").isNull()).select(
        "game_pk",
        F.when(F.col("g_rows").isNull(), F.lit("pitches_only")).otherwise(F.lit("games_only")).alias("side"),
        F.coalesce("p_rows", "g_rows").alias("rows"),
    )
