"""Player-level lookups: register search, players seen, ids the register lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_player(players: DataFrame, pattern: str, name_cols=("name_last", "name_first")) -> DataFrame:
    """Register rows whose name parts contain a match of ``pattern``, ignoring case.

    ``(?iu)`` makes the Java regex fold case by Unicode rules; text is matched as
    stored, without trimming or normalisation, and a null name never matches.
    """
    rx = "(?iu)" + pattern
    cond = None
    for c in name_cols:
        m = F.coalesce(F.col(c).rlike(rx), F.lit(False))
        cond = m if cond is None else cond | m
    return players.filter(cond).select("key_mlbam", "name_last", "name_first")


def name_matches(c, pattern: str, ignore_case: bool = False):
    """Regex search anywhere in a name column; a null name never matches."""
    rx = ("(?iu)" if ignore_case else "") + pattern
    return F.coalesce(F.col(c).rlike(rx), F.lit(False))


def distinct_players(pa: DataFrame) -> DataFrame:
    """Every pitcher and batter of the PA rows, by role, with their PA counts."""
    pitchers = pa.groupBy(F.col("pitcher").alias("player_id")).agg(F.count(F.lit(1)).alias("pa")).select(F.lit("pitcher").alias("role"), "player_id", "pa")
    batters = pa.groupBy(F.col("batter").alias("player_id")).agg(F.count(F.lit(1)).alias("pa")).select(F.lit("batter").alias("role"), "player_id", "pa")
    return pitchers.unionByName(batters)


def unknown_player_ids(pitches: DataFrame, players: DataFrame) -> DataFrame:
    """Ids used as pitcher, batter or runner that the register does not know.

    Each pitch row contributes at most one (id, role) pair per role, so a runner
    on two bases counts once. Pairs are counted before the anti join, so only
    one row per distinct id and role meets the register.
    """
    runners = F.array_distinct(F.filter(F.array("on_1b", "on_2b", "on_3b"), lambda x: x.isNotNull()))
    roles = F.array(
        F.struct(F.array("pitcher").alias("ids"), F.lit("pitcher").alias("role")),
        F.struct(F.array("batter").alias("ids"), F.lit("batter").alias("role")),
        F.struct(runners.alias("ids"), F.lit("runner").alias("role")),
    )
    uses = (
        pitches.select(F.explode(roles).alias("r"))
        .select(F.explode("r.ids").alias("player_id"), F.col("r.role").alias("role"))
        .filter(F.col("player_id").isNotNull())
    )
    counted = uses.groupBy("player_id", "role").agg(F.count(F.lit(1)).alias("rows"))
    known = players.select(F.col("key_mlbam").alias("player_id"))
    return counted.join(known, "player_id", "left_anti").select("player_id", "role", "rows")
