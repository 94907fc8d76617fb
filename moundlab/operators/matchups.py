"""Pitcher-versus-batter views: profile matchups and interaction features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moundlab.operators.players import name_matches

PITCHER_MATCHUP_COLUMNS = ("avg_velocity", "usage_weighted_stuff", "usage_weighted_command", "overall_woba_against")
BATTER_MATCHUP_COLUMNS = ("overall_woba", "chase_rate", "weighted_contact_rate", "discipline_score")


def matchup(pitcher_overall: DataFrame, batter_overall: DataFrame, pitcher_name: str, batter_name: str) -> DataFrame:
    """Overall profiles of the pitchers and batters found by two case-sensitive name searches.

    The result is by definition every pairing of a found pitcher row with a
    found batter row; both sides are name-search results, filtered before the
    product is formed.
    """
    p = pitcher_overall.filter(name_matches("player_name", pitcher_name)).select("pitcher", "player_name", *PITCHER_MATCHUP_COLUMNS)
    b = batter_overall.filter(name_matches("formatted_name", batter_name)).select("batter", "formatted_name", *BATTER_MATCHUP_COLUMNS)
    return p.crossJoin(b).select("pitcher", "player_name", "batter", "formatted_name", *PITCHER_MATCHUP_COLUMNS, *BATTER_MATCHUP_COLUMNS)


def pitch_type_matchup(pitcher_by_type: DataFrame, batter_by_type: DataFrame, pitcher_name: str, batter_name: str, pitch: str | None = None) -> DataFrame:
    """A pitcher's pitch types set against a batter's results on the same types (equi-join on type)."""
    p = pitcher_by_type.filter(name_matches("player_name", pitcher_name))
    b = batter_by_type.filter(name_matches("formatted_name", batter_name))
    if pitch is not None:
        p = p.filter(F.col("pitch_type") == F.lit(pitch))
        b = b.filter(F.col("pitch_type") == F.lit(pitch))
    p = p.select("pitcher", "player_name", "pitch_type", "pitch_name", "pitch_type_percentage", "csw_rate", "stuff_score", "release_speed_mean")
    b = b.select("batter", "formatted_name", "pitch_type", "pitch_name", "pitches_seen", "whiff_rate", "avg_exit_velocity", "barrel_rate")
    return p.join(b, ["pitch_type", "pitch_name"]).select(
        "pitcher",
        "player_name",
        "batter",
        "formatted_name",
        "pitch_type",
        "pitch_name",
        "pitch_type_percentage",
        "csw_rate",
        "stuff_score",
        "release_speed_mean",
        "pitches_seen",
        "whiff_rate",
        "avg_exit_velocity",
        "barrel_rate",
    )


def main_pitcher_rows(pitcher_overall: DataFrame) -> DataFrame:
    """One summary row per pitcher id: the spelling with the most volume, then the lowest name."""
    w = Window.partitionBy("pitcher").orderBy(F.col("total_pitches").desc(), F.col("player_name").asc())
    return pitcher_overall.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def interaction_features(pa: DataFrame, pitcher_overall: DataFrame, batter_overall: DataFrame) -> DataFrame:
    """Interaction features of every pitcher-batter pair that met, with their PA count.

    Pairs are counted from the PA rows first; each pair then picks up one
    pitcher row and one batter row by equi-joins on the player ids.
    """
    pairs = pa.groupBy("pitcher", "batter").agg(F.count(F.lit(1)).alias("pa"))
    p = main_pitcher_rows(pitcher_overall).select("pitcher", "avg_velocity", "usage_weighted_stuff", "usage_weighted_command", "barrel_rate_against")
    b = batter_overall.select("batter", "weighted_contact_rate", "discipline_score", "chase_rate", "power_score")
    j = pairs.join(p, "pitcher", "left").join(b, "batter", "left")
    return j.select(
        "pitcher",
        "batter",
        "pa",
        (F.col("avg_velocity") * (F.lit(1.0) - F.col("weighted_contact_rate"))).alias("velocity_vs_contact"),
        (F.col("usage_weighted_stuff") * (F.lit(1.0) - F.col("discipline_score"))).alias("stuff_vs_discipline"),
        (F.col("usage_weighted_command") * F.col("chase_rate")).alias("command_vs_chase"),
        ((F.lit(1.0) - F.col("barrel_rate_against")) * F.col("power_score")).alias("power_vs_barrel_allowed"),
    )


#: How far apart the mean speed (mph) and movement (feet) of similar pitches may be.
SIMILAR = {"release_speed": 1.0, "pfx_x": 0.25, "pfx_z": 0.25}


def similar_pitches(profiles: DataFrame) -> DataFrame:
    """Pairs of ``profiles`` (pitcher, p_throws, pitch_type, means) thrown alike, as (pitcher, p_throws, pitch_type, like).

    Only profiles whose speeds lie in the same or neighbouring cells of one limit's
    width meet in the join, so its work follows the number of similar pairs.
    """
    step = SIMILAR["release_speed"]
    cell = F.floor(F.col("release_speed") / step)
    complete = profiles.dropna(subset=list(SIMILAR))
    # The rounded difference may exceed the limit by half of the last digit, and so reach one cell further.
    near = complete.withColumn("cell", F.explode(F.sequence(F.floor((F.col("release_speed") - step - 1e-6) / step), F.floor((F.col("release_speed") + step + 1e-6) / step))))
    other = complete.select("p_throws", "pitch_type", F.col("pitcher").alias("like"), cell.alias("cell"), *[F.col(c).alias(f"{c}_like") for c in SIMILAR])
    pairs = near.join(other, ["p_throws", "pitch_type", "cell"])
    for c, most in SIMILAR.items():
        pairs = pairs.filter(F.round(F.abs(F.col(c) - F.col(f"{c}_like")), 6) <= most)
    return pairs.select("pitcher", "p_throws", "pitch_type", "like")


def results_on_similar_pitches(pa: DataFrame) -> DataFrame:
    """How every batter fares against pitches like each pitcher's, whoever threw them; also for pairs that never met.

    Plate appearances are first summed per pitcher, pitch type and batter, so only sums
    are joined to the similar profiles. ``pa`` is read twice.
    """
    known = pa.filter(F.col("p_throws").isNotNull() & F.col("pitch_type").isNotNull())
    profile = ("pitcher", "p_throws", "pitch_type")
    means = known.groupBy(*profile).agg(*[F.avg(c).alias(c) for c in SIMILAR])
    whiff = F.col("is_whiff").cast("int")
    faced = known.groupBy(*profile, "batter").agg(
        F.count(F.lit(1)).alias("n"), F.sum("woba_value").alias("woba"), F.count("woba_value").alias("woba_n"), F.sum(whiff).alias("whiff"), F.count(whiff).alias("whiff_n")
    )
    joined = similar_pitches(means).join(faced.withColumnRenamed("pitcher", "like"), ["p_throws", "pitch_type", "like"])
    return joined.groupBy(*profile, "batter").agg(
        F.sum("n").alias("pa"),
        F.coalesce(F.sum(F.when(F.col("like") == F.col("pitcher"), F.col("n"))), F.lit(0)).alias("own_pa"),
        # A pitcher has one profile of a hand and type, and so one row here.
        F.count(F.lit(1)).alias("pitchers"),
        F.try_divide(F.sum("woba"), F.sum("woba_n")).alias("woba"),
        F.try_divide(F.sum("whiff"), F.sum("whiff_n")).alias("whiff_rate"),
    )
