"""Pitcher profiles: per pitch type, per pitcher, usage-weighted scores and splits.

Input is the PA-row table of ``features.pitcher_inputs`` (or ``batter_inputs``
for the splits). Each profile is one hash aggregation on its keys; rates are
rounded means, and scores are computed from the already rounded means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moundlab.functions.exprs import r2, r3, r3_mean, r3_std, share_equal, weighted_mean_exact

PITCH_TYPE_KEYS = ("pitcher", "player_name", "pitch_type", "pitch_name")

# Measures with both a mean and a sample deviation, then measures with a mean only.
_MEAN_STD = ("release_speed", "release_spin_rate", "plate_x", "plate_z")
_MEAN_ONLY = (
    "pfx_x",
    "pfx_z",
    "in_zone",
    "is_whiff",
    "is_called_strike",
    "is_chase",
    "launch_speed",
    "launch_angle",
    "estimated_woba_using_speedangle",
    "woba_value",
    "is_barrel",
    "is_ahead_count",
    "is_behind_count",
    "risp",
    "high_leverage",
)


def _type_measures():
    aggs = [F.count(F.lit(1)).alias("total_pitches")]
    for c in _MEAN_STD:
        aggs += [r3_mean(c).alias(f"{c}_mean"), r3_std(c).alias(f"{c}_std")]
    aggs += [r3_mean(c).alias(f"{c}_mean") for c in _MEAN_ONLY]
    return aggs


def pitch_usage_share(by_type: DataFrame, total_col: str = "total_pitches", out: str = "pitch_type_percentage", by="pitcher") -> DataFrame:
    """Share of a player's volume taken by each row, in percent with 2 decimals.

    The window runs over the aggregated profile rows, a few per player, never
    over pitches.
    """
    w = Window.partitionBy(by)
    return by_type.withColumn(out, r2(F.col(total_col) / F.sum(total_col).over(w) * F.lit(100.0)))


def pitcher_scores(df: DataFrame) -> DataFrame:
    """CSW rate, command and stuff scores from the rounded per-type means."""
    return df.withColumns(
        {
            "csw_rate": r3(F.col("is_called_strike_mean") + F.col("is_whiff_mean")),
            "command_score": r3(F.col("in_zone_mean") * 0.6 + F.col("is_called_strike_mean") * 0.4),
            "stuff_score": r3(F.col("is_whiff_mean") * 0.7 + F.col("release_speed_mean") / 100 * 0.3),
        }
    )


def pitcher_by_pitch_type(pa: DataFrame) -> DataFrame:
    """24 measures per (pitcher, player_name, pitch_type, pitch_name), with usage share and scores."""
    keyed = pa.filter(F.col("pitcher").isNotNull() & F.col("player_name").isNotNull() & F.col("pitch_type").isNotNull() & F.col("pitch_name").isNotNull())
    agg = keyed.groupBy(*PITCH_TYPE_KEYS).agg(*_type_measures())
    return pitcher_scores(pitch_usage_share(agg))


PITCHER_TOTAL_MEANS = (
    ("overall_whiff_rate", "is_whiff"),
    ("overall_strike_rate", "is_strike"),
    ("overall_zone_rate", "in_zone"),
    ("overall_woba_against", "woba_value"),
    ("avg_launch_speed_against", "launch_speed"),
    ("overall_xwoba_against", "estimated_woba_using_speedangle"),
    ("barrel_rate_against", "is_barrel"),
    ("avg_velocity", "release_speed"),
    ("pct_ahead_in_count", "is_ahead_count"),
    ("pct_behind_in_count", "is_behind_count"),
    ("pct_risp", "risp"),
    ("pct_high_leverage", "high_leverage"),
)


def pitcher_totals(pa: DataFrame) -> DataFrame:
    """15 measures per (pitcher, player_name) over all pitch types.

    Rows with a null pitch type count in the means but not in the volume.
    """
    return (
        pa.filter(F.col("player_name").isNotNull())
        .groupBy("pitcher", "player_name")
        .agg(
            F.count("pitch_type").alias("total_pitches"),
            F.count_distinct("pitch_name").alias("repertoire_size"),
            *[r3_mean(src).alias(name) for name, src in PITCHER_TOTAL_MEANS],
            r3(share_equal("stand", "L")).alias("pct_vs_lefties"),
        )
    )


def pitcher_weighted_scores(by_type: DataFrame) -> DataFrame:
    """Per pitcher id, CSW, stuff and command weighted by pitch-type usage, exactly."""
    w = "pitch_type_percentage"
    return by_type.groupBy("pitcher").agg(
        weighted_mean_exact("csw_rate", w).alias("usage_weighted_csw"),
        weighted_mean_exact("stuff_score", w).alias("usage_weighted_stuff"),
        weighted_mean_exact("command_score", w).alias("usage_weighted_command"),
    )


def pitcher_overall_summary(pa: DataFrame, by_type: DataFrame | None = None) -> DataFrame:
    """The 20-column pitcher summary: totals left-joined to usage-weighted scores.

    Both sides are aggregates keyed by pitcher, so the join moves profile rows,
    not pitches; AQE broadcasts the smaller side when its measured size allows.
    """
    if by_type is None:
        by_type = pitcher_by_pitch_type(pa)
    return pitcher_totals(pa).join(pitcher_weighted_scores(by_type), "pitcher", "left")


def season_pitcher_profiles(pa: DataFrame) -> DataFrame:
    """Per-season pitch-type profiles: volume, velocity, whiff and zone rates, usage and CSW."""
    keys = ("game_year",) + PITCH_TYPE_KEYS
    keyed = pa.filter(F.col("pitcher").isNotNull() & F.col("player_name").isNotNull() & F.col("pitch_type").isNotNull() & F.col("pitch_name").isNotNull())
    agg = keyed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_pitches"),
        r3_mean("release_speed").alias("release_speed_mean"),
        r3_mean("is_whiff").alias("is_whiff_mean"),
        r3_mean("in_zone").alias("in_zone_mean"),
        r3_mean("is_called_strike").alias("_called_mean"),
    )
    w = Window.partitionBy("game_year", "pitcher")
    return agg.select(
        *keys,
        "total_pitches",
        "release_speed_mean",
        "is_whiff_mean",
        "in_zone_mean",
        r2(F.col("total_pitches") / F.sum("total_pitches").over(w) * F.lit(100.0)).alias("pitch_type_percentage"),
        r3(F.col("_called_mean") + F.col("is_whiff_mean")).alias("csw_rate"),
    )


def _split_measures(volume_name: str, woba_name: str, zone_name: str):
    return [
        F.count("pitch_type").alias(volume_name),
        r3_mean("woba_value").alias(woba_name),
        r3_mean("launch_speed").alias("avg_exit_velocity"),
        r3_mean("swung_at").alias("swing_rate"),
        r3_mean("is_whiff").alias("whiff_rate"),
        r3_mean("is_chase").alias("chase_rate"),
        r3_mean("in_zone").alias(zone_name),
    ]


def pitcher_count_splits(pa: DataFrame) -> DataFrame:
    """Per (pitcher, balls, strikes): volume, wOBA against, contact and swing rates."""
    return pa.groupBy("pitcher", "balls", "strikes").agg(*_split_measures("pitches", "woba_against", "zone_rate"))


def pitcher_side_splits(pa: DataFrame) -> DataFrame:
    """Per (pitcher, batter side): volume, wOBA against, contact and swing rates."""
    return pa.filter(F.col("stand").isNotNull()).groupBy("pitcher", "stand").agg(*_split_measures("pitches", "woba_against", "zone_rate"))


def pitch_sequence_effects(enriched: DataFrame) -> DataFrame:
    """How each pitch type fares right after each previous pitch type in the same PA.

    Input is every current pitch with result flags and the previous pitch. One
    row per (prev_pitch_type, pitch_type), both known: pitch count and rounded
    whiff, called-strike, in-zone and chase rates.
    """
    rows = enriched.filter(F.col("prev_pitch_type").isNotNull() & F.col("pitch_type").isNotNull())
    return rows.groupBy("prev_pitch_type", "pitch_type").agg(
        F.count(F.lit(1)).alias("pitches"),
        r3_mean("is_whiff").alias("whiff_rate"),
        r3_mean("is_called_strike").alias("called_strike_rate"),
        r3_mean("in_zone").alias("zone_rate"),
        r3_mean("is_chase").alias("chase_rate"),
    )


def batter_split_measures():
    return _split_measures("pitches_seen", "woba", "zone_rate_seen")

