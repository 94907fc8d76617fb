"""Batter profiles: per pitch type, by pitcher hand, by count, overall.

Input is the PA-row table of ``features.batter_inputs``. The overall summary
computes its totals, count features and handedness features in one hash
aggregation keyed by batter, instead of three aggregations and two joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moundlab.functions.exprs import format_name, mean_of, r1, r2, r3, r3_mean, r3_std, rate_when, share_equal, weighted_mean_exact
from moundlab.operators.pitchers import batter_split_measures

BATTER_TYPE_KEYS = ("batter", "pitch_type", "pitch_name")

_TYPE_MEANS = (
    "swung_at",
    "swung_and_missed",
    "made_contact",
    "is_whiff",
    "is_contact",
    "is_chase",
    "is_barrel",
    "is_hard_contact",
    "is_power_contact",
    "is_soft_contact",
    "is_ground_ball",
    "is_line_drive",
    "is_fly_ball",
    "is_popup",
    "estimated_ba_using_speedangle",
    "estimated_woba_using_speedangle",
    "woba_value",
    "is_ahead_count",
    "is_behind_count",
    "risp",
    "high_leverage",
    "release_speed",
)


def player_names(players: DataFrame) -> DataFrame:
    """``(batter, formatted_name)`` for every register row."""
    return players.select(F.col("key_mlbam").alias("batter"), format_name("name_last", "name_first").alias("formatted_name"))


def batter_name_lookup(pa: DataFrame, players: DataFrame) -> DataFrame:
    """Every distinct batter of the PA rows with the register name; unknown ids stay with a null name."""
    return pa.select("batter").distinct().join(player_names(players), "batter", "left")


def batter_rates(df: DataFrame) -> DataFrame:
    """Headline rates from the rounded per-type means."""
    return df.withColumns(
        {
            "contact_rate": r3(F.lit(1.0) - F.col("is_whiff_mean")),
            "swing_rate": F.col("swung_at_mean"),
            "whiff_rate": F.col("is_whiff_mean"),
            "chase_rate": F.col("is_chase_mean"),
            "barrel_rate": F.col("is_barrel_mean"),
            "hard_contact_rate": F.col("is_hard_contact_mean"),
            "avg_exit_velocity": r1(F.col("launch_speed_mean")),
            "avg_launch_angle": r1(F.col("launch_angle_mean")),
        }
    )


def batter_by_pitch_type(pa: DataFrame, players: DataFrame, period: tuple[str, ...] = ()) -> DataFrame:
    """28 measures per (batter, pitch_type, pitch_name), with name, usage share and rates; apart for each value of the ``period`` columns."""
    keyed = pa.filter(F.col("batter").isNotNull() & F.col("pitch_type").isNotNull() & F.col("pitch_name").isNotNull())
    agg = keyed.groupBy(*period, *BATTER_TYPE_KEYS).agg(
        F.count(F.lit(1)).alias("pitches_seen"),
        r3(rate_when("swung_at", "in_zone")).alias("zone_swing_rate"),
        r3_mean("launch_speed").alias("launch_speed_mean"),
        r3_std("launch_speed").alias("launch_speed_std"),
        r3_mean("launch_angle").alias("launch_angle_mean"),
        r3_std("launch_angle").alias("launch_angle_std"),
        *[r3_mean(c).alias(f"{c}_mean") for c in _TYPE_MEANS],
    )
    w = Window.partitionBy(*period, "batter")
    named = agg.join(player_names(players), "batter", "left").withColumn(
        "pitch_type_seen_pct", r2(F.col("pitches_seen") / F.sum("pitches_seen").over(w) * F.lit(100.0))
    )
    ordered = [*period, "batter", "pitch_type", "pitch_name", "pitches_seen", "zone_swing_rate", "formatted_name", "pitch_type_seen_pct"]
    ordered += ["launch_speed_mean", "launch_speed_std", "launch_angle_mean", "launch_angle_std"]
    ordered += [f"{c}_mean" for c in _TYPE_MEANS]
    return batter_rates(named.select(*ordered))


def season_batter_profiles(pa: DataFrame, players: DataFrame) -> DataFrame:
    """The pitch-type profile of every batter for each season by itself."""
    return batter_by_pitch_type(pa, players, period=("game_year",))


# Handedness split measures: output stem and source column.
HAND_MEASURES = (
    "woba_value",
    "estimated_woba_using_speedangle",
    "launch_speed",
    "launch_angle",
    "is_barrel",
    "is_hard_contact",
    "is_power_contact",
    "swung_at",
    "is_whiff",
    "is_chase",
    "is_ground_ball",
    "is_line_drive",
    "is_fly_ball",
)
HANDS = ("L", "R")


def _hand_aggs():
    aggs = []
    for h in HANDS:
        is_h = F.col("p_throws") == F.lit(h)
        aggs.append(F.when(F.count(F.when(is_h, 1)) > 0, F.count(F.when(is_h, F.col("pitch_type")))).alias(f"pitches_faced_{h}"))
        aggs += [r3(mean_of(F.when(is_h, F.col(m)))).alias(f"{m}_{h}") for m in HAND_MEASURES]
    return aggs


def batter_vs_handedness(pa: DataFrame) -> DataFrame:
    """One wide row per batter: volume and 13 rates against left- and right-handed pitchers.

    Conditional aggregates in one pass replace a pivot; a missing hand leaves
    every one of its columns null, the volume included.
    """
    return pa.filter(F.col("p_throws").isin(*HANDS)).groupBy("batter").agg(*_hand_aggs())


def batter_by_count(pa: DataFrame) -> DataFrame:
    """Per (batter, balls, strikes): volume, wOBA, exit velocity, swing, whiff, chase and zone rates."""
    return pa.groupBy("batter", "balls", "strikes").agg(*batter_split_measures())


LEGAL_COUNTS = tuple((b, s) for b in range(4) for s in range(3))
COUNT_FEATURES = (("woba", "woba_value"), ("swing_rate", "swung_at"), ("whiff_rate", "is_whiff"))


def _count_aggs():
    aggs = []
    for name, src in COUNT_FEATURES:
        for b, s in LEGAL_COUNTS:
            in_count = (F.col("balls") == F.lit(b)) & (F.col("strikes") == F.lit(s))
            aggs.append(r3(mean_of(F.when(in_count, F.col(src)))).alias(f"{name}_{b}_{s}"))
    return aggs


def _is_legal_count():
    return F.col("balls").between(0, 3) & F.col("strikes").between(0, 2)


def batter_count_features(pa: DataFrame) -> DataFrame:
    """36 wide features per batter: wOBA, swing and whiff rate in each of the 12 legal counts.

    Each feature is the rounded mean over the batter's rows in that count, which
    is the per-count value of ``batter_by_count``; computing them as conditional
    aggregates of the PA rows takes one shuffle and no pivot or outer joins.
    """
    return pa.filter(_is_legal_count()).groupBy("batter").agg(*_count_aggs())


# Overall means: output name and source column.
BATTER_TOTAL_MEANS = (
    ("overall_woba", "woba_value"),
    ("overall_xwoba", "estimated_woba_using_speedangle"),
    ("overall_xba", "estimated_ba_using_speedangle"),
    ("avg_exit_velocity", "launch_speed"),
    ("avg_launch_angle", "launch_angle"),
    ("barrel_rate", "is_barrel"),
    ("hard_contact_rate", "is_hard_contact"),
    ("power_contact_rate", "is_power_contact"),
    ("soft_contact_rate", "is_soft_contact"),
    ("swing_rate", "swung_at"),
    ("overall_whiff_rate", "is_whiff"),
    ("chase_rate", "is_chase"),
    ("ground_ball_rate", "is_ground_ball"),
    ("line_drive_rate", "is_line_drive"),
    ("fly_ball_rate", "is_fly_ball"),
    ("popup_rate", "is_popup"),
    ("risp_rate", "risp"),
    ("high_leverage_rate", "high_leverage"),
    ("ahead_count_rate", "is_ahead_count"),
    ("behind_count_rate", "is_behind_count"),
    ("avg_velocity_seen", "release_speed"),
)


def _first_side():
    """Side of the first row, in pitch order, whose side is known."""
    order = F.when(F.col("stand").isNotNull(), F.struct("game_pk", "at_bat_number", "pitch_number"))
    return F.min_by("stand", order)


def _totals_aggs():
    return [
        F.count("pitch_type").alias("total_pitches_seen"),
        r3_std("launch_speed").alias("exit_velocity_std"),
        r3_std("launch_angle").alias("launch_angle_std"),
        r3(rate_when("swung_at", "in_zone")).alias("zone_swing_rate"),
        r3(share_equal("p_throws", "L")).alias("pct_vs_lefties"),
        _first_side().alias("batter_side"),
        *[r3_mean(src).alias(name) for name, src in BATTER_TOTAL_MEANS],
    ]


def batter_totals(pa: DataFrame) -> DataFrame:
    """27 measures per batter over all plate appearances."""
    return pa.groupBy("batter").agg(*_totals_aggs())


def batter_weighted_rates(by_type: DataFrame) -> DataFrame:
    """Per batter, whiff, contact, exit-velocity and barrel figures weighted by pitch-type share, exactly."""
    w = "pitch_type_seen_pct"
    return by_type.groupBy("batter").agg(
        weighted_mean_exact("whiff_rate", w).alias("weighted_whiff_rate"),
        weighted_mean_exact("contact_rate", w).alias("weighted_contact_rate"),
        weighted_mean_exact("avg_exit_velocity", w).alias("weighted_avg_exit_velocity"),
        weighted_mean_exact("barrel_rate", w).alias("weighted_barrel_rate"),
    )


def batter_scores(df: DataFrame) -> DataFrame:
    """Contact-quality, discipline and power scores from the rounded summary rates."""
    return df.withColumns(
        {
            "contact_quality_score": r3(F.col("hard_contact_rate") * 0.4 + F.col("barrel_rate") * 0.4 + F.col("avg_exit_velocity") / 100 * 0.2),
            "discipline_score": r3((F.lit(1.0) - F.col("chase_rate")) * 0.6 + F.col("zone_swing_rate") * 0.4),
            "power_score": r3(F.col("power_contact_rate") * 0.5 + F.col("fly_ball_rate") * 0.3 + (F.col("avg_launch_angle") / 30) * 0.2),
        }
    )


def batter_overall_summary(pa: DataFrame, players: DataFrame, by_type: DataFrame | None = None) -> DataFrame:
    """The 100-column batter summary.

    Totals, the 36 count features and the 28 handedness features come from one
    aggregation of the PA rows; names and usage-weighted rates are joined on
    batter, and the three scores are computed last.
    """
    if by_type is None:
        by_type = batter_by_pitch_type(pa, players)
    legal = _is_legal_count()
    count_aggs = []
    for name, src in COUNT_FEATURES:
        for b, s in LEGAL_COUNTS:
            in_count = legal & (F.col("balls") == F.lit(b)) & (F.col("strikes") == F.lit(s))
            count_aggs.append(r3(mean_of(F.when(in_count, F.col(src)))).alias(f"{name}_{b}_{s}"))
    wide = pa.groupBy("batter").agg(*_totals_aggs(), *count_aggs, *_hand_aggs())
    totals_cols = [c for c in wide.columns if not (c in {a for a in _count_names()} or c in _hand_names())]
    out = (
        wide.join(player_names(players), "batter", "left")
        .join(batter_weighted_rates(by_type), "batter", "left")
        .select(*totals_cols, "formatted_name", *_count_names(), *_hand_names(), "weighted_whiff_rate", "weighted_contact_rate", "weighted_avg_exit_velocity", "weighted_barrel_rate")
    )
    return batter_scores(out)


def _count_names():
    return [f"{name}_{b}_{s}" for name, _ in COUNT_FEATURES for b, s in LEGAL_COUNTS]


def _hand_names():
    names = []
    for h in HANDS:
        names.append(f"pitches_faced_{h}")
        names += [f"{m}_{h}" for m in HAND_MEASURES]
    return names


PREVIEW_COLUMNS = ("batter", "formatted_name", "overall_woba", "avg_exit_velocity", "barrel_rate", "chase_rate", "contact_quality_score", "discipline_score", "power_score")


def batter_preview(overall: DataFrame, n: int = 10) -> DataFrame:
    """Headline figures of the ``n`` batters with the lowest ids."""
    return overall.select(*PREVIEW_COLUMNS).orderBy("batter").limit(n)
