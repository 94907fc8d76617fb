"""Row-level pitch features: zone, result, count, base state, leverage, sequence.

Each function adds columns with one ``withColumns`` projection, so Catalyst
fuses them into a single pass. Comparisons keep SQL three-valued logic: a
missing measurement gives null unless another operand already decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundlab.functions.exprs import in_set
from moundlab.sources.current import current_pitches
from moundlab.sources.schema import PA_KEY, PITCH_KEY

# Pitch descriptions behind each result flag.
STRIKE_DESCRIPTIONS = ("called_strike", "swinging_strike", "foul")
WHIFF_DESCRIPTIONS = ("swinging_strike",)
CONTACT_DESCRIPTIONS = ("hit_into_play", "foul", "foul_tip", "hit_into_play_no_out")
CALLED_STRIKE_DESCRIPTIONS = ("called_strike",)
CHASE_DESCRIPTIONS = ("swinging_strike", "foul", "hit_into_play", "hit_into_play_no_out")

# Batter-side swing descriptions.
SWING_DESCRIPTIONS = ("swinging_strike", "foul_tip", "foul", "hit_into_play")
SWING_MISS_DESCRIPTIONS = ("swinging_strike",)
MADE_CONTACT_DESCRIPTIONS = ("foul_tip", "foul", "hit_into_play")

# Plate-appearance outcomes that feed the player profiles.
PROFILE_EVENTS = (
    "single",
    "double",
    "triple",
    "home_run",
    "walk",
    "strikeout",
    "force_out",
    "fielders_choice_out",
    "grounded_into_double_play",
)

# Outcome groups used as model labels.
HIT_EVENTS = ("single", "double", "triple", "home_run")
STRIKEOUT_EVENTS = ("strikeout", "strikeout_double_play")
WALK_EVENTS = ("walk", "intent_walk")


def pitch_result_flags(df: DataFrame, half_width: float = 0.83, barrel_speed: float = 98.0, barrel_angles=(26.0, 30.0)) -> DataFrame:
    """Zone, result, chase and barrel flags of every pitch."""
    desc = F.col("description")
    in_zone = (F.abs(F.col("plate_x")) <= F.lit(half_width)) & F.col("plate_z").between(F.col("sz_bot"), F.col("sz_top"))
    lo, hi = barrel_angles
    return df.withColumns(
        {
            "in_zone": in_zone,
            "is_strike": in_set(desc, STRIKE_DESCRIPTIONS),
            "is_whiff": in_set(desc, WHIFF_DESCRIPTIONS),
            "is_contact": in_set(desc, CONTACT_DESCRIPTIONS),
            "is_called_strike": in_set(desc, CALLED_STRIKE_DESCRIPTIONS),
            "is_chase": ~in_zone & in_set(desc, CHASE_DESCRIPTIONS),
            "is_barrel": (F.col("launch_speed") >= F.lit(barrel_speed)) & F.col("launch_angle").between(F.lit(lo), F.lit(hi)),
        }
    )


def count_base_state(df: DataFrame, late_inning: int = 7, close_margin: int = 3) -> DataFrame:
    """Count state, base state and high-leverage situation of every pitch."""
    balls, strikes = F.col("balls"), F.col("strikes")
    runners = (
        F.col("on_1b").isNotNull().cast("long") + F.col("on_2b").isNotNull().cast("long") + F.col("on_3b").isNotNull().cast("long")
    )
    return df.withColumns(
        {
            "count_state": F.concat(balls.cast("string"), F.lit("-"), strikes.cast("string")),
            "is_ahead_count": strikes > balls,
            "is_behind_count": balls > strikes,
            "is_even_count": balls == strikes,
            "runners_on": runners,
            "risp": F.col("on_2b").isNotNull() | F.col("on_3b").isNotNull(),
            "high_leverage": (F.col("inning") >= F.lit(late_inning))
            & (runners > 0)
            & (F.abs(F.col("post_home_score") - F.col("post_away_score")) <= F.lit(close_margin)),
        }
    )


def previous_pitch(df: DataFrame) -> DataFrame:
    """Type, result and strike flag of the previous pitch in the same plate appearance.

    One window partitioned by the PA key: the shuffle is by game and PA, which
    are small groups, and no global sort is needed.
    """
    w = Window.partitionBy(*PA_KEY).orderBy(F.col("pitch_number").asc_nulls_last())
    prev_desc = F.lag("description").over(w)
    has_prev = F.lag(F.lit(1)).over(w).isNotNull()
    return df.withColumns(
        {
            "prev_pitch_type": F.lag("pitch_type").over(w),
            "prev_pitch_result": prev_desc,
            "prev_strike": F.when(has_prev, in_set(prev_desc, STRIKE_DESCRIPTIONS)),
        }
    )


def pa_endings(df: DataFrame, events=PROFILE_EVENTS) -> DataFrame:
    """Plate-appearance-ending pitches with one of ``events`` and both players known.

    ``events=None`` keeps every pitch with both players known.
    """
    return df.filter(_ends_pa(events))


def _ends_pa(events) -> Column:
    cond = F.col("pitcher").isNotNull() & F.col("batter").isNotNull()
    return cond if events is None else F.col("events").isin(*events) & cond


def current_pa_endings(pitches: DataFrame) -> DataFrame:
    """``pa_endings`` of the current pitches, from raw rows.

    Every version of a pitch takes part in finding the current one, but only those that
    end a plate appearance carry values; the others are nearly empty when rows are
    shuffled and sorted. A pitch whose current version ends none is left out, whatever
    its earlier versions said.
    """
    ends = _ends_pa(PROFILE_EVENTS)
    version = (*PITCH_KEY, "pulled_at", "source_file")
    return pa_endings(current_pitches(pitches.select(*[F.col(c) if c in version else F.when(ends, F.col(c)).alias(c) for c in pitches.columns])))


def batter_swing_contact_flags(
    df: DataFrame,
    hard_speed: float = 95.0,
    soft_speed: float = 80.0,
    power_angles=(15.0, 35.0),
) -> DataFrame:
    """Batter-side contact-strength, batted-ball-type and swing flags.

    The batted-ball types overlap on purpose: an angle of 10 is both a ground
    ball and a line drive, and every pop-up is also a fly ball.
    """
    s, a, desc = F.col("launch_speed"), F.col("launch_angle"), F.col("description")
    lo, hi = power_angles
    return df.withColumns(
        {
            "is_competitive_ab": ~F.col("events").eqNullSafe(F.lit("walk")),
            "is_power_contact": (s >= F.lit(hard_speed)) & a.between(F.lit(lo), F.lit(hi)),
            "is_hard_contact": s >= F.lit(hard_speed),
            "is_soft_contact": (s > F.lit(0.0)) & (s <= F.lit(soft_speed)),
            "is_ground_ball": a.between(F.lit(-90.0), F.lit(10.0)),
            "is_line_drive": a.between(F.lit(10.0), F.lit(25.0)),
            "is_fly_ball": a > F.lit(25.0),
            "is_popup": a > F.lit(50.0),
            "swung_at": in_set(desc, SWING_DESCRIPTIONS),
            "swung_and_missed": in_set(desc, SWING_MISS_DESCRIPTIONS),
            "made_contact": in_set(desc, MADE_CONTACT_DESCRIPTIONS),
        }
    )


def enrich_pitches(df: DataFrame) -> DataFrame:
    """Every pitch with result flags, count and base state, and the previous pitch."""
    return previous_pitch(count_base_state(pitch_result_flags(df)))


#: Columns that no profile reads. Profile rows are stored between steps, and play texts would be most of their size.
NOT_PROFILED = ("des", "source_file", "pulled_at")


def pitcher_inputs(current: DataFrame) -> DataFrame:
    """PA rows with the flags the pitcher profiles average."""
    return count_base_state(pitch_result_flags(pa_endings(current).drop(*NOT_PROFILED)))


def batter_inputs(current: DataFrame) -> DataFrame:
    """PA rows with every flag the batter profiles average."""
    return batter_swing_contact_flags(count_base_state(pitch_result_flags(pa_endings(current).drop(*NOT_PROFILED))))
