"""What was known about a player before each game day: form, workload and fatigue.

Rows are first summed per player and day (or appearance), which shrinks a busy
player's pitches inside each map task. Day-range windows then run over these sums,
and their ranges end the day before, so nothing of the day itself is ever counted,
from either game of a doubleheader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from moundlab.functions.exprs import round_half_even


def _total(c: str, w: WindowSpec) -> Column:
    """Sum over the window; 0 when it holds no rows."""
    return F.coalesce(F.sum(c).over(w), F.lit(0)).cast("long")


def _mean(c: str, w: WindowSpec) -> Column:
    """Mean over the window from daily sums and counts; null when nothing was measured."""
    return F.try_divide(F.sum(f"{c}_sum").over(w), F.sum(f"{c}_n").over(w))


def _sums(**measures: Column) -> list[Column]:
    return [a for name, m in measures.items() for a in (F.sum(m.cast("double")).alias(f"{name}_sum"), F.count(m).alias(f"{name}_n"))]


def before_day(player: tuple[str, ...], days: int | None = None) -> WindowSpec:
    """A player's rows on earlier dates: all of them, or the ``days`` dates before each row's ``game_date``."""
    w = Window.partitionBy(*player).orderBy(F.unix_date("game_date"))
    return w.rangeBetween(Window.unboundedPreceding if days is None else -days, -1)


def player_form_by_date(pa: DataFrame, recent_days: int = 30) -> DataFrame:
    """Career and recent form of every pitcher and batter as it stood before each of their game days.

    ``pa`` holds plate-appearance rows with ``is_whiff``. Each row counts once for its
    pitcher and once for its batter, in one pass over the rows.
    """
    roles = F.inline(F.array(*[F.struct(F.lit(r).alias("role"), F.col(r).alias("player_id")) for r in ("pitcher", "batter")]))
    daily = (
        pa.select("game_date", "woba_value", "is_whiff", "launch_speed", roles)
        .groupBy("role", "player_id", "game_date")
        .agg(F.count(F.lit(1)).alias("pa"), *_sums(woba=F.col("woba_value"), whiff_rate=F.col("is_whiff").cast("int"), exit_velocity=F.col("launch_speed")))
    )
    player = ("role", "player_id")
    columns = []
    for name, w in (("career", before_day(player)), ("recent", before_day(player, recent_days))):
        columns.append(_total("pa", w).alias(f"{name}_pa"))
        columns += [_mean(m, w).alias(f"{name}_{m}") for m in ("woba", "whiff_rate", "exit_velocity")]
    return daily.select("role", "player_id", "game_date", *columns)


def pitcher_workload_log(current: DataFrame) -> DataFrame:
    """Every pitching appearance with rest days, the pitches of the last 7 and 30 days, and velocity now and over those 30 days."""
    appearance = (
        current.filter(F.col("pitcher").isNotNull())
        .groupBy("pitcher", "game_pk", "game_date")
        .agg(F.count(F.lit(1)).alias("pitches"), *_sums(speed=F.col("release_speed")))
        .withColumn("day", F.unix_date("game_date"))
    )
    week, month = before_day(("pitcher",), 7), before_day(("pitcher",), 30)
    return appearance.select(
        "pitcher",
        "game_pk",
        "game_date",
        "pitches",
        F.try_divide("speed_sum", "speed_n").alias("release_speed_mean"),
        (F.col("day") - F.max("day").over(before_day(("pitcher",)))).cast("long").alias("days_rest"),
        _total("pitches", week).alias("pitches_7d"),
        _total("pitches", month).alias("pitches_30d"),
        _mean("speed", month).alias("release_speed_30d"),
    )


def pitcher_fatigue_by_pitch_count(current: DataFrame, band: int = 15) -> DataFrame:
    """Velocity and whiff rate of every pitcher and pitch type per band of the pitch count within a game, and their change from the first band.

    Pitches of unknown type count towards the pitch count, and have no row themselves.
    """
    order = Window.partitionBy("pitcher", "game_pk").orderBy("at_bat_number", "pitch_number")
    pitch = current.filter(F.col("pitcher").isNotNull()).select(
        "pitcher", "pitch_type", "release_speed", F.coalesce(F.col("description") == "swinging_strike", F.lit(False)).cast("int").alias("whiff"), (F.row_number().over(order) - 1).alias("before")
    )
    bands = (
        pitch.filter(F.col("pitch_type").isNotNull())
        .groupBy("pitcher", "pitch_type", (F.floor(F.col("before") / band) * band + 1).cast("long").alias("from_pitch"))
        .agg(F.count(F.lit(1)).alias("pitches"), F.avg("release_speed").alias("release_speed_mean"), F.avg("whiff").alias("whiff_rate"))
    )
    fresh = Window.partitionBy("pitcher", "pitch_type")

    def change(c: str) -> Column:
        return round_half_even(F.col(c) - F.max(F.when(F.col("from_pitch") == 1, F.col(c))).over(fresh), 6)

    return bands.select("*", change("release_speed_mean").alias("velocity_change"), change("whiff_rate").alias("whiff_change"))
