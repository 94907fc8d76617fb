"""The value of every pitch in runs, from how many runs each situation is worth.

A situation is the count, the outs and the occupied bases. Its expectancy is the mean
number of runs that teams went on to score in the half-inning from there. A pitch is
worth the runs that scored on it plus the change in expectancy that it made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moundlab.functions.exprs import round_half_even
from moundlab.sources.schema import PITCH_KEY

SITUATION = ("on_first", "on_second", "on_third", "outs_when_up", "balls", "strikes")


def scoring(current: DataFrame) -> DataFrame:
    """Every pitch with its situation and that of the half-inning's next pitch, the runs on it and those still to come with it.

    Pitches whose half is neither ``Top`` nor ``Bot`` are left out. One shuffle by game
    serves both the order of the game and that of its half-innings.
    """
    order = ("at_bat_number", "pitch_number")
    game = Window.partitionBy("game_pk").orderBy(*order)
    half = Window.partitionBy("game_pk", "inning", "inning_topbot").orderBy(*order)
    top = F.col("inning_topbot") == "Top"
    situation = F.struct(*[F.col(b).isNotNull().alias(n) for b, n in zip(("on_1b", "on_2b", "on_3b"), SITUATION)], *SITUATION[3:])
    last = F.last("score").over(half.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (
        current.filter(F.col("inning_topbot").isin("Top", "Bot"))
        .select(*PITCH_KEY, "inning", "inning_topbot", "pitcher", "batter", "pitch_type", "post_home_score", "post_away_score", situation.alias("situation"))
        .withColumns(
            {
                "score": F.when(top, F.col("post_away_score")).otherwise(F.col("post_home_score")),
                "before": F.coalesce(F.when(top, F.lag("post_away_score").over(game)).otherwise(F.lag("post_home_score").over(game)), F.lit(0)),
            }
        )
        .select(*PITCH_KEY, "pitcher", "batter", "pitch_type", "situation", F.lead("situation").over(half).alias("next_situation"), (F.col("score") - F.col("before")).alias("runs"), (last - F.col("before")).alias("to_come"))
    )


def pitch_values(scored: DataFrame) -> DataFrame:
    """(pitch key, pitcher, batter, pitch_type, run_value) for every row of ``scoring``, which is read twice.

    There are as many expectancies as situations, some hundreds, however many pitches.
    """
    worth = scored.groupBy("situation").agg((F.sum("to_come") / F.count(F.lit(1))).alias("worth"))
    after = worth.select(F.col("situation").alias("next_situation"), F.col("worth").alias("worth_after"))
    value = F.col("runs") + F.coalesce("worth_after", F.lit(0.0)) - F.col("worth")
    return scored.join(worth, "situation").join(after, "next_situation", "left").select(*PITCH_KEY, "pitcher", "batter", "pitch_type", value.alias("run_value"))


def run_value_totals(values: DataFrame) -> DataFrame:
    """Run values per role, player and pitch type; positive ones favour the batter."""
    roles = F.inline(F.array(*[F.struct(F.lit(r).alias("role"), F.col(r).alias("player_id")) for r in ("pitcher", "batter")]))
    total = F.sum(F.col("run_value").cast("decimal(28,12)")).cast("double")
    return (
        values.select("pitch_type", "run_value", roles)
        .filter(F.col("player_id").isNotNull() & F.col("pitch_type").isNotNull())
        .groupBy("role", "player_id", "pitch_type")
        .agg(F.count(F.lit(1)).alias("pitches"), round_half_even(total, 6).alias("run_value"), round_half_even(100 * total / F.count(F.lit(1)), 6).alias("run_value_per_100"))
    )
