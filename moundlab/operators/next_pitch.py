"""Which pitch type comes next, as shares that start from what the pitcher has thrown before.

A pitcher's mix of the seasons before gives each pitch type its chance. The situation
then scales it: for every count, previous pitch and platoon side, the model holds how
much more often each type was thrown than the mixes of the pitchers involved would
have it. The whole model is counts, so it is fitted in two aggregations over any number
of pitches, and every run on the same pitches gives the same one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundlab.operators.features import previous_pitch
from moundlab.sources.readers import write_table
from moundlab.sources.schema import PITCH_KEY

SITUATION = ("balls", "strikes", "after_pitch", "prev_pitch_type", "same_hand")
#: Pitches of the league's mix that every pitcher's own mix starts with.
PRIOR_PITCHES = 60
#: Pitches that a situation is taken to have seen at the usual mix.
PRIOR_SITUATION = 100


def pitch_situations(current: DataFrame) -> DataFrame:
    """Every pitch of known type with what is known before it is thrown."""
    rows = previous_pitch(current.select(*PITCH_KEY, "game_year", "pitcher", "pitch_type", "balls", "strikes", "p_throws", "stand", "description"))
    return rows.filter(F.col("pitch_type").isNotNull()).select(
        *PITCH_KEY, "game_year", "pitcher", "pitch_type", "balls", "strikes", F.col("prev_strike").isNotNull().alias("after_pitch"), "prev_pitch_type", (F.col("p_throws") == F.col("stand")).alias("same_hand")
    )


def _matched(rows: DataFrame, table: DataFrame, keys: tuple[str, ...], how: str = "inner") -> DataFrame:
    """``rows`` with the columns of ``table`` for equal keys, where null equals null."""
    named = table.withColumnsRenamed({k: f"_{k}" for k in keys})
    return rows.join(named, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], how).drop(*[f"_{k}" for k in keys])


def _counts(types: list[str]) -> Column:
    return F.array(*[F.count(F.when(F.col("pitch_type") == t, 1)) for t in types])


def earlier_mixes(pitches: DataFrame, usual: dict[str, float]) -> DataFrame:
    """(pitcher, game_year, mix): each pitcher's shares of the types in the seasons before, in the order of ``usual``.

    ``usual`` holds the shares of all pitches; ``PRIOR_PITCHES`` of them are added to
    the pitcher's own, so a new pitcher has the usual mix.
    """
    types = list(usual)
    season = pitches.groupBy("pitcher", "game_year").agg(*[F.count(F.when(F.col("pitch_type") == t, 1)).alias(f"n{i}") for i, t in enumerate(types)])
    before = Window.partitionBy("pitcher").orderBy("game_year").rowsBetween(Window.unboundedPreceding, -1)
    earlier = season.select("pitcher", "game_year", F.array(*[F.coalesce(F.sum(f"n{i}").over(before), F.lit(0)) for i in range(len(types))]).alias("n"))
    total = F.aggregate("n", F.lit(0).cast("long"), lambda a, x: a + x) + PRIOR_PITCHES
    prior = F.array(*[F.lit(PRIOR_PITCHES * usual[t]) for t in types])
    return earlier.select("pitcher", "game_year", F.zip_with("n", prior, lambda n, p: (n + p) / total).alias("mix"))


def situation_ratios(train: DataFrame, mixes: DataFrame, usual: dict[str, float]) -> DataFrame:
    """(situation..., ratio): how often each type was thrown there over how often the pitchers' mixes would have it."""
    types = list(usual)
    thrown = train.groupBy("pitcher", "game_year", *SITUATION).agg(F.count(F.lit(1)).alias("pitches"), _counts(types).alias("n"))
    with_mix = _matched(thrown, mixes, ("pitcher", "game_year"))
    sums = []
    for i, t in enumerate(types):
        # Summed as decimals, so that the order of the rows makes no difference.
        expected = F.sum((F.col("pitches") * F.col("mix")[i]).cast("decimal(28,10)")).cast("double")
        prior = PRIOR_SITUATION * usual[t]
        sums.append((F.sum(F.col("n")[i]) + prior) / (expected + prior))
    return with_mix.groupBy(*SITUATION).agg(F.array(*sums).alias("ratio"))


def next_pitch_model(pitches: DataFrame, out_dir: str, holdout_year: int | None = None) -> DataFrame:
    """The chance of every pitch type for every pitch of the hold-out season (default the latest), learnt from the seasons before.

    ``pitches`` comes from ``pitch_situations`` and is read several times. The model, two
    tables, is written to ``out_dir`` and read back for the predictions. The types are
    those of the earlier seasons; without any there are no rows. The first season has no
    mixes from before and teaches the situations only if it stands alone.
    """
    spark = pitches.sparkSession
    latest = pitches.agg(F.max("game_year")).first()[0] if holdout_year is None else holdout_year
    train = pitches.filter(F.col("game_year") < latest)
    counts = train.groupBy("pitch_type").count().orderBy("pitch_type").collect()
    if not counts:
        return spark.createDataFrame([], "game_pk long, at_bat_number long, pitch_number long, pitch_type string, probability double")
    usual = {r["pitch_type"]: r["count"] / sum(c["count"] for c in counts) for r in counts}
    first, last = train.agg(F.min("game_year"), F.max("game_year")).first()
    write_table(earlier_mixes(pitches.filter(F.col("game_year") <= latest), usual), os.path.join(out_dir, "pitcher_mixes"))
    mixes = spark.read.parquet(os.path.join(out_dir, "pitcher_mixes"))
    taught = train if first == last else train.filter(F.col("game_year") > first)
    write_table(situation_ratios(taught, mixes, usual), os.path.join(out_dir, "situation_ratios"))
    ratios = spark.read.parquet(os.path.join(out_dir, "situation_ratios"))

    test = pitches.filter(F.col("game_year") == latest).drop("pitch_type")
    known = _matched(_matched(test, mixes, ("pitcher", "game_year")), ratios, SITUATION, "left")
    weights = F.when(F.col("ratio").isNull(), F.col("mix")).otherwise(F.zip_with("mix", "ratio", lambda m, r: m * r))
    scored = known.select(*PITCH_KEY, weights.alias("w")).withColumn("total", F.aggregate("w", F.lit(0.0), lambda a, x: a + x))
    named = F.zip_with(F.array(*[F.lit(t) for t in usual]), F.col("w"), lambda t, w: F.struct(t, w / F.col("total")))
    return scored.select(*PITCH_KEY, F.inline(named).alias("pitch_type", "probability"))
