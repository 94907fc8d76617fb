"""The standard inputs of the profile jobs, read from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundlab.operators.features import batter_inputs, current_pa_endings, pitcher_inputs
from moundlab.session import run_dir
from moundlab.sources.current import current_pitches, dealt, latest_per_key
from moundlab.sources.readers import read_games, read_pitches, read_players, table_path, write_table
from moundlab.sources.schema import PA_KEY, PITCH_KEY, PITCH_SCHEMA, nan_to_null


def raw_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_pitches(spark, table_path(data_dir, "pitches"))


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every pitch, NaN as null."""
    return current_pitches(raw_pitches(spark, data_dir))


def pitches_by_pa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw pitch rows, those of a plate appearance together.

    Finding current versions and looking at the pitch before then need no further shuffle.
    """
    return dealt(raw_pitches(spark, data_dir), *PA_KEY)


def players(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_players(spark, table_path(data_dir, "players"))


def games(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_games(spark, table_path(data_dir, "games"))


def pitcher_pa(spark: SparkSession, data_dir: str) -> DataFrame:
    return pitcher_inputs(current_pa_endings(raw_pitches(spark, data_dir)))


def batter_pa(spark: SparkSession, data_dir: str) -> DataFrame:
    return batter_inputs(current_pa_endings(raw_pitches(spark, data_dir)))


#: What outcome models need of a pitch: no play text and no names.
MODEL_COLUMNS = tuple(f.name for f in PITCH_SCHEMA.fields if f.name not in ("des", "player_name", "pitch_name", "source_file", "pulled_at", "game_type", "home_team", "away_team", "inning_topbot"))


def model_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current pitches with ``MODEL_COLUMNS``, stored once: labels, situations, histories and cutoffs are all derived from them.

    Only pitches with an event have values besides their key and date: no label,
    situation or history reads the others.
    """
    return stored(event_pitches(raw_pitches(spark, data_dir)))


def event_pitches(pitches: DataFrame) -> DataFrame:
    """``MODEL_COLUMNS`` of all current pitches from raw rows, null besides key and date where a pitch has no event.

    The values travel as one column, which is null for most rows, so that rows are short
    when they are shuffled and sorted.
    """
    always = [*PITCH_KEY, "game_date", "game_year"]
    values = F.when(F.col("events").isNotNull(), F.struct(*[c for c in MODEL_COLUMNS if c not in always]))
    rows = pitches.select(*always, "pulled_at", "source_file", values.alias("values"))
    return nan_to_null(latest_per_key(dealt(rows, *PA_KEY)).select(*always, "values.*")).select(*MODEL_COLUMNS)


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and written as a table into the session's shared folder.

    For an input that a plan reads more than once: a summary aggregates the
    same plate-appearance rows per pitch type and overall, and reports read a
    profile in several joins and unions. Without it Spark plans each read from
    the raw pulls, repeating the current-version shuffle; with it each read
    scans the columns it needs of the stored rows. A lost executor does not lose them.
    """
    path = run_dir(df.sparkSession, "stored")
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
