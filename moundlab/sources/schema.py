"""Declared schemas of the input tables and the rules that conform raw files to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Identity of one pitch.
PITCH_KEY = ("game_pk", "at_bat_number", "pitch_number")

# Identity of one plate appearance.
PA_KEY = ("game_pk", "at_bat_number")

_L, _D, _S = T.LongType(), T.DoubleType(), T.StringType()

PITCH_SCHEMA = T.StructType(
    [
        T.StructField("game_pk", _L),
        T.StructField("game_date", T.DateType()),
        T.StructField("game_year", _L),
        T.StructField("game_type", _S),
        T.StructField("home_team", _S),
        T.StructField("away_team", _S),
        T.StructField("at_bat_number", _L),
        T.StructField("pitch_number", _L),
        T.StructField("pitcher", _L),
        T.StructField("batter", _L),
        T.StructField("player_name", _S),
        T.StructField("p_throws", _S),
        T.StructField("stand", _S),
        T.StructField("pitch_type", _S),
        T.StructField("pitch_name", _S),
        T.StructField("description", _S),
        T.StructField("events", _S),
        T.StructField("des", _S),
        T.StructField("balls", _L),
        T.StructField("strikes", _L),
        T.StructField("outs_when_up", _L),
        T.StructField("inning", _L),
        T.StructField("inning_topbot", _S),
        T.StructField("on_1b", _L),
        T.StructField("on_2b", _L),
        T.StructField("on_3b", _L),
        T.StructField("post_home_score", _L),
        T.StructField("post_away_score", _L),
        T.StructField("release_speed", _D),
        T.StructField("release_spin_rate", _D),
        T.StructField("pfx_x", _D),
        T.StructField("pfx_z", _D),
        T.StructField("plate_x", _D),
        T.StructField("plate_z", _D),
        T.StructField("sz_top", _D),
        T.StructField("sz_bot", _D),
        T.StructField("zone", _L),
        T.StructField("launch_speed", _D),
        T.StructField("launch_angle", _D),
        T.StructField("estimated_ba_using_speedangle", _D),
        T.StructField("estimated_woba_using_speedangle", _D),
        T.StructField("woba_value", _D),
        T.StructField("source_file", _S),
        T.StructField("pulled_at", T.TimestampType()),
    ]
)

GAME_SCHEMA = T.StructType(
    [
        T.StructField("game_pk", _L),
        T.StructField("game_date", T.DateType()),
        T.StructField("game_year", _L),
        T.StructField("game_type", _S),
        T.StructField("home_team", _S),
        T.StructField("away_team", _S),
        T.StructField("venue_name", _S),
        T.StructField("game_number", _L),
        T.StructField("day_night", _S),
        T.StructField("status", _S),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

PLAYER_SCHEMA = T.StructType(
    [
        T.StructField("key_mlbam", _L),
        T.StructField("key_person", _S),
        T.StructField("key_fangraphs", _L),
        T.StructField("key_bbref", _S),
        T.StructField("name_last", _S),
        T.StructField("name_first", _S),
        T.StructField("mlb_played_first", _L),
        T.StructField("mlb_played_last", _L),
    ]
)


class SchemaError(ValueError):
    """Raised when an input lacks a declared column."""


def conform(df: DataFrame, schema: T.StructType, missing: str = "error") -> DataFrame:
    """Cast declared columns to their declared types, keeping extra columns after them.

    ``missing="error"`` raises on an absent declared column; ``missing="null"``
    adds it as a typed null column instead.
    """
    present = set(df.columns)
    absent = [f.name for f in schema.fields if f.name not in present]
    if absent and missing == "error":
        raise SchemaError(f"missing declared columns: {', '.join(absent)}")
    declared = []
    for f in schema.fields:
        if f.name in present:
            c = F.col(f.name)
            declared.append(c if df.schema[f.name].dataType == f.dataType else c.cast(f.dataType).alias(f.name))
        else:
            declared.append(F.lit(None).cast(f.dataType).alias(f.name))
    names = {f.name for f in schema.fields}
    extra = [F.col(c) for c in df.columns if c not in names]
    return df.select(*declared, *extra)


def fitted(c: Column, stored: T.DataType, declared: T.DataType) -> Column:
    """``c``, stored as one type, read as its declared type; a value that would not survive the change raises.

    Text and floating-point numbers may hold integers, NaN stands for a missing value,
    and dates and numbers may be written as text.
    """
    if stored == declared:
        return c
    if isinstance(stored, (T.DoubleType, T.FloatType)):
        c = F.nanvl(c, F.lit(None).cast(stored))
    if isinstance(declared, T.LongType) and isinstance(stored, T.StringType):
        exact = F.when(F.upper(F.trim(c)) != "NAN", c).try_cast("decimal(38,10)")
        read = exact.try_cast(declared)
        fits = (read == exact) | (F.upper(F.trim(c)) == "NAN")
    elif isinstance(declared, T.LongType):
        read = c.try_cast(declared)
        fits = read.cast(stored) == c
    else:
        read = c.try_cast(declared)
        fits = read.isNotNull()
    problem = F.concat(F.lit(f"does not fit {declared.simpleString()}: "), c.cast("string"))
    return F.when(c.isNull() | fits, read).otherwise(F.raise_error(problem).cast(declared))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Treat NaN as a missing value in every floating-point column."""
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    if not floats:
        return df
    return df.select(
        *[F.nanvl(F.col(c), F.lit(None).cast(df.schema[c].dataType)).alias(c) if c in floats else F.col(c) for c in df.columns]
    )
