"""Reading the input tables and the processed tables, and writing tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundlab.sources.fs import list_dirs
from moundlab.sources.schema import GAME_SCHEMA, PITCH_SCHEMA, PLAYER_SCHEMA, conform, fitted, nan_to_null


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_pitches(spark: SparkSession, path: str, missing: str = "error") -> DataFrame:
    """Read raw pitch rows and conform them to the declared pitch schema.

    A declared column absent from the files raises (``missing="error"``) or
    reads as null (``missing="null"``); columns outside the schema pass through.
    """
    return conform(spark.read.parquet(path), PITCH_SCHEMA, missing=missing)


def scan_pulls(spark: SparkSession, path: str) -> DataFrame:
    """Read every landed pull under ``path`` as one pitch table.

    The declared schema is handed to the Parquet reader, so files are united by
    column name and a pull that lacks a column reads nulls in it. Every row is
    kept, repeats included, with its ``source_file``.
    """
    return spark.read.schema(PITCH_SCHEMA).option("pathGlobFilter", "*.parquet").parquet(path)


def scan_typed_pulls(spark: SparkSession, path: str) -> DataFrame:
    """Read pulls whose column types differ as one table of the declared types, NaN as null.

    Every folder under ``path`` is a pull, or several with equal types. Each is read in
    the types that it was stored with, because a Parquet reader that is given others
    fails or cuts values, and then cast strictly: a value that does not fit its declared
    type fails the job instead of turning into null. A pull without a declared column
    reads nulls in it. Pulls of equal types are read together.
    """
    alike: dict[str, list[str]] = {}
    for name in list_dirs(spark, path):
        pull = os.path.join(path, name)
        alike.setdefault(spark.read.parquet(pull).schema.json(), []).append(pull)
    out = spark.createDataFrame([], PITCH_SCHEMA)
    for pulls in alike.values():
        df = spark.read.parquet(*pulls)
        stored = {f.name: f.dataType for f in df.schema.fields}
        columns = [fitted(F.col(f.name), stored[f.name], f.dataType) if f.name in stored else F.lit(None).cast(f.dataType) for f in PITCH_SCHEMA.fields]
        out = out.unionByName(df.select(*[c.alias(f.name) for c, f in zip(columns, PITCH_SCHEMA.fields)]))
    return nan_to_null(out)


def read_games(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), GAME_SCHEMA)


def read_players(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), PLAYER_SCHEMA)


PROCESSED_TABLES = (
    "pitch_level_enhanced",
    "pitcher_profile_by_pitch_type",
    "pitcher_overall_summary",
    "batter_by_pitch_type_profiles",
    "batter_vs_pitcher_handedness",
    "batter_overall_summary",
)


def load_tables(spark: SparkSession, out_dir: str, names=PROCESSED_TABLES) -> dict[str, DataFrame]:
    """Open processed tables by name; a missing table is an error."""
    tables = {}
    for name in names:
        path = os.path.join(out_dir, name)
        if not os.path.exists(path) and not _exists_on_fs(spark, path):
            raise FileNotFoundError(f"processed table {name!r} not found under {out_dir}")
        tables[name] = spark.read.parquet(path)
    return tables


def _exists_on_fs(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def write_table(df: DataFrame, path: str, partition_by=(), sort_within=()) -> None:
    """Overwrite the Parquet table at ``path``."""
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
