"""Continuous landing of pulls: a current pitch table and a daily pitch-mix table.

Pull files are read with Structured Streaming in arrival (modification time)
order. Each micro-batch is upserted into the current pitch table by
``foreachBatch``. The table is a folder of numbered layers; a pitch's current
version is the latest one in any layer:

1. The batch's rows are written as a new layer, without a shuffle, so a batch costs
   what it holds, however large the table is. Their versions take effect at once, as
   ``current_table`` merges the layers that it reads.
2. The change that it makes to the per-day pitch-type counts is added to them,
   as a new version named by the layer's number.
3. When the layers after the oldest one have grown to three times its size, all are
   merged into one with a single row per pitch, so that every row is rewritten about once.

Structured Streaming's checkpoint replays an unfinished batch with the same
rows and id. A layer's name holds both checkpoint and id, and what a batch has
finished is not done again, so a restart neither loses nor double-counts a
row. Late rows need no watermark: the current table is the state, and any row
of any age is merged into it. ``current_table`` reads the table.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundlab.sources import fs
from moundlab.sources.landing import landed_versions, merge_stored_pitches
from moundlab.sources.schema import PITCH_KEY, PITCH_SCHEMA

#: Size of the later layers, in sizes of the oldest one, at which all are merged.
MERGE_AT = 3


def read_pull_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Pull files under ``source_dir`` as a stream with the declared pitch schema, oldest file first."""
    reader = spark.readStream.schema(PITCH_SCHEMA).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _number(layer: str) -> int:
    return int(layer.split("-")[1])


def _is_merged(path: str) -> bool:
    return os.path.basename(path).startswith("merged-")


def _layers(spark: SparkSession, table_dir: str, before: int | None = None) -> list[str]:
    """Finished layers that make up the table, oldest first; with ``before``, as it was before that layer."""
    found = [d for d in fs.list_dirs(spark, table_dir) if (before is None or _number(d) < before) and fs.committed(spark, os.path.join(table_dir, d))]
    merged = max((d for d in found if d.startswith("merged-")), key=_number, default=None)
    later = sorted((d for d in found if d.startswith("batch-") and (merged is None or _number(d) > _number(merged))), key=_number)
    return [os.path.join(table_dir, d) for d in ([merged] if merged else []) + later]


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current pitch table: one row per pitch, its latest version, with the ``pulls`` that landed it."""
    layers = _layers(spark, table_dir)
    rows = spark.read.parquet(*layers)
    return rows if [_is_merged(path) for path in layers] == [True] else merge_stored_pitches(rows)


class CurrentPitchSink:
    """``foreachBatch`` handler that upserts each batch into the current pitch table."""

    def __init__(self, table_dir: str, checkpoint_dir: str, mix_dir: str | None = None):
        self.table_dir = table_dir
        self.mix_dir = mix_dir
        self.stream = hashlib.sha256(checkpoint_dir.rstrip("/").encode()).hexdigest()[:12]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        names = fs.list_dirs(spark, self.table_dir)
        tag = f"-{self.stream}-{batch_id}"
        name = next((d for d in names if d.endswith(tag)), None) or f"batch-{max(map(_number, names), default=0) + 1:09d}{tag}"
        layer = os.path.join(self.table_dir, name)
        if not fs.committed(spark, layer):
            landed_versions(batch).write.mode("overwrite").parquet(layer)
        if self.mix_dir:
            self._advance_mix(spark, layer, _number(name))
        self._merge_layers(spark)

    def _merge_layers(self, spark: SparkSession) -> None:
        layers = _layers(spark, self.table_dir)
        sizes = [fs.size(spark, path) for path in layers]
        if len(layers) > 1 and sum(sizes[1:]) >= MERGE_AT * sizes[0]:
            merged = os.path.join(self.table_dir, f"merged-{_number(os.path.basename(layers[-1])):09d}")
            merge_stored_pitches(spark.read.parquet(*layers)).write.mode("overwrite").parquet(merged)

    def _mix_change(self, spark: SparkSession, layer: str, number: int) -> DataFrame:
        """What the layer adds to and takes from the counts: its pitches' versions before it and after it."""
        columns = [*PITCH_KEY, "game_date", "pitch_type", "pulled_at", "source_file"]
        new = spark.read.parquet(layer).select(*columns)
        rows = new.withColumn("stored", F.lit(False))
        before = _layers(spark, self.table_dir, number)
        if before:
            stored = spark.read.parquet(*before).select(*columns).join(new.select(*PITCH_KEY), list(PITCH_KEY), "left_semi")
            rows = rows.unionByName(stored.withColumn("stored", F.lit(True)))
        value, version = F.struct("game_date", "pitch_type"), F.struct("pulled_at", "source_file")
        pitches = rows.groupBy(*PITCH_KEY).agg(F.max_by(value, version).alias("now"), F.max_by(value, F.when(F.col("stored"), version)).alias("was"))
        counted = F.array(*[F.struct(F.col(c)["game_date"].alias("game_date"), F.col(c)["pitch_type"].alias("pitch_type"), F.lit(n).alias("delta")) for c, n in (("now", 1), ("was", -1))])
        return pitches.select(F.inline(counted)).filter(F.col("pitch_type").isNotNull())

    def _advance_mix(self, spark: SparkSession, layer: str, number: int) -> None:
        target = os.path.join(self.mix_dir, f"v={number:012d}")
        if fs.committed(spark, target):
            return
        delta = self._mix_change(spark, layer, number)
        earlier = [d for d in fs.list_dirs(spark, self.mix_dir) if d < f"v={number:012d}" and fs.committed(spark, os.path.join(self.mix_dir, d))]
        if earlier:
            base = spark.read.parquet(os.path.join(self.mix_dir, earlier[-1])).select("game_date", "pitch_type", F.col("pitches").alias("delta"))
            delta = base.unionByName(delta)
        counts = delta.groupBy("game_date", "pitch_type").agg(F.sum("delta").cast("long").alias("pitches"))
        counts.filter(F.col("pitches") != 0).write.mode("overwrite").parquet(target)


def _run(stream: DataFrame, sink: CurrentPitchSink, checkpoint_dir: str) -> None:
    query = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()


def stream_pitch_landing(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Land every pull file that has arrived into the current table; return one row per pitch key.

    Run it again when more pulls arrive: the checkpoint makes it resume after
    the last committed batch.
    """
    _run(read_pull_stream(spark, source_dir, max_files_per_trigger), CurrentPitchSink(table_dir, checkpoint_dir), checkpoint_dir)
    return current_table(spark, table_dir).select(*PITCH_KEY, "source_file", "pulled_at")


def latest_mix(spark: SparkSession, mix_dir: str) -> DataFrame:
    """Daily pitch-type counts of the newest committed version, with each type's share of its day."""
    versions = [d for d in fs.list_dirs(spark, mix_dir) if fs.committed(spark, os.path.join(mix_dir, d))]
    if not versions:
        return spark.createDataFrame([], "game_date date, pitch_type string, pitches bigint, share double")
    counts = spark.read.parquet(os.path.join(mix_dir, versions[-1]))
    day = counts.groupBy("game_date").agg(F.sum("pitches").alias("_day"))
    return counts.join(day, "game_date").select("game_date", "pitch_type", "pitches", (F.col("pitches") / F.col("_day")).alias("share"))


def daily_pitch_mix_stream(spark: SparkSession, source_dir: str, work_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-day pitch-type counts of current pitches up to date as pull files arrive.

    A revision moves its pitch from the old (day, type) to the new one, and a
    late row adds to its own day, whatever its age.
    """
    sink = CurrentPitchSink(os.path.join(work_dir, "current_pitches"), checkpoint_dir, os.path.join(work_dir, "daily_mix"))
    _run(read_pull_stream(spark, source_dir, max_files_per_trigger), sink, checkpoint_dir)
    return latest_mix(spark, sink.mix_dir)


def batch_daily_mix(current: DataFrame) -> DataFrame:
    """The same daily mix computed in one batch over a current pitch table."""
    counts = current.filter(F.col("pitch_type").isNotNull()).groupBy("game_date", "pitch_type").agg(F.count(F.lit(1)).alias("pitches"))
    day = counts.groupBy("game_date").agg(F.sum("pitches").alias("_day"))
    return counts.join(day, "game_date").select("game_date", "pitch_type", "pitches", (F.col("pitches") / F.col("_day")).alias("share"))
