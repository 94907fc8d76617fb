"""Landing, scanning, upserts and data checks: round trips, reruns and idempotence."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from moundlab.operators import checks as C
from moundlab.sources.current import dedupe_rows
from moundlab.sources.readers import read_pitches, scan_pulls, scan_typed_pulls
from moundlab.sources.schema import SchemaError
from tests.rows import pitches

T1, T2, T3 = dt.datetime(2024, 6, 1), dt.datetime(2024, 7, 1), dt.datetime(2024, 8, 1)


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _days(spark):
    rows = []
    for d, n in ((dt.date(2024, 5, 1), 3), (dt.date(2024, 5, 2), 2), (dt.date(2024, 6, 9), 1)):
        rows += [{"game_pk": d.toordinal(), "game_date": d, "pitch_number": i + 1, "release_speed": float("nan")} for i in range(n)]
    rows.append(dict(rows[0]))
    return pitches(spark, rows)


def test_missing_declared_column_fails(spark, scratch):
    path = os.path.join(scratch, "short")
    _days(spark).drop("pitch_type").write.parquet(path)
    with pytest.raises(SchemaError):
        read_pitches(spark, path)


def test_scan_fills_missing_columns_and_keeps_repeats(spark, scratch):
    root = os.path.join(scratch, "pulls")
    a = pitches(spark, [{"source_file": "a", "estimated_ba_using_speedangle": 0.5}, {"source_file": "a", "pitch_number": 1}])
    b = pitches(spark, [{"source_file": "b", "pitch_number": 1, "estimated_ba_using_speedangle": 0.25}])
    a.drop("estimated_ba_using_speedangle").write.parquet(os.path.join(root, "a"))
    b.write.parquet(os.path.join(root, "b"))
    scanned = scan_pulls(spark, os.path.join(root, "*"))
    assert scanned.count() == 3
    assert scanned.filter(F.col("source_file") == "a").filter(F.col("estimated_ba_using_speedangle").isNotNull()).count() == 0
    summary = {r["source_file"]: (r["rows"], r["distinct_pitches"]) for r in C.pull_summary(scanned).collect()}
    assert summary == {"a": (2, 1), "b": (1, 1)}


def _pulls(spark):
    first = pitches(spark, [{"pitch_number": 1, "source_file": "p1", "pulled_at": T1, "pitch_type": "FF"}, {"pitch_number": 2, "source_file": "p1", "pulled_at": T1}])
    fix = pitches(spark, [{"pitch_number": 1, "source_file": "fix", "pulled_at": T2, "pitch_type": "SL"}])
    late = pitches(spark, [{"pitch_number": 3, "source_file": "p2", "pulled_at": T3}])
    return first, fix, late


def test_validation_partitions_rows(spark):
    rows = [
        {"description": "ball"},
        {"description": None},
        {"balls": 4, "description": "ball"},
        {"p_throws": "S", "description": "ball"},
        {"pitch_number": 0, "balls": None, "description": "ball"},
    ]
    passing, failing = C.validate_pitches(pitches(spark, rows))
    assert passing.count() + failing.count() == len(rows)
    got = sorted((r["pitch_number"], tuple(r["reasons"])) for r in failing.collect())
    assert got == [(0, ("bad_key", "bad_count")), (2, ("no_description",)), (3, ("bad_count",)), (4, ("bad_hand",))]


def test_dedupe_counts_copies_including_nan(spark):
    rows = [{"pitch_number": 1, "release_speed": float("nan")}] * 3 + [{"pitch_number": 2}]
    out = dedupe_rows(pitches(spark, rows))
    assert sorted((r["pitch_number"], r["copies"]) for r in out.collect()) == [(1, 3), (2, 1)]


def test_duplicate_keys_flag_disagreeing_versions(spark):
    rows = [
        {"pitch_number": 1, "source_file": "a", "release_speed": float("nan")},
        {"pitch_number": 1, "source_file": "b", "pulled_at": T2, "release_speed": float("nan")},
        {"pitch_number": 2, "source_file": "a", "pitch_type": "FF"},
        {"pitch_number": 2, "source_file": "fix", "pitch_type": "SL"},
        {"pitch_number": 3},
    ]
    got = {r["pitch_number"]: (r["rows"], r["versions"], r["differing"]) for r in C.duplicate_pitch_keys(pitches(spark, rows)).collect()}
    assert got == {1: (2, 2, False), 2: (2, 2, True)}


def test_orphan_games(spark):
    schema = "game_pk long, game_date date, game_year long, game_type string, home_team string, away_team string, venue_name string, game_number long, day_night string, status string, updated_at timestamp"
    games = spark.createDataFrame([(1, None, 2024, "R", "A", "B", "P", 1, "D", "Final", T1), (9, None, 2024, "R", "A", "B", "P", 1, "D", "Cancelled", T1)], schema)
    p = pitches(spark, [{"game_pk": 1}, {"game_pk": 5}, {"game_pk": 5, "pitch_number": 9}])
    assert sorted(tuple(r) for r in C.orphan_pitch_games(p, games).collect()) == [(5, "pitches_only", 2), (9, "games_only", 1)]


def test_a_value_moved_to_another_column_is_a_difference(spark):
    rows = pitches(spark, [{"pitch_number": 1, "on_1b": 7}, {"pitch_number": 1, "on_2b": 7}, {"pitch_number": 2}, {"pitch_number": 2}])
    got = {r["pitch_number"]: r["differing"] for r in C.duplicate_pitch_keys(rows).collect()}
    assert got == {1: True, 2: False}


def test_pulls_of_differing_types_read_as_declared(spark, scratch):
    row = {"game_pk": 2**53 + 1, "release_speed": 93.40000000000001, "on_1b": None, "zone": 5, "des": " 007 "}
    plain = pitches(spark, [{**row, "source_file": "a"}])
    as_text = pitches(spark, [{**row, "source_file": "b", "launch_speed": float("nan")}]).withColumns({c: F.col(c).cast("string") for c in ("game_pk", "game_date", "on_1b", "release_speed", "launch_speed")})
    as_numbers = pitches(spark, [{**row, "source_file": "c"}]).withColumns({"zone": F.col("zone").cast("double"), "on_1b": F.lit(float("nan")), "balls": F.col("balls").cast("int")}).drop("woba_value")
    for name, pull in (("a", plain), ("b", as_text), ("c", as_numbers), ("d", plain)):
        pull.write.parquet(os.path.join(scratch, name))
    got = scan_typed_pulls(spark, scratch)
    assert got.schema.simpleString() == plain.schema.simpleString()
    assert [r["source_file"] for r in got.orderBy("source_file").collect()] == ["a", "a", "b", "c"]
    assert got.drop("source_file").distinct().collect() == plain.drop("source_file").collect()


@pytest.mark.parametrize(("column", "value"), [("zone", "5.5"), ("zone", "five"), ("zone", 5.5), ("zone", 1e30), ("release_speed", "fast"), ("game_date", "2024-13-01"), ("game_pk", "99999999999999999999")])
def test_a_value_that_does_not_fit_fails_the_read(spark, scratch, column, value):
    pitches(spark, [{}]).withColumn(column, F.lit(value)).write.parquet(os.path.join(scratch, "pull"))
    with pytest.raises(Exception, match="does not fit"):
        scan_typed_pulls(spark, scratch).collect()
