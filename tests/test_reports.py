"""Report tables on small hand-made profiles."""

from __future__ import annotations

import pytest
from moundlab.plans.reports import velocity_matrix


def test_velocity_matrix_keeps_names_that_differ_in_case(spark):
    rows = [("Arm, Pat", "Slider", 80.0, 5), ("Arm, Pat", "slider", 82.0, 5), ("Bow, Kim", "odd `name`", 90.0, 3), ("Bow, Kim", None, 70.0, 1)]
    by_type = spark.createDataFrame(rows, "player_name string, pitch_name string, release_speed_mean double, total_pitches long")
    got = {(r["player_name"], r["pitch_name"]): r["avg_velocity"] for r in velocity_matrix(by_type).collect()}
    names = ("Slider", "slider", "odd `name`")
    assert got == {(p, n): 0.0 for p in ("Arm, Pat", "Bow, Kim") for n in names} | {(p, n): v for p, n, v, _ in rows if n}
    assert velocity_matrix(by_type.limit(0)).count() == 0
