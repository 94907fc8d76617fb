"""Plate-appearance rows are found once per query, from nearly empty rows where a pitch ends none."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from moundlab.operators.features import current_pa_endings
from moundlab.plans import from_files, inputs
from tests.rows import pitches

SHARED = ["interaction_features", "matchup", "pressure_trends", "velocity_vs_contact"]


@pytest.mark.parametrize("name", SHARED)
def test_summaries_share_one_read_of_the_pulls(spark, data_root, monkeypatch, name):
    reads, read = [], inputs.raw_pitches
    monkeypatch.setattr(inputs, "raw_pitches", lambda *a: reads.append(a) or read(*a))
    getattr(from_files, name)(spark, os.path.join(data_root, "sf0.001"))
    assert len(reads) == 1


def test_pa_endings_follow_the_current_version(spark):
    t = [dt.datetime(2024, 6, d) for d in (1, 2)]
    rows = [{"pitch_number": n, "pitcher": 1, "batter": 2, "events": events, "source_file": f"p{i}", "pulled_at": t[i]}
            for n, versions in ((1, ("single", None)), (2, (None, "walk")), (3, ("double", "triple")), (4, (None, None)))
            for i, events in enumerate(versions)]
    found = current_pa_endings(pitches(spark, rows)).select("pitch_number", "events", "source_file").collect()
    assert sorted(map(tuple, found)) == [(2, "walk", "p1"), (3, "triple", "p1")]
