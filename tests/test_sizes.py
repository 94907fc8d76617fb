"""Work per task and rows moved do not grow with the pitch table."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np

from moundlab.llm import jaccard
from moundlab.operators import checks, models
from moundlab.plans import inputs
from moundlab.sources import current
from tests.rows import pitches


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _pulled_twice(spark):
    t = [dt.datetime(2024, 6, d) for d in (1, 2)]
    events = [(None, None), ("single", None), (None, "walk"), ("double", "triple")]
    return pitches(spark, [{"at_bat_number": a, "pitch_number": n, "events": e[i], "source_file": f"p{i}", "pulled_at": t[i], "release_speed": 90.0 + n}
                           for a in (1, 2, 3) for n, e in enumerate(events[: a + 1], 1) for i in (0, 1)])


def test_partitions_grow_with_the_rows(spark, monkeypatch):
    rows = _pulled_twice(spark)
    monkeypatch.setattr(current, "PARTITION_ROWS", 2)
    assert current.dealt(rows, "game_pk").rdd.getNumPartitions() == 8 + rows.count() // 2
    plan = _plan(checks.duplicate_pitch_keys(rows))
    assert plan.count("Exchange hashpartitioning") == 1 and f", {8 + rows.count() // 2}), REPARTITION_BY_NUM" in plan


def test_training_rows_from_event_pitches_equal_those_from_all(spark):
    raw = _pulled_twice(spark)
    thin, whole = inputs.event_pitches(raw), current.current_pitches(raw)
    assert thin.count() == whole.count()
    assert thin.where("events is null and release_speed is not null").isEmpty()
    rows = [sorted(map(str, models.training_table(df, "2025-01-01").collect())) for df in (thin, whole)]
    assert rows[0] == rows[1] and len(rows[0]) == 2
    assert "WindowGroupLimit" not in _plan(thin).split("Exchange hashpartitioning")[1]


def test_last_pitches_are_found_in_partitions_that_grow_with_the_rows(spark, monkeypatch):
    rows = _pulled_twice(spark)
    monkeypatch.setattr(current, "PARTITION_ROWS", 2)
    plan = _plan(models.pa_last_rows(rows))
    assert plan.count("Exchange hashpartitioning") == 1 and f", {8 + rows.count() // 2}), REPARTITION_BY_NUM" in plan
    assert "WindowGroupLimit" not in plan.split("Exchange hashpartitioning")[1]


def test_forests_read_partitions_that_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(current, "PARTITION_ROWS", 2)
    assert models.in_fixed_order(spark.range(20), "id").rdd.getNumPartitions() == 8 + 20 // 2


def test_index_entries_leave_two_bytes_empty():
    found = jaccard.entries(np.unique(np.random.RandomState(1).randint(0, 2**62, 300).astype(np.uint64)), jaccard.bands())
    assert len(found) and int(found.max()) < 2**48


def test_similar_sets_share_one_of_few_index_entries():
    rng = np.random.RandomState(2)
    for percent in (80, 90):
        limits = jaccard.bands(percent)
        for size in [*range(10, 60), 100, 127, 128, 140, 500, 513, 1000]:
            pool = np.unique(rng.randint(0, 2**62, 2 * size).astype(np.uint64))
            pool = pool[rng.permutation(len(pool))]
            sets = [np.sort(pool[:size]), np.sort(pool[size * (100 - percent) // 100 : size]), np.sort(pool[: size * 100 // percent])]
            found = [jaccard.entries(s, limits, percent) for s in sets]
            assert len(np.intersect1d(found[0], found[1])) and len(np.intersect1d(found[0], found[2]))
            assert len(found[0]) <= 2 * (size * (100 - percent) // percent + 1)
