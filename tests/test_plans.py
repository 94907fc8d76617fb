"""Physical plans: no Python in the hot path, pruned scans, windows partitioned by their keys."""

from __future__ import annotations

import os

import pytest

from moundlab.operators.features import enrich_pitches
from moundlab.plans import from_files


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize(
    "name",
    ["pitcher_by_pitch_type", "pitcher_overall_summary", "batter_by_pitch_type", "batter_count_features", "previous_pitch", "velocity_distribution", "duplicate_pitch_keys"],
)
def test_no_python_udfs(spark, sf0001, name):
    plan = _plan(getattr(from_files, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_profile_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(from_files.pitcher_by_pitch_type(spark, sf0001))
    assert "des:" not in plan and "home_team" not in plan


def test_count_features_take_one_aggregation_and_no_pivot(spark, sf0001):
    plan = _plan(from_files.batter_count_features(spark, sf0001))
    assert "Pivot" not in plan and "SortMergeJoin" not in plan


def test_windows_are_partitioned(spark, sf0001):
    for name in ("previous_pitch", "pa_endings"):
        plan = _plan(getattr(from_files, name)(spark, sf0001))
        assert "SinglePartition" not in plan


def test_current_versions_and_previous_pitches_share_one_shuffle(spark, sf0001):
    for name in ("previous_pitch", "pitch_level_enhanced"):
        assert _plan(getattr(from_files, name)(spark, sf0001)).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("name", ["build_pitcher_profiles", "all_reports", "table_summary"])
def test_whole_jobs_shuffle_pitches_once(spark, sf0001, monkeypatch, name):
    class Built(Exception):
        pass

    def build(current, out_dir):
        raise Built(_plan(enrich_pitches(current)))

    monkeypatch.setattr(from_files.J, "build_pitcher_profiles", build)
    with pytest.raises(Built) as built:
        getattr(from_files, name)(spark, sf0001)
    assert str(built.value).count("Exchange hashpartitioning") == 1


def test_rebuild_merges_and_enriches_in_one_shuffle(spark, sf0001, monkeypatch):
    class Written(Exception):
        pass

    def write(df, *args, **options):
        raise Written(_plan(df))

    monkeypatch.setattr(from_files.J, "write_table", write)
    with pytest.raises(Written) as written:
        from_files.rebuild_all_outputs(spark, sf0001)
    assert "prev_pitch_type" in str(written.value)
    assert str(written.value).count("Exchange hashpartitioning") == 1
