"""Row-level features on hand-built pitches: thresholds, null logic and sequences."""

from __future__ import annotations

from pyspark.sql import functions as F

from moundlab.operators import features as FT
from moundlab.sources.current import current_pitches
from tests.rows import pitches


def _flags(df, cols, order="pitch_number"):
    return [tuple(r[c] for c in cols) for r in df.orderBy(order).collect()]


def test_zone_edges(spark):
    df = pitches(
        spark,
        [
            {"plate_x": 0.83, "plate_z": 1.5, "sz_bot": 1.5, "sz_top": 3.5},
            {"plate_x": -0.83, "plate_z": 3.5, "sz_bot": 1.5, "sz_top": 3.5},
            {"plate_x": 0.831, "plate_z": 2.0, "sz_bot": 1.5, "sz_top": 3.5},
        ],
    )
    assert _flags(FT.pitch_result_flags(df), ["in_zone"]) == [(True,), (True,), (False,)]


def test_untracked_location_is_unknown_and_chase_follows_three_valued_logic(spark):
    df = pitches(spark, [{"description": "foul"}, {"description": "ball"}])
    out = _flags(FT.pitch_result_flags(df), ["in_zone", "is_chase"])
    assert out == [(None, None), (None, False)]


def test_null_description_clears_result_flags(spark):
    df = FT.batter_swing_contact_flags(FT.pitch_result_flags(pitches(spark, [{"description": None, "events": "single"}])))
    row = df.first()
    for c in ("is_strike", "is_whiff", "is_contact", "is_called_strike", "swung_at", "swung_and_missed", "made_contact"):
        assert row[c] is False, c


def test_foul_tip_sets(spark):
    df = pitches(spark, [{"description": "foul_tip", "plate_x": 2.0, "plate_z": 2.0, "sz_bot": 1.5, "sz_top": 3.5, "events": "strikeout"}])
    row = FT.batter_swing_contact_flags(FT.pitch_result_flags(df)).first()
    assert row["is_contact"] and row["swung_at"] and row["made_contact"]
    assert not row["is_strike"] and not row["is_chase"]


def test_barrel_edges(spark):
    rows = [{"launch_speed": s, "launch_angle": a} for s, a in [(98.0, 26.0), (98.0, 30.0), (97.9, 28.0), (110.0, 31.0)]]
    assert _flags(FT.pitch_result_flags(pitches(spark, rows)), ["is_barrel"]) == [(True,), (True,), (False,), (False,)]


def test_batted_ball_types_overlap(spark):
    rows = [{"launch_angle": a, "events": "single"} for a in (10.0, 25.0, 51.0)]
    out = _flags(FT.batter_swing_contact_flags(pitches(spark, rows)), ["is_ground_ball", "is_line_drive", "is_fly_ball", "is_popup"])
    assert out == [(True, True, False, False), (False, True, False, False), (False, False, True, True)]


def test_contact_strength(spark):
    rows = [{"launch_speed": s, "events": "single"} for s in (0.0, 80.0, 95.0)]
    out = _flags(FT.batter_swing_contact_flags(pitches(spark, rows)), ["is_soft_contact", "is_hard_contact"])
    assert out == [(False, False), (True, False), (False, True)]


def test_scoring_position_and_leverage(spark):
    rows = [
        {"on_1b": 10, "inning": 7, "post_home_score": 3, "post_away_score": 0},
        {"on_2b": 10, "inning": 7, "post_home_score": 4, "post_away_score": 0},
        {"on_3b": 10, "inning": 6, "post_home_score": 0, "post_away_score": 0},
    ]
    out = _flags(FT.count_base_state(pitches(spark, rows)), ["risp", "high_leverage", "runners_on"])
    assert out == [(False, True, 1), (True, False, 1), (True, False, 1)]


def test_count_state_keeps_impossible_counts(spark):
    df = FT.count_base_state(pitches(spark, [{"balls": 4, "strikes": 1}, {"balls": 1, "strikes": 2}]))
    assert _flags(df, ["count_state", "is_ahead_count", "is_behind_count", "is_even_count"]) == [("4-1", False, True, False), ("1-2", True, False, False)]


def test_previous_pitch_follows_pitch_number_in_shuffled_input(spark):
    rows = [
        {"game_pk": 1, "at_bat_number": 2, "pitch_number": 2, "pitch_type": "SL", "description": "ball"},
        {"game_pk": 1, "at_bat_number": 1, "pitch_number": 3, "pitch_type": "CH", "description": "foul"},
        {"game_pk": 1, "at_bat_number": 1, "pitch_number": 1, "pitch_type": "FF", "description": "called_strike"},
        {"game_pk": 1, "at_bat_number": 2, "pitch_number": 1, "pitch_type": "FF", "description": None},
        {"game_pk": 1, "at_bat_number": 1, "pitch_number": 2, "pitch_type": "FF", "description": "ball"},
    ]
    df = FT.previous_pitch(pitches(spark, rows)).repartition(3)
    got = {(r["at_bat_number"], r["pitch_number"]): (r["prev_pitch_type"], r["prev_pitch_result"], r["prev_strike"]) for r in df.collect()}
    assert got[(1, 1)] == (None, None, None)
    assert got[(1, 2)] == ("FF", "called_strike", True)
    assert got[(1, 3)] == ("FF", "ball", False)
    assert got[(2, 1)] == (None, None, None)
    assert got[(2, 2)] == ("FF", None, False)


def test_previous_pitch_is_null_when_earlier_pitches_are_missing(spark):
    df = FT.previous_pitch(pitches(spark, [{"pitch_number": 3, "pitch_type": "FF", "description": "ball"}]))
    row = df.first()
    assert (row["prev_pitch_type"], row["prev_pitch_result"], row["prev_strike"]) == (None, None, None)


def test_event_filter(spark):
    rows = [
        {"events": "field_out"},
        {"events": None},
        {"events": "single", "batter": None},
        {"events": "single"},
        {"events": "Single"},
        {"events": "walk", "pitcher": None},
    ]
    assert FT.pa_endings(pitches(spark, rows)).count() == 1


def test_current_version_latest_pull_then_greatest_name(spark):
    import datetime as dt

    t1, t2 = dt.datetime(2024, 6, 1), dt.datetime(2024, 7, 1)
    rows = [
        {"pitch_number": 1, "source_file": "a", "pulled_at": t1, "pitch_type": "FF"},
        {"pitch_number": 1, "source_file": "b", "pulled_at": t2, "pitch_type": "SL"},
        {"pitch_number": 1, "source_file": "c", "pulled_at": t2, "pitch_type": "CH"},
        {"pitch_number": 1, "source_file": "c", "pulled_at": t2, "pitch_type": "CH"},
        {"pitch_number": 2, "source_file": "a", "pulled_at": t1, "release_speed": float("nan")},
    ]
    cur = current_pitches(pitches(spark, rows))
    got = {r["pitch_number"]: (r["source_file"], r["pitch_type"], r["release_speed"]) for r in cur.collect()}
    assert got == {1: ("c", "CH", None), 2: ("a", None, None)}


def test_features_keep_row_count(spark):
    rows = [{"pitch_number": i, "description": "ball"} for i in range(1, 8)]
    df = pitches(spark, rows)
    assert FT.enrich_pitches(df).count() == df.count()
    assert FT.enrich_pitches(df).filter(F.col("prev_strike").isNull()).count() == 1
