"""Form, workload, fatigue and team effects on hand-built seasons."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from moundlab.operators import features as FT
from moundlab.operators import form as FO
from moundlab.operators import teams as TE
from tests.rows import pitches


def day(n):
    return dt.date(2024, 5, 1) + dt.timedelta(days=n)


def pa(spark, rows):
    return FT.pitcher_inputs(pitches(spark, [{"events": "single", **r} for r in rows]))


def test_neither_game_of_a_doubleheader_sees_the_day(spark):
    games = [(1, 0, 0.2), (2, 10, 0.4), (3, 10, 0.9), (4, 41, 0.0)]
    rows = [{"game_pk": g, "game_date": day(d), "woba_value": w} for g, d, w in games]
    got = {(r["role"], (r["game_date"] - day(0)).days): r for r in FO.player_form_by_date(pa(spark, rows)).collect()}
    assert len(got) == 6
    for role in ("pitcher", "batter"):
        first, double, last = (got[role, d] for d in (0, 10, 41))
        assert (first["career_pa"], first["career_woba"], first["recent_pa"]) == (0, None, 0)
        assert (double["career_pa"], double["career_woba"], double["recent_pa"]) == (1, 0.2, 1)
        assert (last["career_pa"], last["career_woba"]) == (3, pytest.approx(0.5))
        assert (last["recent_pa"], last["recent_woba"], last["recent_exit_velocity"]) == (0, None, None)


def test_both_games_of_a_doubleheader_log_the_same_load(spark):
    rows = [{"game_pk": g, "game_date": day(d), "pitch_number": i, "release_speed": s} for g, d, n, s in [(1, 0, 20, 90.0), (2, 8, 5, None), (3, 15, 2, 96.0), (4, 15, 3, 94.0)] for i in range(n)]
    got = {r["game_pk"]: tuple(r)[3:] for r in FO.pitcher_workload_log(pitches(spark, rows)).collect()}
    assert got == {1: (20, 90.0, None, 0, 0, None), 2: (5, None, 8, 0, 20, 90.0), 3: (2, 96.0, 7, 5, 25, 90.0), 4: (3, 94.0, 7, 5, 25, 90.0)}


def test_pitch_count_runs_over_a_game_and_counts_unknown_types(spark):
    rows = [{"game_pk": g, "at_bat_number": i // 4, "pitch_number": i % 4, "pitch_type": None if i == 3 else "FF", "release_speed": 95.0 - (i >= 15), "description": "swinging_strike" if i == 16 else None} for g in (1, 2) for i in range(17)]
    got = {r["from_pitch"]: tuple(r)[3:] for r in FO.pitcher_fatigue_by_pitch_count(pitches(spark, rows)).collect()}
    assert got == {1: (28, 95.0, 0.0, 0.0, 0.0), 16: (4, 94.0, 0.5, -1.0, 0.5)}


def test_park_factor_needs_games_on_both_sides(spark):
    games = [("AAA", "BBB", 0.6), ("BBB", "AAA", 0.3), ("CCC", "AAA", 0.3)]
    rows = [{"game_pk": i, "home_team": h, "away_team": a, "woba_value": w} for i, (h, a, w) in enumerate(games)]
    factors = TE.park_factors(pa(spark, rows))
    assert {r["home_team"]: r["park_factor"] for r in factors.collect()} == {"AAA": 2.0, "BBB": 0.5, "CCC": 1.0}
    both = TE.park_adjusted_profiles(pa(spark, rows), factors).collect()
    assert {r["role"] for r in both} == {"pitcher", "batter"}
    for r in both:
        assert (r["pa"], r["woba"], r["park_factor"], r["park_adjusted_woba"]) == (3, pytest.approx(0.4), pytest.approx(3.5 / 3), pytest.approx(0.4))


def test_outlook_covers_pairs_that_never_met(spark):
    rows = [{"pitcher": 1, "pitch_type": t, "woba_value": w} for t, w in [("FF", 0.5), ("FF", 0.3), ("SL", None), ("CU", 0.1)]]
    rows += [{"pitcher": 2, "pitch_type": "FF", "woba_value": 0.8, "inning_topbot": "Bot"}, {"pitcher": 3, "pitch_type": "KN", "inning_topbot": None}]
    rows = [{**r, "at_bat_number": i} for i, r in enumerate(rows)]
    got = {(r["pitcher"], r["batting_team"]): (r["expected_woba"], r["covered_share"]) for r in TE.pitcher_team_outlook(pa(spark, rows)).collect()}
    assert got[1, "BBB"] == (pytest.approx(0.3), 0.75)
    assert got[1, "AAA"] == (pytest.approx(0.8), 0.5)
    assert got[3, "AAA"] == got[3, "BBB"] == (None, 0.0)
    assert len(got) == 6


def test_season_profiles_add_up_to_the_career_profile(spark):
    from moundlab.operators import batters as B

    rows = [{"at_bat_number": i, "game_year": 2020 + i % 3, "pitch_type": "FF", "pitch_name": "Fastball", "launch_speed": 80.0 + i} for i in range(10)]
    rows = FT.batter_inputs(pitches(spark, [{"events": "single", **r} for r in rows]))
    players = spark.createDataFrame([(2, "bat", "pat")], "key_mlbam long, name_last string, name_first string")
    seasons = B.season_batter_profiles(rows, players)
    assert {r["game_year"]: (r["pitches_seen"], r["pitch_type_seen_pct"], r["formatted_name"]) for r in seasons.collect()} == {2020: (4, 100.0, "Bat, Pat"), 2021: (3, 100.0, "Bat, Pat"), 2022: (3, 100.0, "Bat, Pat")}
    one = rows.filter(F.col("game_year") == 2021)
    assert B.season_batter_profiles(one, players).drop("game_year").collect() == B.batter_by_pitch_type(one, players).collect()
