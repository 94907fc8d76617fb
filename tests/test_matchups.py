"""Matchups and paired reports on small hand-made profile tables."""

from __future__ import annotations

import numpy as np
import pytest

from moundlab.operators import matchups as MU
from moundlab.plans import reports as R
from tests.rows import pitches


def pitcher_overall(spark):
    rows = [(1, "Arm, Pat", 100, 95.0, 0.4, 0.5, 0.3, 0.1), (1, "Arm, Patrick", 20, 80.0, 0.1, 0.1, 0.9, 0.9), (2, "Bow, Kim", 50, 90.0, None, 0.2, 0.25, 0.05), (3, None, 9, 88.0, 0.2, 0.2, 0.2, 0.2)]
    return spark.createDataFrame(rows, "pitcher long, player_name string, total_pitches long, avg_velocity double, usage_weighted_stuff double, usage_weighted_command double, overall_woba_against double, barrel_rate_against double")


def batter_overall(spark):
    rows = [(7, "Cap, Lou", 0.35, 0.2, 0.8, 0.6, 0.5), (8, "Dot, Sam", 0.3, 0.4, 0.7, 0.5, None), (9, None, 0.1, 0.1, 0.1, 0.1, 0.1)]
    return spark.createDataFrame(rows, "batter long, formatted_name string, overall_woba double, chase_rate double, weighted_contact_rate double, discipline_score double, power_score double")


def test_matchup_sets_every_found_pitcher_against_every_found_batter(spark):
    found = MU.matchup(pitcher_overall(spark), batter_overall(spark), "Arm, Pat", "Cap|Dot")
    assert sorted((r["player_name"], r["formatted_name"], r["avg_velocity"], r["overall_woba"]) for r in found.collect()) == [
        ("Arm, Pat", "Cap, Lou", 95.0, 0.35), ("Arm, Pat", "Dot, Sam", 95.0, 0.3), ("Arm, Patrick", "Cap, Lou", 80.0, 0.35), ("Arm, Patrick", "Dot, Sam", 80.0, 0.3)
    ]
    assert MU.matchup(pitcher_overall(spark), batter_overall(spark), "arm", "Cap").count() == 0


def test_pitch_type_matchup_needs_both_on_the_same_type(spark):
    p = spark.createDataFrame([(1, "Arm, Pat", t, n, 50.0, 0.3, 0.2, 90.0) for t, n in (("FF", "Fastball"), ("SL", "Slider"))], "pitcher long, player_name string, pitch_type string, pitch_name string, pitch_type_percentage double, csw_rate double, stuff_score double, release_speed_mean double")
    b = spark.createDataFrame([(7, "Cap, Lou", t, n, 12, 0.2, 88.0, 0.1) for t, n in (("FF", "Fastball"), ("SL", "Sweeper"), ("CU", "Curve"))], "batter long, formatted_name string, pitch_type string, pitch_name string, pitches_seen long, whiff_rate double, avg_exit_velocity double, barrel_rate double")
    assert [(r["pitch_type"], r["pitches_seen"]) for r in MU.pitch_type_matchup(p, b, "Arm", "Cap").collect()] == [("FF", 12)]
    assert MU.pitch_type_matchup(p, b, "Arm", "Cap", pitch="SL").count() == 0


def test_interactions_use_the_main_spelling_of_a_pitcher(spark):
    met = pitches(spark, [{"pitcher": p, "batter": b, "at_bat_number": i} for i, (p, b) in enumerate([(1, 7), (1, 7), (2, 8), (5, 7)])])
    got = {(r["pitcher"], r["batter"]): tuple(r)[2:] for r in MU.interaction_features(met, pitcher_overall(spark), batter_overall(spark)).collect()}
    assert got[1, 7] == (2, pytest.approx(95.0 * 0.2), pytest.approx(0.4 * 0.4), pytest.approx(0.5 * 0.2), pytest.approx(0.9 * 0.5))
    assert got[2, 8] == (1, pytest.approx(27.0), None, pytest.approx(0.08), None)
    assert got[5, 7] == (1, None, None, None, None)


def test_similar_pitches_share_hand_and_type_and_lie_within_every_limit(spark):
    profiles = [(1, "R", "FF", 95.0, 0.5, 1.0), (2, "R", "FF", 96.0, 0.75, 0.75), (3, "R", "FF", 96.01, 0.5, 1.0), (4, "L", "FF", 95.0, 0.5, 1.0), (5, "R", "SL", 95.0, 0.5, 1.0), (6, "R", "FF", 95.0, 0.5, None)]
    df = spark.createDataFrame(profiles, "pitcher long, p_throws string, pitch_type string, release_speed double, pfx_x double, pfx_z double")
    pairs = {(r["pitcher"], r["like"]) for r in MU.similar_pitches(df).collect()}
    assert pairs == {(1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (3, 2), (3, 3), (4, 4), (5, 5)}
    assert MU.similar_pitches(df).count() == len(pairs)


def test_velocity_vs_contact_pairs_each_sampled_row_once(spark):
    pairs = R.velocity_vs_contact(pitcher_overall(spark), batter_overall(spark), n=3, seed=4).collect()
    assert sorted(r["pair"] for r in pairs) == [1, 2, 3]
    assert {r["batter"] for r in pairs} == {7, 8, 9}
    assert len({(r["pitcher"], r["player_name"]) for r in pairs}) == 3
    assert pairs == R.velocity_vs_contact(pitcher_overall(spark), batter_overall(spark), n=3, seed=4).collect()


def test_count_performance_describes_the_lowest_batter_ids(spark):
    rng = np.random.RandomState(3)
    woba = rng.rand(30, 4).round(3)
    woba[0] = 9.0
    rows = [(i, f"b{i}", *map(float, w)) for i, w in enumerate(woba)]
    df = spark.createDataFrame(rows, "batter long, formatted_name string, woba_0_0 double, woba_2_0 double, woba_0_2 double, woba_3_1 double").repartition(4)
    got = {r["count"]: r for r in R.count_performance(df).collect()}
    for k, c in enumerate(("0-0", "2-0", "0-2", "3-1")):
        x = woba[:20, k]
        q1, median, q3 = np.percentile(x, [25, 50, 75])
        inside = x[(x >= q1 - 1.5 * (q3 - q1)) & (x <= q3 + 1.5 * (q3 - q1))]
        assert (got[c]["n"], got[c]["outliers"]) == (20, 20 - len(inside))
        assert [got[c][s] for s in ("q1", "median", "q3", "whisker_low", "whisker_high")] == pytest.approx([q1, median, q3, inside.min(), inside.max()])


def test_pressure_trends_fit_a_line_per_role(spark):
    x, y = np.array([0.1, 0.2, 0.4, 0.7]), np.array([0.3, 0.35, 0.3, 0.5])
    p = spark.createDataFrame([(i, f"p{i}", float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))], "pitcher long, player_name string, pct_high_leverage double, overall_woba_against double")
    b = spark.createDataFrame([(i, f"b{i}", float(a), float(-b)) for i, (a, b) in enumerate(zip(x, y))], "batter long, formatted_name string, high_leverage_rate double, overall_woba double")
    slope, intercept = np.polyfit(x, y, 1)
    for r in R.pressure_trends(p, b).collect():
        sign = 1 if r["role"] == "pitcher" else -1
        assert (r["slope"], r["intercept"], r["fitted"]) == (pytest.approx(sign * slope), pytest.approx(sign * intercept), pytest.approx(sign * (intercept + slope * r["x"])))
