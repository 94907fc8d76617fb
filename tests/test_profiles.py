"""Profile aggregates on hand-built plate appearances, with values worked out by hand."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from moundlab.functions.exprs import format_name, r3, weighted_mean_exact
from moundlab.operators import batters as B
from moundlab.operators import features as FT
from moundlab.operators import pitchers as P
from tests.rows import pitches


def _pa(spark, rows):
    return FT.batter_inputs(pitches(spark, rows))


def _worked_example(spark):
    # One pitcher, four PA-ending pitches: three fastballs and one slider.
    zone = {"plate_x": 0.0, "plate_z": 2.5, "sz_bot": 1.5, "sz_top": 3.5}
    out = {"plate_x": 2.0, "plate_z": 2.5, "sz_bot": 1.5, "sz_top": 3.5}
    return [
        {"at_bat_number": 1, "pitch_type": "FF", "pitch_name": "4-Seam Fastball", "release_speed": 94.0, "description": "swinging_strike", "events": "strikeout", **zone},
        {"at_bat_number": 2, "pitch_type": "FF", "pitch_name": "4-Seam Fastball", "release_speed": 95.0, "description": "called_strike", "events": "strikeout", **zone},
        {"at_bat_number": 3, "pitch_type": "FF", "pitch_name": "4-Seam Fastball", "release_speed": 96.0, "description": "ball", "events": "walk", **out},
        {"at_bat_number": 4, "pitch_type": "SL", "pitch_name": "Slider", "release_speed": 85.0, "description": "swinging_strike", "events": "strikeout", **out},
    ]


def test_pitch_type_profile_worked_example(spark):
    bt = P.pitcher_by_pitch_type(_pa(spark, _worked_example(spark)))
    rows = {r["pitch_type"]: r for r in bt.collect()}
    ff, sl = rows["FF"], rows["SL"]
    assert (ff["total_pitches"], ff["release_speed_mean"], ff["release_speed_std"]) == (3, 95.0, 1.0)
    assert (sl["total_pitches"], sl["release_speed_mean"], sl["release_speed_std"]) == (1, 85.0, None)
    assert (ff["pitch_type_percentage"], sl["pitch_type_percentage"]) == (75.0, 25.0)
    assert (ff["csw_rate"], ff["command_score"], ff["stuff_score"]) == (0.666, 0.533, 0.518)
    assert (sl["csw_rate"], sl["command_score"], sl["stuff_score"]) == (1.0, 0.0, 0.955)


def test_usage_weighted_scores_settle_exact_ties_to_even(spark):
    bt = P.pitcher_by_pitch_type(_pa(spark, _worked_example(spark)))
    ws = P.pitcher_weighted_scores(bt).first()
    assert (ws["usage_weighted_csw"], ws["usage_weighted_command"], ws["usage_weighted_stuff"]) == (0.75, 0.4, 0.627)


def test_weighted_mean_is_null_when_a_value_is_missing(spark):
    df = spark.createDataFrame([(1, 0.5, 60.0), (1, None, 40.0), (2, 0.25, 0.0)], "k int, x double, w double")
    got = {r["k"]: r["m"] for r in df.groupBy("k").agg(weighted_mean_exact("x", "w").alias("m")).collect()}
    assert got == {1: None, 2: None}


def test_rounding_is_half_even_on_the_scaled_double(spark):
    df = spark.createDataFrame([(0.0625,), (0.1875,), (-0.0001,)], "x double")
    assert [r[0] for r in df.select(r3("x")).collect()] == [0.062, 0.188, 0.0]


def test_null_pitch_type_counts_in_means_not_volume(spark):
    rows = [
        {"at_bat_number": 1, "pitch_type": "FF", "pitch_name": "4-Seam Fastball", "description": "swinging_strike", "events": "strikeout", "stand": "L"},
        {"at_bat_number": 2, "pitch_type": None, "pitch_name": None, "description": "ball", "events": "walk"},
    ]
    tot = P.pitcher_totals(_pa(spark, rows)).first()
    assert (tot["total_pitches"], tot["overall_whiff_rate"], tot["pct_vs_lefties"], tot["repertoire_size"]) == (1, 0.5, 0.5, 1)
    bt = B.batter_totals(_pa(spark, rows)).first()
    assert (bt["total_pitches_seen"], bt["overall_whiff_rate"]) == (1, 0.5)


def test_hard_contact_rate_skips_untracked_balls(spark):
    rows = [{"at_bat_number": i, "launch_speed": s, "events": "single"} for i, s in enumerate((100.0, 70.0, None), 1)]
    assert B.batter_totals(_pa(spark, rows)).first()["hard_contact_rate"] == 0.5


def test_one_sided_batter_has_null_other_hand(spark):
    rows = [{"at_bat_number": i, "p_throws": "R", "pitch_type": "FF", "events": "single"} for i in (1, 2)]
    row = B.batter_vs_handedness(_pa(spark, rows)).first()
    assert row["pitches_faced_R"] == 2
    assert row["pitches_faced_L"] is None
    assert all(row[c] is None for c in row.asDict() if c.endswith("_L"))


def test_count_features_have_every_column(spark):
    rows = [{"at_bat_number": 1, "balls": 3, "strikes": 1, "woba_value": 0.9, "events": "single"}, {"at_bat_number": 2, "balls": 4, "strikes": 0, "events": "walk"}]
    cf = B.batter_count_features(_pa(spark, rows))
    assert len(cf.columns) == 37
    row = cf.first()
    assert row["woba_3_1"] == 0.9 and row["woba_0_0"] is None


def test_batter_side_is_first_known_side_in_pitch_order(spark):
    rows = [
        {"game_pk": 2, "at_bat_number": 1, "stand": "R", "events": "single"},
        {"game_pk": 1, "at_bat_number": 5, "stand": None, "events": "single"},
        {"game_pk": 1, "at_bat_number": 7, "stand": "L", "events": "single"},
    ]
    assert B.batter_totals(_pa(spark, rows)).first()["batter_side"] == "L"


def test_name_capitalises_only_first_letters(spark):
    df = spark.createDataFrame([("de la cruz", "sam"), ("O'NEIL", "jo"), ("x", None)], "last string, first string")
    assert [r[0] for r in df.select(format_name("last", "first")).collect()] == ["De la cruz, Sam", "O'neil, Jo", None]


def test_unknown_batter_keeps_row_with_null_name(spark):
    players = spark.createDataFrame([(2, "k1", None, None, "de la cruz", "sam", None, None)], "key_mlbam long, key_person string, key_fangraphs long, key_bbref string, name_last string, name_first string, mlb_played_first long, mlb_played_last long")
    pa = _pa(spark, [{"at_bat_number": 1, "batter": 2, "events": "single"}, {"at_bat_number": 2, "batter": 3, "events": "single"}])
    got = {r["batter"]: r["formatted_name"] for r in B.batter_name_lookup(pa, players).collect()}
    assert got == {2: "De la cruz, Sam", 3: None}


def test_profiles_do_not_depend_on_partitioning(spark, data_root):
    from moundlab.plans import inputs

    pa = inputs.pitcher_pa(spark, os.path.join(data_root, "sf0.001"))
    a = sorted(tuple(r) for r in P.pitcher_by_pitch_type(pa).collect())
    b = sorted(tuple(r) for r in P.pitcher_by_pitch_type(pa.repartition(7, "batter")).collect())
    assert a == b


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_usage_shares_and_volumes_are_consistent(spark, data_root, scale):
    from moundlab.plans import inputs

    pa = inputs.pitcher_pa(spark, os.path.join(data_root, scale))
    bt = P.pitcher_by_pitch_type(pa)
    sums = bt.groupBy("pitcher").agg(F.sum("pitch_type_percentage").alias("s")).collect()
    assert all(abs(r["s"] - 100.0) <= 0.01 * 20 for r in sums)
    rates = [c for c in bt.columns if c.endswith("_mean") and c.startswith(("is_", "in_", "risp", "high"))]
    for c in rates:
        assert bt.filter((F.col(c) < 0) | (F.col(c) > 1)).count() == 0, c
