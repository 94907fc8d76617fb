"""Next-pitch chances against a plain count, and monthly retraining with its stored models."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from moundlab.operators import models as M
from moundlab.operators import next_pitch as N
from moundlab.operators import retraining as RT
from tests.rows import pitches


def made_up_seasons(seed, seasons=(2022, 2023, 2024), games=30):
    """Pitches of three pitchers with mixes of their own, who throw a slider more often with two strikes."""
    rng = random.Random(seed)
    mixes = {1: {"FF": 7, "SL": 3}, 2: {"FF": 2, "SL": 4, "CU": 4}, 3: {"FF": 5, "SL": 5}}
    rows = []
    for year in seasons:
        for g in range(games):
            for ab in range(1, 5):
                pitcher = rng.choice([1, 2, 3] if year > seasons[0] else [1, 2])
                for n in range(1, 5):
                    mix = mixes[pitcher]
                    weight = [w * (4 if t == "SL" and n >= 3 else 1) for t, w in mix.items()]
                    kind = rng.choices(list(mix), weight)[0]
                    rows.append({"game_pk": year * 100 + g, "game_year": year, "at_bat_number": ab, "pitch_number": n, "pitcher": pitcher, "strikes": min(n - 1, 2), "pitch_type": None if rng.random() < 0.02 else kind, "description": "foul"})
    return rows


def squared_error(shares, thrown):
    return sum((p - (t == thrown)) ** 2 for t, p in shares.items())


def test_next_pitch_follows_the_pitcher_and_the_situation(spark, scratch):
    rows = made_up_seasons(1)
    known = N.pitch_situations(pitches(spark, rows))
    got = {}
    for r in N.next_pitch_model(known, scratch).collect():
        got.setdefault((r["game_pk"], r["at_bat_number"], r["pitch_number"]), {})[r["pitch_type"]] = r["probability"]
    test = {(r["game_pk"], r["at_bat_number"], r["pitch_number"]): r for r in rows if r["game_year"] == 2024 and r["pitch_type"]}
    assert set(got) == set(test)
    assert all(set(p) == {"FF", "SL", "CU"} and abs(sum(p.values()) - 1) < 1e-9 for p in got.values())
    train = Counter(r["pitch_type"] for r in rows if r["game_year"] < 2024 and r["pitch_type"])
    usual = {t: n / train.total() for t, n in train.items()}
    model = sum(squared_error(got[k], r["pitch_type"]) for k, r in test.items()) / len(test)
    constant = sum(squared_error(usual, r["pitch_type"]) for r in test.values()) / len(test)
    assert model < constant - 0.05
    again = N.next_pitch_model(N.pitch_situations(pitches(spark, rows).repartition(5)), f"{scratch}/again")
    assert {(tuple(r)[:4], r["probability"]) for r in again.collect()} == {((*k, t), p) for k, shares in got.items() for t, p in shares.items()}


def test_a_mix_holds_earlier_seasons_only(spark):
    rows = made_up_seasons(2)
    usual = {"CU": 0.2, "FF": 0.5, "SL": 0.3}
    got = {(r["pitcher"], r["game_year"]): r["mix"] for r in N.earlier_mixes(N.pitch_situations(pitches(spark, rows)), usual).collect()}
    for (pitcher, year), mix in got.items():
        n = Counter(r["pitch_type"] for r in rows if r["pitcher"] == pitcher and r["game_year"] < year and r["pitch_type"])
        assert mix == pytest.approx([(n[t] + N.PRIOR_PITCHES * usual[t]) / (n.total() + N.PRIOR_PITCHES) for t in usual])


def test_a_single_season_has_no_predictions(spark, scratch):
    assert N.next_pitch_model(N.pitch_situations(pitches(spark, made_up_seasons(3, (2024,), 2))), scratch).count() == 0


def made_up_months(spark, months, seed, n=900):
    """Plate appearances whose strikeouts follow the batter's whiff rate, from the third month on the other way round."""
    rng = random.Random(seed)
    rows = []
    for m in range(months):
        for i in range(n):
            whiff = rng.random()
            rows.append((m * n + i, 1, dt.date(2024, 3 + m, 1 + i % 28), whiff, rng.random() < (0.1 + 0.8 * (whiff if m < 2 else 1 - whiff)), rng.random() < 0.2, rng.random() < 0.1))
    df = spark.createDataFrame(rows, "game_pk long, at_bat_number long, game_date date, batter_whiff_rate double, is_strikeout boolean, is_hit boolean, is_walk boolean")
    return df.withColumns({c: F.lit(1.0) for c in M.OUTCOME_FEATURES if c not in df.columns})


def test_only_a_better_model_replaces_the_stored_one(spark, scratch):
    assert RT.retrain_outcome_models(made_up_months(spark, 2, 1), scratch).count() == 0
    assert RT.stored_model(spark, scratch, "is_strikeout") is None
    steady = RT.retrain_outcome_models(made_up_months(spark, 3, 1), scratch)
    first = {r["target"]: r for r in steady.collect()}
    for target, r in first.items():
        assert r["month"] == dt.date(2024, 5, 1) and r["rows"] == 900
        assert r["kept"] == ("new" if r["new_error"] < r["stored_error"] else "stored")
        assert RT.stored_model(spark, scratch, target).split("/")[-1][:7] == ("2024-05" if r["kept"] == "new" else "2024-04")
    stored = RT.stored_model(spark, scratch, "is_strikeout")
    second = {r["target"]: r for r in RT.retrain_outcome_models(made_up_months(spark, 5, 1), scratch).collect()}
    assert second["is_strikeout"]["kept"] == "new"
    assert second["is_strikeout"]["new_error"] < second["is_strikeout"]["stored_error"]
    assert RT.stored_model(spark, scratch, "is_strikeout") > stored
