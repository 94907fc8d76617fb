"""Models recover a planted signal; as-of-season profiles equal a brute-force history."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from moundlab.operators import models as M


def _synthetic_pas(spark, n, seed):
    # Made-up plate appearances: strikeouts follow the batter's whiff rate, the
    # other features are noise.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        whiff = rnd.random()
        rows.append(
            (
                i,
                1,
                rnd.randrange(4),
                rnd.randrange(3),
                rnd.randrange(3),
                rnd.randrange(1, 10),
                rnd.randrange(4),
                rnd.random() < 0.5,
                90 + rnd.random() * 5,
                rnd.random() * 0.3,
                rnd.random() * 0.4,
                rnd.random() * 0.4,
                whiff,
                rnd.random() * 0.4,
                rnd.random() < 0.1 + 0.7 * whiff,
                rnd.random() < 0.2,
                rnd.random() < 0.08,
            )
        )
    schema = (
        "game_pk long, at_bat_number long, balls long, strikes long, outs_when_up long, inning long, runners_on long, same_hand boolean, "
        "pitcher_avg_velocity double, pitcher_whiff_rate double, pitcher_woba_against double, batter_woba double, batter_whiff_rate double, "
        "batter_chase_rate double, is_strikeout boolean, is_hit boolean, is_walk boolean"
    )
    return spark.createDataFrame(rows, schema)


def test_outcome_model_recovers_planted_signal(spark):
    train, test = _synthetic_pas(spark, 3000, 1), _synthetic_pas(spark, 1000, 2)
    models = M.fit_outcome_models(train, seed=3)
    pred = M.score_outcomes(models, test)
    joined = test.join(pred, ["game_pk", "at_bat_number"])
    rate = train.select(F.avg(F.col("is_strikeout").cast("double"))).first()[0]
    y = F.col("is_strikeout").cast("double")
    row = joined.agg(F.avg(F.pow(y - F.col("p_strikeout"), 2)).alias("m"), F.avg(F.pow(y - F.lit(rate), 2)).alias("b")).first()
    assert row["m"] < row["b"] - 0.01
    assert joined.filter((F.col("p_hit") < 0) | (F.col("p_hit") > 1)).count() == 0
    imp = {r["feature"]: r["importance"] for r in M.feature_importances(spark, models).filter("target = 'is_strikeout'").collect()}
    assert max(imp, key=imp.get) == "batter_whiff_rate"
    assert abs(sum(imp.values()) - 1.0) < 1e-6
    again = M.score_outcomes(M.fit_outcome_models(train, seed=3), test)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in pred.collect())


def test_cross_validation_prepares_features_once_per_fold(spark, monkeypatch):
    rows = _synthetic_pas(spark, 1500, 4).withColumn("fold", (F.col("game_pk") % 2).cast("int")).cache()
    prepared, prepare = [], M.outcome_features
    monkeypatch.setattr(M, "outcome_features", lambda features: prepared.append(1) or prepare(features))
    got = {(r["target"], r["fold"]): r for r in M.cross_validated_outcome_errors(rows, folds=2).collect()}
    assert len(prepared) == 2 and len(got) == 6
    hits = {k: [r[0] for r in rows.filter(F.col("fold") == k).select("is_hit").collect()] for k in (0, 1)}
    for k in (0, 1):
        rate = sum(hits[1 - k]) / len(hits[1 - k])
        assert got["is_hit", k]["rows"] == 750
        assert abs(got["is_hit", k]["base_error"] - sum((y - rate) ** 2 for y in hits[k]) / 750) < 1e-12
        assert got["is_strikeout", k]["error"] < got["is_strikeout", k]["base_error"] - 0.01


def test_as_of_season_matches_brute_force(spark):
    pa = spark.createDataFrame(
        [(1, 2020, 1.0), (1, 2020, 3.0), (1, 2021, None), (1, 2022, 10.0), (2, 2021, 4.0)],
        "pitcher long, game_year long, v double",
    )
    rows = spark.createDataFrame([(1, 2020), (1, 2021), (1, 2023), (2, 2021), (2, 2022), (3, 2022)], "pitcher long, game_year long")
    got = {(r["pitcher"], r["game_year"]): r["v"] for r in M.as_of_season(rows, pa, ["pitcher"], {"v": F.col("v")}).collect()}
    assert got[(1, 2020)] is None
    assert got[(1, 2021)] == 2.0
    assert got[(1, 2023)] == 14.0 / 3
    assert got[(2, 2021)] is None and got[(2, 2022)] == 4.0
    assert got[(3, 2022)] is None


def test_every_fold_gets_its_share_of_games_whatever_their_ids(spark):
    games = [(2020, g) for g in range(600000, 602000, 5)] + [(2021, g * g) for g in range(203)]
    df = spark.createDataFrame([(y, g, a) for y, g in games for a in (1, 2)], "game_year long, game_pk long, at_bat_number long")
    folds = M.within_season_folds(df)
    assert folds.count() == df.count()
    of_game = folds.select("game_year", "game_pk", "fold").distinct()
    assert of_game.count() == len(games)
    sizes = {(r["game_year"], r["fold"]): r["count"] for r in of_game.groupBy("game_year", "fold").count().collect()}
    assert all(sizes[2020, k] == 80 and sizes[2021, k] in (40, 41) for k in range(5))
    again = M.within_season_folds(df.union(df).repartition(7)).select("game_year", "game_pk", "fold").distinct()
    assert again.exceptAll(of_game).count() == 0


def test_calibration_bins_clamp(spark):
    pa = spark.createDataFrame([(1.0, "single"), (-0.1, "strikeout"), (0.55, "double"), (0.05, None)], "estimated_ba_using_speedangle double, events string")
    got = {r["bin"]: (r["rows"], r["observed_rate"]) for r in M.calibration_table(pa).collect()}
    assert got == {9: (1, 1.0), 0: (2, 0.0), 5: (1, 1.0)}


def test_auc_counts_ties_as_half(spark):
    pa = spark.createDataFrame(
        [(2024, 0.9, "single"), (2024, 0.5, "single"), (2024, 0.5, "strikeout"), (2024, 0.1, "strikeout")],
        "game_year long, estimated_ba_using_speedangle double, events string",
    )
    row = M.classification_metrics(pa).first()
    assert row["roc_auc"] == (1 + 1 + 1 + 0.5) / 4
    assert (row["rows"], row["positives"], row["precision"], row["recall"]) == (4, 2, 2 / 3, 1.0)


def test_contact_forest_fits_more_pitch_types_than_the_default_bins(spark):
    features = [*M.PITCH_FEATURES, "batter_type_exit_velocity"]
    rows = spark.range(400).select((F.col("id") % 40).cast("string").alias("pitch_type"), (F.col("id") % 40 + 60.0).alias("launch_speed"), *[(F.col("id") % 7).cast("double").alias(c) for c in features])
    fitted = M._contact_stages("launch_speed", True, 7, M._type_bins(rows)).fit(rows)
    assert fitted.transform(rows).where("prediction is not null").count() == 400
