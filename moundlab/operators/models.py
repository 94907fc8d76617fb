"""Plate-appearance training data, time-aware splits, MLlib models and their metrics.

Profiles used as features are computed only from PAs before a cutoff date,
so a test season never leaks into its own features. Models are MLlib
pipelines (imputation, indexing, assembly, trees) fitted on the cluster.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundlab.functions.exprs import mean_of, plain_mean, r1, r3, round_half_even
from moundlab.operators.features import HIT_EVENTS, STRIKEOUT_EVENTS, WALK_EVENTS, in_set, pitcher_inputs
from moundlab.session import shared_dir
from moundlab.sources.current import dealt, latest_per_key
from moundlab.sources.schema import PA_KEY, PITCH_KEY

OUTCOME_FEATURES = (
    "balls",
    "strikes",
    "outs_when_up",
    "inning",
    "runners_on",
    "same_hand",
    "pitcher_avg_velocity",
    "pitcher_whiff_rate",
    "pitcher_woba_against",
    "batter_woba",
    "batter_whiff_rate",
    "batter_chase_rate",
)
OUTCOME_TARGETS = ("is_hit", "is_strikeout", "is_walk")
PITCH_FEATURES = ("release_speed", "release_spin_rate", "pfx_x", "pfx_z", "plate_x", "plate_z")


def _lit_date(d) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def pa_last_rows(current: DataFrame) -> DataFrame:
    """The greatest-pitch-number row of every plate appearance, when it carries an event.

    Pitches are dealt out first, so that the rows a task sorts do not grow with the table.
    """
    return latest_per_key(dealt(current, *PA_KEY), key=PA_KEY, order=(F.col("pitch_number").desc(),)).filter(F.col("events").isNotNull())


def training_table(current: DataFrame, cutoff) -> DataFrame:
    """One row per plate appearance: outcome labels, situation, and player profiles from before ``cutoff``.

    The PA row is its greatest-pitch-number pitch, kept when it carries an
    event. Profiles are unrounded means over profile PA rows dated before
    ``cutoff`` (a date, an ISO string or a date Column).
    """
    cutoff = _lit_date(cutoff)
    last = pa_last_rows(current)
    runners = F.col("on_1b").isNotNull().cast("long") + F.col("on_2b").isNotNull().cast("long") + F.col("on_3b").isNotNull().cast("long")
    pas = last.select(
        "game_pk",
        "at_bat_number",
        "game_date",
        "game_year",
        "pitcher",
        "batter",
        "events",
        in_set("events", HIT_EVENTS).alias("is_hit"),
        in_set("events", STRIKEOUT_EVENTS).alias("is_strikeout"),
        in_set("events", WALK_EVENTS).alias("is_walk"),
        "balls",
        "strikes",
        "outs_when_up",
        "inning",
        runners.alias("runners_on"),
        (F.col("p_throws") == F.col("stand")).alias("same_hand"),
    )
    hist = pitcher_inputs(current).filter(F.col("game_date") < cutoff)
    p = hist.groupBy("pitcher").agg(
        plain_mean("release_speed").alias("pitcher_avg_velocity"),
        plain_mean("is_whiff").alias("pitcher_whiff_rate"),
        plain_mean("woba_value").alias("pitcher_woba_against"),
    )
    b = hist.groupBy("batter").agg(
        plain_mean("woba_value").alias("batter_woba"),
        plain_mean("is_whiff").alias("batter_whiff_rate"),
        plain_mean("is_chase").alias("batter_chase_rate"),
    )
    return pas.join(p, "pitcher", "left").join(b, "batter", "left").select(
        "game_pk",
        "at_bat_number",
        "game_date",
        "game_year",
        "pitcher",
        "batter",
        "events",
        "is_hit",
        "is_strikeout",
        "is_walk",
        "balls",
        "strikes",
        "outs_when_up",
        "inning",
        "runners_on",
        "same_hand",
        "pitcher_avg_velocity",
        "pitcher_whiff_rate",
        "pitcher_woba_against",
        "batter_woba",
        "batter_whiff_rate",
        "batter_chase_rate",
    )


def latest_season(df: DataFrame) -> Column:
    return df.select(F.max("game_year")).scalar()


def season_cutoff(df: DataFrame) -> Column:
    """1 January of the latest season in ``df``, as a scalar column."""
    return df.select(F.make_date(F.max("game_year").cast("int"), F.lit(1), F.lit(1))).scalar()


def month_cutoff(df: DataFrame) -> Column:
    """First day of the month of the latest game date in ``df``, as a scalar column."""
    return df.select(F.trunc(F.max("game_date"), "month")).scalar()


def as_of_season(rows: DataFrame, pa: DataFrame, keys, measures: dict, digits=None) -> DataFrame:
    """Per (keys, season) of ``rows``, means of ``measures`` over the keys' PA rows of earlier seasons.

    Sums and counts are taken once per (keys, season) and accumulated over
    seasons with a running window per player, so every season's view costs one
    aggregation in total, not one pass per season. A row of season ``s`` thus
    sees exactly the history a model would have had on 1 January of ``s``.
    ``digits`` rounds each mean twice (3 places, then ``digits``), as the
    pitch-type profile does.
    """
    keys = list(keys)
    aggs = []
    for name, expr in measures.items():
        aggs += [F.sum(expr.cast("double").cast("decimal(20,8)")).alias(f"_s_{name}"), F.count(expr).alias(f"_c_{name}")]
    sums = pa.groupBy(*keys, "game_year").agg(*aggs)
    grid = rows.select(*keys, "game_year").unionByName(sums.select(*keys, "game_year")).distinct()
    g = grid.join(sums, [*keys, "game_year"], "left")
    w = Window.partitionBy(*keys).orderBy("game_year").rowsBetween(Window.unboundedPreceding, -1)
    cols = []
    for name in measures:
        total, n = F.sum(f"_s_{name}").over(w), F.sum(f"_c_{name}").over(w)
        if digits is None:
            m = F.try_divide(total.cast("double"), n)
        else:
            m = round_half_even(r3(F.try_divide(total, n).cast("double")), digits)
        cols.append(m.alias(name))
    return g.select(*keys, "game_year", *cols)


def season_holdout_split(tt: DataFrame, holdout_year=None) -> DataFrame:
    """``train`` for seasons before ``holdout_year`` (default the latest), ``test`` for it; later seasons dropped."""
    hy = latest_season(tt) if holdout_year is None else F.lit(holdout_year)
    split = F.when(F.col("game_year") < hy, "train").when(F.col("game_year") == hy, "test")
    return tt.withColumn("split", split).filter(F.col("split").isNotNull())


def latest_month_holdout(tt: DataFrame) -> DataFrame:
    """``test`` for PAs in the calendar month of the latest game date, ``train`` otherwise."""
    start = month_cutoff(tt)
    in_month = F.trunc("game_date", "month") == start
    return tt.withColumn("split", F.when(in_month, "test").otherwise("train"))


def within_season_folds(tt: DataFrame, folds: int = 5) -> DataFrame:
    """``tt`` with the cross-validation fold of its game, from 0.

    The distinct games of a season are dealt to the folds in turn, in the order of a
    hash of their ids, so folds differ by one game at most, whatever the ids are, and
    depend neither on the order nor on the number of a game's rows.
    """
    dealt = Window.partitionBy("game_year").orderBy(F.md5(F.col("game_pk").cast("string")), "game_pk")
    games = tt.select("game_year", "game_pk").distinct().withColumn("fold", ((F.row_number().over(dealt) - 1) % folds).cast("int"))
    return tt.join(games, ["game_year", "game_pk"]).select(*tt.columns, "fold")


def in_fixed_order(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` stored in partitions and an order that depend on their keys and number only.

    A forest samples rows by their position, so it is the same in every run only if its
    training rows are. ``keys`` must tell the rows apart.
    """
    shared_dir(rows.sparkSession)
    return dealt(rows.checkpoint(), *keys).sortWithinPartitions(*keys).checkpoint()


def _feature_frame(df: DataFrame, features) -> DataFrame:
    return df.withColumns({f: F.col(f).cast("double") for f in features})


def outcome_features(features) -> Pipeline:
    """Mean imputation and assembly of ``features``."""
    imputed = [f"{f}__f" for f in features]
    return Pipeline(
        stages=[
            Imputer(inputCols=list(features), outputCols=imputed, strategy="mean"),
            VectorAssembler(inputCols=imputed, outputCol="features", handleInvalid="keep"),
        ]
    )


def outcome_forest(label: str, seed: int) -> RandomForestClassifier:
    """A shallow random forest for one binary label."""
    return RandomForestClassifier(
        labelCol=label,
        featuresCol="features",
        numTrees=40,
        maxDepth=5,
        minInstancesPerNode=50,
        subsamplingRate=0.8,
        seed=seed,
        probabilityCol=f"{label}__prob",
        rawPredictionCol=f"{label}__raw",
        predictionCol=f"{label}__pred",
    )


def _prob(label: str) -> Column:
    return vector_to_array(F.col(f"{label}__prob"))[1]


def fit_outcome_models(train: DataFrame, seed: int = 7, targets=OUTCOME_TARGETS) -> dict[str, PipelineModel]:
    frame = in_fixed_order(_feature_frame(train, OUTCOME_FEATURES).select(*PA_KEY, *OUTCOME_FEATURES, *OUTCOME_TARGETS), *PA_KEY)
    return _fit_forests(frame, seed, targets)


def _fit_forests(frame: DataFrame, seed: int, targets) -> dict[str, PipelineModel]:
    """One forest per target over the rows of ``frame``, which are in a fixed order.

    A forest reads its rows several times, so their features are imputed and assembled once
    for all targets. They are kept on disk: the forests need the memory for their samples.
    """
    prepared = outcome_features(OUTCOME_FEATURES).fit(frame)
    rows = prepared.transform(frame).select("features", *[F.col(t).cast("double").alias(t) for t in targets]).persist(StorageLevel.DISK_ONLY)
    try:
        return {t: PipelineModel([*prepared.stages, outcome_forest(t, seed).fit(rows)]) for t in targets}
    finally:
        rows.unpersist()


def score_outcomes(models: dict[str, PipelineModel], rows: DataFrame, keep=("game_pk", "at_bat_number")) -> DataFrame:
    """Hit, strikeout and walk probabilities for ``rows``."""
    frame = _feature_frame(rows, OUTCOME_FEATURES)
    names = {"is_hit": "p_hit", "is_strikeout": "p_strikeout", "is_walk": "p_walk"}
    out = frame
    for t, model in models.items():
        out = model.transform(out).withColumn(names[t], _prob(t))
        out = out.drop(*[c for c in out.columns if c.startswith(t + "__") or c.endswith("__f") or c == "features"])
    return out.select(*keep, *[names[t] for t in models])


def save_models(models: dict[str, PipelineModel], model_dir: str) -> None:
    for t, m in models.items():
        m.write().overwrite().save(os.path.join(model_dir, t))


PITCHER_PROFILE_FEATURES = ("pitcher_avg_velocity", "pitcher_whiff_rate", "pitcher_woba_against")
BATTER_PROFILE_FEATURES = ("batter_woba", "batter_whiff_rate", "batter_chase_rate")


def as_of_season_profiles(rows: DataFrame, current: DataFrame) -> DataFrame:
    """``rows`` with every profile feature replaced by its value from the seasons before the row's own.

    A training row's cutoff-date profile contains the row's own outcome; fitted
    on such features a model learns the leak and fails on a later season whose
    profiles do not contain it. Seen from 1 January of its own season, each
    training row has the kind of features a hold-out row has.
    """
    pa = pitcher_inputs(current)
    p = as_of_season(rows, pa, ["pitcher"], {
        "pitcher_avg_velocity": F.col("release_speed"),
        "pitcher_whiff_rate": F.col("is_whiff"),
        "pitcher_woba_against": F.col("woba_value"),
    })
    b = as_of_season(rows, pa, ["batter"], {
        "batter_woba": F.col("woba_value"),
        "batter_whiff_rate": F.col("is_whiff"),
        "batter_chase_rate": F.col("is_chase"),
    })
    base = rows.drop(*PITCHER_PROFILE_FEATURES, *BATTER_PROFILE_FEATURES)
    return base.join(p, ["pitcher", "game_year"], "left").join(b, ["batter", "game_year"], "left")


def outcome_probability_model(split_tt: DataFrame, model_dir: str | None = None, seed: int = 7, current: DataFrame | None = None):
    """Fit hit, strikeout and walk models on ``train`` rows; return (test predictions, models).

    With ``current`` given, training rows use as-of-season profiles (see
    ``as_of_season_profiles``); test rows always keep the table's features.
    """
    train = split_tt.filter(F.col("split") == "train")
    if current is not None:
        train = as_of_season_profiles(train, current)
    models = fit_outcome_models(train, seed)
    if model_dir is not None:
        save_models(models, model_dir)
    return score_outcomes(models, split_tt.filter(F.col("split") == "test")), models


def feature_importances(spark, models: dict[str, PipelineModel], features=OUTCOME_FEATURES) -> DataFrame:
    """Normalised forest feature importances per target; all zero for a forest with no split."""
    rows = []
    for t, m in models.items():
        imp = m.stages[-1].featureImportances.toArray()
        total = float(imp.sum())
        for f, v in zip(features, imp):
            rows.append((t, f, float(v) / total if total > 0 else 0.0))
    return spark.createDataFrame(rows, "target string, feature string, importance double")


def cross_validated_outcome_errors(folded_tt: DataFrame, folds: int = 5, seed: int = 7) -> DataFrame:
    """Out-of-fold mean squared error of each outcome model against the other folds' constant rate."""
    spark = folded_tt.sparkSession
    frame = in_fixed_order(_feature_frame(folded_tt, OUTCOME_FEATURES).select(*PA_KEY, "fold", *OUTCOME_FEATURES, *OUTCOME_TARGETS), *PA_KEY)
    sums = frame.groupBy("fold").agg(*[f(F.col(t).cast("double")).alias(f"{f.__name__}_{t}") for t in OUTCOME_TARGETS for f in (F.sum, F.count)]).collect()
    results = spark.createDataFrame([], "target string, fold int, rows bigint, base_error double, error double")
    for k in range(folds):
        scored = frame.filter(F.col("fold") == k)
        errors = []
        for t, model in _fit_forests(frame.filter(F.col("fold") != k), seed, OUTCOME_TARGETS).items():
            positive, n = (sum(r[f"{f}_{t}"] or 0 for r in sums if r["fold"] != k) for f in ("sum", "count"))
            y = F.col(t).cast("double")
            # The models of a fold share the stages before the forest.
            scored = (model if "features" not in scored.columns else model.stages[-1]).transform(scored)
            errors.append(F.struct(F.lit(t).alias("target"), F.avg(F.pow(y - F.lit(positive / n), 2)).alias("base_error"), F.avg(F.pow(y - _prob(t), 2)).alias("error")))
        per_fold = scored.agg(F.count(F.lit(1)).alias("rows"), F.array(*errors).alias("errors")).select("rows", F.explode("errors").alias("e"))
        results = results.unionByName(per_fold.select("e.target", F.lit(k).cast("int").alias("fold"), "rows", "e.base_error", "e.error"))
    return results


def batted_ball_rows(pa: DataFrame) -> DataFrame:
    return pa.filter(F.col("launch_speed").isNotNull())


def train_pitch_type_contact(pa: DataFrame, holdout_year) -> DataFrame:
    """Each batter's exit velocity per pitch type over train-season PA rows (as in the pitch-type profile)."""
    train = pa.filter(F.col("game_year") < holdout_year)
    keyed = train.filter(F.col("batter").isNotNull() & F.col("pitch_type").isNotNull() & F.col("pitch_name").isNotNull())
    return keyed.groupBy("batter", "pitch_type", "pitch_name").agg(r1(r3(mean_of("launch_speed"))).alias("batter_type_exit_velocity"))


def contact_frame(pa: DataFrame, holdout_year=None) -> tuple[DataFrame, Column]:
    """Batted-ball PA rows with pitch features and the batter's train-season exit velocity on that type."""
    rows = batted_ball_rows(pa)
    hy = latest_season(rows) if holdout_year is None else F.lit(holdout_year)
    prof = train_pitch_type_contact(pa, hy)
    joined = rows.join(prof, ["batter", "pitch_type", "pitch_name"], "left")
    return _feature_frame(joined, PITCH_FEATURES + ("batter_type_exit_velocity",)), hy


def contact_training_rows(pa: DataFrame, hy: Column) -> DataFrame:
    """Train-season batted balls whose batter feature is taken from the seasons before their own.

    The train-season profile of a batter includes each training row's own exit
    velocity; the as-of-season value does not, like the hold-out rows' value.
    """
    rows = batted_ball_rows(pa).filter(F.col("game_year") < hy)
    keys = ["batter", "pitch_type", "pitch_name"]
    keyed = pa.filter(F.col("batter").isNotNull() & F.col("pitch_type").isNotNull() & F.col("pitch_name").isNotNull())
    prof = as_of_season(rows, keyed, keys, {"batter_type_exit_velocity": F.col("launch_speed")}, digits=1)
    return _feature_frame(rows.join(prof, [*keys, "game_year"], "left"), PITCH_FEATURES + ("batter_type_exit_velocity",))


def _type_bins(pa: DataFrame) -> int:
    """Bins for the forests: at least one per pitch type, one more for unseen types, and Spark's default of 32 or more."""
    return max(32, pa.agg(F.count_distinct("pitch_type")).first()[0] + 1)


def _contact_stages(label: str, regression: bool, seed: int, bins: int):
    feats = list(PITCH_FEATURES) + ["batter_type_exit_velocity"]
    imputed = [f"{f}__f" for f in feats]
    common = dict(featuresCol="features", labelCol=label, numTrees=40, maxDepth=5, minInstancesPerNode=50, subsamplingRate=0.8, maxBins=bins, seed=seed)
    model = RandomForestRegressor(**common, predictionCol="prediction") if regression else RandomForestClassifier(**common, probabilityCol="prob")
    return Pipeline(
        stages=[
            StringIndexer(inputCol="pitch_type", outputCol="pitch_type__idx", handleInvalid="keep"),
            Imputer(inputCols=feats, outputCols=imputed, strategy="mean"),
            VectorAssembler(inputCols=imputed + ["pitch_type__idx"], outputCol="features", handleInvalid="keep"),
            model,
        ]
    )


def exit_velocity_model(pa: DataFrame, holdout_year=None, model_dir: str | None = None, seed: int = 7):
    """Predict exit velocity of hold-out-season batted balls; return (predictions, model)."""
    frame, hy = contact_frame(pa, holdout_year)
    train = in_fixed_order(contact_training_rows(pa, hy), *PITCH_KEY)
    test = frame.filter(F.col("game_year") == hy)
    model = _contact_stages("launch_speed", True, seed, _type_bins(pa)).fit(train)
    if model_dir is not None:
        model.write().overwrite().save(model_dir)
    pred = model.transform(test).select("game_pk", "at_bat_number", "pitch_number", F.col("prediction").alias("predicted_launch_speed"))
    return pred, model


def hard_contact_model(pa: DataFrame, holdout_year=None, model_dir: str | None = None, seed: int = 7, hard_speed: float = 95.0):
    """Probability that a hold-out-season batted ball leaves the bat at ``hard_speed`` or more."""
    frame, hy = contact_frame(pa, holdout_year)
    label = (F.col("launch_speed") >= hard_speed).cast("double")
    train = in_fixed_order(contact_training_rows(pa, hy), *PITCH_KEY).withColumn("is_hard", label)
    test = frame.filter(F.col("game_year") == hy).withColumn("is_hard", label)
    model = _contact_stages("is_hard", False, seed, _type_bins(pa)).fit(train)
    if model_dir is not None:
        model.write().overwrite().save(model_dir)
    pred = model.transform(test).select("game_pk", "at_bat_number", "pitch_number", vector_to_array("prob")[1].alias("p_hard"))
    return pred, model


def _hit_label() -> Column:
    return F.col("events").isin(*HIT_EVENTS)


def classification_metrics(pa: DataFrame, score: str = "estimated_ba_using_speedangle", threshold: float = 0.5) -> DataFrame:
    """Per season: accuracy, precision, recall, ROC AUC and Brier score of ``score`` as a hit predictor.

    AUC is the Mann-Whitney statistic with ties counting half, computed from
    per-(season, score) counts and a running sum over distinct scores, so the
    work per season is bounded by its distinct score values. The other metrics
    are sums over the same counts, so the rows are read and shuffled once.
    """
    rows = pa.filter(F.col(score).isNotNull()).select("game_year", F.col(score).alias("s"), _hit_label().alias("y"))
    yv = F.col("y").cast("double")
    by_score = rows.groupBy("game_year", "s").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum(yv).alias("pos"), F.sum(F.lit(1.0) - yv).alias("neg")
    )
    w = Window.partitionBy("game_year").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = by_score.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0.0)))
    pred = F.col("s") >= threshold
    labelled = F.col("pos") + F.col("neg")
    out = ranked.groupBy("game_year").agg(
        F.sum("cnt").alias("rows"),
        F.sum(labelled).alias("_labelled"),
        F.sum("pos").cast("long").alias("positives"),
        F.sum(F.when(pred, F.col("pos")).otherwise(F.col("neg"))).alias("_correct"),
        F.sum(F.when(pred, F.col("pos"))).cast("long").alias("_tp"),
        F.sum(F.when(pred, F.col("cnt"))).alias("_pp"),
        F.sum(F.col("pos") * F.pow(F.col("s") - 1.0, 2) + F.col("neg") * F.pow(F.col("s"), 2)).alias("_sq"),
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("_u"),
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
    ).withColumns(
        {
            "accuracy": F.try_divide(F.col("_correct"), F.col("_labelled")),
            "brier": F.try_divide(F.col("_sq"), F.col("_labelled")),
            "_tp": F.coalesce(F.col("_tp"), F.lit(0).cast("long")),
            "_pp": F.coalesce(F.col("_pp"), F.lit(0).cast("long")),
        }
    )
    return out.select(
        "game_year",
        "rows",
        "positives",
        "accuracy",
        F.when(F.col("_pp") > 0, F.col("_tp") / F.col("_pp")).alias("precision"),
        F.when(F.col("positives") > 0, F.col("_tp") / F.col("positives")).alias("recall"),
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_u") / (F.col("_p") * F.col("_n"))).alias("roc_auc"),
        "brier",
    )


def regression_metrics(pa: DataFrame, prediction: str = "estimated_woba_using_speedangle", actual: str = "woba_value") -> DataFrame:
    """Per season: RMSE, MAE, bias and R^2 of ``prediction`` against ``actual``."""
    rows = pa.filter(F.col(prediction).isNotNull() & F.col(actual).isNotNull())
    err = F.col(prediction) - F.col(actual)
    agg = rows.groupBy("game_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.pow(err, 2)).alias("_mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("bias"),
        F.sum(F.pow(err, 2)).alias("_sse"),
        F.var_pop(actual).alias("_var"),
    )
    sst = F.col("_var") * F.col("rows")
    return agg.select(
        "game_year",
        "rows",
        F.sqrt("_mse").alias("rmse"),
        "mae",
        "bias",
        F.when(sst > 0, F.lit(1.0) - F.col("_sse") / sst).alias("r2"),
    )


def calibration_table(pa: DataFrame, score: str = "estimated_ba_using_speedangle", bins: int = 10) -> DataFrame:
    """Mean predicted hit probability against observed hit rate in ``bins`` equal-width bins."""
    s = F.col(score)
    b = F.least(F.greatest(F.floor(s * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    rows = pa.filter(s.isNotNull()).select(b.alias("bin"), s.alias("s"), _hit_label().cast("double").alias("y"))
    return rows.groupBy("bin").agg(F.count(F.lit(1)).alias("rows"), F.avg("s").alias("mean_predicted"), F.avg("y").alias("observed_rate"))
