"""Monthly retraining of the outcome models, with a stored model replaced only by a better one.

Every saved model has a new folder of its own, ``<target>/<month>-<number>``, and counts as
stored once an ``accepted`` table stands beside it. That table is written last and nothing
is overwritten, so a job stopped at any point leaves the stored model as it was.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundlab.operators.models import OUTCOME_TARGETS, fit_outcome_models, score_outcomes
from moundlab.sources.fs import committed, list_dirs

_REPORT = "target string, month date, rows bigint, base_error double, stored_error double, new_error double, kept string"


def stored_model(spark: SparkSession, model_dir: str, target: str) -> str | None:
    """The folder of the latest accepted model for ``target``; None if there is none."""
    versions = [os.path.join(model_dir, target, v) for v in list_dirs(spark, os.path.join(model_dir, target))]
    return max((v for v in versions if committed(spark, os.path.join(v, "accepted"))), default=None)


def _save(spark: SparkSession, model: PipelineModel, model_dir: str, target: str, month: dt.date) -> str:
    number = len(list_dirs(spark, os.path.join(model_dir, target)))
    version = os.path.join(model_dir, target, f"{month.isoformat()}-{number:05d}")
    model.save(os.path.join(version, "model"))
    return version


def _accept(spark: SparkSession, version: str, rows: int) -> None:
    spark.createDataFrame([(rows,)], "training_rows bigint").write.parquet(os.path.join(version, "accepted"))


def _errors(models: dict[str, PipelineModel], rows: DataFrame) -> dict[str, float]:
    """Mean squared error of each target's model on ``rows``."""
    names = dict(zip(OUTCOME_TARGETS, ("p_hit", "p_strikeout", "p_walk")))
    scored = score_outcomes(models, rows, keep=OUTCOME_TARGETS)
    return scored.agg(*[F.avg(F.pow(F.col(t).cast("double") - F.col(names[t]), 2)).alias(t) for t in models]).first().asDict()


def retrain_outcome_models(rows: DataFrame, model_dir: str, seed: int = 7) -> DataFrame:
    """One row per target: errors of the stored and the new model on the latest month, and which of them is kept.

    ``rows`` is a training table whose profiles come from before each row's season. The
    new models are fitted on all rows before the latest month. Where ``model_dir`` holds
    no accepted model yet, one fitted on the rows before the month before that is stored
    first. With fewer than three months of rows nothing is fitted and no row returned.
    """
    spark = rows.sparkSession
    month = F.trunc("game_date", "month")
    months = [r[0] for r in rows.select(month.alias("m")).distinct().orderBy(F.desc("m")).limit(3).collect()]
    if len(months) < 3:
        return spark.createDataFrame([], _REPORT)
    latest, before, _ = months
    train, test = rows.filter(month < F.lit(latest)), rows.filter(month == F.lit(latest))
    n = train.count()

    missing = [t for t in OUTCOME_TARGETS if stored_model(spark, model_dir, t) is None]
    if missing:
        first = rows.filter(month < F.lit(before))
        for target, model in fit_outcome_models(first, seed, missing).items():
            _accept(spark, _save(spark, model, model_dir, target, before), first.count())
    stored = {t: PipelineModel.load(os.path.join(stored_model(spark, model_dir, t), "model")) for t in OUTCOME_TARGETS}
    stored_error = _errors(stored, test)

    new = fit_outcome_models(train, seed)
    new_error = _errors(new, test)
    rates = train.agg(*[F.avg(F.col(t).cast("double")).alias(t) for t in OUTCOME_TARGETS]).first()
    base = test.agg(F.count(F.lit(1)).alias("rows"), *[F.avg(F.pow(F.col(t).cast("double") - rates[t], 2)).alias(t) for t in OUTCOME_TARGETS]).first()
    report = []
    for t in OUTCOME_TARGETS:
        better = new_error[t] < stored_error[t]
        if better:
            _accept(spark, _save(spark, new[t], model_dir, t, latest), n)
        report.append((t, latest, base["rows"], base[t], stored_error[t], new_error[t], "new" if better else "stored"))
    return spark.createDataFrame(report, _REPORT)
