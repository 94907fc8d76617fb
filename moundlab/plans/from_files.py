"""Every job and report as a function of (session, folder of input tables).

Each function reads ``pitches``, ``games`` and ``players`` from ``data_dir``
(``<name>.parquet``), runs one job with its default parameters and returns
the result. Jobs that write tables write them under a new folder inside the
session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundlab.functions.exprs import regex_literal
from moundlab.operators import batters as B
from moundlab.operators import checks as C
from moundlab.operators import features as FT
from moundlab.operators import form as FO
from moundlab.operators import matchups as MU
from moundlab.operators import models as M
from moundlab.operators import next_pitch as N
from moundlab.operators import pitch_types as PT
from moundlab.operators import pitchers as P
from moundlab.operators import players as PL
from moundlab.operators import retraining as RT
from moundlab.operators import run_values as RV
from moundlab.operators import stats as ST
from moundlab.operators import teams as TE
from moundlab.plans import inputs
from moundlab.plans import jobs as J
from moundlab.plans import reports as R
from moundlab.session import run_dir
from moundlab.sources import current as CU
from moundlab.sources import landing as LA
from moundlab.sources.readers import load_tables, scan_pulls, table_path, write_table
from moundlab.sources.schema import PITCH_KEY

KEY = list(PITCH_KEY)


# Row-level features of current pitches.


def pitch_result_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = inputs.current(spark, data_dir)
    return FT.pitch_result_flags(cur).select(*KEY, "in_zone", "is_strike", "is_whiff", "is_contact", "is_called_strike", "is_chase", "is_barrel")


def count_base_state(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = inputs.current(spark, data_dir)
    return FT.count_base_state(cur).select(*KEY, "count_state", "is_ahead_count", "is_behind_count", "is_even_count", "runners_on", "risp", "high_leverage")


def previous_pitch(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = CU.current_pitches(inputs.pitches_by_pa(spark, data_dir))
    return FT.previous_pitch(cur).select(*KEY, "prev_pitch_type", "prev_pitch_result", "prev_strike")


def pa_endings(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.pa_endings(inputs.current(spark, data_dir)).select(*KEY, "pitcher", "batter", "events", "description")


def batter_swing_contact_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    pa = FT.batter_swing_contact_flags(FT.pa_endings(inputs.current(spark, data_dir)))
    cols = ["is_competitive_ab", "is_power_contact", "is_hard_contact", "is_soft_contact", "is_ground_ball", "is_line_drive", "is_fly_ball", "is_popup"]
    return pa.select(*KEY, *cols, "swung_at", "swung_and_missed", "made_contact")


def pitch_level_enhanced(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.enrich_pitches(CU.current_pitches(inputs.pitches_by_pa(spark, data_dir)))


def pitch_sequence_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pitch_sequence_effects(pitch_level_enhanced(spark, data_dir))


# Pitcher profiles.


def pitcher_by_pitch_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pitcher_by_pitch_type(inputs.pitcher_pa(spark, data_dir))


def pitcher_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pitcher_totals(inputs.pitcher_pa(spark, data_dir))


def pitcher_weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pitcher_weighted_scores(pitcher_by_pitch_type(spark, data_dir))


def pitcher_overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pitcher_overall_summary(inputs.stored(inputs.pitcher_pa(spark, data_dir)))


def season_pitcher_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.season_pitcher_profiles(inputs.pitcher_pa(spark, data_dir))


def pitcher_count_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pitcher_count_splits(inputs.batter_pa(spark, data_dir))


def pitcher_side_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pitcher_side_splits(inputs.batter_pa(spark, data_dir))


# Batter profiles.


def batter_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.batter_name_lookup(FT.pa_endings(inputs.current(spark, data_dir)), inputs.players(spark, data_dir))


def batter_by_pitch_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.batter_by_pitch_type(inputs.batter_pa(spark, data_dir), inputs.players(spark, data_dir))


def batter_vs_handedness(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.batter_vs_handedness(inputs.batter_pa(spark, data_dir))


def batter_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.batter_by_count(inputs.batter_pa(spark, data_dir))


def batter_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.batter_count_features(inputs.batter_pa(spark, data_dir))


def batter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.batter_totals(inputs.batter_pa(spark, data_dir))


def batter_weighted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.batter_weighted_rates(batter_by_pitch_type(spark, data_dir))


def batter_overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.batter_overall_summary(inputs.stored(inputs.batter_pa(spark, data_dir)), inputs.players(spark, data_dir))


def batter_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.batter_preview(batter_overall_summary(spark, data_dir))


def season_batter_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.season_batter_profiles(inputs.batter_pa(spark, data_dir), inputs.players(spark, data_dir))


# Form, workload and team effects.


def player_form_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return FO.player_form_by_date(inputs.pitcher_pa(spark, data_dir))


def pitcher_workload_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return FO.pitcher_workload_log(inputs.current(spark, data_dir))


def pitcher_fatigue_by_pitch_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return FO.pitcher_fatigue_by_pitch_count(inputs.current(spark, data_dir))


def park_adjusted_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the park factors first and adjusts by the stored ones."""
    pa = inputs.stored(FT.pa_endings(inputs.current(spark, data_dir)).select("game_year", "home_team", "away_team", "pitcher", "batter", "woba_value"))
    out = os.path.join(run_dir(spark, "parks"), "park_factors")
    write_table(TE.park_factors(pa), out)
    return TE.park_adjusted_profiles(pa, spark.read.parquet(out))


def pitcher_team_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ("game_year", "home_team", "away_team", "inning_topbot", "pitcher", "pitch_type", "woba_value")
    return TE.pitcher_team_outlook(inputs.stored(FT.pa_endings(inputs.current(spark, data_dir)).select(*columns)))


# Players.


DEFAULT_NAME_PATTERN = "^d[eé] la "


def find_player(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_NAME_PATTERN) -> DataFrame:
    return PL.find_player(inputs.players(spark, data_dir), pattern)


def distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.distinct_players(FT.pa_endings(inputs.current(spark, data_dir)))


def unknown_player_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.unknown_player_ids(inputs.raw_pitches(spark, data_dir), inputs.players(spark, data_dir))


# Reports over profile tables computed on the fly.


def top_pitchers(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_pitchers(pitcher_by_pitch_type(spark, data_dir))


def velocity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.velocity_matrix(inputs.stored(pitcher_by_pitch_type(spark, data_dir)))


def stuff_vs_command(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.stuff_vs_command(inputs.stored(pitcher_overall_summary(spark, data_dir)))


def arsenal_profile(spark: SparkSession, data_dir: str, pattern: str | None = None) -> DataFrame:
    by_type = inputs.stored(pitcher_by_pitch_type(spark, data_dir))
    if pattern is None:
        pattern = R.default_arsenal_pattern(by_type) or "(?!)"
    return R.arsenal_profile(by_type, pattern)


def league_pitch_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.league_pitch_mix(pitcher_by_pitch_type(spark, data_dir))


def contact_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.contact_quality(batter_by_pitch_type(spark, data_dir))


def discipline_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.discipline_profiles(inputs.stored(batter_overall_summary(spark, data_dir)))


def power_vs_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.power_vs_contact(inputs.stored(batter_overall_summary(spark, data_dir)))


def platoon_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.platoon_advantage(batter_overall_summary(spark, data_dir))


def platoon_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.platoon_matrix(batter_overall_summary(spark, data_dir))


def count_woba_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.count_woba_long(batter_overall_summary(spark, data_dir))


def count_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.count_performance(batter_overall_summary(spark, data_dir))


def _overall_summaries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Plate-appearance rows, and the pitcher and the batter summary made from them, each stored once."""
    pa = inputs.stored(inputs.batter_pa(spark, data_dir))
    return pa, inputs.stored(P.pitcher_overall_summary(pa)), inputs.stored(B.batter_overall_summary(pa, inputs.players(spark, data_dir)))


def velocity_vs_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.velocity_vs_contact(*_overall_summaries(spark, data_dir)[1:])


def pressure_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.pressure_trends(*_overall_summaries(spark, data_dir)[1:])


def velocity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = inputs.current(spark, data_dir).filter(F.col("pitch_type").isNotNull())
    return ST.box_stats(cur, ["pitch_type"], "release_speed")


# Matchups.


def _first_name(df: DataFrame, id_col: str, name_col: str) -> str:
    row = df.filter(F.col(name_col).isNotNull()).select(id_col, name_col).orderBy(id_col, name_col).first()
    return "(?!)" if row is None else regex_literal(row[name_col])


def matchup(spark: SparkSession, data_dir: str, pitcher_name: str | None = None, batter_name: str | None = None) -> DataFrame:
    _, po, bo = _overall_summaries(spark, data_dir)
    pitcher_name = pitcher_name or _first_name(po, "pitcher", "player_name")
    batter_name = batter_name or _first_name(bo, "batter", "formatted_name")
    return MU.matchup(po, bo, pitcher_name, batter_name)


def pitch_type_matchup(spark: SparkSession, data_dir: str, pitcher_name: str | None = None, batter_name: str | None = None, pitch: str | None = None) -> DataFrame:
    pt = inputs.stored(pitcher_by_pitch_type(spark, data_dir))
    bt = inputs.stored(batter_by_pitch_type(spark, data_dir))
    pitcher_name = pitcher_name or _first_name(pt, "pitcher", "player_name")
    batter_name = batter_name or _first_name(bt, "batter", "formatted_name")
    return MU.pitch_type_matchup(pt, bt, pitcher_name, batter_name, pitch)


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return MU.interaction_features(*_overall_summaries(spark, data_dir))


def results_on_similar_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ("pitcher", "batter", "p_throws", "pitch_type", "woba_value", "is_whiff", *MU.SIMILAR)
    return MU.results_on_similar_pitches(inputs.stored(inputs.pitcher_pa(spark, data_dir).select(*columns)))


def pitch_run_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the run value of every pitch, and totals the stored ones."""
    out = os.path.join(run_dir(spark, "run-values"), "pitch_values")
    write_table(RV.pitch_values(inputs.stored(RV.scoring(inputs.current(spark, data_dir)))), out)
    return RV.run_value_totals(spark.read.parquet(out))


# Sketches.


def approx_velocity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = inputs.current(spark, data_dir).filter(F.col("pitch_type").isNotNull())
    return ST.approx_quantiles(cur, ["pitch_type"], "release_speed", (0.1, 0.5, 0.9), ("p10", "p50", "p90"))


def approx_distinct_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    pa = FT.pa_endings(inputs.current(spark, data_dir))
    return ST.approx_distinct(pa, "pitcher", "batter", volume="pa", estimate="batters_est")


def approx_batter_exit_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    pa = FT.pa_endings(inputs.current(spark, data_dir))
    return ST.approx_quantiles(pa, ["batter"], "launch_speed", (0.5, 0.9), ("p50", "p90"))


# Landing, current tables and data checks.


def scan_raw_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.pull_summary(scan_pulls(spark, table_path(data_dir, "pitches")))


def land_pitch_date_range(spark: SparkSession, data_dir: str, start: str = "2024-01-01", end: str = "2024-12-31") -> DataFrame:
    return LA.land_date_range(inputs.raw_pitches(spark, data_dir), start, end, os.path.join(run_dir(spark, "landed"), "pitches"))


def validate_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "validated")
    passing, failing = C.validate_pitches(inputs.raw_pitches(spark, data_dir))
    write_table(passing, os.path.join(out, "validated_pitches"))
    write_table(failing, os.path.join(out, "quarantined_pitches"))
    return spark.read.parquet(os.path.join(out, "quarantined_pitches")).select(*KEY, "source_file", "reasons")


def dedupe_pitch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    out = os.path.join(run_dir(spark, "deduped"), "pitches")
    write_table(CU.dedupe_rows(inputs.pitches_by_pa(spark, data_dir)), out)
    return spark.read.parquet(out).select(*KEY, "source_file", "pulled_at", "copies")


def upsert_pitch_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    out = os.path.join(run_dir(spark, "current"), "current_pitches")
    write_table(LA.merge_pitch_versions(None, inputs.raw_pitches(spark, data_dir)), out)
    cur = spark.read.parquet(out)
    return cur.select(*KEY, "source_file", "pulled_at", "description", "pitch_type", "release_speed", "launch_speed", F.size("pulls").cast("long").alias("versions"))


def upsert_game_status(spark: SparkSession, data_dir: str) -> DataFrame:
    out = os.path.join(run_dir(spark, "games"), "current_games")
    write_table(LA.merge_game_states(None, inputs.games(spark, data_dir)), out)
    cur = spark.read.parquet(out)
    return cur.select("game_pk", "game_date", "game_type", "home_team", "away_team", "status", "updated_at", F.size("reports").cast("long").alias("versions"))


def orphan_pitch_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.orphan_pitch_games(inputs.raw_pitches(spark, data_dir), inputs.games(spark, data_dir))


def duplicate_pitch_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.duplicate_pitch_keys(inputs.raw_pitches(spark, data_dir))


# Whole jobs.


def build_pitcher_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.build_pitcher_profiles(CU.current_pitches(inputs.pitches_by_pa(spark, data_dir)), run_dir(spark, "pitcher-profiles"))


def build_batter_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.build_batter_profiles(inputs.batter_pa(spark, data_dir), inputs.players(spark, data_dir), run_dir(spark, "batter-profiles"))


def _build_six(spark: SparkSession, data_dir: str) -> str:
    out = run_dir(spark, "profiles")
    J.build_pitcher_profiles(CU.current_pitches(inputs.pitches_by_pa(spark, data_dir)), out)
    level = spark.read.parquet(os.path.join(out, "pitch_level_enhanced"))
    J.build_batter_profiles(J.batter_rows_from_level(level), inputs.players(spark, data_dir), out)
    return out


def all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _build_six(spark, data_dir)
    return J.run_reports(load_tables(spark, out), os.path.join(out, "reports"))


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _build_six(spark, data_dir)
    return table_summary_of(load_tables(spark, out))


def table_summary_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, columns and distinct players of each processed table."""
    parts = []
    for name, df in tables.items():
        if "formatted_name" in df.columns:
            players = F.count_distinct("formatted_name")
        elif "player_name" in df.columns:
            players = F.count_distinct("player_name")
        else:
            players = F.lit(None).cast("long")
        parts.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"), F.lit(len(df.columns)).cast("long").alias("columns"), players.alias("players")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rebuild_all_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.rebuild_all_outputs(inputs.raw_pitches(spark, data_dir), inputs.players(spark, data_dir), run_dir(spark, "rebuild"))


# Training data, splits and models.


def training_table(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    return _training_table(inputs.model_pitches(spark, data_dir), cutoff)


def _training_table(pitches: DataFrame, cutoff=None) -> DataFrame:
    return M.training_table(pitches, M.season_cutoff(pitches) if cutoff is None else cutoff)


def season_holdout_split(spark: SparkSession, data_dir: str, holdout_year: int | None = None) -> DataFrame:
    """The hold-out season's first day is also the cutoff of the profiles."""
    cutoff = None if holdout_year is None else dt.date(holdout_year, 1, 1)
    return M.season_holdout_split(training_table(spark, data_dir, cutoff), holdout_year).select("game_pk", "at_bat_number", "game_year", "split")


def latest_month_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    pitches = inputs.model_pitches(spark, data_dir)
    tt = M.training_table(pitches, M.month_cutoff(M.pa_last_rows(pitches)))
    return M.latest_month_holdout(tt).select("game_pk", "at_bat_number", "game_date", "split")


def within_season_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.within_season_folds(training_table(spark, data_dir)).select("game_pk", "at_bat_number", "game_year", "fold")


def _outcome_models(spark: SparkSession, data_dir: str):
    pitches = inputs.model_pitches(spark, data_dir)
    split = inputs.stored(M.season_holdout_split(_training_table(pitches)))
    return M.outcome_probability_model(split, os.path.join(run_dir(spark, "models"), "outcome"), current=pitches)


def outcome_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _outcome_models(spark, data_dir)[0]


def outcome_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.feature_importances(spark, _outcome_models(spark, data_dir)[1])


def cross_validated_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row takes its profiles from the seasons before its own, so that none holds its own outcome."""
    pitches = inputs.model_pitches(spark, data_dir)
    return M.cross_validated_outcome_errors(M.within_season_folds(M.as_of_season_profiles(_training_table(pitches), pitches)))


def retrain_outcome_models(spark: SparkSession, data_dir: str) -> DataFrame:
    pitches = inputs.model_pitches(spark, data_dir)
    return RT.retrain_outcome_models(inputs.stored(M.as_of_season_profiles(_training_table(pitches), pitches)), os.path.join(run_dir(spark, "models"), "monthly"))


def next_pitch_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.next_pitch_model(inputs.stored(N.pitch_situations(inputs.current(spark, data_dir))), os.path.join(run_dir(spark, "models"), "next_pitch"))


def fill_missing_pitch_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return PT.fill_missing_pitch_types(inputs.stored(inputs.current(spark, data_dir).select(*KEY, "pitcher", "pitch_type", "p_throws", *PT.SPREADS)))


def _batted_pa(spark: SparkSession, data_dir: str) -> DataFrame:
    out = os.path.join(run_dir(spark, "training"), "batted_balls")
    write_table(M.batted_ball_rows(inputs.batter_pa(spark, data_dir)), out)
    return spark.read.parquet(out)


def exit_velocity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    pred, _ = M.exit_velocity_model(_batted_pa(spark, data_dir), model_dir=os.path.join(run_dir(spark, "models"), "exit_velocity"))
    return pred


def hard_contact_model(spark: SparkSession, data_dir: str) -> DataFrame:
    pred, _ = M.hard_contact_model(_batted_pa(spark, data_dir), model_dir=os.path.join(run_dir(spark, "models"), "hard_contact"))
    return pred


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.classification_metrics(FT.pa_endings(inputs.current(spark, data_dir)))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.regression_metrics(FT.pa_endings(inputs.current(spark, data_dir)))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.calibration_table(FT.pa_endings(inputs.current(spark, data_dir)))

