"""Queries for model training, backtesting and inference."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickcast.functions.matches import is_played
from kickcast.functions.probabilities import PROB_COLS
from kickcast.models import boosting, calibration, logistic
from kickcast.operators.features import build_training_features
from kickcast.operators.forecasts import TREES, get_final_forecasts
from kickcast.operators.form import XG_FEATURES
from kickcast.plans import (
    covariates,
    half_life,
    history,
    preseason,
    replay,
    training,
    walk_forward,
    weekly,
)
from kickcast.plans.production import run_cycle
from kickcast.plans.season_backtest import backtest_seasons
from kickcast.session import new_scratch_path
from kickcast.sources import raw_folder
from kickcast.sources.tables import Tables

HOLDOUT_FROM = datetime(2025, 7, 1)
WEEKLY_RUN_TIME = datetime(2026, 3, 9, 6)
CYCLE_RUN_TIMES = (datetime(2026, 3, 2, 6), WEEKLY_RUN_TIME)
COVARIATE_RUN_TIME = datetime(2026, 1, 5, 6)


def logistic_baseline(
    spark: SparkSession, data_dir: str, holdout_from: datetime = HOLDOUT_FROM
) -> DataFrame:
    """Train a logistic baseline pooled across leagues and forecast the holdout set."""
    train_df, holdout_df = training.split_at(
        build_training_features(Tables(spark, data_dir).fixtures), holdout_from
    )
    return logistic.forecast_pooled(train_df, holdout_df).select(
        "match_id", "outcome", *PROB_COLS
    )


def boosted_outcome(
    spark: SparkSession, data_dir: str, holdout_from: datetime = HOLDOUT_FROM
) -> DataFrame:
    """Train boosted trees pooled across leagues and return uncalibrated probabilities for the holdout set."""
    train_df, holdout_df = training.split_at(
        build_training_features(Tables(spark, data_dir).fixtures), holdout_from
    )
    return (
        boosting.fit(train_df)
        .forecast(holdout_df)
        .select("match_id", "outcome", *PROB_COLS)
    )


def calibrated_boosted_outcome(
    spark: SparkSession, data_dir: str, holdout_from: datetime = HOLDOUT_FROM
) -> DataFrame:
    """Forecast the holdout set using the blend's outcome model: boosted trees with three-fold calibration."""
    fixtures = Tables(spark, data_dir).fixtures
    report_dir = new_scratch_path(spark, "report")
    return training.forecast_calibrated_holdout(
        fixtures, holdout_from, report_dir
    ).select("match_id", "outcome", *PROB_COLS)


def isotonic_calibration(
    spark: SparkSession, data_dir: str, holdout_from: datetime = HOLDOUT_FROM
) -> DataFrame:
    """Fit isotonic calibration on stored pre-holdout tree forecasts and apply it to the holdout forecasts."""
    tables = Tables(spark, data_dir)
    train_df, holdout_df = training.split_at(
        get_final_forecasts(tables.predictions, tables.fixtures, [TREES]), holdout_from
    )
    calibrated = calibration.recalibrate(
        train_df.where(F.col("outcome").isNotNull()), holdout_df
    )
    return calibrated.select("match_id", "prediction_id", *PROB_COLS)


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one baseline per league, then load them to forecast all unplayed fixtures."""
    fixtures = Tables(spark, data_dir).fixtures
    model_dir = new_scratch_path(spark, "models")
    training.train_baselines(fixtures, model_dir)
    return training.score_with_baselines(fixtures, model_dir).select(
        "match_id", "league_id", "n_train", *PROB_COLS
    )


def fit_team_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each league's goal model and return every team's attack and defence strengths."""
    models = training.fit_league_strengths(
        Tables(spark, data_dir).fixtures, new_scratch_path(spark, "models")
    )
    strength_cols = ["att_mean", "att_sd", "def_mean", "def_sd"]
    return models.strengths().select(
        "league_id", "team_id", *strength_cols, "mu", "home_adv", "rho"
    )


def learn_promoted_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each league's goal-scoring penalty for teams flagged as promoted."""
    tables = Tables(spark, data_dir)
    model_dir = new_scratch_path(spark, "models")
    return training.learn_promoted_penalty(
        tables.fixtures, tables.teams.where("is_promoted"), model_dir
    )


def replay_weekly_refits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the goal model against the closing odds on each league's last season, refitting every Monday."""
    return replay.replay_season(
        Tables(spark, data_dir).fixtures, new_scratch_path(spark, "report")
    )


def fitted_model_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each league's goal model and run both predictive checks and the defence sign check on it."""
    tables = Tables(spark, data_dir)
    return training.check_goal_models(tables.fixtures, tables.teams)


def search_half_life(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Tune each league's half-life by refitting the goal model for every candidate and holdout season."""
    return half_life.tune(
        Tables(spark, data_dir).fixtures,
        new_scratch_path(spark, "report"),
        strict=strict,
    )


def walk_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run walk-forward validation of the baseline against the market on recent seasons in the fixtures table."""
    return walk_forward.baseline_against_market(
        Tables(spark, data_dir).fixtures.where(is_played())
    )


def feature_set_backtest(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Backtest whether expected goals, squad value and schedule features improve the baseline in each season."""
    tables = Tables(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "feature-sets")
    features = covariates.result_rows(tables, f"{scratch_dir}/cache")
    return covariates.backtest_feature_sets(
        features, f"{scratch_dir}/report", strict=strict
    )


def covariate_forecast_run(
    spark: SparkSession, data_dir: str, run_time: datetime = COVARIATE_RUN_TIME
) -> DataFrame:
    """Forecast all remaining fixtures using trees with added expected goals, squad value and schedule features."""
    forecasts = covariates.forecast_run(
        Tables(spark, data_dir), run_time, new_scratch_path(spark, "store")
    )
    return forecasts.select(
        "match_id", "league_id", "elo_diff", *XG_FEATURES, "value_delta", *PROB_COLS
    )


def label_leak_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the backtest detects label leakage: using the result as a feature should sharply lower RPS."""
    return walk_forward.label_leak_check(
        Tables(spark, data_dir).fixtures.where(is_played())
    )


def validate_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the season files and run walk-forward validation of the logistic baseline against the market."""
    return history.validate(spark, None, *_land_season_files(spark, data_dir))


def compare_five_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the season files and compare the baseline, goal model, trees, blend and market per league."""
    return history.compare(spark, None, *_land_season_files(spark, data_dir))


def weekly_forecast_run(
    spark: SparkSession, data_dir: str, run_time: datetime = WEEKLY_RUN_TIME
) -> DataFrame:
    """Run the automated weekly job: merge new results, refit, apply quality gates, blend and publish."""
    return weekly.WeeklyRun(
        Tables(spark, data_dir), run_time, new_scratch_path(spark, "store")
    ).run()


def weekly_production_cycle(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = CYCLE_RUN_TIMES
) -> DataFrame:
    """Run the full weekly pipeline at each run time on a shared store, and score forecasts from earlier runs."""
    return run_cycle(
        Tables(spark, data_dir), run_times, new_scratch_path(spark, "store")
    ).select(
        "cutoff",
        "match_id",
        "model_variant",
        "league_id",
        "status",
        "blend_weight",
        "home_xg_for_roll",
        "away_xg_for_roll",
        *PROB_COLS,
        "rps",
    )


def season_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest pre-season title, relegation and points forecasts against the actual final standings."""
    return backtest_seasons(
        Tables(spark, data_dir).fixtures, new_scratch_path(spark, "report")
    )


def preseason_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freeze a forecast of each league's latest season before its first kickoff."""
    return preseason.lock_forecast(
        Tables(spark, data_dir).fixtures, new_scratch_path(spark, "store")
    )


def _land_season_files(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    scratch_dir = new_scratch_path(spark, "history")
    raw_folder.land(Tables(spark, data_dir).season_files, f"{scratch_dir}/raw")
    return f"{scratch_dir}/raw", f"{scratch_dir}/cache", f"{scratch_dir}/report"
