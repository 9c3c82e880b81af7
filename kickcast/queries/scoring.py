"""Queries for evaluating market odds, stored forecasts and forecast blends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickcast.functions.goals import RATE_COLS
from kickcast.functions.matches import is_played
from kickcast.functions.probabilities import PROB_COLS, has_mass
from kickcast.operators import blending, forecasts, market, scorecards, scorelines
from kickcast.session import new_scratch_path
from kickcast.sources import season_files, serving
from kickcast.sources.store import save
from kickcast.sources.tables import Tables


def market_probs(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return market-implied probabilities for every fixture, with the bookmaker's margin removed."""
    quotes = market.with_market_probs(Tables(spark, data_dir).fixtures, strict)
    return quotes.select("match_id", "quote_state", "overround", *PROB_COLS)


def market_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return evaluation metrics for the closing odds per league and season."""
    return market.market_scorecard(Tables(spark, data_dir).fixtures).drop(
        "mean_overround"
    )


def odds_source_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the margin and RPS of every odds source in the season files, to identify the strongest benchmark."""
    quotes = season_files.quotes_by_source(
        season_files.chosen_files(Tables(spark, data_dir).season_files)
    )
    group_keys = ["season", "odds_prefix"]
    return market.market_scorecard(quotes, group_keys).select(
        *group_keys,
        "n_matches",
        F.col("n_market").alias("n_quoted"),
        "mean_overround",
        "rps"
    )


def forecast_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the public accuracy record: each model's latest pre-kickoff forecasts, with provenance and metrics."""
    tables = Tables(spark, data_dir)
    return forecasts.build_accuracy_record(
        tables.predictions, tables.fixtures, tables.model_runs
    )


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's mean RPS, log loss and Brier score per league and season."""
    return scorecards.scorecard(_load_played_forecasts(spark, data_dir))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best model per league and season, and whether the blend outperformed both components."""
    return scorecards.leaderboard(model_scorecard(spark, data_dir))


def pooled_market_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RPS gap between the blend and the closing odds per season, per league and overall."""
    tables = Tables(spark, data_dir)
    blends = forecasts.get_played_forecasts(
        tables.predictions, tables.fixtures, [forecasts.BLEND]
    )
    return scorecards.market_gap(blends, tables.fixtures)


def reliability_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast probability with observed frequency in ten bins, per model and outcome."""
    return scorecards.reliability(_load_played_forecasts(spark, data_dir))


def running_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each model's cumulative and rolling metrics as of each gameweek."""
    metrics = scorecards.running_scores(_load_played_forecasts(spark, data_dir))
    return save(
        spark, new_scratch_path(spark, "store"), serving.CALIBRATION_METRICS, metrics
    )


def accuracy_tripwire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's three-way accuracy per league, flagging values high enough to suggest data leakage."""
    return scorecards.accuracy_tripwire(_load_played_forecasts(spark, data_dir))


def blend_forecasts(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Blend each run's goal-model and tree forecasts using that run's weight."""
    tables = Tables(spark, data_dir)
    forecast_pairs = forecasts.pivot_run_forecasts(
        tables.predictions.where(has_mass()), blending.COMPONENTS
    )
    return blending.blend_runs(forecast_pairs, tables.model_runs, strict)


def select_blend_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search 21 blend weights per league and season, returning the RPS of each and flagging the best."""
    return blending.search_weights(_load_played_forecast_pairs(spark, data_dir))


def blend_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each league's blend weight on one season and compare the blend with its components on the next."""
    return blending.holdout_report(_load_played_forecast_pairs(spark, data_dir))


def blend_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total variation distance between blended and goal-model forecasts per gameweek."""
    tables = Tables(spark, data_dir)
    forecast_pairs = forecasts.pivot_final_forecasts(
        tables.predictions, tables.fixtures, blending.DRIFT_VARIANTS
    )
    return blending.drift_by_gameweek(forecast_pairs)


def scoreline_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 11 by 11 scoreline distribution of every unplayed fixture from its latest stored goal rates."""
    tables = Tables(spark, data_dir)
    rates = forecasts.get_final_rates(
        tables.predictions, tables.fixtures.where(~is_played())
    )
    return scorelines.scoreline_grid(rates, ["match_id"])


def outcome_probs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the home, draw and away probabilities of every unplayed fixture from its latest stored goal rates."""
    tables = Tables(spark, data_dir)
    rates = forecasts.get_final_rates(
        tables.predictions, tables.fixtures.where(~is_played())
    )
    return scorelines.derived_markets(rates, ["match_id"]).select(
        "match_id", *PROB_COLS
    )


def derived_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive outcome and goal market probabilities from the scoreline grid of every stored goal-model forecast."""
    rates = forecasts.filter_valid_rates(Tables(spark, data_dir).predictions)
    return scorelines.derived_markets(
        rates.select("prediction_id", *RATE_COLS, "rho").distinct(), ["prediction_id"]
    )


def _load_played_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return forecasts.get_played_forecasts(tables.predictions, tables.fixtures)


def _load_played_forecast_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return forecasts.pivot_final_forecasts(
        tables.predictions, tables.fixtures.where(is_played()), blending.COMPONENTS
    )
