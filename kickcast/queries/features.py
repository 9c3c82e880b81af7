"""Queries for leakage-free features and model evaluation folds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kickcast.functions.matches import SEASON_KEY, is_played
from kickcast.functions.probabilities import ODDS_COLS
from kickcast.operators import elo, folds, form, rating_snapshots, scaling, schedule
from kickcast.operators.features import (
    FEATURES,
    build_training_features,
    build_unplayed_features,
)
from kickcast.session import materialize, new_scratch_path
from kickcast.sources import squad_values, xg_reports
from kickcast.sources.tables import Tables


def team_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per team per result, with goals, points and a chronological appearance number."""
    return form.number_appearances(_results(spark, data_dir))


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' rolling form over their five matches before each result."""
    return form.rolling_form(_results(spark, data_dir)).drop("league_id")


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' pre-match Elo ratings for each result, without home advantage."""
    return elo.pre_match_ratings(_results(spark, data_dir))


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots of each team's Elo rating and form every four weeks, used to replay corrected results."""
    return rating_snapshots.history(Tables(spark, data_dir).fixtures)


def search_elo_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search 16 pairs of Elo K-factor and home advantage, returning each league's errors and best pair."""
    return elo.search_settings(_results(spark, data_dir))


def feature_matrix(
    spark: SparkSession, data_dir: str, cutoff: datetime | None = None
) -> DataFrame:
    """Return the training matrix: the outcome, seven features and closing odds of every result."""
    features = build_training_features(Tables(spark, data_dir).fixtures, cutoff)
    return features.select("match_id", *SEASON_KEY, "outcome", *FEATURES, *ODDS_COLS)


def upcoming_fixture_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven features of every unplayed fixture, using only results known before its kickoff."""
    return build_unplayed_features(Tables(spark, data_dir).fixtures).select(
        "match_id", "league_id", *FEATURES
    )


def xg_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's mean expected goals for and against over its five matches before each result."""
    tables = Tables(spark, data_dir)
    cache_dir = new_scratch_path(spark, "xg")
    results = xg_reports.ingest(
        tables.optional("xg_reports"), tables.teams, tables.fixtures, cache_dir
    )
    return form.expected_goals_form(results)


def squad_value_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both squads' latest market values before each fixture's match day, and their difference."""
    tables = Tables(spark, data_dir)
    valuations = squad_values.ingest(
        tables.squad_values, tables.teams, new_scratch_path(spark, "squad-values")
    )
    return squad_values.value_deltas(tables.fixtures, valuations)


def rest_and_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' rest days before each fixture and their kickoff counts over the preceding two weeks."""
    return schedule.rest_and_congestion(Tables(spark, data_dir).fixtures)


def season_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's seasons, ranked chronologically, with their cutoffs and backtest roles."""
    return folds.season_folds(_results(spark, data_dir))


def expanding_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and test matches of every walk-forward fold."""
    results = _results(spark, data_dir)
    splits = folds.assign_to_folds(results, folds.season_folds(results))
    return splits.select("test_season", "match_id", "league_id", "role")


def fold_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the teams in each fold and flag those with no training history as promoted."""
    return folds.fold_teams(_results(spark, data_dir))


def promoted_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag teams with no history in each league's latest season and compare with the teams table's promoted flag."""
    tables = Tables(spark, data_dir)
    return folds.promotion_audit(tables.fixtures, tables.teams)


def impute_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardise each held-out season's features using statistics from its training seasons only."""
    features = materialize(build_training_features(Tables(spark, data_dir).fixtures))
    training, holdout = folds.train_and_test(features, folds.season_folds(features))
    return scaling.scale_by_group(training, holdout, folds.FOLD, FEATURES).select(
        "match_id", *SEASON_KEY, *FEATURES
    )


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).fixtures.where(is_played())
