"""Queries that run each streaming job on a replay of its recorded input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from kickcast.functions.matches import SEASON_KEY
from kickcast.session import new_scratch_path
from kickcast.sources.prediction_log import GuardedLog
from kickcast.sources.season_cache import SeasonCache
from kickcast.sources.store import Store
from kickcast.sources.tables import Tables
from kickcast.streaming import runner
from kickcast.streaming.blend_drift import LiveDrift
from kickcast.streaming.live_record import LiveRecord
from kickcast.streaming.live_results import (
    LiveRatings,
    LiveScores,
    LiveStandings,
    LiveTable,
)
from kickcast.streaming.moved_kickoffs import RescheduleAwareLog


def stream_score_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored forecasts as live results arrive, per model and gameweek."""
    tables = Tables(spark, data_dir)
    return _consume_feed(
        LiveScores(
            tables.predictions, tables.fixtures, new_scratch_path(spark, "store")
        ),
        tables,
    )


def stream_running_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each model's cumulative and rolling metrics from the prediction and result streams."""
    return _build_live_metrics(Tables(spark, data_dir)).running_scores()


def stream_reliability_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each model's reliability bins from the prediction and result streams."""
    return _build_live_metrics(Tables(spark, data_dir)).reliability()


def stream_live_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update league standings from the result feed, retracting results that are corrected or annulled."""
    tables = Tables(spark, data_dir)
    return _consume_feed(
        LiveStandings(tables.fixtures, new_scratch_path(spark, "store")), tables
    )


def stream_team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update every team's Elo rating and form, applying late-arriving results in event-time order."""
    tables = Tables(spark, data_dir)
    return _consume_feed(
        LiveRatings(tables.fixtures, new_scratch_path(spark, "store")), tables
    )


def stream_guarded_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming predictions created before kickoff, quarantine the rest, and count both per run."""
    tables = Tables(spark, data_dir)
    prediction_log = GuardedLog(
        tables.fixtures, Store(spark, new_scratch_path(spark, "store"))
    )
    _replay(tables.predictions, "created_at", prediction_log.apply)
    return prediction_log.read()


def stream_moved_kickoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming predictions as kickoffs are rescheduled, and count initial and current verdicts per run."""
    tables = Tables(spark, data_dir)
    prediction_log = RescheduleAwareLog(
        tables.fixtures, Store(spark, new_scratch_path(spark, "store"))
    )
    prediction_log.follow(
        _replay_predictions(tables), _replay_result_feed(tables)
    ).awaitTermination()
    return prediction_log.read()


def stream_blend_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor drift between blended and goal-model forecasts per run as predictions arrive."""
    drift = LiveDrift(Store(spark, new_scratch_path(spark, "store")))
    _replay(Tables(spark, data_dir).predictions, "created_at", drift.apply)
    return drift.read()


def stream_season_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the match history, overwriting a season whenever a newer valid file arrives."""
    cache = SeasonCache(spark, new_scratch_path(spark, "history"))
    _replay(Tables(spark, data_dir).season_files, "landed_at", cache.take_in)
    return cache.summary().select(
        *SEASON_KEY,
        "file_id",
        "n_matches",
        "total_goals",
        "n_quoted",
        "first_date",
        "last_date",
    )


def _replay_result_feed(tables: Tables) -> DataFrame:
    return runner.replay(
        tables.result_feed, "received_at", new_scratch_path(tables.spark, "inbox")
    )


def _replay_predictions(tables: Tables) -> DataFrame:
    return runner.replay(
        tables.predictions, "created_at", new_scratch_path(tables.spark, "inbox")
    )


def _consume_feed(live_table: LiveTable, tables: Tables) -> DataFrame:
    live_table.follow(_replay_result_feed(tables)).awaitTermination()
    return live_table.read()


def _build_live_metrics(tables: Tables) -> LiveRecord:
    metrics = LiveRecord(
        _replay_predictions(tables),
        tables.fixtures,
        new_scratch_path(tables.spark, "store"),
    )
    metrics.follow(_replay_result_feed(tables)).awaitTermination()
    return metrics


def _replay(df: DataFrame, arrival_col: str, apply_batch: runner.BatchJob) -> None:
    scratch_dir = new_scratch_path(df.sparkSession, "replay")
    runner.process_available(
        runner.replay(df, arrival_col, f"{scratch_dir}/inbox"),
        apply_batch,
        f"{scratch_dir}/checkpoint",
    )
