"""Ingestion queries for season files, the live feed, expected goals and team name resolution."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickcast.functions.matches import (
    GOAL_COLS,
    TEAM_ID_COLS,
    SEASON_KEY,
    utc_timestamp_literal,
)
from kickcast.operators.team_names import reconcile
from kickcast.plans import training_history
from kickcast.session import new_scratch_path, spread
from kickcast.sources import raw_folder, result_feed, season_files, xg_reports
from kickcast.sources.season_cache import SeasonCache, load_history
from kickcast.sources.tables import Tables

REQUIRED_SEASONS = ("2015-16", "2016-17", "2017-18", "2018-19", "2019-20")
FIRST_LOAD_AT = datetime(2026, 1, 1)
REFRESHED_SEASONS = ("2018-19",)


def load_match_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the season downloads as files and load them into one typed, ordered and cached match history."""
    scratch_dir = new_scratch_path(spark, "history")
    raw_folder.land(Tables(spark, data_dir).season_files, f"{scratch_dir}/raw")
    return load_history(spark, None, f"{scratch_dir}/raw", f"{scratch_dir}/cache")


def refresh_season_cache(
    spark: SparkSession,
    data_dir: str,
    first_load_at: datetime = FIRST_LOAD_AT,
    refresh: Sequence[str] = REFRESHED_SEASONS,
) -> DataFrame:
    """Run an initial and an incremental load, and report the cache state.

    The initial load covers files landed before ``first_load_at``. The incremental load covers all files and
    forces a reload of the seasons in ``refresh``.
    """
    files = Tables(spark, data_dir).season_files
    scratch_dir = new_scratch_path(spark, "history")
    raw_dir = f"{scratch_dir}/raw"
    cache = SeasonCache(spark, f"{scratch_dir}/cache")
    raw_folder.land(
        files.where(F.col("landed_at") < utc_timestamp_literal(first_load_at)), raw_dir
    )
    cache.load(raw_dir)
    raw_folder.land(files, raw_dir)
    report = cache.load_and_report(raw_dir, refresh=refresh)
    return report.select(*SEASON_KEY, "file_id", "n_matches", "total_goals", "origin")


def build_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the season files, fixtures and live results into one history with resolved team ids."""
    tables = Tables(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "history")
    raw_folder.land(tables.season_files, f"{scratch_dir}/raw")
    return training_history.build(
        tables, f"{scratch_dir}/raw", f"{scratch_dir}/cache", f"{scratch_dir}/output"
    )


def season_manifest(
    spark: SparkSession,
    data_dir: str,
    seasons: Sequence[str] = REQUIRED_SEASONS,
    strict: bool = False,
) -> DataFrame:
    """List each league's required season files by name and flag the missing ones."""
    return raw_folder.manifest(Tables(spark, data_dir).season_files, seasons, strict)


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which downloads are valid season files, with their encoding and odds layout."""
    return season_files.audit(Tables(spark, data_dir).season_files)


def season_line_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invalid or suspect line in the season files, including superseded files."""
    return season_files.line_faults(
        spread(Tables(spark, data_dir).season_files, "file_id")
    )


def reconcile_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each source's team names to team ids, flagging unknown or ambiguous names."""
    tables = Tables(spark, data_dir)
    team_cols = ["league_id", "home_team", "away_team"]
    sources = {
        "csv": season_files.match_lines(
            season_files.parse_lines(season_files.chosen_files(tables.season_files))
        ),
        "xg": tables.xg_reports.select("report_id", *team_cols).distinct(),
        "feed": tables.result_feed.select("message_id", *team_cols).distinct(),
    }
    return reconcile(sources, tables.teams)


def merge_live_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the live feed into a stored fixtures table and return each fixture with its change type."""
    tables = Tables(spark, data_dir)
    merged = result_feed.upsert_fixtures(
        tables.result_feed,
        tables.fixtures,
        tables.teams,
        new_scratch_path(spark, "store"),
    )
    return merged.select(
        "match_id",
        *SEASON_KEY,
        "gameweek",
        "kickoff_utc",
        *TEAM_ID_COLS,
        *GOAL_COLS,
        "status",
        "change",
    )


def ingest_xg_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every played fixture with the expected goals from its most recently fetched report."""
    tables = Tables(spark, data_dir)
    cache_dir = new_scratch_path(spark, "xg")
    results = xg_reports.ingest(
        tables.optional("xg_reports"), tables.teams, tables.fixtures, cache_dir
    )
    return results.select(
        "match_id", "league_id", *TEAM_ID_COLS, "report_id", "home_xg", "away_xg"
    )
