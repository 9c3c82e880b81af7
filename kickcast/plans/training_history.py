"""Merge archived season files, stored fixtures and live results into one training history with resolved team ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickcast.functions.matches import TEAM_ID_COLS, is_played
from kickcast.functions.numeric import any_of, nan_to_null
from kickcast.functions.probabilities import ODDS_COLS
from kickcast.functions.text import season_code
from kickcast.operators.joins import join_group_aggregates
from kickcast.operators.ordering import with_group_position
from kickcast.operators.team_names import with_team_ids
from kickcast.session import materialize, run_concurrently
from kickcast.sources import result_feed
from kickcast.sources.season_cache import load_history
from kickcast.sources.store import Commit, Store, Table
from kickcast.sources.tables import Tables

ARCHIVE, LIVE = "archive", "live"
HISTORY = Table(
    "training_history",
    """league_id bigint, history_no bigint, source string, source_id bigint, season string, kickoff_utc timestamp_ntz,
    home_team_id bigint, away_team_id bigint, home_goals int, away_goals int,
    odds_home double, odds_draw double, odds_away double, season_code string""",
    partition_by=("season_code",),
    rebuilt=True,
)
QUARANTINE = Table(
    "history_quarantine",
    """league_id bigint, match_no bigint, season string, match_date date, home_team string, away_team string,
    reason string""",
    rebuilt=True,
)

_MATCH_KEYS = ["league_id", "match_date", *TEAM_ID_COLS]


def build(tables: Tables, raw_dir: str, cache_dir: str, output_dir: str) -> DataFrame:
    """Write and return every valid match, numbered chronologically within its league.

    An archived match is quarantined if it lacks a date or two distinct resolved teams, or if it duplicates a live
    match. Both tables are overwritten in one transaction, so a rerun with corrected team names moves matches
    between them.
    """
    archived, merged = run_concurrently(
        tables.spark,
        [
            lambda: load_history(tables.spark, None, raw_dir, cache_dir),
            lambda: result_feed.upsert_fixtures(
                tables.result_feed, tables.fixtures, tables.teams, output_dir
            ),
        ],
    )
    live = merged.where(is_played()).withColumns(
        {
            "source": F.lit(LIVE),
            "source_id": F.col("match_id"),
            **{name: nan_to_null(name) for name in ODDS_COLS},
        }
    )
    classified = materialize(
        _with_quarantine_reason(with_team_ids(archived, tables.teams, "csv"), live)
    )
    valid_archived = classified.where(F.col("reason").isNull()).withColumns(
        {
            "source": F.lit(ARCHIVE),
            "source_id": F.col("match_no"),
            "kickoff_utc": F.col("match_date").cast("timestamp_ntz"),
        }
    )
    matches = valid_archived.unionByName(live, allowMissingColumns=True).withColumn(
        "season_code", season_code("season")
    )
    numbered = with_group_position(
        matches, ["league_id"], ["kickoff_utc", "source", "source_id"]
    )

    def write_outputs(commit: Commit) -> DataFrame:
        commit.write(QUARANTINE, classified.where(F.col("reason").isNotNull()))
        return commit.write(
            HISTORY, numbered.withColumnRenamed("position", "history_no")
        ).drop("season_code")

    return Store(tables.spark, output_dir).transact(write_outputs)


def _with_quarantine_reason(archived: DataFrame, live: DataFrame) -> DataFrame:
    live_keys = (
        live.withColumn("match_date", F.col("kickoff_utc").cast("date"))
        .select(*_MATCH_KEYS)
        .distinct()
    )
    reason = (
        F.when(F.col("match_date").isNull(), "no_date")
        .when(any_of(F.col(name).isNull() for name in TEAM_ID_COLS), "unresolved_team")
        .when(F.col("home_team_id") == F.col("away_team_id"), "same_team")
        .when(F.col("is_live"), "also_live")
    )
    flagged = join_group_aggregates(
        archived, live_keys.withColumn("is_live", F.lit(True)), _MATCH_KEYS, "left"
    )
    return flagged.withColumn("reason", reason)
