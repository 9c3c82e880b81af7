"""Ingestion of the live result feed, handling late and duplicate messages, corrections and annulments.

Messages are ordered by the provider's ``updated_at``, so the result never depends on arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickcast.functions.matches import GOAL_COLS, TEAM_ID_COLS, SEASON_KEY, SIDES
from kickcast.functions.numeric import any_of, null_to_false
from kickcast.operators.joins import join_group_aggregates
from kickcast.operators.ordering import range_partition, get_latest_per_group
from kickcast.operators.team_names import with_team_ids
from kickcast.session import materialize
from kickcast.sources.store import Commit, Store, Table
from kickcast.sources.tables import SCHEMAS

SCHEDULED, FINISHED = "scheduled", "finished"
MESSAGE_ORDER = ("updated_at", "message_id")

_ERROR_DDL = "message_id bigint, match_id bigint, reason string"

MESSAGES = Table("feed_messages", SCHEMAS["result_feed"], cluster_by=("message_id",))
UNUSABLE_MESSAGES = Table("feed_unusable", _ERROR_DDL)
# New-fixture messages rejected by the last merge. A later merge may accept them once their teams can be resolved.
REJECTED_MESSAGES = Table("feed_rejected", _ERROR_DDL, rebuilt=True)
LATEST_MESSAGES = Table("feed_deciding", SCHEMAS["result_feed"], key=("match_id",))
FIXTURES = Table(
    "fixtures",
    SCHEMAS["fixtures"],
    key=("match_id",),
    cluster_by=(*SEASON_KEY, "gameweek"),
)

# Columns a message may update on an existing fixture, and columns required to insert a new one.
_MUTABLE_COLUMNS = ("status", *GOAL_COLS, "kickoff_utc")
_NEW_FIXTURE_COLUMNS = ("league_id", "season", "gameweek", "kickoff_utc")


def unusable_reason() -> Column:
    """Return a column with the reason a message is unusable, or null if it is usable."""
    status = F.lower("status")
    return (
        F.when(F.col("match_id").isNull(), "no_match_id")
        .when(F.col("updated_at").isNull(), "no_update_time")
        .when(~null_to_false(status.isin(SCHEDULED, FINISHED)), "other_status")
        .when(
            (status == FINISHED)
            & any_of(F.col("score")[side].isNull() for side in SIDES),
            "incomplete_score",
        )
    )


def filter_usable_messages(messages: DataFrame) -> DataFrame:
    """Return usable messages with ``status`` lowercased and goals set to null unless the match is finished."""
    status = F.lower("status")
    goals = {
        f"{side}_goals": F.when(status == FINISHED, F.col("score")[side])
        for side in SIDES
    }
    return (
        messages.where(unusable_reason().isNull())
        .withColumns({**goals, "status": status})
        .drop("score", "received_at")
    )


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest usable message for each match."""
    return get_latest_per_group(
        filter_usable_messages(messages), ["match_id"], MESSAGE_ORDER
    )


def apply_messages(
    fixtures: DataFrame, latest_messages: DataFrame, teams: DataFrame
) -> DataFrame:
    """Merge ``latest_messages`` into ``fixtures`` and label each row with its ``change`` type.

    Rejected inserts are included with a ``reason`` and their ``message_id``. Valid fixtures have a null ``reason``.
    """
    resolved = with_team_ids(latest_messages, teams, "feed")
    updates = resolved.select(
        "match_id",
        "message_id",
        F.struct(*_NEW_FIXTURE_COLUMNS, *TEAM_ID_COLS, "status", *GOAL_COLS).alias(
            "news"
        ),
    )
    joined = fixtures.withColumn("is_known", F.lit(True)).join(
        updates, "match_id", "full"
    )
    is_new = F.col("is_known").isNull()
    update = F.col("news")
    merged_cols = {
        **{
            name: F.coalesce(name, update[name])
            for name in (*_NEW_FIXTURE_COLUMNS, *TEAM_ID_COLS)
        },
        **{
            name: F.when(update.isNull(), F.col(name)).otherwise(update[name])
            for name in ("status", *GOAL_COLS)
        },
        "kickoff_utc": F.coalesce(update["kickoff_utc"], "kickoff_utc"),
    }
    is_changed = any_of(
        ~merged_cols[name].eqNullSafe(F.col(name)) for name in _MUTABLE_COLUMNS
    )
    reason = F.when(
        is_new & any_of(update[name].isNull() for name in _NEW_FIXTURE_COLUMNS),
        "incomplete_fixture",
    ).when(
        is_new & any_of(update[name].isNull() for name in TEAM_ID_COLS),
        "unresolved_team",
    )
    change_type = (
        F.when(is_new, "inserted").when(is_changed, "updated").otherwise("unchanged")
    )
    return joined.withColumns(
        {**merged_cols, "change": change_type, "reason": reason}
    ).drop("is_known", "news")


def upsert_fixtures(
    messages: DataFrame, fixtures: DataFrame, teams: DataFrame, store_dir: str
) -> DataFrame:
    """Store ``messages``, upsert them into the fixtures table and return each fixture with its ``change`` type.

    ``fixtures`` seeds matches that are not yet in the store. New messages are compared with the latest stored message
    per match, so a stale message arriving in a later run cannot overwrite a correction. Only changes are written.
    """

    def upsert(commit: Commit) -> DataFrame:
        new_messages = messages.distinct().join(
            commit.read_near(MESSAGES, messages), "message_id", "left_anti"
        )
        ingested = commit.write(MESSAGES, new_messages)
        usable = ingested.where(unusable_reason().isNull())
        existing = join_group_aggregates(
            commit.read(LATEST_MESSAGES),
            usable.select("match_id").distinct(),
            ["match_id"],
        )
        commit.write(
            LATEST_MESSAGES,
            get_latest_per_group(
                usable.unionByName(existing), ["match_id"], MESSAGE_ORDER
            ),
        )
        latest_messages = get_latest_messages(commit.read(LATEST_MESSAGES))
        merge_result = materialize(
            apply_messages(
                _read_or_seed_fixtures(commit, fixtures), latest_messages, teams
            )
        )
        merged = merge_result.where(F.col("reason").isNull())
        changed = range_partition(
            merged.where((F.col("change") != "unchanged") | F.col("is_seed")),
            FIXTURES.cluster_by,
        )
        errors = {
            UNUSABLE_MESSAGES: ingested.withColumn("reason", unusable_reason()),
            REJECTED_MESSAGES: merge_result,
        }
        commit.write_all(
            {
                FIXTURES: changed,
                **{
                    table: rows.dropna(subset="reason")
                    for table, rows in errors.items()
                },
            }
        )
        return merged.select(*FIXTURES.types, "change")

    return Store(messages.sparkSession, store_dir).transact(upsert)


def _read_or_seed_fixtures(store: Store, fixtures: DataFrame) -> DataFrame:
    stored = store.read(FIXTURES)
    seeds = FIXTURES.conform(FIXTURES.pad(fixtures)).join(
        stored, "match_id", "left_anti"
    )
    return stored.withColumn("is_seed", F.lit(False)).unionByName(
        seeds.withColumn("is_seed", F.lit(True))
    )
