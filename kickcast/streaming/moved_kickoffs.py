"""Revalidate logged predictions when the live feed reschedules a kickoff.

The log validates each prediction once, against the fixtures. However, an earlier kickoff can turn an accepted
prediction into data leakage, and a postponement can make a late prediction valid. The log is append-only, so a
separate table holds each prediction's current verdict. A reschedule revalidates only that match's predictions.

Predictions and messages may also be ingested by two separate jobs. Each reads what the other writes, so the job that
hits a commit conflict retries its batch, and no prediction keeps a verdict based on a stale kickoff.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kickcast.operators.guards import ACCEPTED, kickoff_verdict
from kickcast.operators.ordering import range_partition, get_latest_per_group
from kickcast.session import materialize, run_concurrently
from kickcast.sources.prediction_log import (
    KICKOFFS,
    GuardedLog,
    count_by,
    read_logged_predictions,
)
from kickcast.sources.result_feed import MESSAGE_ORDER, get_latest_messages
from kickcast.sources.store import Commit, Table
from kickcast.streaming import runner

KICKOFF_UPDATES = Table(
    "kickoff_news",
    "match_id bigint, updated_at timestamp_ntz, message_id bigint, kickoff_utc timestamp_ntz",
    key=("match_id",),
    cluster_by=("updated_at", "match_id"),
    indexed_by=("match_id",),
)
VERDICTS = Table(
    "standing_verdicts",
    """prediction_id bigint, run_id bigint, match_id bigint, created_at timestamp_ntz, logged_verdict string,
    kickoff_utc timestamp_ntz, verdict string""",
    key=("prediction_id",),
    cluster_by=("kickoff_utc", "match_id", "prediction_id"),
    indexed_by=("match_id",),
)


class RescheduleAwareLog(GuardedLog):
    """A validated log that also consumes the feed. Results are independent of batching and arrival order.

    A match's kickoff comes from its latest message, falling back to the fixtures if that message has no kickoff time.
    A message for a match missing from the fixtures is stored, and takes effect once the job starts with that fixture.
    """

    def follow(
        self, predictions: DataFrame, messages: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Resume both streams from the checkpoint, triggering at ``interval`` or running until caught up."""

        def process_batch(batch: DataFrame) -> None:
            batch = materialize(batch)
            self.reschedule(runner.demultiplex_batch(batch, "messages"))
            self.apply(runner.demultiplex_batch(batch, "predictions"))

        multiplexed = runner.multiplex_streams(
            predictions=predictions, messages=messages
        )
        return runner.start(
            multiplexed,
            process_batch,
            f"{self.store.folder}/_stream-{VERDICTS.name}",
            interval,
        )

    def reschedule(self, messages: DataFrame) -> None:
        """Apply one batch of feed messages idempotently."""
        updates = materialize(KICKOFF_UPDATES.conform(get_latest_messages(messages)))

        def upsert_kickoffs(commit: Commit) -> None:
            existing = materialize(commit.lookup(KICKOFF_UPDATES, updates))
            latest = get_latest_per_group(
                existing.union(updates), KICKOFF_UPDATES.key, MESSAGE_ORDER
            )
            newer = materialize(latest.join(existing, "message_id", "left_anti"))
            commit.write(
                KICKOFF_UPDATES, range_partition(newer, KICKOFF_UPDATES.cluster_by)
            )
            if commit.has(VERDICTS):
                planned = commit.lookup(KICKOFFS, newer)
                changed = materialize(
                    _resolve_kickoffs(planned, newer).subtract(
                        _resolve_kickoffs(planned, existing)
                    )
                )
                if not changed.isEmpty():
                    _write_verdicts(commit, commit.lookup(VERDICTS, changed), changed)

        if not updates.isEmpty():
            self.store.transact(upsert_kickoffs)

    def read(self) -> DataFrame:
        """Return the prediction count and id range per run, ``logged_verdict`` and current ``verdict``."""
        return count_by(
            self.store.read(VERDICTS), "run_id", "logged_verdict", "verdict"
        )

    def in_time(self) -> DataFrame:
        """Return predictions created before their match's current kickoff, regardless of the logged verdict."""
        snapshot = self.store.snapshot()
        accepted = snapshot.read(VERDICTS).where(F.col("verdict") == ACCEPTED)
        return (
            read_logged_predictions(snapshot)
            .drop("verdict")
            .join(accepted, "prediction_id", "left_semi")
        )

    def _refresh(self, fixtures: DataFrame, commit: Commit) -> None:
        if commit.mirror(KICKOFFS, fixtures) or not commit.has(VERDICTS):
            commit.clear(VERDICTS)
            logged = read_logged_predictions(commit).withColumnRenamed(
                "verdict", "logged_verdict"
            )
            if not logged.isEmpty():
                _write_verdicts(
                    commit,
                    logged,
                    _resolve_kickoffs(
                        commit.read(KICKOFFS), commit.read(KICKOFF_UPDATES)
                    ),
                )

    def _append(
        self, commit: Commit, predictions: DataFrame, kickoffs: DataFrame
    ) -> None:
        def write_current_verdicts() -> None:
            current_kickoffs = _resolve_kickoffs(
                kickoffs, commit.lookup(KICKOFF_UPDATES, predictions)
            )
            _write_verdicts(
                commit,
                predictions.withColumnRenamed("verdict", "logged_verdict"),
                current_kickoffs,
            )

        run_concurrently(
            self.store.spark,
            [
                write_current_verdicts,
                partial(super()._append, commit, predictions, kickoffs),
            ],
        )


def _resolve_kickoffs(planned: DataFrame, updates: DataFrame) -> DataFrame:
    joined = planned.join(
        updates.select("match_id", F.col("kickoff_utc").alias("told")),
        "match_id",
        "left",
    )
    return joined.select(
        "match_id", F.coalesce("told", "kickoff_utc").alias("kickoff_utc")
    )


def _write_verdicts(
    commit: Commit, predictions: DataFrame, kickoffs: DataFrame
) -> None:
    with_kickoffs = predictions.drop("kickoff_utc").join(kickoffs, "match_id", "left")
    verdicts = materialize(
        VERDICTS.conform(with_kickoffs.withColumn("verdict", kickoff_verdict()))
    )
    commit.write(VERDICTS, range_partition(verdicts, VERDICTS.cluster_by))
