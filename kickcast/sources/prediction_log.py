"""Append-only log of externally submitted predictions that rejects any made after kickoff."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickcast.functions.numeric import null_to_false
from kickcast.operators.forecasts import VARIANTS
from kickcast.operators.gate import OK
from kickcast.operators.guards import ACCEPTED, with_kickoff_verdict
from kickcast.session import materialize
from kickcast.sources.store import Commit, Store, Table
from kickcast.sources.tables import SCHEMAS

_DDL = SCHEMAS["predictions"]
_BY_ID = dict.fromkeys(("cluster_by", "indexed_by"), ("prediction_id",))

PREDICTIONS = Table("predictions", _DDL, **_BY_ID)
REJECTED_PREDICTIONS = Table(
    "rejected_predictions", f"{_DDL}, verdict string", **_BY_ID
)
QUARANTINED_BATCHES = Table("quarantined_batches", f"{_DDL}, reason string", **_BY_ID)
# Matches being forecast have similar kickoff times, so clustering colocates them in a few files regardless of ID.
KICKOFFS = Table(
    "kickoffs",
    "match_id bigint, kickoff_utc timestamp_ntz",
    cluster_by=("kickoff_utc", "match_id"),
    indexed_by=("match_id",),
)


class GuardedLog:
    """Stores each prediction exactly once: in the log if it predates kickoff, otherwise in the rejected table.

    Each batch uses index lookups on its prediction and match IDs, so its cost does not grow with the log.
    """

    def __init__(self, fixtures: DataFrame, store: Store):
        self.store = store
        store.transact(partial(self._refresh, fixtures))

    def apply(self, predictions: DataFrame) -> None:
        """Ingest one batch of predictions idempotently."""
        incoming = materialize(predictions.distinct())

        def append(commit: Commit) -> None:
            new_rows = incoming
            for table in filter(commit.has, (PREDICTIONS, REJECTED_PREDICTIONS)):
                new_rows = materialize(commit.unseen(table, new_rows))
            kickoffs = commit.lookup(KICKOFFS, new_rows)
            self._append(
                commit, materialize(with_kickoff_verdict(new_rows, kickoffs)), kickoffs
            )

        self.store.transact(append)

    def read(self) -> DataFrame:
        """Return the count and ID range of accepted and rejected predictions per run and verdict."""
        return count_by(
            read_logged_predictions(self.store.snapshot()), "run_id", "verdict"
        )

    def _refresh(self, fixtures: DataFrame, commit: Commit) -> None:
        commit.mirror(KICKOFFS, fixtures)

    def _append(self, commit: Commit, rows: DataFrame, kickoffs: DataFrame) -> None:
        """Route new ``rows``, validated against ``kickoffs``, to the log or the rejected table by ``verdict``."""
        is_accepted = F.col("verdict") == ACCEPTED
        commit.write_all(
            {
                PREDICTIONS: rows.where(is_accepted),
                REJECTED_PREDICTIONS: rows.where(~is_accepted),
            }
        )


def read_logged_predictions(store: Store) -> DataFrame:
    """Return all accepted and rejected predictions, each with its ``verdict``."""
    accepted, rejected = map(store.read, (PREDICTIONS, REJECTED_PREDICTIONS))
    return accepted.withColumn("verdict", F.lit(ACCEPTED)).unionByName(rejected)


def count_by(predictions: DataFrame, *keys: str) -> DataFrame:
    """Return the prediction count and ID range for each group."""
    return predictions.groupBy(*keys).agg(
        F.count("*").alias("n_predictions"),
        F.min("prediction_id").alias("first_id"),
        F.max("prediction_id").alias("last_id"),
    )


def append_batches(
    predictions: DataFrame, runs: DataFrame, fixtures: DataFrame, store_dir: str
) -> DataFrame:
    """Append each run's predictions atomically and return submitted, invalid and stored counts per run.

    A single invalid row quarantines its entire batch. Resubmitting the same rows is idempotent.
    """
    store = Store(predictions.sparkSession, store_dir)
    rejection_reason = (
        F.when(~null_to_false(F.col("status") == OK), "run_not_ok")
        .when(~null_to_false(F.col("model_variant").isin(*VARIANTS)), "unknown_variant")
        .when(F.col("verdict") != ACCEPTED, F.col("verdict"))
    )
    validated = materialize(
        with_kickoff_verdict(predictions.distinct(), fixtures)
        .join(runs.select("run_id", "status"), "run_id", "left")
        .select(*predictions.columns, rejection_reason.alias("fault"))
    )
    batch_stats = validated.groupBy("run_id").agg(
        F.count("*").alias("n_offered"),
        F.count("fault").alias("n_bad"),
        F.min(F.when(F.col("fault").isNotNull(), F.col("prediction_id"))).alias(
            "first_bad_id"
        ),
    )
    invalid_runs = batch_stats.where(F.col("n_bad") > 0).select("run_id")
    quarantined = _join_on_run_id(validated, invalid_runs, "left_semi").withColumn(
        "reason", F.coalesce("fault", F.lit("bad_row_in_batch"))
    )
    outputs = {
        PREDICTIONS: _join_on_run_id(validated, invalid_runs, "left_anti"),
        QUARANTINED_BATCHES: quarantined,
    }
    store.transact(
        lambda commit: commit.write_all(
            {table: commit.unseen(table, outputs[table]) for table in outputs}
        )
    )
    stored_counts = (
        store.read(PREDICTIONS).groupBy("run_id").agg(F.count("*").alias("n_stored"))
    )
    return _join_on_run_id(batch_stats, stored_counts, "left").fillna(0, ["n_stored"])


def _join_on_run_id(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on ``run_id`` with null-safe equality, so rows with a null ``run_id`` form their own batch."""
    renamed = right.withColumnRenamed("run_id", "batch")
    return left.join(renamed, F.col("run_id").eqNullSafe(F.col("batch")), how).drop(
        "batch"
    )
