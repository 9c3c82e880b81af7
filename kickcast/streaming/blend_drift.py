"""Per-run drift between blended and goal-model forecasts, updated incrementally as predictions arrive."""

from pyspark.sql import DataFrame

from kickcast.operators.blending import DRIFT_VARIANTS, drift_by_run
from kickcast.operators.forecasts import pivot_run_forecasts, filter_valid_predictions
from kickcast.sources.store import Commit, Store, Table

ARRIVALS = Table(
    "drift_arrivals",
    """prediction_id bigint, run_id bigint, match_id bigint, model_variant string,
    p_home double, p_draw double, p_away double""",
    cluster_by=("run_id",),
    indexed_by=("run_id",),
)
DRIFT = Table(
    "run_drift",
    "run_id bigint, n_pairs bigint, n_unpaired bigint, mean_distance double, max_distance double",
    key=("run_id",),
)


class LiveDrift:
    """Maintains the drift table. Stores every valid forecast so the two variants pair up however late one arrives."""

    def __init__(self, store: Store):
        self.store = store

    def apply(self, predictions: DataFrame) -> None:
        """Ingest one batch and recompute drift for the affected runs."""

        def ingest_batch(commit: Commit) -> None:
            written = commit.write(
                ARRIVALS, filter_valid_predictions(predictions, DRIFT_VARIANTS)
            )
            commit.write(
                DRIFT,
                drift_by_run(
                    pivot_run_forecasts(
                        commit.lookup(ARRIVALS, written), DRIFT_VARIANTS
                    )
                ),
            )

        self.store.transact(ingest_batch)

    def read(self) -> DataFrame:
        """Read the drift table as of the last committed batch."""
        return self.store.read(DRIFT)
