"""Public forecast accuracy metrics, updated incrementally as forecasts and results arrive in any order.

A score depends on a result and a forecast, and either can be superseded: the result by a correction, the forecast by
a later one that still predates kickoff. In both cases the state store retracts the match's result and re-emits it.
The retraction joins to the pre-batch forecasts and the re-emitted result to the post-batch forecasts. New forecasts
therefore only trigger work for their own matches, and a full rebuild is needed only when the fixtures change.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickcast.functions.matches import is_played, outcome
from kickcast.operators import scorecards
from kickcast.operators.forecasts import filter_valid_predictions
from kickcast.operators.ordering import range_partition, get_latest_per_group
from kickcast.session import materialize, run_concurrently
from kickcast.sources.store import Commit, Table
from kickcast.streaming import runner
from kickcast.streaming.live_results import (
    EXACT_DECIMAL_TYPE,
    LiveScores,
    LiveTable,
    accumulate_totals,
    define_match_table,
    accumulate_score_totals,
)
from kickcast.streaming.result_changes import RETRACTED, STATED, compute_result_changes

_WEEK_DDL = "season string, gameweek int"
_FORECAST_DDL = """model_variant string, prediction_id bigint, created_at timestamp_ntz,
    p_home double, p_draw double, p_away double"""


class LiveRecord(LiveTable):
    """Each model's scores per gameweek and its reliability, from a stream of ``predictions`` and the result feed.

    All valid forecasts are stored in ``offers``, since a rescheduled kickoff can make any of them the final one. Only
    a rebuild reads that table; a micro-batch looks up just its own matches in ``finals``.
    """

    count = LiveScores.count
    facts = define_match_table("calendar", _WEEK_DDL)
    offers = Table("offered_forecasts", f"match_id bigint, {_FORECAST_DDL}")
    finals = replace(
        define_match_table("record_forecasts", f"{_WEEK_DDL}, {_FORECAST_DDL}"),
        key=("match_id", "model_variant"),
    )
    table = replace(LiveScores.table, name="record_gameweeks")
    bins = Table(
        "record_bins",
        f"model_variant string, outcome int, bin int, n bigint, n_came_true bigint, forecast_sum {EXACT_DECIMAL_TYPE}",
        key=("model_variant", "outcome", "bin"),
        indexed_by=("model_variant",),
    )

    def __init__(self, predictions: DataFrame, fixtures: DataFrame, store_dir: str):
        super().__init__(fixtures, store_dir)
        self.predictions = predictions

    def read(self) -> DataFrame:
        return super().read().drop(*scorecards.SCORE_SUMS)

    def running_scores(
        self, rolling_gameweeks: int = scorecards.ROLLING_GAMEWEEKS
    ) -> DataFrame:
        """Return each model's cumulative and rolling mean scores for every gameweek of a season."""
        weekly = (
            super()
            .read()
            .withColumnsRenamed({"gameweek": "through_gameweek", self.count: "n"})
        )
        sums = {name: F.col(name).cast("double") for name in scorecards.SCORE_SUMS}
        return scorecards.running_means(weekly.withColumns(sums), rolling_gameweeks)

    def reliability(self) -> DataFrame:
        """Compare each model's mean forecast with the observed frequency, per outcome and probability bin."""
        sums = {"mean_forecast": "forecast_sum", "observed_rate": "n_came_true"}
        means = (
            (F.col(total).cast("double") / F.col("n")).alias(name)
            for name, total in sums.items()
        )
        non_empty_bins = self.store.read(self.bins).where(F.col("n") > 0)
        return scorecards.with_bin_verdict(
            non_empty_bins.select(*self.bins.key, "n", *means)
        )

    def changes(self, messages: DataFrame) -> DataFrame:
        forecasts = self.offers.conform(
            filter_valid_predictions(self.predictions)
        ).dropna()
        return runner.multiplex_streams(
            results=compute_result_changes(messages, restated=forecasts),
            offers=forecasts,
        )

    def update(self, commit: Commit, changes: DataFrame) -> None:
        results, forecasts = (
            runner.demultiplex_batch(changes, name) for name in ("results", "offers")
        )
        affected_matches = results.select("match_id").union(
            forecasts.select("match_id")
        )
        old_finals, fixtures, forecasts = run_concurrently(
            self.store.spark,
            [
                lambda: materialize(commit.lookup(self.finals, affected_matches)),
                lambda: commit.lookup(self.facts, forecasts),
                lambda: commit.write(self.offers, forecasts.hint("rebalance")),
            ],
        )
        new_finals = materialize(
            self._last_words(old_finals.union(self._in_time(forecasts, fixtures)))
        )
        upserts = range_partition(
            new_finals.join(old_finals, "prediction_id", "left_anti"),
            self.finals.cluster_by,
        )
        signed = old_finals.withColumn("sign", F.lit(RETRACTED)).union(
            new_finals.withColumn("sign", F.lit(STATED))
        )
        writes = partial(commit.write, self.finals, upserts), partial(
            self._score, commit, signed, results
        )
        run_concurrently(self.store.spark, writes)

    def rebuild(self, commit: Commit, feed_results: DataFrame | None) -> None:
        for table in (self.finals, self.bins):
            commit.clear(table)
        if commit.has(self.offers):
            finals = self._last_words(
                self._in_time(commit.read(self.offers), commit.read(self.facts))
            )
            finals = commit.write(
                self.finals, range_partition(finals, self.finals.cluster_by)
            )
            if feed_results is not None:
                self._score(
                    commit, finals.withColumn("sign", F.lit(STATED)), feed_results
                )

    def _in_time(self, forecasts: DataFrame, fixtures: DataFrame) -> DataFrame:
        return self.finals.conform(
            forecasts.join(fixtures, "match_id").where(
                F.col("created_at") < F.col("kickoff_utc")
            )
        )

    def _last_words(self, forecasts: DataFrame) -> DataFrame:
        return get_latest_per_group(
            forecasts, self.finals.key, ["created_at", "prediction_id"]
        )

    def _score(self, commit: Commit, forecasts: DataFrame, results: DataFrame) -> None:
        """Join forecasts to results on ``match_id`` and ``sign``, and update the score and reliability totals."""
        joined = forecasts.join(results.where(is_played()), ["match_id", "sign"])
        scored = materialize(joined.withColumn("outcome", outcome()))
        binned = scorecards.binned(scored, ["model_variant", "sign"])
        measures = {
            "n": F.lit(1),
            "n_came_true": F.col("came_true"),
            "forecast_sum": F.col("p"),
        }
        run_concurrently(
            self.store.spark,
            [
                lambda: commit.write(
                    self.table, accumulate_score_totals(commit, self.table, scored)
                ),
                lambda: commit.write(
                    self.bins, accumulate_totals(commit, self.bins, binned, measures)
                ),
            ],
        )
