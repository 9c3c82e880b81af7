"""Tables maintained incrementally from the live result feed: forecast scores, league standings and team ratings.

Spark's state store turns the feed into a stream of result changes. Each micro-batch uses the store's indexes to look
up the changed matches and the rows they affect, so its cost scales with the change and no result history is scanned.
A message for a match missing from the fixtures is kept in state but has no effect. The fixtures and forecasts are read
at startup; if they have changed since the last run, the job first rebuilds its table from the checkpointed state.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kickcast.functions.matches import (
    GOAL_COLS,
    RESULT_COLS,
    SEASON_KEY,
    TEAM_KEY,
    is_played,
    outcome,
)
from kickcast.functions.probabilities import METRICS, compute_scores
from kickcast.operators import rating_snapshots
from kickcast.operators.forecasts import get_final_forecasts
from kickcast.operators.form import explode_sides
from kickcast.operators.joins import join_group_aggregates
from kickcast.operators.ordering import range_partition
from kickcast.operators.rating_snapshots import PERIOD, SNAPSHOT_DDL
from kickcast.operators.standings import with_table_position
from kickcast.session import materialize, run_concurrently
from kickcast.sources.store import Commit, Store, Table
from kickcast.streaming import runner
from kickcast.streaming.result_changes import (
    STATED,
    compute_result_changes,
    state_to_changes,
)

_PAIRING_DDL = "home_team_id bigint, away_team_id bigint"
_GOALS_DDL = "home_goals int, away_goals int"
_PERIOD_LAYOUT = {"cluster_by": ("period", "league_id"), "indexed_by": PERIOD}
# Sum scores as decimals so that a retraction subtracts exactly what was added.
EXACT_DECIMAL_TYPE = "decimal(38, 18)"


def define_match_table(name: str, ddl: str) -> Table:
    """Define a match fact table, clustered by kickoff so that live matches share a few files regardless of id."""
    ddl = f"match_id bigint, league_id bigint, kickoff_utc timestamp_ntz, {ddl}"
    return Table(
        name, ddl, cluster_by=("kickoff_utc", "match_id"), indexed_by=("match_id",)
    )


def accumulate_totals(
    commit: Commit, table: Table, rows: DataFrame, measures: Mapping[str, Column]
) -> DataFrame:
    """Return the stored totals plus the signed ``measures`` of ``rows``, for the affected groups."""
    signed = (
        (F.col("sign") * value).cast(table.types[name]).alias(name)
        for name, value in measures.items()
    )
    deltas = rows.select(*table.key, *signed)
    if commit.has(table):
        deltas = materialize(deltas)
        deltas = deltas.union(commit.lookup(table, deltas).select(*deltas.columns))
    return deltas.groupBy(*table.key).agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def accumulate_score_totals(
    commit: Commit, table: Table, scored: DataFrame
) -> DataFrame:
    """Return score sums and means after applying :func:`accumulate_totals` to forecasts with an ``outcome``."""
    measures = {
        "n_matches": F.lit(1),
        **{f"{name}_sum": score for name, score in compute_scores().items()},
    }
    means = {
        name: F.try_divide(F.col(f"{name}_sum").cast("double"), "n_matches")
        for name in METRICS
    }
    return accumulate_totals(commit, table, scored, measures).withColumns(means)


class LiveTable(ABC):
    """An incrementally maintained ``table`` that matches what a batch job would compute from the feed so far.

    A row whose ``count`` column is 0 is a tombstone: all its results were retracted. It is stored to supersede the
    old row and is filtered out on read.
    """

    facts: Table
    table: Table
    count: str

    def __init__(self, source: DataFrame, store_dir: str):
        self.source = source
        self.store = Store(source.sparkSession, store_dir)

    def follow(
        self, messages: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on feed messages. Trigger every ``interval``, or run until caught up if None."""
        self.store.transact(self._refresh)
        return runner.start_exactly_once(
            self.changes(messages), self.store, self.table.name, self.update, interval
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""
        return self.store.read(self.table).where(F.col(self.count) > 0)

    def changes(self, messages: DataFrame) -> DataFrame:
        """Return the change stream whose micro-batches are passed to :meth:`update`."""
        return compute_result_changes(messages)

    @abstractmethod
    def update(self, commit: Commit, changes: DataFrame) -> None:
        """Upsert the rows affected by a materialized batch of ``changes``."""

    def rebuild(self, commit: Commit, feed_results: DataFrame | None) -> None:
        """Backfill the empty table from the fact table and the ``feed_results`` received so far."""
        if feed_results is not None:
            self.update(commit, feed_results)

    def _refresh(self, commit: Commit) -> None:
        if commit.mirror(self.facts, self.source):
            state = runner.restart_from_state(commit, self.table.name)
            commit.clear(self.table)
            self.rebuild(
                commit, None if state is None else materialize(state_to_changes(state))
            )

    def _results(self, commit: Commit, changes: DataFrame) -> DataFrame:
        played = changes.where(is_played())
        return commit.lookup(self.facts, played).join(played, "match_id")


class LiveScores(LiveTable):
    """Each model's scores per gameweek, evaluated against the results from the feed."""

    count = "n_matches"
    facts = define_match_table(
        "final_forecasts",
        "season string, gameweek int, model_variant string, p_home double, p_draw double, p_away double",
    )
    table = Table(
        "gameweek_metrics",
        "league_id bigint, season string, gameweek int, model_variant string, n_matches bigint, "
        + ", ".join(
            f"{name} double, {name}_sum {EXACT_DECIMAL_TYPE}" for name in METRICS
        ),
        key=(*SEASON_KEY, "gameweek", "model_variant"),
        cluster_by=("season", "gameweek", "league_id"),
        indexed_by=(*SEASON_KEY, "gameweek"),
    )

    def __init__(self, predictions: DataFrame, fixtures: DataFrame, store_dir: str):
        super().__init__(get_final_forecasts(predictions, fixtures), store_dir)

    def read(self) -> DataFrame:
        return super().read().select(*self.table.key, self.count, *METRICS)

    def update(self, commit: Commit, changes: DataFrame) -> None:
        scored = self._results(commit, changes).withColumn("outcome", outcome())
        commit.write(self.table, accumulate_score_totals(commit, self.table, scored))


class LiveStandings(LiveTable):
    """League standings computed from the fixtures and the results from the feed."""

    count = "played"
    facts = define_match_table("pairings", f"season string, {_PAIRING_DDL}")
    table = Table(
        "standings",
        """league_id bigint, season string, team_id bigint, played bigint, points bigint, goals_for bigint,
        goal_difference bigint, position int""",
        key=(*SEASON_KEY, "team_id"),
        cluster_by=("season", "league_id"),
        indexed_by=SEASON_KEY,
    )

    def update(self, commit: Commit, changes: DataFrame) -> None:
        team_results = explode_sides(
            self._results(commit, changes), [*SEASON_KEY, "sign"]
        )
        goals_for = F.col("gf")
        measures = {
            "points": F.col("pts"),
            "goals_for": goals_for,
            "goal_difference": goals_for - F.col("ga"),
        }
        totals = accumulate_totals(
            commit, self.table, team_results, {"played": F.lit(1), **measures}
        )
        flagged = totals.withColumn("is_listed", F.col("played") > 0)
        commit.write(
            self.table, with_table_position(flagged, [*SEASON_KEY, "is_listed"])
        )


class LiveRatings(LiveTable):
    """Each team's Elo rating and form, computed from fixture results with feed results taking precedence.

    A rating depends on the order of all earlier results, so a change cannot be applied as a delta. Instead, the league
    is restored from the last snapshot before the changed match, and only the matches after that snapshot are replayed.
    """

    count = "n_played"
    facts = define_match_table(
        "rated_fixtures",
        f"{_PAIRING_DDL}, {_GOALS_DDL}, period int, previous int, final int",
    )
    results = Table("rated_results", facts.ddl, key=("match_id",), **_PERIOD_LAYOUT)
    snapshots = Table(
        "rating_snapshots", SNAPSHOT_DDL, key=(*PERIOD, "team_id"), **_PERIOD_LAYOUT
    )
    table = Table(
        "team_ratings",
        """league_id bigint, team_id bigint, n_played bigint, rating double,
        gf_roll double, ga_roll double, pts_roll double""",
        key=TEAM_KEY,
    )

    def __init__(self, fixtures: DataFrame, store_dir: str):
        super().__init__(
            rating_snapshots.with_periods(fixtures.select(*RESULT_COLS)), store_dir
        )

    def rebuild(self, commit: Commit, feed_results: DataFrame | None) -> None:
        for table in (self.results, self.snapshots):
            commit.clear(table)
        results = (
            commit.read(self.facts)
            if feed_results is None
            else _with_latest_goals(commit.read(self.facts), feed_results)
        )
        self._replay(
            commit,
            commit.write(
                self.results, range_partition(results, self.results.cluster_by)
            ),
            None,
        )

    def update(self, commit: Commit, changes: DataFrame) -> None:
        feed_results = changes.where(F.col("sign") == STATED)
        changed = commit.write(
            self.results,
            _with_latest_goals(commit.lookup(self.facts, feed_results), feed_results),
        )
        earliest = F.min(F.struct("period", "previous", "final")).alias("earliest")
        replay_ranges = materialize(
            changed.groupBy("league_id").agg(earliest).select("league_id", "earliest.*")
        )
        lookup_keys = {
            self.results: replay_ranges.withColumn(
                "period", F.explode(F.sequence("period", "final"))
            ),
            self.snapshots: replay_ranges.withColumn("period", F.col("previous")),
        }

        def fetch(table: Table) -> DataFrame:
            return materialize(commit.lookup(table, lookup_keys[table]))

        self._replay(
            commit,
            *run_concurrently(
                self.store.spark, [partial(fetch, table) for table in lookup_keys]
            ),
        )

    def _replay(
        self, commit: Commit, matches: DataFrame, initial_snapshots: DataFrame | None
    ) -> None:
        snapshots = materialize(rating_snapshots.replay(matches, initial_snapshots))
        final_periods = matches.select(
            "league_id", F.col("final").alias("period")
        ).distinct()
        current = rating_snapshots.with_form(
            join_group_aggregates(snapshots, final_periods, PERIOD, "left_semi")
        )
        commit.write_all(
            {
                self.snapshots: range_partition(snapshots, self.snapshots.cluster_by),
                self.table: current,
            }
        )


def _with_latest_goals(fixtures: DataFrame, feed_results: DataFrame) -> DataFrame:
    updates = feed_results.select("match_id", F.struct(*GOAL_COLS).alias("told"))
    feed_goals = F.col("told")
    goals = {
        name: F.when(feed_goals.isNull(), F.col(name)).otherwise(feed_goals[name])
        for name in GOAL_COLS
    }
    return (
        fixtures.join(updates, "match_id", "left").withColumns(goals).drop(feed_goals)
    )
