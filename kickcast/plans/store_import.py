"""Import existing teams, fixtures, runs and predictions into the serving store, enforcing its constraints.

Each league's teams, each league's fixtures and each run with its predictions form one transaction, which is aborted
if any row is invalid. All transactions in a stage are validated together and written in one commit, so the number of
commits does not grow with the data. Later stages see only what earlier stages committed, which preserves referential
integrity.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickcast.operators.integrity import SERVING_CONSTRAINTS
from kickcast.session import materialize
from kickcast.sources import reports, result_feed, serving
from kickcast.sources.store import Commit, Store, Table, save
from kickcast.sources.tables import Tables


def _with_serving_constraints(table: Table, source: str, **overrides) -> Table:
    return replace(table, constraints=replace(SERVING_CONSTRAINTS[source], **overrides))


TEAMS = _with_serving_constraints(
    serving.TEAMS, "teams", defaults={"is_promoted": lambda now: F.lit(False)}
)
FIXTURES = _with_serving_constraints(
    result_feed.FIXTURES,
    "fixtures",
    defaults={"status": lambda now: F.lit(result_feed.SCHEDULED)},
)
PREDICTIONS = _with_serving_constraints(
    serving.FORECASTS,
    "predictions",
    **{
        name: getattr(serving.FORECASTS.constraints, name)
        for name in ("references", "deadlines", "defaults")
    },
)


class _Stage(NamedTuple):
    """An import stage: its transaction key column, its target tables and a function that builds their input rows."""

    unit: str
    targets: tuple[Table, ...]
    offer: Callable[[Tables, Commit], tuple[DataFrame, ...]]


def _prepare_runs_and_predictions(
    tables: Tables, commit: Commit
) -> tuple[DataFrame, ...]:
    start_times = tables.model_runs.groupBy("run_id").agg(
        F.min("run_started_at").alias("run_started_at")
    )
    new_runs = serving.with_shelves(
        commit, serving.unpublished(commit, start_times)
    ).select("run_id", "shelf")
    all_runs = materialize(
        commit.read(serving.RUNS).select(*new_runs.columns).union(new_runs)
    )
    return tuple(
        df.join(all_runs, "run_id", "left")
        for df in (tables.model_runs, tables.predictions)
    )


_STAGES = {
    "teams": _Stage("league_id", (TEAMS,), lambda tables, commit: (tables.teams,)),
    "fixtures": _Stage(
        "league_id", (FIXTURES,), lambda tables, commit: (tables.fixtures,)
    ),
    "run": _Stage("run_id", (serving.RUNS, PREDICTIONS), _prepare_runs_and_predictions),
}


def import_tables(
    tables: Tables, load_time: datetime, store_dir: str, report_dir: str
) -> DataFrame:
    """Load the store and return each transaction's input, invalid and stored row counts and its violated rules.

    ``load_time`` is the default for missing creation times. The report lists each invalid row with its table, column
    and rule. Rows that are already stored are skipped, so the job is safe to rerun, even with a concurrent writer.
    """
    store = Store(tables.spark, store_dir)
    validation_results = {
        name: store.transact(partial(_load_stage, tables, stage), load_time)
        for name, stage in _STAGES.items()
    }
    invalid_rows = reduce(DataFrame.union, validation_results.values()).select(
        "table_name", "unit_id", "row_id", F.inline("faults")
    )
    save(tables.spark, report_dir, reports.REFUSED_ROWS, invalid_rows)
    snapshot = store.snapshot()
    return reduce(
        DataFrame.union,
        (
            _summarize_stage(snapshot, name, result)
            for name, result in validation_results.items()
        ),
    )


def _load_stage(tables: Tables, stage: _Stage, commit: Commit) -> DataFrame:
    if not commit.note(serving.IMPORTED):
        commit.set_note(serving.IMPORTED, True)
    return commit.admit(
        dict(zip(stage.targets, stage.offer(tables, commit))), stage.unit
    )


def _summarize_stage(
    store: Store, stage_name: str, validation_result: DataFrame
) -> DataFrame:
    transaction_key, targets, _ = _STAGES[stage_name]
    violated_rules = F.array_distinct(F.flatten(F.collect_set("faults.rule")))
    input_stats = validation_result.groupBy("unit_id").agg(
        F.count("*").alias("n_offered"),
        F.count_if(F.size("faults") > 0).alias("n_bad"),
        F.concat_ws(",", F.sort_array(violated_rules)).alias("reasons"),
    )
    stored_counts = (
        reduce(
            DataFrame.union,
            (store.read(table).select(transaction_key) for table in targets),
        )
        .groupBy(transaction_key)
        .count()
    )
    return input_stats.join(
        stored_counts, F.col("unit_id").eqNullSafe(F.col(transaction_key)), "left"
    ).select(
        F.lit(stage_name).alias("stage"),
        *input_stats.columns,
        F.coalesce("count", F.lit(0)).alias("n_stored"),
    )
