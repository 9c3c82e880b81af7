"""Command-line entry points for the jobs. Each prints its result or writes it as Parquet."""

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from kickcast.models.goal_model import HALF_LIFE_DAYS
from kickcast.operators.folds import MIN_TRAIN_SEASONS
from kickcast.operators.form import FORM_WINDOW
from kickcast.operators.playouts import N_SEASONS
from kickcast.operators.samples import Traces
from kickcast.plans import covariates, history, training_history
from kickcast.plans.dashboard import Dashboard
from kickcast.plans.fit_checks import strictly_checked
from kickcast.plans.half_life import HALF_LIFE_GRID, tune
from kickcast.plans.preseason import PRESEASON_FIT, fit_with_newcomers, lock_forecast
from kickcast.plans.production import run_cycle
from kickcast.plans.publication import publish_season_outlooks, publish_traces
from kickcast.plans.replay import replay_season
from kickcast.plans.season_backtest import backtest_seasons
from kickcast.plans.store_import import import_tables
from kickcast.plans.weekly import GOAL_FIT, WeeklyRun
from kickcast.queries import (
    features,
    ingest,
    models,
    scoring,
    serving,
    standings,
    streams,
    traces,
)
from kickcast.session import build_session
from kickcast.sources.prediction_log import GuardedLog
from kickcast.sources.season_cache import SeasonCache, load_history
from kickcast.sources.store import Store
from kickcast.sources.tables import SCHEMAS, Tables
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

Arguments = argparse.Namespace

QUERIES = {
    name: function
    for module in (
        ingest,
        features,
        scoring,
        serving,
        traces,
        standings,
        streams,
        models,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
# Maps each streaming job to its input table.
STREAM_INPUTS = {
    "scores": "result_feed",
    "standings": "result_feed",
    "ratings": "result_feed",
    "predictions": "predictions",
    "drift": "predictions",
    "season-files": "season_files",
}
RECORD_REPORTS = {
    "gameweeks": LiveRecord.read,
    "running": LiveRecord.running_scores,
    "bins": LiveRecord.reliability,
}
DASHBOARD_PAGES = (
    "tables",
    "forecasts",
    "team",
    "gameweek",
    "match_forecasts",
    "outlooks",
    "calibration",
)

OPTIONS = {
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "job": {"choices": STREAM_INPUTS},
    "page": {"choices": DASHBOARD_PAGES},
    "keys": {
        "nargs": "*",
        "help": "what the page looks up, such as a slug, or a match id and a variant",
    },
    "--data-dir": {"required": True, "help": "folder of the input tables"},
    "--raw-dir": {"required": True, "help": "folder of the season files"},
    "--cache-dir": {"required": True, "help": "folder of the season cache"},
    "--report-dir": {
        "required": True,
        "help": "folder for what the job sets aside or reports on the way",
    },
    "--store-dir": {
        "required": True,
        "help": "folder of the tables that the job keeps",
    },
    "--inbox": {"required": True, "help": "folder in which new Parquet files arrive"},
    "--feed-inbox": {
        "required": True,
        "help": "folder in which Parquet files of feed messages arrive",
    },
    "--prediction-inbox": {
        "required": True,
        "help": "folder in which Parquet files of predictions arrive",
    },
    "--report": {
        "choices": RECORD_REPORTS,
        "default": "gameweeks",
        "help": "what to show once it has caught up",
    },
    "--seasons": {
        "nargs": "+",
        "help": "labels such as 2018-19; default: all that have a file",
    },
    "--refresh": {
        "action": "store_true",
        "help": "rebuild cached seasons from their files",
    },
    "--min-train-seasons": {
        "type": int,
        "default": MIN_TRAIN_SEASONS,
        "help": "seasons before the first fold",
    },
    "--window": {
        "type": int,
        "default": FORM_WINDOW,
        "help": "matches in a team's form",
    },
    "--half-life": {
        "type": float,
        "default": HALF_LIFE_DAYS,
        "help": "days; inf for no decay",
    },
    "--grid": {
        "type": float,
        "nargs": "+",
        "default": HALF_LIFE_GRID,
        "help": "half-lives to try",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "the cutoff in UTC; default: now",
    },
    "--run-times": {
        "type": datetime.fromisoformat,
        "nargs": "+",
        "help": "the cutoffs in UTC; default: now",
    },
    "--load-time": {
        "type": datetime.fromisoformat,
        "help": "stands in for missing creation times; default: now",
    },
    "--version": {
        "type": int,
        "help": "read the store as it was after so many commits",
    },
    "--keep-days": {
        "type": float,
        "default": 7.0,
        "help": "how long a replaced version stays readable",
    },
    "--cutoff": {
        "type": datetime.fromisoformat,
        "help": "refuse matches from then on; default: a day after the last",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on bad rows, bad fits or too few seasons",
    },
    "--set": {
        "action": "append",
        "nargs": "+",
        "help": "a name and its features; the first set is the base",
    },
    "--season": {"help": "a label such as 2024-25; default: each league's last"},
    "--n-seasons": {
        "type": int,
        "default": N_SEASONS,
        "help": "seasons to play out per trace and setting",
    },
    "--seed": {"type": int, "default": 42},
    "--git-sha": {"help": "the code version to record with each run"},
    "--every": {
        "help": "keep running at this interval, such as '1 minute'; default: stop when caught up"
    },
    "--files-per-batch": {
        "type": int,
        "default": 1000,
        "help": "the most files that one batch takes",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of printing it"
    },
    "--rows": {"type": int, "default": 50, "help": "rows to print"},
}


def load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load season files into the cached match history."""
    return load_history(spark, args.seasons, args.raw_dir, args.cache_dir, args.refresh)


def validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run walk-forward validation of the logistic baseline by season and compare it with the market."""
    dirs = args.raw_dir, args.cache_dir, args.report_dir
    options = args.min_train_seasons, args.window, args.refresh, args.cutoff
    return history.validate(spark, args.seasons, *dirs, *options).orderBy(
        "league_id", "season"
    )


def compare(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score the baseline, goal model, tree model, blend and market on each league's latest season."""
    dirs = args.raw_dir, args.cache_dir, args.report_dir
    scores_df = history.compare(
        spark,
        args.seasons,
        *dirs,
        args.half_life,
        args.window,
        args.refresh,
        args.strict,
    )
    return scores_df.orderBy("league_id", "rps")


def half_life(spark: SparkSession, args: Arguments) -> DataFrame:
    """Grid-search the time-decay half-life for each league."""
    fixtures = Tables(spark, args.data_dir).fixtures
    results_df = tune(
        fixtures, args.report_dir, args.grid, args.min_train_seasons, args.strict
    )
    return results_df.orderBy("league_id", "half_life_days")


def feature_sets(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backtest feature sets against each other and against the market."""
    features_by_set = (
        {name: columns for name, *columns in args.set}
        if args.set
        else covariates.FEATURE_SETS
    )
    matches_df = covariates.result_rows(Tables(spark, args.data_dir), args.cache_dir)
    scores_df = covariates.backtest_feature_sets(
        matches_df,
        args.report_dir,
        features_by_set,
        args.min_train_seasons,
        args.strict,
    )
    return scores_df.orderBy("league_id", "season", "rps")


def replay(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replay a season, refitting the goal model every Monday."""
    return replay_season(
        Tables(spark, args.data_dir).fixtures,
        args.report_dir,
        args.season,
        args.half_life,
    )


def build_history(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge season files, fixtures and live results into one training history."""
    return training_history.build(
        Tables(spark, args.data_dir), args.raw_dir, args.cache_dir, args.store_dir
    )


def weekly(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge new results, refit and validate the models, then blend and publish their forecasts."""
    run_time = args.run_time or datetime.now(UTC)
    job = WeeklyRun(
        Tables(spark, args.data_dir),
        run_time,
        args.store_dir,
        args.git_sha,
        args.half_life,
    )
    return (
        replace(job, fit_goals=strictly_checked(job.fit_goals, GOAL_FIT))
        if args.strict
        else job
    ).run()


def cycle(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the full Monday workflow, with covariates, market odds and season outlooks, for one or more weeks."""
    options = {
        "git_sha": args.git_sha,
        "half_life_days": args.half_life,
        "n_seasons": args.n_seasons,
    }
    return run_cycle(
        Tables(spark, args.data_dir),
        args.run_times or [datetime.now(UTC)],
        args.store_dir,
        **options,
    )


def season_backtest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backtest pre-season forecasts against the actual standings of past seasons."""
    fixtures = Tables(spark, args.data_dir).fixtures
    return backtest_seasons(
        fixtures, args.report_dir, args.min_train_seasons, args.n_seasons, args.seed
    )


def import_store(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load teams, fixtures, runs and predictions into a serving store, enforcing its constraints."""
    load_time = args.load_time or datetime.now(UTC)
    return import_tables(
        Tables(spark, args.data_dir), load_time, args.store_dir, args.report_dir
    )


def dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read one page of the dashboard from a serving store."""
    read_page = getattr(Dashboard(spark, args.store_dir, args.version), args.page)
    expected_params = inspect.signature(read_page).parameters
    if len(args.keys) != len(expected_params):
        raise SystemExit(
            f"{args.page} takes these keys: {', '.join(expected_params) or 'none'}"
        )
    return read_page(
        *(
            parameter.annotation(key)
            for parameter, key in zip(expected_params.values(), args.keys)
        )
    )


def expire(spark: SparkSession, args: Arguments) -> DataFrame:
    """Expire a store's old versions and list the directories that can now be deleted."""
    expired_dirs = Store(spark, args.store_dir).expire(timedelta(days=args.keep_days))
    return spark.createDataFrame([(path,) for path in expired_dirs], "folder string")


def covariate_run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish tree-model forecasts that also use expected goals, squad values and the schedule."""
    run_time = args.run_time or datetime.now(UTC)
    return covariates.forecast_run(
        Tables(spark, args.data_dir), run_time, args.store_dir, args.git_sha
    )


def preseason(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish a forecast of each league's latest season using data from before its first kickoff."""
    fit_goals = (
        strictly_checked(fit_with_newcomers, PRESEASON_FIT)
        if args.strict
        else fit_with_newcomers
    )
    return lock_forecast(
        Tables(spark, args.data_dir).fixtures,
        args.store_dir,
        args.git_sha,
        args.half_life,
        fit_goals,
    )


def publish(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate the supplied traces and publish those that pass."""
    return publish_traces(
        *_load_trace_inputs(Tables(spark, args.data_dir)), args.store_dir
    )


def outlook(spark: SparkSession, args: Arguments) -> DataFrame:
    """Simulate seasons from the supplied traces and publish outlooks for the traces that pass validation."""
    inputs = _load_trace_inputs(Tables(spark, args.data_dir))
    return publish_season_outlooks(*inputs, args.store_dir, args.n_seasons, args.seed)


def follow(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a streaming job on new files in a directory, resuming from its last checkpoint."""
    job = _create_stream_job(args.job, Tables(spark, args.data_dir), args.store_dir)
    stream = runner.read_parquet_stream(
        spark, args.inbox, SCHEMAS[STREAM_INPUTS[args.job]], args.files_per_batch
    )
    if isinstance(job, LiveTable):
        job.follow(stream, args.every).awaitTermination()
        return job.read()
    apply_batch, read_result = (
        (job.take_in, job.summary)
        if isinstance(job, SeasonCache)
        else (job.apply, job.read)
    )
    runner.start(
        stream, apply_batch, f"{args.store_dir}/_stream-{args.job}", args.every
    ).awaitTermination()
    return read_result()


def follow_record(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update forecast accuracy metrics from the prediction and result feed streams."""
    predictions, messages = _read_input_streams(spark, args)
    metrics = LiveRecord(
        predictions, Tables(spark, args.data_dir).fixtures, args.store_dir
    )
    metrics.follow(messages, args.every).awaitTermination()
    return RECORD_REPORTS[args.report](metrics)


def follow_kickoffs(spark: SparkSession, args: Arguments) -> DataFrame:
    """Log incoming predictions and revalidate them whenever the feed reschedules their kickoff."""
    prediction_log = RescheduleAwareLog(
        Tables(spark, args.data_dir).fixtures, Store(spark, args.store_dir)
    )
    prediction_log.follow(
        *_read_input_streams(spark, args), args.every
    ).awaitTermination()
    return prediction_log.read()


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one of the predefined queries."""
    run_query = QUERIES[args.name]
    if not args.strict:
        return run_query(spark, args.data_dir)
    if "strict" not in inspect.signature(run_query).parameters:
        raise SystemExit(f"{args.name} has no strict mode")
    return run_query(spark, args.data_dir, strict=True)


_HISTORY_OPTIONS = ("--seasons", "--raw-dir", "--cache-dir", "--refresh")
_RUN_OPTIONS = ("--data-dir", "--store-dir", "--git-sha", "--half-life")
_DUAL_STREAM_OPTIONS = (
    "--prediction-inbox",
    "--feed-inbox",
    "--data-dir",
    "--store-dir",
    "--every",
    "--files-per-batch",
)
COMMANDS = {
    load: _HISTORY_OPTIONS,
    validate: (
        *_HISTORY_OPTIONS,
        "--report-dir",
        "--min-train-seasons",
        "--window",
        "--cutoff",
    ),
    compare: (*_HISTORY_OPTIONS, "--report-dir", "--half-life", "--window", "--strict"),
    half_life: (
        "--data-dir",
        "--report-dir",
        "--grid",
        "--min-train-seasons",
        "--strict",
    ),
    feature_sets: (
        "--data-dir",
        "--cache-dir",
        "--report-dir",
        "--set",
        "--min-train-seasons",
        "--strict",
    ),
    replay: ("--data-dir", "--report-dir", "--season", "--half-life"),
    build_history: ("--data-dir", "--raw-dir", "--cache-dir", "--store-dir"),
    weekly: (*_RUN_OPTIONS, "--run-time", "--strict"),
    cycle: (*_RUN_OPTIONS, "--run-times", "--n-seasons"),
    season_backtest: (
        "--data-dir",
        "--report-dir",
        "--min-train-seasons",
        "--n-seasons",
        "--seed",
    ),
    import_store: ("--data-dir", "--store-dir", "--report-dir", "--load-time"),
    dashboard: ("page", "keys", "--store-dir", "--version"),
    expire: ("--store-dir", "--keep-days"),
    covariate_run: ("--data-dir", "--store-dir", "--git-sha", "--run-time"),
    preseason: (*_RUN_OPTIONS, "--strict"),
    publish: ("--data-dir", "--store-dir"),
    outlook: ("--data-dir", "--store-dir", "--n-seasons", "--seed"),
    follow: (
        "job",
        "--inbox",
        "--data-dir",
        "--store-dir",
        "--every",
        "--files-per-batch",
    ),
    follow_record: (*_DUAL_STREAM_OPTIONS, "--report"),
    follow_kickoffs: _DUAL_STREAM_OPTIONS,
    query: ("name", "--data-dir", "--strict"),
}


def parse(argv: Sequence[str] | None = None) -> Arguments:
    """Parse command-line arguments."""
    parser = argparse.ArgumentParser(prog="kickcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for option in (*options, "--output", "--rows"):
            subparser.add_argument(option, **OPTIONS[option])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command and print its result or write it as Parquet."""
    args = parse(argv)
    result_df = args.run(build_session(), args)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)


def _load_trace_inputs(tables: Tables) -> tuple[Traces, DataFrame, DataFrame]:
    return (
        Traces(tables.fits, tables.fit_draws, tables.team_draws),
        tables.fixtures,
        tables.teams,
    )


def _read_input_streams(spark: SparkSession, args: Arguments) -> list[DataFrame]:
    input_dirs = {"predictions": args.prediction_inbox, "result_feed": args.feed_inbox}
    return [
        runner.read_parquet_stream(spark, path, SCHEMAS[name], args.files_per_batch)
        for name, path in input_dirs.items()
    ]


def _create_stream_job(
    job: str, tables: Tables, store_dir: str
) -> SeasonCache | GuardedLog | LiveDrift | LiveTable:
    match job:
        case "season-files":
            return SeasonCache(tables.spark, store_dir)
        case "predictions":
            return GuardedLog(tables.fixtures, Store(tables.spark, store_dir))
        case "drift":
            return LiveDrift(Store(tables.spark, store_dir))
        case "scores":
            return LiveScores(tables.predictions, tables.fixtures, store_dir)
        case "standings":
            return LiveStandings(tables.fixtures, store_dir)
        case _:
            return LiveRatings(tables.fixtures, store_dir)
