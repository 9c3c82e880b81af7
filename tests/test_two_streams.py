"""Test that jobs consuming both predictions and the result feed give the same output regardless of arrival order."""

from itertools import count

import pyarrow.parquet as pq
import pytest

from kickcast import cli
from kickcast.operators.forecasts import get_played_forecasts
from kickcast.sources.prediction_log import (
    PREDICTIONS,
    REJECTED_PREDICTIONS,
    GuardedLog,
)
from kickcast.sources.store import Store
from kickcast.streaming.live_record import LiveRecord
from kickcast.streaming.moved_kickoffs import VERDICTS, RescheduleAwareLog
from tests.builders import (
    make_arrow_table,
    day,
    fixture,
    make_input_df,
    message,
    prediction,
    write_tables,
)
from tests.support import (
    column,
    force_batch_replay,
    inject_concurrent_job,
    corrupt_files,
)

HOME = (1.0, 0.0, 0.0)
DRAW = (0.0, 1.0, 0.0)
AWAY = (0.0, 0.0, 1.0)


@pytest.fixture
def follow(spark, tmp_path):
    """Return a helper that writes predictions and messages to their inboxes and runs a command until caught up."""
    run_counter = count()

    def run_command(command, fixtures, predictions=(), messages=()):
        run_number = next(run_counter)
        options = {"--store-dir": tmp_path / "store"}
        options["--data-dir"] = write_tables(
            tmp_path / f"tables-{run_number}", fixtures=fixtures
        )
        inboxes = {
            "--prediction-inbox": ("predictions", predictions),
            "--feed-inbox": ("result_feed", messages),
        }
        for option, (table_name, rows) in inboxes.items():
            options[option] = tmp_path / table_name
            options[option].mkdir(exist_ok=True)
            if rows:
                pq.write_table(
                    make_arrow_table(table_name, rows),
                    options[option] / f"{run_number}.parquet",
                )
        args = cli.parse(
            [
                *command.split(),
                *(f"{option}={value}" for option, value in options.items()),
            ]
        )
        return args.run(spark, args)

    return run_command


def test_live_metrics_handle_either_arrival_order_and_updates_to_both_streams(
    follow, tmp_path
):
    def ingest_and_get_rps(*batches):
        return dict(
            follow("follow-record", fixtures, *batches)
            .select("gameweek", "rps")
            .collect()
        )

    fixtures = [
        fixture(match_id, 1, 2, gameweek=match_id) for match_id in (10, 20, 300)
    ]
    invalid = (
        prediction(3, None),
        prediction(4, 10, created_at=None),
        prediction(5, 10, (50.0, 30.0, 20.0)),
    )
    assert (
        ingest_and_get_rps(
            [prediction(1, 20, HOME), prediction(2, 300, DRAW), *invalid],
            [message(1, 10, (1, 0))],
        )
        == {}
    )

    newer = prediction(7, 20, AWAY, created_at=day(15))
    at_kickoff = prediction(8, 20, DRAW, created_at=day(20))
    assert ingest_and_get_rps(
        [prediction(6, 10, DRAW), newer, newer, at_kickoff], [message(2, 20, (1, 0))]
    ) == {10: 0.5, 20: 1.0}

    force_batch_replay(tmp_path / "store", 1)
    fixtures[1]["kickoff_utc"] = day(15)
    assert ingest_and_get_rps() == {10: 0.5, 20: 0.0}

    assert corrupt_files(
        (tmp_path / "store" / LiveRecord.offers.name).rglob("*.parquet")
    )
    tied = prediction(9, 10, AWAY)
    older = prediction(10, 10, HOME, created_at=day(-2))
    result_updates = (
        message(3, 10, (0, 1)),
        message(4, 20, None),
        message(5, 300, (2, 0)),
    )
    assert ingest_and_get_rps([tied, older], result_updates) == {10: 0.0, 300: 0.5}


def test_reschedule_updates_verdicts_without_rewriting_prediction_log(
    spark, follow, tmp_path
):
    def ingest_and_get_verdicts(*batches):
        rows = follow("follow-kickoffs", fixtures, *batches).collect()
        assert {row.n_predictions for row in rows} == {1}
        return {row.run_id: (row.logged_verdict, row.verdict) for row in rows}

    def make_prediction(prediction_id, match_id, created_day):
        return prediction(
            prediction_id, match_id, run_id=prediction_id, created_at=day(created_day)
        )

    fixtures = [fixture(10, 1, 2), fixture(20, 2, 1)]
    postponed = message(2, 20, None, kickoff_utc=day(25))
    unknown_match = message(3, 30, None, kickoff_utc=day(35))
    expected = {1: ("accepted", "accepted"), 3: ("unknown_match", "unknown_match")}
    assert (
        ingest_and_get_verdicts(
            [make_prediction(1, 10, 8), make_prediction(3, 30, 32)],
            [postponed, unknown_match],
        )
        == expected
    )

    brought_forward = message(4, 10, (1, 0), kickoff_utc=day(8))
    stale = message(1, 20, None, kickoff_utc=day(1))
    expected |= {1: ("accepted", "late"), 2: ("late", "accepted")}
    assert (
        ingest_and_get_verdicts(
            [make_prediction(1, 10, 8), make_prediction(2, 20, 22)],
            [brought_forward, stale],
        )
        == expected
    )

    fixtures.append(fixture(30, 1, 2))
    expected |= {2: ("late", "late"), 3: ("unknown_match", "accepted")}
    assert ingest_and_get_verdicts([], [message(5, 20, (0, 0))]) == expected
    store = Store(spark, tmp_path / "store")
    assert column(store.read(PREDICTIONS), "prediction_id") == [1]
    assert column(
        RescheduleAwareLog(make_input_df(spark, "fixtures", fixtures), store).in_time(),
        "prediction_id",
    ) == [3]


@pytest.mark.parametrize(
    "order", [1, -1], ids=["the move overtakes", "the prediction overtakes"]
)
def test_concurrent_reschedule_and_prediction_produce_same_verdict_in_either_order(
    spark, tmp_path, order
):
    log = RescheduleAwareLog(
        make_input_df(spark, "fixtures", [fixture(10, 1, 2)]), Store(spark, tmp_path)
    )
    main_job, concurrent_job = [
        lambda: log.apply(
            make_input_df(spark, "predictions", [prediction(1, 10, created_at=day(9))])
        ),
        lambda: log.reschedule(
            make_input_df(
                spark, "result_feed", [message(1, 10, None, kickoff_utc=day(8))]
            )
        ),
    ][::order]
    with inject_concurrent_job(concurrent_job):
        main_job()
    assert log.read().select(
        "logged_verdict", "verdict", "n_predictions"
    ).collect() == [("accepted", "late", 1)]


def test_rescheduling_scattered_match_ids_in_existing_log_reads_only_affected_week(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("kickcast.sources.store.INDEXED_FILE_ROWS", 1000)
    source_df = spark.range(40_000).selectExpr(
        "id AS prediction_id",
        "xxhash64(id) AS match_id",
        "TIMESTAMP_NTZ '2020-08-01' + make_dt_interval(7 * CAST(id div 2000 AS INT)) AS kickoff_utc",
        "kickoff_utc - INTERVAL 1 DAY AS created_at",
    )
    store = Store(spark, tmp_path)
    rescheduled_ids = {row.match_id for row in source_df.tail(2000)}
    GuardedLog(source_df, store).apply(PREDICTIONS.conform(PREDICTIONS.pad(source_df)))
    log = RescheduleAwareLog(source_df, store)
    verdict_files = list((tmp_path / VERDICTS.name).rglob("*.parquet"))
    unaffected_files = (
        path
        for path in verdict_files
        if rescheduled_ids.isdisjoint(
            pq.ParquetFile(path).read()["match_id"].to_pylist()
        )
    )
    assert corrupt_files(unaffected_files) >= 0.9 * len(verdict_files)
    for table in (PREDICTIONS, REJECTED_PREDICTIONS):
        corrupt_files((tmp_path / table.name).rglob("*.parquet"))
    previous_commit = store.last_commit(VERDICTS)
    kickoff_updates = [
        message(index, match_id, None, kickoff_utc=day(0))
        for index, match_id in enumerate(rescheduled_ids)
    ]
    log.reschedule(make_input_df(spark, "result_feed", kickoff_updates))
    assert store.read_since(VERDICTS, previous_commit).groupBy(
        "verdict"
    ).count().collect() == [("late", 2000)]
