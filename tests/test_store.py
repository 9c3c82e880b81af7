"""Test that commits are atomic and write jobs are idempotent."""

from datetime import date

import pytest

from kickcast.sources import prediction_log, result_feed
from kickcast.sources.store import MERGE_FAN_IN, Store, Table, save
from tests.builders import day, fixture, make_input_df, message, prediction
from tests.support import SimulatedCrash, column, crash_before_commit

HEADER = "Div,Date,HomeTeam,AwayTeam,FTHG,FTAG\n"


def season_csv(home_goals: int) -> bytes:
    return f"{HEADER}X1,10/08/2018,A,B,{home_goals},0\n".encode()


def test_save_upserts_keyed_tables_and_appends_to_unkeyed_tables(spark, tmp_path):
    log_table = Table("log", "id int, value int")
    state_table = Table("state", "id int, value int", key=["id"])
    assert Store(spark, tmp_path).read(log_table).isEmpty()
    for values_sql in ("(1, 10), (2, 20)", "(2, 21)"):
        for table in (log_table, state_table):
            save(
                spark,
                tmp_path,
                table,
                spark.sql(f"VALUES {values_sql} AS rows(id, value)"),
            )
    assert column(Store(spark, tmp_path).read(log_table), "value") == [10, 20, 21]
    assert column(Store(spark, tmp_path).read(state_table), "value") == [10, 21]


def test_compaction_preserves_rows_and_commit_order(spark, tmp_path):
    state_table = Table("state", "id int, value int", key=("id",), partition_by=("id",))
    report_table = Table("report", state_table.ddl, rebuilt=True)
    for i in range(MERGE_FAN_IN + 1):
        with Store(spark, tmp_path).commit() as txn:
            txn.write_all(
                dict.fromkeys(
                    [state_table, report_table],
                    spark.sql(f"SELECT {i % 3} AS id, {i} AS value"),
                )
            )
    assert column(Store(spark, tmp_path).read(state_table), "value") == [
        MERGE_FAN_IN - 2,
        MERGE_FAN_IN - 1,
        MERGE_FAN_IN,
    ]
    assert column(Store(spark, tmp_path).read(report_table), "value") == [MERGE_FAN_IN]


def test_upsert_ignores_stale_message_in_later_batch(spark, tmp_path):
    fixtures_df = make_input_df(spark, "fixtures", [fixture(1, 1, 2)])
    teams_df = make_input_df(spark, "teams", [])

    def upsert(*messages):
        return result_feed.upsert_fixtures(
            make_input_df(spark, "result_feed", messages),
            fixtures_df,
            teams_df,
            tmp_path,
        ).collect()

    with pytest.raises(SimulatedCrash), crash_before_commit():
        upsert(message(9, 1, (9, 9)))
    (first,), (second,) = upsert(
        message(2, 1, (2, 0)), message(3, 404, (1, 1))
    ), upsert(message(1, 1, (0, 5)))
    assert (first.change, second.change, second.home_goals) == (
        "updated",
        "unchanged",
        2,
    )
    store = Store(spark, tmp_path)
    assert column(store.read(result_feed.FIXTURES), "home_goals") == [2]
    assert column(store.read(result_feed.REJECTED_MESSAGES), "reason") == [
        "incomplete_fixture"
    ]


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    predictions = [
        prediction(1, 1),
        prediction(2, 1, run_id=2),
        prediction(3, 1, run_id=2, created_at=day(1)),
    ]
    input_dfs = (
        make_input_df(spark, "predictions", predictions),
        make_input_df(
            spark,
            "model_runs",
            [{"run_id": run_id, "status": "ok"} for run_id in (1, 2)],
        ),
        make_input_df(spark, "fixtures", [fixture(1, 1, 2)]),
    )
    with pytest.raises(SimulatedCrash), crash_before_commit():
        prediction_log.append_batches(*input_dfs, tmp_path)
    for _ in range(2):
        assert column(
            prediction_log.append_batches(*input_dfs, tmp_path), "n_stored"
        ) == [0, 1]
    quarantined_df = Store(spark, tmp_path).read(prediction_log.QUARANTINED_BATCHES)
    assert column(quarantined_df, "reason") == ["bad_row_in_batch", "late"]
