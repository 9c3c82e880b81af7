"""Test that streaming jobs recover after a restart and apply retractions from the feed."""

from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kickcast import cli
from kickcast.sources.store import MERGE_FAN_IN, Store
from kickcast.streaming import runner
from kickcast.streaming.blend_drift import ARRIVALS, LiveDrift
from tests.builders import (
    make_arrow_table,
    day,
    fixture,
    make_input_df,
    message,
    prediction,
    season_file,
    write_tables,
)
from tests.support import column, crash_before_commit


@pytest.fixture
def follow(spark, tmp_path):
    """Provide a function that writes input rows, runs a job on all available data and returns its sorted output."""
    data_dir = write_tables(
        tmp_path / "tables",
        fixtures=[
            fixture(1, 1, 2),
            fixture(2, 1, 3),
            fixture(3, 4, 5, (1, 1), league_id=2),
        ],
        predictions=[
            prediction(1, 1, (0.8, 0.1, 0.1)),
            prediction(2, 2, model_variant="xgb"),
        ],
    )
    source_dir, file_ids = tmp_path / "inbox", count()
    source_dir.mkdir()

    def run_job(job_name, *rows):
        if rows:
            pq.write_table(
                make_arrow_table(cli.STREAM_INPUTS[job_name], rows),
                source_dir / f"{next(file_ids)}.parquet",
            )
        args = cli.parse(
            [
                "follow",
                job_name,
                "--inbox",
                str(source_dir),
                "--data-dir",
                data_dir,
                "--store-dir",
                f"{tmp_path}/store",
            ]
        )
        return sorted(args.run(spark, args).collect())

    return run_job


def test_replay_produces_multiple_micro_batches(spark, tmp_path):
    feed_df = make_input_df(
        spark, "result_feed", [message(n, n, None) for n in range(60)]
    )
    batch_sizes = []
    stream_df = runner.replay(feed_df, "received_at", f"{tmp_path}/inbox")
    runner.process_available(
        stream_df,
        lambda batch_df: batch_sizes.append(batch_df.count()),
        f"{tmp_path}/checkpoint",
    )
    assert (len(batch_sizes), sum(batch_sizes)) == (runner.REPLAY_BATCHES, 60)


def test_scores_reflect_corrections_and_retractions(follow):
    assert len(follow("scores", message(1, 1, (0, 1)), message(2, 2, (1, 1)))) == 2
    (row,) = follow("scores", message(3, 1, (2, 1)), message(4, 2, None))
    assert (row.model_variant, row.n_matches, row.rps) == (
        "bayes",
        1,
        pytest.approx(0.025),
    )


def test_standings_recover_from_crash_and_ignore_stale_messages(follow):
    run_standings = partial(follow, "standings")
    with pytest.raises(StreamingQueryException), crash_before_commit(after=1):
        run_standings(message(5, 1, (0, 1)), message(6, 2, (1, 1)))
    assert [(row.team_id, row.points, row.position) for row in run_standings()] == [
        (1, 1, 3),
        (2, 3, 1),
        (3, 1, 2),
    ]
    rows = run_standings(message(1, 1, (9, 0)), message(7, 2, None))
    assert [(row.team_id, row.points, row.position) for row in rows] == [
        (1, 0, 2),
        (2, 3, 1),
    ]


def test_ratings_include_leagues_without_messages_and_drop_teams_without_results(
    follow,
):
    follow("ratings", message(1, 2, (1, 0)))
    rows = follow("ratings", message(2, 2, None), message(3, 1, (0, 2)))
    assert [(row.team_id, row.n_played, row.gf_roll) for row in rows] == [
        (1, 1, 0),
        (2, 1, 2),
        (4, 1, 1),
        (5, 1, 1),
    ]
    assert rows[1].rating == pytest.approx(1500 + 20 / (1 + 10 ** (-60 / 400)))


def test_predictions_are_deduplicated_across_batches(follow):
    on_time = prediction(1, 1)
    late = prediction(2, 1, created_at=day(1))
    follow("predictions", on_time, late)
    assert follow("predictions", on_time, late, prediction(3, 2)) == [
        (1, "accepted", 2, 1, 3),
        (1, "late", 1, 2, 2),
    ]


def test_drift_pairs_are_joined_across_batches(follow):
    assert follow("drift", prediction(2, 1, (1.0, 0.0, 0.0))) == [(1, 0, 1, None, None)]
    superseded = prediction(1, 1)
    blend = prediction(3, 1, (0.5, 0.5, 0.0), model_variant="blend")
    assert follow("drift", superseded, blend) == [(1, 1, 0, 0.5, 0.5)]


def test_files_scanned_per_batch_stay_bounded_as_history_grows(spark, tmp_path):
    store, file_counts = Store(spark, tmp_path), []
    for run_id in range(32):
        batch_df = make_input_df(
            spark, "predictions", [prediction(run_id, 1, run_id=run_id)]
        )
        LiveDrift(store).apply(batch_df)
        pruned_df = store.read_near(ARRIVALS, batch_df)
        file_counts.append(len(pruned_df.inputFiles()))
    assert max(file_counts) <= 2 * (MERGE_FAN_IN - 1) and file_counts[-1] == 4
    assert (
        "EqualTo(run_id,31)"
        in pruned_df._jdf.queryExecution().executedPlan().toString()
    )
    assert (
        column(LiveDrift(store).read(), "run_id")
        == column(store.read(ARRIVALS), "run_id")
        == list(range(32))
    )


def test_only_a_newer_valid_file_replaces_a_season(follow):
    two_match_csv = b"Div,FTHG,FTAG\nX1,1,0\nX1,2,0"
    follow("season-files", season_file(2, two_match_csv))
    (unchanged_row,) = follow(
        "season-files", season_file(1, b"Div,FTHG,FTAG"), season_file(3, b"<html>")
    )
    (updated_row,) = follow("season-files", season_file(4, b"Div,FTHG,FTAG"))
    assert [(row.file_id, row.n_matches) for row in (unchanged_row, updated_row)] == [
        (2, 2),
        (4, 0),
    ]
