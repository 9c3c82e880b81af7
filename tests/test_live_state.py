"""Test that live tables apply retractions from the state store and each micro-batch reads only affected data."""

import shutil
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kickcast.operators import rating_snapshots
from kickcast.operators.features import team_ratings
from kickcast.queries import streams_sql
from kickcast.sources.tables import SCHEMAS, Tables
from kickcast.streaming import runner
from kickcast.streaming.live_results import LiveRatings, LiveScores, LiveStandings
from kickcast.streaming.result_changes import compute_result_changes
from tests.builders import (
    make_arrow_table,
    day,
    fixture,
    make_input_df,
    make_league_fixtures,
    message,
)
from tests.support import assert_same_rows, force_batch_replay, run_sql, corrupt_files


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes messages to a source directory and returns a stream reading from it."""
    source_dir, file_ids = tmp_path / "inbox", count()
    source_dir.mkdir()

    def publish_messages(messages):
        if messages:
            pq.write_table(
                make_arrow_table("result_feed", messages),
                source_dir / f"{next(file_ids)}.parquet",
            )
        return runner.read_parquet_stream(
            spark, str(source_dir), SCHEMAS["result_feed"], 1000
        )

    return publish_messages


def test_late_arriving_correction_retracts_previous_score(deliver, tmp_path):
    def collect_changes(*messages):
        changes = []
        stream_df = compute_result_changes(deliver(messages))
        runner.process_available(
            stream_df,
            lambda batch_df: changes.extend(batch_df.collect()),
            f"{tmp_path}/checkpoint",
        )
        return sorted(changes, key=lambda row: row[:2])

    min_match_id = -(2**63)
    first_batch = (
        message(4, 1, (9, 9)),
        message(5, 1, (0, 0)),
        message(6, min_match_id, (1, 0)),
        message(7, 2, None),
    )
    assert collect_changes(*first_batch, message(8, 3, (1, None))) == [
        (min_match_id, 1, 1, 0),
        (1, 1, 0, 0),
        (2, 1, None, None),
    ]
    late_correction = message(1, 1, (2, 1), updated_at=day(101), received_at=day(9000))
    second_batch = (
        late_correction,
        message(2, 2, (5, 5)),
        message(9, min_match_id, None),
        message(10, 2, None),
    )
    assert collect_changes(*first_batch, *second_batch) == [
        (min_match_id, -1, 1, 0),
        (min_match_id, 1, None, None),
        (1, -1, 0, 0),
        (1, 1, 2, 1),
    ]


def test_streaming_scores_match_batch_query_across_restarts(
    spark, odd_dir, deliver, tmp_path, index_everything
):
    tables = Tables(spark, odd_dir)
    store_dir = tmp_path / "store"
    messages = pq.read_table(f"{odd_dir}/result_feed.parquet").to_pylist()

    def run_stream(new_messages):
        job = LiveScores(tables.predictions, tables.fixtures, store_dir)
        job.follow(deliver(new_messages)).awaitTermination()
        assert {path.name for path in store_dir.glob("[a-z]*")} == {
            job.facts.name,
            job.table.name,
        }
        return job.read()

    run_stream(messages[1::2])
    force_batch_replay(store_dir, 0)
    assert_same_rows(
        run_stream(messages[::2]), run_sql(streams_sql.STREAM_SCORE_RESULTS, odd_dir)
    )


def test_late_arriving_fixture_gets_result_and_missing_checkpoint_raises(
    spark, deliver, tmp_path
):
    def compute_points(fixtures, messages):
        job = LiveStandings(
            make_input_df(spark, "fixtures", fixtures), tmp_path / "store"
        )
        job.follow(deliver(messages)).awaitTermination()
        return dict(job.read().select("team_id", "points").collect())

    fixtures = [fixture(1, 1, 2), fixture(2, 1, 3)]
    assert compute_points(
        fixtures[:1], [message(1, 1, (1, 0)), message(2, 2, (1, 1))]
    ) == {1: 3, 2: 0}
    assert compute_points(fixtures[:1], [message(3, 1, (0, 1))]) == {1: 0, 2: 3}
    force_batch_replay(tmp_path / "store", 1)
    assert compute_points(fixtures, []) == {1: 1, 2: 3, 3: 1}
    shutil.rmtree(Path(tmp_path, "store", "_stream-standings"))
    with pytest.raises(StreamingQueryException, match="lost its checkpoint"):
        compute_points(fixtures, [])


def test_large_batch_of_scattered_ids_skips_files_for_other_weeks(
    spark, deliver, tmp_path, monkeypatch
):
    monkeypatch.setattr("kickcast.sources.store.INDEXED_FILE_ROWS", 1000)
    fixtures_df = spark.range(60_000).selectExpr(
        "xxhash64(id) AS match_id",
        "id % 3000 AS league_id",
        "'2020-21' AS season",
        "TIMESTAMP_NTZ '2020-08-01' + make_dt_interval(7 * CAST(id div 3000 AS INT)) AS kickoff_utc",
        "1L AS home_team_id",
        "2L AS away_team_id",
    )
    job = LiveStandings(fixtures_df, tmp_path / "store")
    last_week_ids = {row.match_id for row in fixtures_df.tail(3000)}
    job.follow(deliver([])).awaitTermination()
    files = list((tmp_path / "store" / job.facts.name).rglob("*.parquet"))
    unrelated_files = (
        path
        for path in files
        if last_week_ids.isdisjoint(pq.ParquetFile(path).read()["match_id"].to_pylist())
    )
    assert corrupt_files(unrelated_files) >= 0.9 * len(files)
    job.follow(
        deliver([message(1, match_id, (1, 0)) for match_id in last_week_ids])
    ).awaitTermination()
    assert job.read().groupBy("team_id").sum("points").orderBy("team_id").collect() == [
        (1, 9000),
        (2, 0),
    ]


def test_ratings_replay_from_preceding_snapshot_and_match_full_recompute(
    spark, deliver, tmp_path, monkeypatch, limit_groups
):
    matches = make_league_fixtures(1, 6, 3) + make_league_fixtures(2, 4, 1)
    original_replay = rating_snapshots.replay
    replayed_kickoffs = []
    job = LiveRatings(make_input_df(spark, "fixtures", matches), tmp_path / "store")

    def replay_spy(matches_df, initial_state):
        replayed_kickoffs.append([row.kickoff_utc for row in matches_df.collect()])
        return original_replay(matches_df, initial_state)

    monkeypatch.setattr(rating_snapshots, "replay", replay_spy)
    for corrections, group_limit in (
        ({80: (7, 0), 88: None}, 1000),
        ({72: (0, 7), 88: (1, 1)}, 12),
    ):
        limit_groups(group_limit)
        messages = [
            message(len(replayed_kickoffs), matches[index]["match_id"], goals)
            for index, goals in corrections.items()
        ]
        job.follow(deliver(messages)).awaitTermination()
        for index, goals in corrections.items():
            matches[index] |= dict(
                zip(("home_goals", "away_goals"), goals or (None, None))
            )
        limit_groups(1000)
        assert_same_rows(
            job.read(),
            team_ratings(make_input_df(spark, "fixtures", matches)),
            tolerance=0,
        )
        lookback = matches[min(corrections)]["kickoff_utc"] - min(replayed_kickoffs[-1])
        assert (
            0 <= lookback.days < rating_snapshots.PERIOD_DAYS
            and len(replayed_kickoffs[-1]) < 22
        )
