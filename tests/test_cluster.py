"""Test jobs that persist intermediate results on a cluster using a mounted volume as shared storage."""

import errno
import os
from itertools import groupby
from unittest import mock

import pytest
from kickcast.operators.forecasts import TREES
from kickcast.sources import filesystem
from tests.builders import (
    as_csv,
    day,
    make_league_fixtures,
    message,
    prediction,
    season_file,
    team,
    trace_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write six synthetic seasons for one league and return the data directory."""
    fixtures = make_league_fixtures(1, 4, 6)
    team_ids = range(100, 104)
    seasons = enumerate(groupby(fixtures, lambda row: row["season"]))
    return write_tables(
        tmp_path_factory.mktemp("cluster") / "tables",
        fixtures=fixtures,
        teams=[
            team(team_id, f"T{team_id}", is_promoted=team_id == 103)
            for team_id in team_ids
        ],
        season_files=[
            season_file(file_id, as_csv(rows), season=season)
            for file_id, (season, rows) in seasons
        ],
        result_feed=[message(1, fixtures[0]["match_id"], (7, 7))],
        model_runs=[
            {"run_id": 1, "league_id": 1, "run_started_at": day(-2), "status": "ok"}
        ],
        predictions=[
            prediction(prediction_id, row["match_id"], model_variant=TREES)
            for prediction_id, row in enumerate(fixtures)
        ],
        **trace_rows(1, (2, 10), team_ids),
    )


def mock_link_failure(error_code: int):
    return mock.patch.object(
        os, "link", side_effect=OSError(error_code, os.strerror(error_code))
    )


@pytest.mark.parametrize("code", [errno.EPERM, errno.ENOSYS, errno.ENOTSUP])
def test_marker_is_not_overwritten_when_hard_links_are_unsupported(
    spark, tmp_path, code
):
    with mock_link_failure(code):
        filesystem.create_marker(spark, f"{tmp_path}/marker", "first")
        with pytest.raises(FileExistsError):
            filesystem.create_marker(spark, f"{tmp_path}/marker", "second")
    assert filesystem.read_marker(spark, f"{tmp_path}/marker") == "first" and not list(
        tmp_path.glob("*.part")
    )


def test_io_error_propagates_and_leaves_no_marker(spark, tmp_path):
    with mock_link_failure(errno.EIO), pytest.raises(
        OSError, match=os.strerror(errno.EIO)
    ):
        filesystem.create_marker(spark, f"{tmp_path}/marker", "first")
    assert not list(tmp_path.iterdir())
