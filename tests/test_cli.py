"""Test the command-line interface."""

import pytest

from kickcast import cli
from kickcast.errors import DataError
from tests.builders import fixture, write_tables
from tests.support import column


def test_validate_defaults():
    args = cli.parse(
        "validate --seasons 2018-19 2019-20 --raw-dir r --cache-dir c --report-dir o".split()
    )
    assert (args.seasons, args.min_train_seasons, args.window, args.refresh) == (
        ["2018-19", "2019-20"],
        3,
        5,
        False,
    )


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        cli.parse("query nothing --data-dir d".split())


def test_strict_flag_is_forwarded_if_supported_and_rejected_otherwise(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", fixtures=[fixture(1, 1, 2, odds_home=1.0)]
    )
    for query_name, expected_error in (
        ("market_probs", DataError),
        ("standings", SystemExit),
    ):
        args = cli.parse(["query", query_name, "--data-dir", input_dir, "--strict"])
        with pytest.raises(expected_error):
            args.run(spark, args)


def test_query_result_is_printed_or_written_to_parquet(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    command = [
        "query",
        "standings",
        "--data-dir",
        write_tables(tmp_path / "in", fixtures=[fixture(1, 1, 2, (1, 0))]),
    ]
    cli.main(command)
    assert "conceded_per_match" in capsys.readouterr().out
    cli.main([*command, "--output", f"{tmp_path}/out"])
    assert column(spark.read.parquet(f"{tmp_path}/out"), "points") == [0, 3]
