"""Synthetic edge-case rows appended to the smallest test dataset, with league IDs starting at 900."""

from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from kickcast.sources.tables import SCHEMAS
from tests.builders import (
    day,
    fixture,
    merge_tables,
    message,
    prediction,
    season_file,
    team,
    trace_rows,
)
from tests.support import data_dir

LEAGUE = 900
# Added to the IDs below to avoid collisions with IDs in the base tables.
_ID_OFFSET = 90_000_000
_IDS = (
    "match_id",
    "team_id",
    "home_team_id",
    "away_team_id",
    "file_id",
    "message_id",
    "report_id",
    "run_id",
    "prediction_id",
    "fit_id",
)
_ONE_MICROSECOND = timedelta(microseconds=1)


def write(output_dir: Path) -> str:
    """Write the base tables plus the edge-case rows to ``output_dir`` and return its path."""
    edge_cases = merge_tables(
        [
            _make_match_tables(),
            _make_download_tables(),
            _make_feed_tables(),
            _make_forecast_tables(),
            _make_trace_tables(),
        ]
    )
    for name in SCHEMAS:
        base_table = pq.read_table(f"{data_dir('sf0.001')}/{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            [_offset_ids(row) for row in edge_cases[name]], base_table.schema
        )
        pq.write_table(
            pa.concat_tables([base_table, edge_case_table]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _offset_ids(row: dict) -> dict:
    ids = {name: row[name] + _ID_OFFSET for name in _IDS if row.get(name) is not None}
    return {
        **row,
        **ids,
        "league_id": row.get("league_id") and row["league_id"] + LEAGUE - 1,
    }


def _make_match_tables() -> dict[str, list[dict]]:
    def make_odds(*prices: float | None) -> dict:
        return dict(zip(("odds_home", "odds_draw", "odds_away"), prices))

    base_scenario = {
        "league_id": 1,
        "season": "2020-21",
        "home_goals": 2,
        "away_goals": 2,
    }
    return {
        "teams": [
            team(1, "Ålby", value_ref="odd-a"),
            team(2, " Borough, Old ", value_ref="odd-a", is_promoted=True),
            team(3, "Twin", value_ref="odd-b"),
            team(4, "twin", csv_name=None),
        ],
        "fixtures": [
            fixture(1, 1, 2, (0, 0), **make_odds(2.0, 4.0, 4.0)),
            fixture(2, 2, 1, (1, 1), kickoff_utc=day(1), **make_odds(inf, 3.0, 3.0)),
            fixture(3, 1, 3, (25, 0), kickoff_utc=day(1), **make_odds(1.0, None, 3.0)),
            fixture(4, 1, 2, kickoff_utc=day(1), **make_odds(nan, 3.0, 3.0)),
            fixture(
                5,
                3,
                9,
                (2, None),
                gameweek=2,
                status="finished",
                **make_odds(0.0, 3.0, 3.0),
            ),
            fixture(
                6,
                2,
                3,
                (0, 1),
                gameweek=9,
                status="Finished",
                **make_odds(9.0, 9.0, 9.0),
            ),
            fixture(7, 2, 1, (1, 0), gameweek=4, kickoff_utc=day(50)),
            fixture(8, 1, 3, gameweek=10, kickoff_utc=day(52)),
            # Five single-match seasons whose labels sort in reverse chronological order; two share a start time.
            *(
                fixture(
                    20 + n,
                    5,
                    6 + n,
                    (n, 2),
                    league_id=2,
                    season=f"S{9 - n}",
                    kickoff_utc=day(100 * min(n, 3)),
                )
                for n in range(5)
            ),
            # This kickoff falls in a daylight saving time gap in the test time zone.
            fixture(30, 1, 2, league_id=3, kickoff_utc=datetime(2021, 3, 14, 2, 30)),
        ],
        "scenario_scores": [
            {
                **base_scenario,
                "with_param_uncertainty": with_uncertainty,
                "scenario_no": scenario_no,
                "match_id": match_id,
                **overrides,
            }
            for with_uncertainty, scenario_no, match_id, overrides in [
                (True, 1, 4, {}),
                (True, 1, 5, {}),
                (True, 1, 1, {"home_goals": 9}),
                (True, 2, 404, {}),
                (False, 1, 30, {}),
                (False, 1, 8, {"away_goals": 5}),
                (False, 1, 4, {"season": "none"}),
                (True, 1, 30, {"league_id": 3}),
            ]
        ],
    }


def _make_download_tables() -> dict[str, list[dict]]:
    # Deliberately corrupted season files.
    malformed_csv = "\r\n".join(
        [
            "",
            'Div,FTAG,FTHG,"HomeTeam",AwayTeam,Date,FTR,AvgCH,AvgCD,B365H,B365D,B365A,BbAvH,BbAvD,BbAvA',
            'X,1,2.0,ÅLBY ,"Borough, Old",1/2/69,H,2,2,inf,3,4,2,3,4',
            'X,1,2.0,ÅLBY ,"Borough, Old",1/2/69,H,2,2,inf,3,4,2,3,4',
            'X,0,0,"The ""Twins""",Twin,29/02/68,A,,,NaN,#N/A,,2,3,4',
            "   ",
            "X,0,1,Twin,,29/02/2019",
            'X,0,1,"",Twin,28/02/2019,,,,1,2,3',
            "X,1.5,1,Twin,Alby,01/01/2019",
            "X,P,1,Twin,Alby,01/01/2019",
            "X,,1,Twin,Alby,01/01/2019",
            ",,,,,,",
            "X,0,1,Twin,Alby,01/01/2019,H,,,,,,,,,",
        ]
    )
    valid_csv = "Div,Date,HomeTeam,AwayTeam,FTHG,FTAG\nX,01/02/1969,Ålby,Twin,0,3\n"
    return {
        "season_files": [
            season_file(1, valid_csv.encode()),
            season_file(
                2,
                b"\xef\xbb\xbf" + malformed_csv.encode(),
                landed_at=datetime(2026, 2, 1),
            ),
            season_file(
                3, b"<html>Div, not here</html>", landed_at=datetime(2026, 3, 1)
            ),
            season_file(4, valid_csv.encode(), season="1999-00", landed_at=day(0)),
            season_file(
                5, malformed_csv.encode("latin-1"), season="1999-00", landed_at=day(0)
            ),
            season_file(
                6, valid_csv.encode(), season="1999-00", landed_at=datetime(2026, 1, 1)
            ),
            season_file(7, b"Div,Date", season="2017/2018"),
            season_file(
                8,
                valid_csv.encode(),
                season="",
                division="X2",
                landed_at=datetime(2026, 1, 1),
            ),
            season_file(9, None, season="20-16-17"),
            season_file(10, b"div,Date\n", season="2016-17"),
        ]
    }


def _make_feed_tables() -> dict[str, list[dict]]:
    new_fixture = {
        "league_id": 1,
        "season": "2020-21",
        "gameweek": 3,
        "kickoff_utc": day(60),
        "home_team": " åLBY",
    }
    base_report = {
        "league_id": 1,
        "match_date": day(1).date(),
        "home_team": "ålby",
        "away_team": "BOROUGH, OLD",
    }
    base_report |= {"home_xg": 0.0, "away_xg": 1.5, "fetched_at": day(3)}
    return {
        "result_feed": [
            message(1, 4, (1, 0)),
            message(1, 4, (1, 0)),
            message(2, 4, (0, 2), status="FINISHED", received_at=day(2)),
            message(3, 4, (5, None)),
            message(4, 1, (3, 3), status="Scheduled", kickoff_utc=day(70)),
            message(5, 8, (1, 1), updated_at=day(90)),
            message(6, 8, (2, 1), updated_at=day(90)),
            message(7, 6, (9, 9), updated_at=None),
            message(8, 7, (9, 9), status="in_play"),
            message(9, None, (1, 0)),
            message(10, 50, None, **new_fixture, away_team="borough, old"),
            message(11, 51, (1, 0), **new_fixture, away_team="Twin"),
            message(
                12,
                52,
                (1, 0),
                **{**new_fixture, "gameweek": None},
                away_team="Borough, Old",
            ),
        ],
        "xg_reports": [
            {**base_report, "report_id": report_id, **overrides}
            for report_id, overrides in [
                (1, {}),
                (2, {"away_xg": 2.5}),
                (2, {"away_xg": 2.5}),
                (3, {"home_xg": nan, "fetched_at": day(9)}),
                (4, {"away_xg": inf}),
                (5, {"away_xg": -1.0}),
                (6, {"away_team": "Twin"}),
                (7, {"match_date": None}),
            ]
        ],
        "squad_values": [
            {"value_ref": value_ref, "as_of": as_of, "squad_value": value}
            for value_ref, as_of, value in [
                ("odd-a", date(2001, 1, 1), 5),
                ("odd-a", date(2001, 1, 1), 7),
                ("odd-a", day(1).date(), 9),
                ("odd-b", None, 3),
                ("odd-b", day(0).date(), None),
                ("odd-b", day(2).date(), 4),
                ("odd-c", date.min, 1),
            ]
        ],
    }


def _make_forecast_tables() -> dict[str, list[dict]]:
    base_run = {
        "league_id": 1,
        "run_started_at": day(1),
        "status": "ok",
        "r_hat_max": 1.0,
        "divergences": 0,
    }
    rates = {"lambda_home": 4.0, "lambda_away": 4.0, "rho": 0.9}
    return {
        "model_runs": [
            {**base_run, "run_id": 1, "blend_weight": 1.0, "ess_bulk_min": nan},
            {**base_run, "run_id": 2, "blend_weight": nan, "ess_bulk_min": 401.0},
            {**base_run, "run_id": 3, "status": "Failed", "run_started_at": day(2)},
        ],
        "predictions": [
            prediction(1, 1, (1.0, 0.0, 0.0)),
            prediction(1, 1, (1.0, 0.0, 0.0)),
            prediction(2, 1, (1.0, 0.0, 0.0), model_variant="xgb"),
            prediction(
                3,
                1,
                (0.4, 0.4, 0.4),
                model_variant="blend",
                created_at=day(1) - _ONE_MICROSECOND,
            ),
            prediction(4, 1, (0.0, 1.0, 0.0), model_variant="blend", created_at=day(1)),
            prediction(5, 2, (0.0, 0.0, 0.0), run_id=2),
            prediction(6, 2, (nan, 0.5, 0.5), run_id=2),
            prediction(7, 2, model_variant="xgb", run_id=2),
            prediction(8, 3, (50.0, 30.0, None), run_id=None, model_variant=None),
            prediction(9, None, created_at=None),
            prediction(10, 404, model_variant="Bayes", run_id=404),
            prediction(11, 4, **rates),
            prediction(12, 4, **{**rates, "lambda_home": inf}),
            prediction(13, 8, **{**rates, "lambda_away": 900.0}, run_id=2),
            prediction(14, 8, model_variant="xgb", run_id=2),
            prediction(15, 30, created_at=datetime(2021, 3, 14, 1, 30), run_id=3),
        ],
    }


def _make_trace_tables() -> dict[str, list[dict]]:
    extreme_rho = trace_rows(
        1, (2, 5), (1, 2, 3), rho=np.full((2, 5), 2.0), energy=np.ones((2, 5))
    )
    del extreme_rho["team_draws"][:5]
    single_draw = trace_rows(2, (1, 1), promoted_penalty=np.full((1, 1), None))
    single_draw["fits"][0]["half_life_days"] = inf
    prior = trace_rows(3, (1, 3))
    empty = trace_rows(4, (0, 0))
    orphaned = trace_rows(5, (1, 501), ())
    prior["fits"][0]["kind"] = "prior"
    empty["fits"][0]["league_id"] = 7
    orphaned["fits"].clear()
    return merge_tables([extreme_rho, single_draw, prior, empty, orphaned])
