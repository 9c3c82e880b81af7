"""Test data builders: rows with sensible defaults, and leagues simulated from known team strengths."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from itertools import permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kickcast.operators.posterior import LEAGUE_PARAMETERS
from kickcast.operators.samples import Traces
from kickcast.sources.store import Table
from kickcast.sources.tables import SCHEMAS

START = datetime(2020, 8, 1, 15)


def day(offset: float) -> datetime:
    """Return the timestamp ``offset`` days after ``START``."""
    return START + timedelta(days=offset)


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with an input table's schema. Missing columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with an input table's schema. Missing columns are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_store_df(
    spark: SparkSession, table: Table, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with a store table's schema. Missing columns are null."""
    schema = StructType.fromDDL(table.ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    folder.mkdir()
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def fixture(
    match_id: int,
    home: int,
    away: int,
    goals: Sequence[int | None] = (None, None),
    **overrides,
) -> dict:
    """Build a league 1 fixture that kicks off ``match_id`` days after ``START``."""
    return {
        "match_id": match_id,
        "league_id": 1,
        "season": "2020-21",
        "gameweek": 1,
        "kickoff_utc": overrides.get("kickoff_utc") or day(match_id),
        "home_team_id": home,
        "away_team_id": away,
        "home_goals": goals[0],
        "away_goals": goals[1],
        "status": "scheduled" if None in goals else "finished",
        **overrides,
    }


def prediction(
    prediction_id: int,
    match_id: int | None,
    probs: Sequence = (0.5, 0.3, 0.2),
    **overrides,
) -> dict:
    """Build a goal-model prediction for run 1, created before any synthetic kickoff."""
    defaults = {"run_id": 1, "model_variant": "bayes", "created_at": day(-1)}
    prob_columns = dict(zip(("p_home", "p_draw", "p_away"), probs))
    return {
        "prediction_id": prediction_id,
        "match_id": match_id,
        **defaults,
        **prob_columns,
        **overrides,
    }


def message(
    message_id: int,
    match_id: int | None,
    goals: Sequence[int | None] | None,
    **overrides,
) -> dict:
    """Build a feed message: finished, or scheduled if ``goals`` is None. Higher ids get later timestamps."""
    timestamp = day(100) + timedelta(seconds=message_id)
    return {
        "message_id": message_id,
        "match_id": match_id,
        "status": "finished" if goals else "scheduled",
        "score": goals and {"home": goals[0], "away": goals[1]},
        "updated_at": timestamp,
        "received_at": timestamp,
        **overrides,
    }


def team(team_id: int, name: str, **overrides) -> dict:
    """Build a league 1 team with the same name in every source."""
    name_columns = dict.fromkeys(("team_name", "csv_name", "xg_name"), name)
    return {
        "team_id": team_id,
        "league_id": 1,
        "slug": f"club-{team_id}",
        "is_promoted": False,
        **name_columns,
        **overrides,
    }


def season_file(file_id: int, content: bytes | None, **overrides) -> dict:
    """Build a downloaded season file row for league 1. Higher ids get a later ``landed_at``."""
    defaults = {
        "league_id": 1,
        "division": "X1",
        "season": "2018-19",
        "landed_at": START + timedelta(seconds=file_id),
    }
    return {"file_id": file_id, **defaults, "file_bytes": content, **overrides}


def make_league_fixtures(
    league_id: int, n_teams: int, n_seasons: int, flip_from: int | None = None
) -> list[dict]:
    """Simulate double round-robin seasons. Lower team ids are stronger; this reverses from season ``flip_from``."""
    rng, rows = np.random.default_rng(league_id), []
    for season in range(n_seasons):
        strength = np.linspace(0.5, -0.5, n_teams) * (
            -1 if flip_from is not None and season >= flip_from else 1
        )
        pairings = rng.permutation(list(permutations(range(n_teams), 2))).tolist()
        for match_index, (home, away) in enumerate(pairings):
            strength_diff = strength[home] - strength[away]
            weights = np.exp([0.3 + 1.5 * strength_diff, 0.0, -1.5 * strength_diff])
            rows.append(
                fixture(
                    10_000 * league_id + len(rows),
                    100 * league_id + home,
                    100 * league_id + away,
                    rng.poisson(
                        np.exp([0.35 + strength_diff, 0.1 - strength_diff])
                    ).tolist(),
                    league_id=league_id,
                    season=f"{2020 + season}-{21 + season}",
                    gameweek=1 + 2 * match_index // n_teams,
                    kickoff_utc=day(365 * season + 330 * match_index // len(pairings)),
                    **dict(
                        zip(
                            ("odds_home", "odds_draw", "odds_away"),
                            (weights.sum() / weights / 1.02).round(2),
                        )
                    ),
                )
            )
    return rows


def as_csv(fixtures: Iterable[Mapping]) -> bytes:
    """Encode fixtures as the CSV content of a season file."""
    template = "X1,{kickoff_utc:%d/%m/%Y},T{home_team_id},T{away_team_id},{home_goals},{away_goals},"
    lines = [
        (template + "{odds_home},{odds_draw},{odds_away}").format(**row)
        for row in fixtures
    ]
    return "\n".join(
        ["Div,Date,HomeTeam,AwayTeam,FTHG,FTAG,AvgH,AvgD,AvgA", *lines]
    ).encode()


def trace_rows(
    fit_id: int, shape: tuple[int, int], team_ids: Sequence[int] = (1, 2), **overrides
) -> dict[str, list[dict]]:
    """Build a well-mixed trace of ``shape`` (chains, draws), replacing the columns in ``overrides``."""
    rng = np.random.default_rng(fit_id)
    columns = {
        name: rng.normal(0.15, 0.05, shape) for name in (*LEAGUE_PARAMETERS, "energy")
    }
    columns |= {"diverging": np.zeros(shape, bool), **overrides}
    samples = [
        ({"fit_id": fit_id, "chain_no": 3 * c, "draw_no": 2 * d}, (c, d))
        for c, d in np.ndindex(shape)
    ]
    fit = {
        "league_id": 1,
        "kind": "posterior",
        "cutoff": day(50),
        "half_life_days": 365.0,
        "started_at": day(52),
    }
    return {
        "fits": [{"fit_id": fit_id, **fit, "git_sha": "made-up"}],
        "fit_draws": [
            {**key, **{name: values.item(idx) for name, values in columns.items()}}
            for key, idx in samples
        ],
        "team_draws": [
            {
                **key,
                "team_id": team_id,
                "attack": round(rng.normal(0, 0.2), 2),
                "defence": rng.normal(0, 0.2),
            }
            for key, _ in samples
            for team_id in team_ids
        ],
    }


def merge_tables(parts: Iterable[Mapping[str, list[dict]]]) -> dict[str, list[dict]]:
    """Concatenate the rows in ``parts`` by table name."""
    tables = {}
    for part in parts:
        for name, rows in part.items():
            tables.setdefault(name, []).extend(rows)
    return tables


def make_traces(spark: SparkSession, tables: Mapping[str, list[dict]]) -> Traces:
    """Convert the output of :func:`trace_rows` to DataFrames."""
    return Traces(
        *(
            make_input_df(spark, name, tables[name])
            for name in ("fits", "fit_draws", "team_draws")
        )
    )
