"""Elo ratings.

Each update depends on two teams, so matches are processed sequentially within a league and in parallel across
leagues. A league too large for one task is split into consecutive blocks that are replayed in parallel, each
initialized with the preceding blocks' final ratings from the previous iteration, until convergence. The effect
of initial ratings decays, so this takes a few iterations, and at most one per block.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickcast.functions.matches import (
    LEAGUE_KEY,
    TEAM_ID_COLS,
    RESULT_COLS,
    SIDES,
    TEAM_KEY,
    by_outcome,
    is_played,
)
from kickcast.functions.numeric import integer_divide
from kickcast.functions.probabilities import SCORE_TIE_TOLERANCE
from kickcast.operators.ordering import apply_by_group_size, mark_best, with_position
from kickcast.session import materialize, get_max_group_rows

K_GRID = (10, 20, 30, 40)
HOME_ADVANTAGE_GRID = (0, 30, 60, 90)

# Sort unplayed fixtures before results with the same kickoff to prevent leakage.
_MATCH_ORDER = ("kickoff_utc", "played", "match_id")
_UPDATE_FIELDS = ("home_rating", "away_rating", "surprise")
_UPDATES_TYPE = "array<struct<home_rating double, away_rating double, surprise double>>"
# Changes in initial ratings below this threshold between iterations are rounding error.
_CONVERGENCE_TOLERANCE = 1e-10


class EloSettings(NamedTuple):
    """Elo parameters: K-factor, home advantage in rating points, and the initial rating for new teams."""

    k: float = 20.0
    home_advantage: float = 0.0
    start: float = 1500.0


def pre_match_ratings(
    fixtures: DataFrame, settings: EloSettings = EloSettings()
) -> DataFrame:
    """Compute pre-match ratings, their difference including home advantage, and the home team's rating change.

    Unplayed fixtures use only results with a strictly earlier kickoff and have a null ``delta``.
    """
    rated = apply_by_group_size(
        fixtures.select(*RESULT_COLS),
        LEAGUE_KEY,
        partial(with_ratings, settings=settings),
    )
    return rated.select(
        "match_id", "league_id", "home_rating", "away_rating", "elo_diff", "delta"
    )


def with_ratings(fixtures: DataFrame, settings: EloSettings, split: bool) -> DataFrame:
    """Add the columns of :func:`pre_match_ratings` to fixtures.

    Optional ``home_opening`` and ``away_opening`` columns supply each team's rating before its first input fixture.
    """
    update = F.col("steps")[0]
    return _replay(fixtures, [settings], split).select(
        *fixtures.columns,
        update["home_rating"].alias("home_rating"),
        update["away_rating"].alias("away_rating"),
        (update["home_rating"] + settings.home_advantage - update["away_rating"]).alias(
            "elo_diff"
        ),
        (settings.k * update["surprise"]).alias("delta"),
    )


def current_ratings(
    results: DataFrame, settings: EloSettings, split: bool
) -> DataFrame:
    """Return each team's ``rating`` after its latest result."""
    final_ratings = _get_final_ratings(
        _replay(results, [settings], split), LEAGUE_KEY, [settings]
    )
    return final_ratings.select(*TEAM_KEY, F.col("ratings")[0].alias("rating"))


def search_settings(
    results: DataFrame,
    k_grid: Sequence[int] = K_GRID,
    home_advantage_grid: Sequence[int] = HOME_ADVANTAGE_GRID,
) -> DataFrame:
    """Grid-search Elo settings per league by MSE of the expected score. All settings share one shuffle."""
    grid = [
        EloSettings(k, home_advantage)
        for k, home_advantage in product(k_grid, home_advantage_grid)
    ]
    errors = (
        apply_by_group_size(
            results.select(*RESULT_COLS), LEAGUE_KEY, partial(_replay, grid=grid)
        )
        .select(
            "league_id", F.posexplode("steps.surprise").alias("setting", "surprise")
        )
        .groupBy("league_id", "setting")
        .agg(
            F.count("*").alias("n_matches"), F.avg(F.col("surprise") ** 2).alias("mse")
        )
        .select(
            "league_id",
            F.get(F.lit([settings.k for settings in grid]), "setting").alias("k"),
            F.get(
                F.lit([settings.home_advantage for settings in grid]), "setting"
            ).alias("home_adv"),
            "n_matches",
            "mse",
        )
    )
    return mark_best(
        errors, ["league_id"], "mse", ["k", "home_adv"], SCORE_TIE_TOLERANCE
    )


def _replay(fixtures: DataFrame, grid: Sequence[EloSettings], split: bool) -> DataFrame:
    """Add ``steps``: both pre-match ratings and the residual (actual minus expected score) for each setting."""
    matches = fixtures.withColumns(
        {"played": is_played(), "score": by_outcome(1.0, 0.5, 0.0)}
    )
    if split:
        return _replay_in_blocks(matches, grid)

    def replay_league(table: pa.Table) -> pa.Table:
        initial_ratings = {
            team: [rating] * len(grid)
            for side in SIDES
            if f"{side}_opening" in table.column_names
            for team, rating in zip(
                table[f"{side}_team_id"].to_pylist(),
                table[f"{side}_opening"].to_pylist(),
            )
            if rating is not None
        }
        return _replay_matches(table, initial_ratings, grid)

    return matches.groupBy(*LEAGUE_KEY).applyInArrow(
        replay_league, _with_null_updates(matches).schema
    )


def _replay_in_blocks(matches: DataFrame, grid: Sequence[EloSettings]) -> DataFrame:
    block_key = [*LEAGUE_KEY, "block"]
    team_block_key = [*TEAM_KEY, "block"]
    block_no = integer_divide(
        "position", get_max_group_rows(matches.sparkSession)
    ).alias("block")
    blocks = materialize(
        with_position(matches, LEAGUE_KEY, _MATCH_ORDER, split=True).select(
            *matches.columns, block_no
        )
    )
    prior_block_ratings = F.lag("ratings").over(
        Window.partitionBy(*TEAM_KEY).orderBy("block")
    )
    has_changed = F.exists(
        F.zip_with("ratings", "before", lambda new, old: F.abs(new - old)),
        lambda diff: diff > _CONVERGENCE_TOLERANCE,
    )

    def replay_block(table: pa.Table, teams: pa.Table) -> pa.Table:
        return _replay_matches(
            table,
            dict(zip(teams["team_id"].to_pylist(), teams["ratings"].to_pylist())),
            grid,
        )

    def build_initial_ratings(side: str) -> Column:
        input_rating = (
            F.col(f"{side}_opening")
            if f"{side}_opening" in matches.columns
            else F.lit(None)
        )
        ratings = F.array(
            *(
                F.coalesce(input_rating, F.lit(float(settings.start)))
                for settings in grid
            )
        )
        return F.struct(
            F.col(f"{side}_team_id").alias("team_id"), ratings.alias("ratings")
        )

    initial_ratings = materialize(
        blocks.select(
            *block_key, F.inline(F.array(*map(build_initial_ratings, SIDES)))
        ).distinct()
    )
    while True:
        # Both sides share lineage, so re-alias one to avoid ambiguous column references in the cogroup.
        cogrouped = blocks.groupBy(*block_key).cogroup(
            initial_ratings.toDF(*initial_ratings.columns).groupBy(*block_key)
        )
        replayed = materialize(
            cogrouped.applyInArrow(replay_block, _with_null_updates(blocks).schema)
        )
        previous = initial_ratings.select(
            *team_block_key, F.col("ratings").alias("before")
        )
        final_ratings = _get_final_ratings(replayed, block_key, grid).join(
            previous, team_block_key
        )
        initial_ratings = materialize(
            final_ratings.withColumn(
                "ratings", F.coalesce(prior_block_ratings, "before")
            )
        )
        if initial_ratings.where(has_changed).isEmpty():
            return replayed.drop("block")


def _get_final_ratings(
    replayed: DataFrame, keys: Sequence[str], grid: Sequence[EloSettings]
) -> DataFrame:
    """Return each team's ``ratings`` after its last match in each group, one per setting."""

    def build_post_match_ratings(side: str, sign: int) -> Column:
        updates = [
            (F.col("steps")[index], sign * settings.k)
            for index, settings in enumerate(grid)
        ]
        ratings = [
            update[f"{side}_rating"] + k * F.coalesce(update["surprise"], F.lit(0.0))
            for update, k in updates
        ]
        return F.struct(
            F.col(f"{side}_team_id").alias("team_id"),
            F.array(*ratings).alias("ratings"),
        )

    sides = replayed.select(
        *keys,
        *_MATCH_ORDER,
        F.inline(
            F.array(
                build_post_match_ratings("home", 1),
                build_post_match_ratings("away", -1),
            )
        ),
    )
    return sides.groupBy(*keys, "team_id").agg(
        F.max_by("ratings", F.struct(*_MATCH_ORDER)).alias("ratings")
    )


def _with_null_updates(matches: DataFrame) -> DataFrame:
    return matches.withColumn("steps", F.lit(None).cast(_UPDATES_TYPE))


def _replay_matches(
    matches: pa.Table,
    initial_ratings: Mapping[int, Sequence[float]],
    grid: Sequence[EloSettings],
) -> pa.Table:
    """Replay one league or block and append ``steps``, starting from each known team's initial rating per setting."""
    matches = matches.sort_by([(name, "ascending") for name in _MATCH_ORDER])
    rows = list(
        zip(
            *(
                matches[name].to_numpy().tolist()
                for name in (*TEAM_ID_COLS, "played", "score")
            )
        )
    )
    updates_by_setting = [
        _compute_rating_updates(
            rows,
            {team: ratings[index] for team, ratings in initial_ratings.items()},
            settings,
        )
        for index, settings in enumerate(grid)
    ]
    fields = [
        pa.array(field.ravel(), from_pandas=True)
        for field in np.stack(updates_by_setting).T
    ]
    updates = pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * len(grid),
        pa.StructArray.from_arrays(fields, _UPDATE_FIELDS),
    )
    return matches.append_column("steps", updates)


def _compute_rating_updates(
    matches: Sequence[tuple], ratings: dict[int, float], settings: EloSettings
) -> np.ndarray:
    k, home_advantage, start = settings
    values = []
    for home, away, played, score in matches:
        home_rating = ratings.setdefault(home, start)
        away_rating = ratings.setdefault(away, start)
        residual = score - 1 / (
            1 + 10 ** (-(home_rating + home_advantage - away_rating) / 400)
        )
        if played:
            ratings[home] += k * residual
            ratings[away] -= k * residual
        values += (home_rating, away_rating, residual)
    return np.array(values, dtype=float).reshape(-1, len(_UPDATE_FIELDS))
