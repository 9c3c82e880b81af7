"""Chronological team appearances and rolling form features."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kickcast.functions.matches import (
    LEAGUE_KEY,
    MATCH_KEY,
    RESULT_COLS,
    SIDES,
    TEAM_KEY,
    is_played,
    league_points,
)
from kickcast.operators.ordering import (
    apply_by_group_size,
    fill_forward,
    with_group_position,
    with_trailing,
)

FORM_WINDOW = 5
FORM = ("gf_roll", "ga_roll", "pts_roll")
FORM_FEATURES = tuple(f"{side}_{name}" for side in SIDES for name in FORM)
XG_FORM = ("xg_for_roll", "xg_against_roll")
XG_FEATURES = tuple(f"{side}_{name}" for side in SIDES for name in XG_FORM)

# Sort a team's appearances by kickoff, then home before away, then match ID.
_APPEARANCE_ORDER = ("kickoff_utc", "is_away", "match_id")


def explode_sides(
    matches: DataFrame,
    keep_cols: Sequence[str],
    measures: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Explode each match into two rows, one per team, in a single scan.

    Each row has ``keep_cols``, ``side``, ``is_away``, ``team_id``, ``opponent_id``, ``gf``, ``ga`` and ``pts``.
    ``measures`` adds more columns: ``{"xg": ("xg_for", "xg_against")}`` unpivots ``home_xg`` and ``away_xg``.
    """
    aliases = {
        "team_id": ("team_id", "opponent_id"),
        "goals": ("gf", "ga"),
        **(measures or {}),
    }

    def build_side(side: str, opponent: str) -> Column:
        team_cols = [
            F.col(f"{side}_{measure}").alias(names[0])
            for measure, names in aliases.items()
        ]
        opponent_cols = [
            F.col(f"{opponent}_{measure}").alias(names[1])
            for measure, names in aliases.items()
        ]
        return F.struct(
            F.lit(side).alias("side"),
            F.lit(side == "away").alias("is_away"),
            *team_cols,
            *opponent_cols,
        )

    sides = matches.select(
        *keep_cols,
        F.inline(F.array(build_side("home", "away"), build_side("away", "home"))),
    )
    return sides.withColumn("pts", league_points(F.col("gf"), F.col("ga")))


def number_appearances(results: DataFrame) -> DataFrame:
    """Return one row per result and team, with ``appearance_no`` numbering each team's matches across seasons."""
    sides = with_group_position(
        explode_sides(results, [*MATCH_KEY, "season", "kickoff_utc"]),
        TEAM_KEY,
        _APPEARANCE_ORDER,
    )
    columns = [
        "match_id",
        "side",
        "league_id",
        "season",
        "kickoff_utc",
        "team_id",
        "opponent_id",
        "gf",
        "ga",
        "pts",
    ]
    return sides.select(
        *columns, (F.col("position") + 1).cast("int").alias("appearance_no")
    )


def rolling_form(results: DataFrame, window: int = FORM_WINDOW) -> DataFrame:
    """Compute both teams' mean goals and points over the previous ``window`` matches, excluding the current one."""
    with_form = apply_by_group_size(
        results.select(*RESULT_COLS),
        LEAGUE_KEY,
        partial(with_form_before, window=window),
    )
    return with_form.select(*MATCH_KEY, *FORM_FEATURES)


def with_form_before(results: DataFrame, window: int, split: bool) -> DataFrame:
    """Add the columns of :func:`rolling_form` to results."""
    return _pivot_by_match(
        _with_rolling_means(explode_sides(results, results.columns), window, -1, split),
        results.columns,
    )


def unplayed_fixture_form(fixtures: DataFrame, window: int, split: bool) -> DataFrame:
    """Return unplayed fixtures with form features computed from results with a strictly earlier kickoff."""
    sides = explode_sides(fixtures, fixtures.columns).withColumn("played", is_played())
    post_match = _with_rolling_means(
        sides, window, Window.currentRow, split, keys=[*TEAM_KEY, "played"]
    )
    events = post_match.withColumn(
        "form", F.when(F.col("played"), F.struct(*FORM))
    ).drop(*FORM)
    filled = fill_forward(
        events,
        TEAM_KEY,
        ["kickoff_utc", "played", *_APPEARANCE_ORDER[1:]],
        "form",
        split,
    )
    return _pivot_by_match(
        filled.where(~F.col("played")).select("*", "form.*"), fixtures.columns
    )


def current_form(results: DataFrame, window: int, split: bool) -> DataFrame:
    """Return each team's ``n_played`` and form after its latest result."""
    post_match = _with_rolling_means(
        explode_sides(results, [*MATCH_KEY, "kickoff_utc"]),
        window,
        Window.currentRow,
        split,
    )
    latest_form = F.max_by(F.struct(*FORM), F.struct(*_APPEARANCE_ORDER))
    teams = post_match.groupBy(*TEAM_KEY).agg(
        F.count("*").alias("n_played"), latest_form.alias("form")
    )
    return teams.select(*TEAM_KEY, "n_played", "form.*")


def expected_goals_form(results: DataFrame, window: int = FORM_WINDOW) -> DataFrame:
    """Compute each side's pre-match rolling mean expected goals for and against from ``home_xg`` and ``away_xg``.

    Matches with missing xG still count toward the window, so a long outage yields nulls
    instead of stale values.
    """

    def build_rolling_columns(window_spec: WindowSpec) -> dict[str, Column]:
        frame = _trailing_window(window_spec, window, -1)
        return {
            "n_reported": F.count("xg_for").over(frame),
            "xg_for_roll": F.avg("xg_for").over(frame),
            "xg_against_roll": F.avg("xg_against").over(frame),
        }

    sides = explode_sides(
        results, [*MATCH_KEY, "kickoff_utc"], {"xg": ("xg_for", "xg_against")}
    )
    add_form = partial(
        with_trailing,
        keys=TEAM_KEY,
        order=_APPEARANCE_ORDER,
        reach=window,
        columns=build_rolling_columns,
    )
    with_form = apply_by_group_size(sides, LEAGUE_KEY, add_form, sized_by=results)
    return with_form.select(
        "match_id", "side", "team_id", "n_reported", "xg_for_roll", "xg_against_roll"
    )


def expected_goals_features(
    fixtures: DataFrame, window: int = FORM_WINDOW
) -> DataFrame:
    """Return the :func:`expected_goals_form` means pivoted to one row per ``match_id``, played or unplayed.

    Unplayed fixtures use the post-match means of the latest result with a strictly earlier kickoff.
    """

    def build_rolling_columns(window_spec: WindowSpec) -> dict[str, Column]:
        frames = {
            "before": _trailing_window(window_spec, window, -1),
            "after": _trailing_window(window_spec, window, 0),
        }
        return {
            frame_name: F.when(
                F.col("played"),
                F.struct(*(_mean(name, frame).alias(name) for name in XG_FORM)),
            )
            for frame_name, frame in frames.items()
        }

    def compute_features(sides: DataFrame, split: bool) -> DataFrame:
        with_form = with_trailing(
            sides,
            [*TEAM_KEY, "played"],
            _APPEARANCE_ORDER,
            window,
            build_rolling_columns,
            split,
        )
        filled = fill_forward(
            with_form,
            TEAM_KEY,
            ["kickoff_utc", "played", *_APPEARANCE_ORDER[1:]],
            "after",
            split,
        )
        return _pivot_by_match(
            filled.withColumn("form", F.coalesce("before", "after")).select(
                "*", "form.*"
            ),
            MATCH_KEY,
            XG_FORM,
        )

    matches = fixtures.withColumn("played", is_played())
    sides = explode_sides(
        matches, [*MATCH_KEY, "kickoff_utc", "played"], {"xg": ("xg_for", "xg_against")}
    )
    return apply_by_group_size(
        sides, LEAGUE_KEY, compute_features, sized_by=fixtures
    ).drop("league_id")


def _mean(name: str, frame: WindowSpec) -> Column:
    return F.avg(name.removesuffix("_roll")).over(frame)


def _with_rolling_means(
    sides: DataFrame,
    window: int,
    frame_end: int,
    split: bool,
    keys: Sequence[str] = TEAM_KEY,
) -> DataFrame:
    def build_rolling_columns(window_spec: WindowSpec) -> dict[str, Column]:
        return {
            name: _mean(name, _trailing_window(window_spec, window, frame_end))
            for name in FORM
        }

    return with_trailing(
        sides, keys, _APPEARANCE_ORDER, window, build_rolling_columns, split
    )


def _trailing_window(
    window_spec: WindowSpec, window: int, frame_end: int
) -> WindowSpec:
    if window < 1:
        raise ValueError(f"the form window must cover at least one match, not {window}")
    return window_spec.rowsBetween(frame_end - window + 1, frame_end)


def _pivot_by_match(
    sides: DataFrame, match_columns: Sequence[str], value_columns: Sequence[str] = FORM
) -> DataFrame:
    agg_exprs = [
        F.max(F.when(F.col("is_away") == (side == "away"), F.col(name))).alias(
            f"{side}_{name}"
        )
        for side in SIDES
        for name in value_columns
    ]
    return sides.groupBy(*match_columns).agg(*agg_exprs)
