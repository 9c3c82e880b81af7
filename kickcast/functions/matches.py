"""Column expressions for a match's played status, outcome and age."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from kickcast.functions.numeric import as_column, integer_divide

HOME_WIN, DRAW, AWAY_WIN = OUTCOMES = (0, 1, 2)

SIDES = ("home", "away")
GOAL_COLS = ("home_goals", "away_goals")
TEAM_ID_COLS = ("home_team_id", "away_team_id")
LEAGUE_KEY = ("league_id",)
SEASON_KEY = (*LEAGUE_KEY, "season")
TEAM_KEY = (*LEAGUE_KEY, "team_id")
MATCH_KEY = (*LEAGUE_KEY, "match_id")
# The minimum set of match columns required to compute ratings and form.
RESULT_COLS = (*MATCH_KEY, "kickoff_utc", *TEAM_ID_COLS, *GOAL_COLS)


def is_played() -> Column:
    """Return true if both scores are non-null, regardless of the match status."""
    return F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()


def by_outcome(home_win: object, draw: object, away_win: object) -> Column:
    """Select one of three values based on the match outcome, or null if the match is unplayed."""
    home = F.col("home_goals")
    away = F.col("away_goals")
    return (
        F.when(home > away, home_win)
        .when(home == away, draw)
        .when(home < away, away_win)
    )


def outcome() -> Column:
    """Derive the outcome from the goals: 0 for a home win, 1 for a draw and 2 for an away win."""
    return by_outcome(*OUTCOMES)


def league_points(goals_for: Column, goals_against: Column) -> Column:
    """Return 3 for a win, 1 for a draw and 0 for a loss, or null if either score is missing."""
    goal_diff = goals_for - goals_against
    return F.when(goal_diff > 0, 3).when(goal_diff == 0, 1).when(goal_diff < 0, 0)


def utc_timestamp_literal(timestamp: datetime) -> Column:
    """Build a UTC literal that is independent of the session time zone. A naive ``timestamp`` is treated as UTC."""
    if timestamp.tzinfo is not None:
        timestamp = (timestamp - timestamp.utcoffset()).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return integer_divide(
        as_column(end) - as_column(start), F.expr("INTERVAL 1 MICROSECOND")
    )


def age_in_days() -> Column:
    """Count full 24-hour periods from ``kickoff_utc`` to ``cutoff``; for example, 18:00 to the next midnight is 0."""
    return integer_divide(
        F.col("cutoff") - F.col("kickoff_utc"), F.expr("INTERVAL 1 DAY")
    ).cast("int")


def decay_weight(half_life_days: Column | str = "half_life_days") -> Column:
    """Compute a match weight that halves every ``half_life_days`` before ``cutoff``. Infinity disables decay."""
    return F.pow(0.5, age_in_days() / as_column(half_life_days))
