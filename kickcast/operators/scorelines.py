"""Match scoreline distributions and the market probabilities derived from them.

Input rows must have ``lambda_home``, ``lambda_away`` and ``rho``. The grid is the product of two Poisson
distributions except for a correction to its four lowest scorelines, so every market has a closed form in the two
marginals. Rows are exploded only when the grid itself is requested.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickcast.functions.goals import (
    LOW_SCORES,
    MAX_GOALS,
    low_score_factor,
    poisson_pmf,
)
from kickcast.functions.matches import SIDES
from kickcast.functions.numeric import sum_columns
from kickcast.functions.probabilities import PROB_COLS

MARKETS = (*PROB_COLS, "p_over_2_5", "p_btts", "p_home_cs", "p_away_cs")


def with_goal_probs(
    rates: DataFrame, max_goals: int, tau_floor: float | None
) -> DataFrame:
    """Add the intermediate columns required by :func:`scoreline_prob` and :func:`market_columns`.

    These are each side's goal probabilities, the additive adjustment to each low score, and the grid's total
    probability mass.
    """
    if max_goals < 2:
        raise ValueError(f"the grid must reach at least two goals, not {max_goals}")
    goal_probs = {
        f"_{side}_{goals}": prob
        for side in SIDES
        for goals, prob in enumerate(poisson_pmf(f"lambda_{side}", max_goals))
    }
    home, away = marginals(max_goals)
    adjustments = {
        f"_shift_{i}_{j}": home[i] * away[j] * (low_score_factor(i, j, tau_floor) - 1)
        for i, j in LOW_SCORES
    }
    total_mass = sum_columns(home) * sum_columns(away) + sum_columns(
        map(F.col, adjustments)
    )
    return (
        rates.withColumns(goal_probs)
        .withColumns(adjustments)
        .withColumn("_mass", total_mass)
    )


def scoreline_prob(home_goals: int, away_goals: int) -> Column:
    """Return the probability of one scoreline, or null if the grid's total mass is zero."""
    mass = F.col(f"_home_{home_goals}") * F.col(f"_away_{away_goals}")
    if (home_goals, away_goals) in LOW_SCORES:
        mass += low_score_adjustment(home_goals, away_goals)
    return F.try_divide(mass, "_mass")


def market_columns(max_goals: int = MAX_GOALS) -> dict[str, Column]:
    """Return the win, draw, over 2.5 goals, both teams to score and clean sheet probabilities by column name."""
    home, away = marginals(max_goals)

    def win_mass(winner_pmf: Sequence[Column], loser_pmf: Sequence[Column]) -> Column:
        return sum_columns(
            prob * cumulative_prob
            for prob, cumulative_prob in zip(winner_pmf[1:], accumulate(loser_pmf))
        )

    masses = (
        win_mass(home, away) + low_score_adjustment(1, 0),
        sum_columns(h * a for h, a in zip(home, away))
        + low_score_adjustment(0, 0)
        + low_score_adjustment(1, 1),
        win_mass(away, home) + low_score_adjustment(0, 1),
        sum_columns(home[goals] * sum_columns(away[3 - goals :]) for goals in range(3))
        + sum_columns(home[3:]) * sum_columns(away),
        sum_columns(home[1:]) * sum_columns(away[1:]) + low_score_adjustment(1, 1),
        sum_columns(home) * away[0]
        + low_score_adjustment(0, 0)
        + low_score_adjustment(1, 0),
        sum_columns(away) * home[0]
        + low_score_adjustment(0, 0)
        + low_score_adjustment(0, 1),
    )
    return {
        name: F.try_divide(mass, "_mass")
        for name, mass in zip(MARKETS, masses, strict=True)
    }


def derived_markets(
    rates: DataFrame,
    keys: Sequence[str],
    max_goals: int = MAX_GOALS,
    tau_floor: float | None = None,
) -> DataFrame:
    """Compute all market probabilities for each row of ``rates``."""
    columns = [prob.alias(name) for name, prob in market_columns(max_goals).items()]
    return with_goal_probs(rates, max_goals, tau_floor).select(*keys, *columns)


def scoreline_grid(
    rates: DataFrame,
    keys: Sequence[str],
    max_goals: int = MAX_GOALS,
    tau_floor: float | None = None,
) -> DataFrame:
    """Explode ``rates`` into one row per scoreline. Without ``tau_floor``, low-score probabilities can be negative."""
    wide_grid = wide_scoreline_grid(rates, keys, max_goals, tau_floor)
    return unpivot_grid(wide_grid, keys, max_goals)


def wide_scoreline_grid(
    rates: DataFrame, keys: Sequence[str], max_goals: int, tau_floor: float | None
) -> DataFrame:
    """Build the grid as one row per ``home_goals`` with :func:`wide_grid_columns`, which is cheap to average."""
    home, away = marginals(max_goals)
    exploded = with_goal_probs(rates, max_goals, tau_floor).select(
        "*", F.posexplode(F.array(*home)).alias("home_goals", "_home")
    )
    normalised_home_prob = F.try_divide("_home", "_mass")
    scoreline_probs = [normalised_home_prob * away_prob for away_prob in away]
    for away_goals in (0, 1):
        scoreline_probs[away_goals] *= low_score_factor(
            F.col("home_goals"), away_goals, tau_floor
        )
    names = wide_grid_columns(max_goals)
    return exploded.select(
        *keys,
        "home_goals",
        *(prob.alias(name) for prob, name in zip(scoreline_probs, names)),
    )


def wide_grid_columns(max_goals: int) -> list[str]:
    """Return the names of the wide grid's probability columns, ordered by away goals."""
    return [f"against_{goals}" for goals in range(max_goals + 1)]


def unpivot_grid(
    wide_grid: DataFrame, keys: Sequence[str], max_goals: int
) -> DataFrame:
    """Unpivot a wide grid into one row per scoreline, with its probability ``p``."""
    exploded_probs = F.posexplode(F.array(*wide_grid_columns(max_goals))).alias(
        "away_goals", "p"
    )
    return wide_grid.select(*keys, "home_goals", exploded_probs)


def marginals(max_goals: int) -> tuple[list[Column], list[Column]]:
    """Return the intermediate columns holding the home and away goal probabilities."""
    home, away = (
        [F.col(f"_{side}_{goals}") for goals in range(max_goals + 1)] for side in SIDES
    )
    return home, away


def low_score_adjustment(home_goals: int, away_goals: int) -> Column:
    """Return the intermediate column holding the additive adjustment to a low score's probability mass."""
    return F.col(f"_shift_{home_goals}_{away_goals}")
