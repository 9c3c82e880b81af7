"""The goal distribution: two Poisson counts with the low-score correction of Dixon and Coles (1997)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_GOALS = 10
TAU_FLOOR = 1e-6
LOW_SCORES = ((0, 0), (0, 1), (1, 0), (1, 1))
RATE_COLS = ("lambda_home", "lambda_away")


def poisson_pmf(rate_col: str, max_goals: int) -> list[Column]:
    """Return the Poisson probabilities of 0 to ``max_goals``, computed by recurrence to avoid overflow."""
    pmf = [F.exp(-F.col(rate_col))]
    for goals in range(1, max_goals + 1):
        pmf.append(pmf[-1] * F.col(rate_col) * (1 / goals))
    return pmf


def low_score_factor(
    home_goals: Column | int, away_goals: Column | int, floor: float | None = TAU_FLOOR
) -> Column:
    """Compute a scoreline's Dixon-Coles factor tau from the ``lambda_home``, ``lambda_away`` and ``rho`` columns.

    Tau is 1 if either team scores more than once. An extreme ``rho`` can make it negative, which ``floor`` prevents.
    """
    rate_home = F.col("lambda_home")
    rate_away = F.col("lambda_away")
    rho = F.col("rho")
    slopes = {
        (0, 0): -rate_home * rate_away,
        (0, 1): rate_home,
        (1, 0): rate_away,
        (1, 1): -1,
    }
    tau = F.when(F.lit((home_goals > 1) | (away_goals > 1)), 1.0)
    for (home, away), slope in slopes.items():
        tau = tau.when(
            F.lit((home_goals == home) & (away_goals == away)), 1 + slope * rho
        )
    return tau if floor is None else F.when(tau < floor, floor).otherwise(tau)


def has_scoreline(home_goals: int, away_goals: int) -> Column:
    """Return true if the match has exactly this score."""
    return (F.col("home_goals") == home_goals) & (F.col("away_goals") == away_goals)
