"""Column expressions to derive, blend and score home, draw and away probabilities."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from kickcast.functions.matches import AWAY_WIN, DRAW, HOME_WIN, OUTCOMES
from kickcast.functions.numeric import all_of, as_column, is_finite, sum_columns

Triple = Sequence[Column | str]

PROB_COLS = ("p_home", "p_draw", "p_away")
ODDS_COLS = ("odds_home", "odds_draw", "odds_away")
METRICS = ("rps", "log_loss", "brier")

LOG_LOSS_CLIP = 1e-15
# Mean scores closer than this are treated as tied, so that floating-point summation order cannot affect rankings.
SCORE_TIE_TOLERANCE = 1e-12


def alias_columns(triple: Triple, names: Sequence[str] = PROB_COLS) -> list[Column]:
    """Alias the three columns to ``names``, which default to the standard probability column names."""
    return [as_column(p).alias(name) for p, name in zip(triple, names, strict=True)]


def fields(struct_name: str) -> list[Column]:
    """Extract the three probability fields from a struct column."""
    return [F.col(struct_name)[name] for name in PROB_COLS]


def are_probabilities(triple: Triple = PROB_COLS) -> Column:
    """Return true if all three values are in [0, 1], which also excludes NaN. Their sum is not checked."""
    return all_of(as_column(p).between(0.0, 1.0) for p in triple)


def has_mass(triple: Triple = PROB_COLS) -> Column:
    """Return true if the three values have a positive sum. An all-zero triple cannot be normalised."""
    return sum_columns(map(as_column, triple)) > 0


def normalise_probabilities(triple: Triple) -> list[Column]:
    """Divide the three values by their sum, returning nulls if the sum is 0."""
    total = sum_columns(map(as_column, triple))
    return [F.try_divide(p, total) for p in triple]


def has_valid_odds(odds: Triple = ODDS_COLS, require_finite: bool = True) -> Column:
    """Return true if all three decimal odds exceed 1. Infinity (zero probability) is valid unless ``require_finite``."""
    return all_of(
        (as_column(price) > 1)
        & (is_finite(price) if require_finite else ~F.isnan(price))
        for price in odds
    )


def overround(odds: Triple = ODDS_COLS, require_finite: bool = True) -> Column:
    """Sum the inverse odds, giving 1 plus the bookmaker's margin, or null if any odds are missing or invalid."""
    return F.when(
        has_valid_odds(odds, require_finite),
        sum_columns(F.try_divide(F.lit(1.0), price) for price in odds),
    )


def implied_probabilities(
    odds: Triple = ODDS_COLS, require_finite: bool = True
) -> list[Column]:
    """Convert odds to probabilities, removing the margin proportionally; null if any odds are missing or invalid."""
    inverse_odds_sum = overround(odds, require_finite)
    return [
        F.try_divide(F.try_divide(F.lit(1.0), price), inverse_odds_sum)
        for price in odds
    ]


def blend_forecasts(first: Triple, second: Triple, weight: Column) -> list[Column]:
    """Return the renormalised weighted average of two forecasts, where ``weight`` applies to the first."""
    return normalise_probabilities(
        [
            weight * as_column(a) + (1 - weight) * as_column(b)
            for a, b in zip(first, second)
        ]
    )


def total_variation_distance(first: Triple, second: Triple) -> Column:
    """Compute the total variation distance between two forecasts."""
    return (
        sum_columns(F.abs(as_column(a) - as_column(b)) for a, b in zip(first, second))
        / 2
    )


def most_likely_outcome(triple: Triple = PROB_COLS) -> Column:
    """Return the most likely outcome, breaking ties in favour of the home win, then the draw."""
    home, draw, away = map(as_column, triple)
    return (
        F.when((home >= draw) & (home >= away), HOME_WIN)
        .when(draw >= away, DRAW)
        .otherwise(AWAY_WIN)
    )


def rps(triple: Triple = PROB_COLS) -> Column:
    """Compute the ranked probability score against ``outcome``, ordering outcomes as home win, draw, away win."""
    home_error, draw_error, _ = _forecast_errors(triple)
    return (home_error**2 + (home_error + draw_error) ** 2) / 2


def log_loss(triple: Triple = PROB_COLS) -> Column:
    """Compute the negative log of the probability assigned to ``outcome``, clipped to keep the result finite."""
    outcome_prob = F.get(F.array(*triple), F.col("outcome"))
    clipped = F.least(
        F.greatest(outcome_prob, F.lit(LOG_LOSS_CLIP)), F.lit(1 - LOG_LOSS_CLIP)
    )
    return F.when(outcome_prob.isNotNull(), -F.log(clipped))


def brier(triple: Triple = PROB_COLS) -> Column:
    """Compute the Brier score, the sum of the three squared errors against ``outcome``: 0 is best and 2 is worst."""
    return sum_columns(error**2 for error in _forecast_errors(triple))


def compute_scores(triple: Triple = PROB_COLS, prefix: str = "") -> dict[str, Column]:
    """Return all three scores keyed by name. Scores are null if the forecast or the outcome is null."""
    return {
        prefix + name: score_fn(triple)
        for name, score_fn in zip(METRICS, (rps, log_loss, brier))
    }


def mean_scores(triple: Triple = PROB_COLS, prefix: str = "") -> list[Column]:
    """Build aggregate expressions for the mean of each score."""
    return [
        F.avg(score).alias(name)
        for name, score in compute_scores(triple, prefix).items()
    ]


def _forecast_errors(triple: Triple) -> list[Column]:
    return [
        as_column(p) - (F.col("outcome") == code).cast("double")
        for p, code in zip(triple, OUTCOMES)
    ]
