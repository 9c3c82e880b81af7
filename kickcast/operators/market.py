"""Forecasts implied by bookmaker odds, used as the benchmark for every model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickcast.errors import raise_if_any_rows
from kickcast.functions.matches import SEASON_KEY, is_played, outcome
from kickcast.functions.numeric import any_of
from kickcast.functions.probabilities import (
    ODDS_COLS,
    implied_probabilities,
    has_valid_odds,
    mean_scores,
    alias_columns,
    overround,
)


def with_market_probs(matches: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``quote_state``, plus ``overround`` and margin-free probabilities, which are null without valid odds.

    With ``strict``, odds of 1 or less raise ``DataError``; missing odds never do.
    """
    has_invalid_odds = any_of(F.col(name) <= 1 for name in ODDS_COLS)
    if strict:
        raise_if_any_rows(
            matches.where(has_invalid_odds), "matches have decimal odds of 1 or less"
        )
    quote_state = (
        F.when(has_invalid_odds, "invalid")
        .when(has_valid_odds(), "valid")
        .otherwise("missing")
    )
    return matches.select(
        "*",
        quote_state.alias("quote_state"),
        overround().alias("overround"),
        *alias_columns(implied_probabilities()),
    )


def market_scorecard(matches: DataFrame, keys: Sequence[str] = SEASON_KEY) -> DataFrame:
    """Compute the market's mean overround and forecast scores per group, over played matches with valid odds."""
    forecasts = with_market_probs(matches.where(is_played())).withColumn(
        "outcome", outcome()
    )
    return forecasts.groupBy(*keys).agg(
        F.count("*").alias("n_matches"),
        F.count("overround").alias("n_market"),
        F.avg("overround").alias("mean_overround"),
        *mean_scores(),
    )
