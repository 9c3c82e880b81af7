"""Forecasts and summaries from goal-model samples.

Probabilities are normalised within each sample and then averaged, so they account for parameter uncertainty.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickcast.functions.goals import MAX_GOALS, RATE_COLS, TAU_FLOOR
from kickcast.functions.matches import TEAM_ID_COLS, SIDES
from kickcast.functions.numeric import integer_divide
from kickcast.operators import scorelines
from kickcast.operators.ordering import apply_by_group_size, with_position
from kickcast.operators.packing import spread_in_packs
from kickcast.operators.samples import (
    DRAW,
    FIT,
    TEAM_DRAW_WEIGHT,
    MAX_THINNED_SAMPLES,
    Traces,
    sample_rates,
    with_promotion,
)

PARAMETER = (*FIT, "param", "team_id")
LEAGUE_PARAMETERS = (
    "mu",
    "home_adv",
    "rho",
    "sigma_att",
    "sigma_def",
    "promoted_penalty",
)
# Maps each team parameter to the prefix of its summary columns.
TEAM_PARAMETERS = {"attack": "att", "defence": "def"}

HDI_PERCENT = 94
SUMMARY_QUANTILES = {"q03": 0.03, "q50": 0.5, "q97": 0.97}
# The relative rank error of percentile_approx is at most 1 / accuracy.
_SKETCH_ACCURACY = 1000


def mean_markets(
    samples: DataFrame, pairings: DataFrame, max_goals: int = MAX_GOALS
) -> DataFrame:
    """Compute ``n_samples``, mean scoring rates and mean market probabilities for each pairing."""
    goal_probs = scorelines.with_goal_probs(
        sample_rates(samples, pairings), max_goals, TAU_FLOOR
    )
    return goal_probs.groupBy(*pairings.columns).agg(
        F.count("*").alias("n_samples"),
        *(F.avg(rate).alias(rate) for rate in RATE_COLS),
        *(
            F.avg(prob).alias(name)
            for name, prob in scorelines.market_columns(max_goals).items()
        ),
    )


def upcoming_markets(
    traces: Traces,
    fixtures: DataFrame,
    teams: DataFrame,
    max_goals: int = MAX_GOALS,
    max_samples: int = MAX_THINNED_SAMPLES,
) -> DataFrame:
    """Forecast the markets of every fixture at or after each fit's cutoff, using thinned samples."""
    matches, pairings = _get_upcoming_matches_and_pairings(traces, fixtures, teams)
    forecasts = mean_markets(
        traces.thinned(max_samples).samples(), pairings, max_goals=max_goals
    )
    return _join_to_matches(
        matches, forecasts, "n_samples", *RATE_COLS, *scorelines.MARKETS
    )


def upcoming_grids(
    traces: Traces,
    fixtures: DataFrame,
    teams: DataFrame,
    max_goals: int = MAX_GOALS,
    max_samples: int = MAX_THINNED_SAMPLES,
) -> DataFrame:
    """Compute the mean probability ``p`` of every scoreline for upcoming fixtures, using thinned samples."""
    matches, pairings = _get_upcoming_matches_and_pairings(traces, fixtures, teams)
    rates = sample_rates(traces.thinned(max_samples).samples(), pairings)
    grid_cols = scorelines.wide_grid_columns(max_goals)
    wide_grid = (
        scorelines.wide_scoreline_grid(
            rates, [*FIT, *TEAM_ID_COLS], max_goals, TAU_FLOOR
        )
        .groupBy(*FIT, *TEAM_ID_COLS, "home_goals")
        .agg(*(F.avg(name).alias(name) for name in grid_cols))
    )
    return scorelines.unpivot_grid(
        _join_to_matches(matches, wide_grid, "home_goals", *grid_cols),
        [*FIT, "match_id"],
        max_goals,
    )


def upcoming_rates(traces: Traces, fixtures: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of both scoring rates for upcoming fixtures, using all samples."""
    matches, pairings = _get_upcoming_matches_and_pairings(traces, fixtures, teams)
    moments = (
        sample_rates(traces.samples(), pairings)
        .groupBy(*FIT, *TEAM_ID_COLS)
        .agg(
            F.count("*").alias("n_samples"),
            *(F.avg(rate).alias(rate) for rate in RATE_COLS),
            *(F.stddev_pop(f"lambda_{side}").alias(f"sd_{side}") for side in SIDES),
        )
    )
    return _join_to_matches(
        matches, moments, "n_samples", *RATE_COLS, "sd_home", "sd_away"
    )


def strength_intervals(team_draws: DataFrame, percent: int = HDI_PERCENT) -> DataFrame:
    """Compute the mean and highest density interval (HDI) of each team's attack and defence.

    The HDI is the narrowest interval containing ``percent`` of the samples. Each sorted value is an endpoint of
    at most one candidate interval, so the candidates can be built with a group-by.
    """
    if not 67 <= percent < 100:
        raise ValueError(
            f"the interval must hold from 67% to 99% of the samples, not {percent}%"
        )
    team_keys = [*FIT, "team_id"]
    param_keys = [*FIT, "team_id", "param"]

    def rank_draws(draws: DataFrame, split: bool) -> DataFrame:
        values = draws.select(
            *team_keys,
            *DRAW,
            F.posexplode(F.array(*TEAM_PARAMETERS)).alias("param", "value"),
        )
        return with_position(values, param_keys, ["value", *DRAW], split)

    ranked = apply_by_group_size(
        team_draws,
        team_keys,
        rank_draws,
        row_weight=TEAM_DRAW_WEIGHT,
        deal=spread_in_packs,
    )
    span = integer_divide(F.col("group_size") * percent, 100)
    position = F.col("position")
    interval_start = F.when(position >= span, position - span).when(
        position + span < F.col("group_size"), position
    )
    candidates = ranked.groupBy(*param_keys, interval_start.alias("interval")).agg(
        F.count("*").alias("n"),
        F.sum("value").alias("sum"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    narrowest = F.min(
        F.when(
            F.col("interval").isNotNull(),
            F.struct(F.col("high") - F.col("low"), "low", "high"),
        )
    )
    summaries = candidates.groupBy(*param_keys).agg(
        F.sum("n").alias("n_samples"),
        (F.sum("sum") / F.sum("n")).alias("mean"),
        narrowest["low"].alias("hdi_low"),
        narrowest["high"].alias("hdi_high"),
    )
    pivot_cols = [
        F.max(F.when(F.col("param") == index, F.col(statistic))).alias(
            f"{prefix}_{statistic}"
        )
        for index, prefix in enumerate(TEAM_PARAMETERS.values())
        for statistic in ("mean", "hdi_low", "hdi_high")
    ]
    return summaries.groupBy(*team_keys, "n_samples").agg(*pivot_cols)


def approximate_quantiles(traces: Traces) -> DataFrame:
    """Compute each parameter's exact mean, and its approximate median and central 94% interval, without a sort."""
    traces = traces.only(traces.fits)
    league_stats = _sketch_quantiles(traces.league_draws(), LEAGUE_PARAMETERS)
    team_stats = _sketch_quantiles(traces.team_draws, TEAM_PARAMETERS)
    quantiles = [
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(SUMMARY_QUANTILES)
    ]
    return (
        league_stats.union(team_stats)
        .where(F.col("n_samples") > 0)
        .select(*PARAMETER, "n_samples", "mean", *quantiles)
    )


def _sketch_quantiles(draws: DataFrame, parameters: Iterable[str]) -> DataFrame:
    summaries = [
        F.struct(
            F.lit(name).alias("param"),
            F.count(name).alias("n_samples"),
            F.avg(name).alias("mean"),
            F.percentile_approx(
                name, list(SUMMARY_QUANTILES.values()), _SKETCH_ACCURACY
            ).alias("quantiles"),
        )
        for name in parameters
    ]
    aggregated = draws.groupBy(*FIT, "team_id").agg(
        F.array(*summaries).alias("summaries")
    )
    return aggregated.select(*FIT, "team_id", F.inline("summaries"))


def _get_upcoming_matches_and_pairings(
    traces: Traces, fixtures: DataFrame, teams: DataFrame
) -> tuple[DataFrame, DataFrame]:
    matches = traces.coming_matches(fixtures).select(*FIT, "match_id", *TEAM_ID_COLS)
    return matches, with_promotion(
        matches.select(*FIT, *TEAM_ID_COLS).distinct(), teams
    )


def _join_to_matches(
    matches: DataFrame, pairing_stats: DataFrame, *columns: str
) -> DataFrame:
    return matches.join(pairing_stats, [*FIT, *TEAM_ID_COLS]).select(
        *FIT, "match_id", *columns
    )
