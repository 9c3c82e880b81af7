"""Forecasts, summaries and checks over supplied goal-model traces."""

from pyspark.sql import DataFrame, SparkSession

from kickcast.functions.goals import RATE_COLS
from kickcast.operators import (
    diagnostics,
    gate,
    likelihood,
    model_checks,
    posterior,
    samples,
)
from kickcast.operators.samples import Traces
from kickcast.plans.publication import publish_season_outlooks, publish_traces
from kickcast.session import new_scratch_path
from kickcast.sources.tables import Tables


def decay_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age and time-decay weight of each fit's training matches."""
    tables = Tables(spark, data_dir)
    matches = likelihood.with_decay(
        _load_traces(tables).training_matches(tables.fixtures)
    )
    return matches.select("fit_id", "match_id", "age_days", "weight")


def thin_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thin each trace to at most 500 evenly spaced samples, which forecasts are averaged over."""
    return samples.thin(Tables(spark, data_dir).fit_draws).select(
        "fit_id", "thin_no", "sample_no", *samples.DRAW
    )


def expected_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation of both teams' scoring rates for each fixture after a fit's cutoff."""
    tables = Tables(spark, data_dir)
    return posterior.upcoming_rates(
        _load_posteriors(tables), tables.fixtures, tables.teams
    )


def posterior_outcome_probs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posterior mean outcome and goal market probabilities for each fixture after a fit's cutoff."""
    tables = Tables(spark, data_dir)
    return posterior.upcoming_markets(
        _load_posteriors(tables), tables.fixtures, tables.teams
    ).drop(*RATE_COLS)


def posterior_scoreline_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full scoreline distribution of each fixture after a fit's cutoff, averaged over its samples."""
    tables = Tables(spark, data_dir)
    return posterior.upcoming_grids(
        _load_posteriors(tables), tables.fixtures, tables.teams
    )


def low_score_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the low-score correction on each fit's training matches, including how often it is floored."""
    tables = Tables(spark, data_dir)
    return likelihood.low_score_audit(
        _load_posteriors(tables), tables.fixtures, tables.teams
    )


def weighted_loglik(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted log-likelihood of each fit's training matches for every sample."""
    tables = Tables(spark, data_dir)
    return likelihood.weighted_loglik(
        _load_posteriors(tables), tables.fixtures, tables.teams
    )


def strength_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posterior mean and 94% highest-density interval of each team's attack and defence."""
    traces = _load_posteriors(Tables(spark, data_dir))
    return posterior.strength_intervals(traces.restrict(traces.team_draws))


def posterior_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians and central 94% intervals as a cheap summary of very long traces."""
    return posterior.approximate_quantiles(_load_posteriors(Tables(spark, data_dir)))


def scoreline_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a posterior predictive check comparing predicted and observed frequencies of four common scorelines."""
    tables = Tables(spark, data_dir)
    return model_checks.scoreline_check(
        _load_posteriors(tables), tables.fixtures, tables.teams
    )


def goal_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a prior predictive check that the priors imply a plausible number of goals per match."""
    tables = Tables(spark, data_dir)
    return model_checks.goal_rate_check(
        _load_traces(tables).of_kind("prior"), tables.fixtures, tables.teams
    )


def defence_sign_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check that fitted defence strength is negatively correlated with goals conceded."""
    tables = Tables(spark, data_dir)
    return model_checks.defence_sign_check(
        _load_posteriors(tables), tables.fixtures, strict
    )


def rhat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each parameter's rank-normalised split R-hat to detect chains that have not mixed."""
    return diagnostics.parameter_diagnostics(
        _load_posteriors(Tables(spark, data_dir)), ["r_hat"]
    )


def ess_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each parameter's bulk effective sample size, which indicates how reliable its mean is."""
    return diagnostics.parameter_diagnostics(
        _load_posteriors(Tables(spark, data_dir)), ["ess_bulk"]
    )


def ess_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each parameter's tail effective sample size, which indicates how reliable its intervals are."""
    return diagnostics.parameter_diagnostics(
        _load_posteriors(Tables(spark, data_dir)), ["ess_tail"]
    )


def chain_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chain's divergent transition count and energy diagnostic (BFMI)."""
    return diagnostics.chain_health(_load_posteriors(Tables(spark, data_dir)))


def convergence_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each trace passes the convergence checks for publication, with all failure reasons."""
    return gate.convergence_gate(_load_posteriors(Tables(spark, data_dir)))


def publication_checklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all publication checks per trace: convergence, both predictive checks and the defence sign."""
    tables = Tables(spark, data_dir)
    return model_checks.publication_checklist(
        _load_traces(tables), tables.fixtures, tables.teams
    )


def publish_gated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the traces, publish those that pass with forecasts and strengths, and summarise the store."""
    tables = Tables(spark, data_dir)
    summary = publish_traces(
        _load_traces(tables),
        tables.fixtures,
        tables.teams,
        new_scratch_path(spark, "store"),
    )
    return summary.withColumnRenamed("run_id", "fit_id")


def posterior_season_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each trace's remaining season with and without parameter uncertainty, and publish valid runs."""
    tables = Tables(spark, data_dir)
    forecasts = publish_season_outlooks(
        _load_traces(tables),
        tables.fixtures,
        tables.teams,
        new_scratch_path(spark, "store"),
    )
    return forecasts.select(
        "fit_id",
        "with_param_uncertainty",
        "team_id",
        "league_id",
        "season",
        "published",
        "p_title",
        "p_top4",
        "p_top6",
        "p_relegation",
        "exp_points",
        "points_sd",
        "points_p10",
        "points_p90",
        "exp_position",
    )


def _load_traces(tables: Tables) -> Traces:
    return Traces(tables.fits, tables.fit_draws, tables.team_draws)


def _load_posteriors(tables: Tables) -> Traces:
    return _load_traces(tables).of_kind("posterior")
