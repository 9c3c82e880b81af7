"""Training jobs that fit models on historical results and persist the fitted parameters."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickcast.errors import raise_if_any_rows
from kickcast.functions.matches import (
    LEAGUE_KEY,
    SIDES,
    utc_timestamp_literal,
    is_played,
)
from kickcast.models import goal_model, logistic
from kickcast.models.calibration import CalibratedTrees, calibration_effect
from kickcast.models.goal_model import HALF_LIFE_DAYS, FitSettings, GoalModels
from kickcast.models.laplace import PRIORS
from kickcast.operators import model_checks
from kickcast.operators.features import (
    FEATURES,
    build_training_features,
    build_unplayed_features,
)
from kickcast.operators.guards import day_after_last_kickoff
from kickcast.operators.samples import DRAW, SAMPLE, Traces, with_promotion
from kickcast.session import materialize
from kickcast.sources.reports import TREE_RELIABILITY
from kickcast.sources.serving import SAMPLE_DDL
from kickcast.sources.store import Store, Table, save

_GOAL_FIT_KEYS = ("league_id", "cutoff", "half_life_days")

BASELINES = Table(
    "baselines",
    f"league_id bigint, features array<string>, {logistic.MODEL_DDL}",
    key=("league_id",),
)
GOAL_FITS = Table(
    "goal_fits",
    """league_id bigint, cutoff timestamp_ntz, half_life_days double, n_draws int, importance_ess double,
    status string, reasons string""",
    key=_GOAL_FIT_KEYS,
)
GOAL_SAMPLES = Table(
    "goal_samples",
    f"league_id bigint, cutoff timestamp_ntz, half_life_days double, {SAMPLE_DDL}",
    key=(*_GOAL_FIT_KEYS, *DRAW),
)

STRENGTH_FIT = FitSettings(n_draws=1000, keep_samples=True)


def split_at(df: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Materialize ``df`` and split it into rows that kick off before ``cutoff`` and rows at or after it."""
    df = materialize(df)
    is_before_cutoff = F.col("kickoff_utc") < utc_timestamp_literal(cutoff)
    return df.where(is_before_cutoff), df.where(~is_before_cutoff)


def train_baselines(
    fixtures: DataFrame, model_dir: str, features: Sequence[str] = FEATURES
) -> None:
    """Fit one logistic baseline per league on all its results, and save it with its scaler and outcome classes."""
    models = logistic.fit_per_group(
        materialize(build_training_features(fixtures)), LEAGUE_KEY, features
    )
    save(
        fixtures.sparkSession,
        model_dir,
        BASELINES,
        models.withColumn("features", F.lit(list(features))),
    )


def score_with_baselines(
    fixtures: DataFrame, model_dir: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Forecast every unplayed fixture with its league's saved baseline, without retraining."""
    models = Store(fixtures.sparkSession, model_dir).read(BASELINES)
    raise_if_any_rows(
        models.where(F.col("features") != F.lit(list(features))),
        "saved models expect other features",
    )
    unplayed = build_unplayed_features(fixtures).join(
        models.select("league_id", "n_train"), "league_id"
    )
    return logistic.predict(models.drop("n_train"), unplayed, LEAGUE_KEY, features)


def fit_league_strengths(
    fixtures: DataFrame,
    model_dir: str,
    cutoff: datetime | None = None,
    half_life_days: float = HALF_LIFE_DAYS,
    settings: FitSettings = STRENGTH_FIT,
    promoted: DataFrame | None = None,
) -> GoalModels:
    """Fit each league's goal model on all its results, and save its posterior samples and convergence status.

    The cutoff defaults to a day after the league's last result. A result at or after it raises ``LeakageError``.
    The teams whose ``team_id`` is in ``promoted`` share a scoring penalty in their league.
    """
    results = fixtures.where(is_played())
    fit_specs = materialize(_build_league_fit_specs(results, cutoff, half_life_days))
    models = goal_model.fit(
        results.join(fit_specs, "league_id"),
        _GOAL_FIT_KEYS,
        settings=settings,
        promoted=promoted,
    )
    outputs = {GOAL_FITS: models.verdicts(), GOAL_SAMPLES: models.samples()}
    Store(fixtures.sparkSession, model_dir).transact(
        lambda commit: commit.write_all(outputs)
    )
    return models


def learn_promoted_penalty(
    fixtures: DataFrame, promoted: DataFrame, model_dir: str
) -> DataFrame:
    """Estimate each league's scoring penalty for ``promoted`` teams, with the supporting team and match counts.

    Leagues in which no promoted team has played fall back to the prior.
    """
    promoted = promoted.select("team_id", F.lit(True).alias("is_promoted")).distinct()
    flagged = with_promotion(fixtures.where(is_played()), promoted)
    teams = F.array_compact(
        F.array(
            *(
                F.when(F.col(f"{side}_promoted"), F.col(f"{side}_team_id"))
                for side in SIDES
            )
        )
    )
    counts = (
        flagged.select("league_id", F.posexplode(teams).alias("place", "team_id"))
        .groupBy("league_id")
        .agg(
            F.count_distinct("team_id").alias("n_promoted"),
            F.count_if(F.col("place") == 0).alias("n_matches"),
        )
    )
    prior = dict(zip(("penalty_mean", "penalty_sd"), PRIORS["promoted_penalty"]))
    league_params = fit_league_strengths(
        fixtures, model_dir, promoted=promoted
    ).league_parameters()
    return (
        league_params.join(counts, "league_id", "left")
        .select(*counts.columns, *prior)
        .fillna(prior)
        .fillna(0)
    )


def check_goal_models(
    fixtures: DataFrame, teams: DataFrame, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Fit each league's goal model and validate it with the same checks as a supplied trace.

    Returns the exact goals per match implied by the priors for the league's size, the maximum scoreline gap
    and the defence sign correlation, each with a pass/fail flag.
    """
    results = fixtures.where(is_played())
    fit_specs = materialize(_build_league_fit_specs(results, None, half_life_days))
    models = goal_model.fit(
        results.join(fit_specs, "league_id"),
        LEAGUE_KEY,
        settings=FitSettings(keep_samples=True),
    )
    posteriors = _as_traces(models, fit_specs)
    report = models.verdicts()
    for check in (
        model_checks.largest_scoreline_gaps(posteriors, fixtures, teams),
        model_checks.defence_sign_check(posteriors, fixtures),
    ):
        report = report.join(
            check.withColumnRenamed("fit_id", "league_id"), "league_id"
        )
    prior_goals = goal_model.prior_goals_per_match(F.col("n_teams"))
    return report.select(
        "league_id",
        "status",
        prior_goals.alias("prior_goals_per_match"),
        prior_goals.between(*model_checks.PLAUSIBLE_GOALS).alias("prior_ok"),
        "max_scoreline_gap",
        "scorelines_ok",
        "spearman",
        F.col("passed").alias("sign_ok"),
    )


def forecast_calibrated_holdout(
    fixtures: DataFrame, holdout_from: datetime, report_dir: str
) -> DataFrame:
    """Train calibrated trees on results before ``holdout_from``, forecast the rest and save a reliability report."""
    training, holdout = split_at(build_training_features(fixtures), holdout_from)
    forecasts = materialize(CalibratedTrees.fit(training).forecast(holdout))
    save(
        fixtures.sparkSession,
        report_dir,
        TREE_RELIABILITY,
        calibration_effect(forecasts),
    )
    return forecasts


def _build_league_fit_specs(
    results: DataFrame, cutoff: datetime | None, half_life_days: float
) -> DataFrame:
    return results.groupBy("league_id").agg(
        (
            day_after_last_kickoff()
            if cutoff is None
            else utc_timestamp_literal(cutoff)
        ).alias("cutoff"),
        F.lit(float(half_life_days)).alias("half_life_days"),
    )


def _as_traces(models: GoalModels, fit_specs: DataFrame) -> Traces:
    samples = models.samples().withColumnRenamed("league_id", "fit_id")
    team_samples = samples.select(
        *SAMPLE, F.explode("strengths").alias("team_id", "strength")
    )
    return Traces(
        fit_specs.withColumn("fit_id", F.col("league_id")),
        samples.drop("strengths"),
        team_samples.select(*SAMPLE, "team_id", "strength.*"),
    )
