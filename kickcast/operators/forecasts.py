"""Select each model's final prediction per match and validate predictions for scoring."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickcast.errors import DataError
from kickcast.functions.goals import RATE_COLS
from kickcast.functions.matches import SEASON_KEY, is_played, outcome
from kickcast.functions.numeric import all_of, null_to_false, is_finite, nan_to_null
from kickcast.functions.probabilities import (
    METRICS,
    PROB_COLS,
    are_probabilities,
    compute_scores,
)
from kickcast.operators.ordering import get_latest_per_group

# The published variants: goal model, boosted trees, their blend, and the market's early odds.
BAYES, TREES, BLEND, MARKET = VARIANTS = ("bayes", "xgb", "blend", "market")

_MATCH_COLUMNS = ("match_id", *SEASON_KEY, "gameweek", "kickoff_utc", "outcome")


def filter_before_kickoff(predictions: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Keep predictions created strictly before a known kickoff, joined with match metadata and ``outcome``."""
    matches = fixtures.withColumn("outcome", outcome()).select(*_MATCH_COLUMNS)
    return predictions.join(matches, "match_id").where(
        F.col("created_at") < F.col("kickoff_utc")
    )


def filter_valid_predictions(
    predictions: DataFrame, variants: Sequence[str] = VARIANTS
) -> DataFrame:
    """Keep predictions for ``variants`` whose three probabilities are all in [0, 1]."""
    return predictions.where(
        F.col("model_variant").isin(*variants) & are_probabilities()
    )


def get_final_forecasts(
    predictions: DataFrame, fixtures: DataFrame, variants: Sequence[str] = VARIANTS
) -> DataFrame:
    """Return the latest valid pre-kickoff forecast per match and variant. Late forecasts never affect scoring."""
    candidates = filter_valid_predictions(predictions, variants).select(
        "match_id", "model_variant", "prediction_id", "run_id", "created_at", *PROB_COLS
    )
    pre_kickoff = filter_before_kickoff(candidates, fixtures)
    return get_latest_per_group(
        pre_kickoff, ["match_id", "model_variant"], ["created_at", "prediction_id"]
    )


def get_played_forecasts(
    predictions: DataFrame, fixtures: DataFrame, variants: Sequence[str] = VARIANTS
) -> DataFrame:
    """Return the final forecasts for played fixtures, which have an ``outcome`` to score against."""
    return get_final_forecasts(predictions, fixtures.where(is_played()), variants)


def pivot_final_forecasts(
    predictions: DataFrame, fixtures: DataFrame, variants: Sequence[str]
) -> DataFrame:
    """Pivot final forecasts into one struct column per variant, keeping only matches that have all ``variants``."""
    pre_kickoff = filter_before_kickoff(
        filter_valid_predictions(predictions, variants), fixtures
    )
    matches = pre_kickoff.groupBy(*_MATCH_COLUMNS).agg(
        *_latest_per_variant(variants, ["created_at", "prediction_id"])
    )
    return matches.where(all_of(F.col(variant).isNotNull() for variant in variants))


def pivot_run_forecasts(predictions: DataFrame, variants: Sequence[str]) -> DataFrame:
    """Pivot the latest valid forecasts per run and match into one struct column per variant, null if missing."""
    valid = filter_valid_predictions(predictions, variants).where(
        F.col("run_id").isNotNull() & F.col("match_id").isNotNull()
    )
    return valid.groupBy("run_id", "match_id").agg(
        *_latest_per_variant(variants, ["prediction_id"])
    )


def filter_valid_rates(predictions: DataFrame) -> DataFrame:
    """Keep goal-model predictions whose scoring rates and ``rho`` define a scoreline grid."""
    is_valid = all_of(
        (F.col(rate) > 0) & is_finite(rate) for rate in RATE_COLS
    ) & is_finite("rho")
    valid = predictions.where((F.col("model_variant") == BAYES) & is_valid)
    return valid.select("prediction_id", "match_id", "created_at", *RATE_COLS, "rho")


def get_final_rates(predictions: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Return the latest valid pre-kickoff scoring rates for each fixture."""
    rates = filter_valid_rates(predictions)
    pre_kickoff = filter_before_kickoff(rates, fixtures).select(*rates.columns)
    return get_latest_per_group(
        pre_kickoff, ["match_id"], ["created_at", "prediction_id"]
    )


def build_accuracy_record(
    predictions: DataFrame, fixtures: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return each final forecast with its run's code version and cutoff, plus scores for played matches."""
    return (
        get_final_forecasts(predictions, fixtures)
        .join(runs.select("run_id", "git_sha", "cutoff_date"), "run_id", "left")
        .withColumns(compute_scores())
        .select(
            "match_id",
            "model_variant",
            "prediction_id",
            "git_sha",
            "cutoff_date",
            "outcome",
            *METRICS,
        )
    )


def build_validation_report(predictions: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Per variant, count the forecasts that cannot be scored and the results that lack a forecast.

    Raises ``DataError`` if any of the three probability columns is missing.
    """
    missing_cols = [name for name in PROB_COLS if name not in predictions.columns]
    if missing_cols:
        raise DataError(
            f"forecasts lack the probability columns {', '.join(missing_cols)}"
        )
    is_complete = all_of(nan_to_null(name).isNotNull() for name in PROB_COLS)
    per_match = (
        predictions.select("prediction_id", "model_variant", "match_id", *PROB_COLS)
        .distinct()
        .groupBy("model_variant", "match_id")
        .agg(
            F.count("*").alias("n"),
            F.count_if(~is_complete).alias("n_incomplete"),
            F.count_if(is_complete & ~are_probabilities()).alias("n_out_of_range"),
        )
        .join(
            fixtures.select("match_id", is_played().alias("played")), "match_id", "left"
        )
    )
    played = F.col("played")
    n_results = fixtures.where(is_played()).select(F.count("*")).scalar()
    counts = per_match.groupBy("model_variant").agg(
        F.sum("n").alias("n_forecasts"),
        F.sum("n_incomplete").alias("n_incomplete"),
        F.sum("n_out_of_range").alias("n_out_of_range"),
        F.sum(F.when(played.isNull(), F.col("n")).otherwise(0)).alias(
            "n_unknown_match"
        ),
        F.sum(F.when(~played, F.col("n")).otherwise(0)).alias("n_no_outcome"),
        F.count_if(null_to_false(played)).alias("n_covered"),
    )
    return counts.withColumn("n_unforecast", n_results - F.col("n_covered")).drop(
        "n_covered"
    )


def _latest_per_variant(variants: Sequence[str], order: Sequence[str]) -> list[Column]:
    return [
        F.max_by(
            F.struct(*PROB_COLS),
            F.when(F.col("model_variant") == variant, F.struct(*order)),
        ).alias(variant)
        for variant in variants
    ]
