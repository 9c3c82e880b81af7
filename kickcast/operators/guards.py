"""Data leakage checks: training data must precede the cutoff, and forecasts must precede kickoff."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickcast.errors import LeakageError, raise_if_any_rows
from kickcast.functions.matches import (
    LEAGUE_KEY,
    utc_timestamp_literal,
    is_played,
    micros_between,
)
from kickcast.operators.ordering import apply_by_group_size, with_running_totals

ACCEPTED, LATE = "accepted", "late"


def day_after_last_kickoff() -> Column:
    """Return an aggregate expression for the default cutoff: 24 hours after the latest kickoff."""
    return F.max("kickoff_utc") + F.expr("INTERVAL 24 HOURS")


def require_before_cutoff(results: DataFrame, cutoff: datetime | None = None) -> None:
    """Raise on results whose kickoff is null or at or after ``cutoff``, instead of dropping them.

    The cutoff defaults to one day after the latest result, in which case only null kickoffs fail.
    """
    is_leaking = F.col("kickoff_utc").isNull()
    if cutoff is not None:
        is_leaking |= F.col("kickoff_utc") >= utc_timestamp_literal(cutoff)
    raise_if_any_rows(
        results.where(is_leaking),
        "results are undated or kick off at or after the cutoff",
        LeakageError,
    )


def build_leakage_report(
    fits: DataFrame, fixtures: DataFrame, strict: bool = False
) -> DataFrame:
    """For each fit, count its league's results at or after its cutoff and report a safe cutoff.

    Cutoffs are unioned and sorted with the results to avoid a range join of fits to matches. With ``strict``,
    any leakage raises :class:`LeakageError` with the number of leaking matches.
    """
    results = fixtures.where(is_played()).select("league_id", "kickoff_utc", "match_id")
    cutoffs = fits.select("league_id", F.col("cutoff").alias("kickoff_utc"), "fit_id")
    is_result = F.col("match_id").isNotNull()
    # Cutoff rows have a null match_id, so they sort before results with the same timestamp.
    order = ["kickoff_utc", "match_id", "fit_id"]
    weights = {"results": is_result.cast("int")}
    count_results = partial(
        with_running_totals, keys=LEAGUE_KEY, order=order, weights=weights
    )
    timeline = apply_by_group_size(
        results.unionByName(cutoffs, allowMissingColumns=True),
        LEAGUE_KEY,
        count_results,
    )

    join_keys = ["league_id", "results_before"]
    next_results = timeline.where(is_result).select(
        *join_keys, F.col("match_id").alias("first_leak_id")
    )
    safe_cutoffs = results.groupBy("league_id").agg(
        day_after_last_kickoff().alias("safe_cutoff")
    )
    n_leaking = F.col("results_total") - F.col("results_before")
    cutoff_counts = timeline.where(~is_result)
    if strict:
        (total_leaking,) = (
            cutoff_counts.groupBy("league_id")
            .agg(F.max(n_leaking).alias("n"))
            .agg(F.sum("n"))
            .first()
        )
        if total_leaking:
            raise LeakageError(f"{total_leaking} matches kick off at or after a cutoff")
    return (
        cutoff_counts.join(next_results, join_keys, "left")
        .join(safe_cutoffs, "league_id", "left")
        .select(
            "fit_id",
            F.col("results_total").alias("n_matches"),
            n_leaking.alias("n_leaking"),
            "first_leak_id",
            (n_leaking == 0).alias("passed"),
            "safe_cutoff",
        )
    )


def kickoff_verdict() -> Column:
    """Classify a forecast by comparing its ``created_at`` with the match's ``kickoff_utc``."""
    return (
        F.when(F.col("kickoff_utc").isNull(), "unknown_match")
        .when(F.col("created_at").isNull(), "no_time")
        .when(F.col("created_at") >= F.col("kickoff_utc"), LATE)
        .otherwise(ACCEPTED)
    )


def with_kickoff_verdict(
    forecasts: DataFrame, fixtures: DataFrame, strict: bool = False
) -> DataFrame:
    """Add ``verdict`` and ``lead_micros``. Only forecasts created strictly before kickoff are accepted.

    With ``strict``, any rejected forecast raises :class:`LeakageError`.
    """
    checked = forecasts.join(
        fixtures.select("match_id", "kickoff_utc"), "match_id", "left"
    ).select(
        *forecasts.columns,
        kickoff_verdict().alias("verdict"),
        micros_between("created_at", "kickoff_utc").alias("lead_micros"),
    )
    if strict:
        rejected = checked.where(F.col("verdict") != ACCEPTED)
        raise_if_any_rows(
            rejected, "forecasts were not created before a known kickoff", LeakageError
        )
    return checked
