"""Test strict modes and argument validation."""

import pytest

from kickcast.errors import DataError, LeakageError
from kickcast.operators import forecasts, guards, market
from tests.builders import day, fixture, make_input_df, prediction


def test_strict_cutoff_raises_with_leaked_match_count(spark):
    fixtures_df = make_input_df(
        spark, "fixtures", [fixture(match_id, 1, 2, (1, 0)) for match_id in (1, 2, 3)]
    )
    fits_df = make_input_df(
        spark, "fits", [{"fit_id": n, "league_id": 1, "cutoff": day(n)} for n in (2, 4)]
    )
    with pytest.raises(LeakageError, match="^2 matches"):
        guards.build_leakage_report(fits_df, fixtures_df, strict=True)
    assert (
        guards.build_leakage_report(
            fits_df.where("fit_id = 4"), fixtures_df, strict=True
        )
        .first()
        .passed
    )


def test_strict_kickoff_guard_rejects_prediction_created_at_kickoff(spark):
    fixtures_df = make_input_df(spark, "fixtures", [fixture(1, 1, 2)])
    predictions_df = make_input_df(
        spark, "predictions", [prediction(1, 1), prediction(2, 1, created_at=day(1))]
    )
    with pytest.raises(LeakageError):
        guards.with_kickoff_verdict(predictions_df, fixtures_df, strict=True)
    assert (
        guards.with_kickoff_verdict(
            predictions_df.where("prediction_id = 1"), fixtures_df, strict=True
        ).count()
        == 1
    )


def test_strict_mode_rejects_invalid_odds_but_allows_missing_odds(spark):
    fixtures_df = make_input_df(
        spark,
        "fixtures",
        [fixture(1, 1, 2, odds_home=float("nan")), fixture(2, 1, 2, odds_home=1.0)],
    )
    with pytest.raises(DataError):
        market.with_market_probs(fixtures_df, strict=True)
    assert (
        market.with_market_probs(fixtures_df.where("match_id = 1"), strict=True)
        .first()
        .quote_state
        == "missing"
    )


def test_forecasts_require_all_three_probability_columns(spark):
    with pytest.raises(DataError, match="p_draw"):
        forecasts.build_validation_report(
            make_input_df(spark, "predictions", []).drop("p_draw"),
            make_input_df(spark, "fixtures", []),
        )
