"""Test column functions against known values."""

import math
from datetime import UTC, date, datetime, timedelta, timezone
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from kickcast.functions import goals, matches, numeric, probabilities, text
from kickcast.operators.scorelines import derived_markets, scoreline_grid


def evaluate(spark, column, **inputs):
    df = spark.range(1).withColumns(
        {name: F.lit(value) for name, value in inputs.items()}
    )
    return df.select(column).first()[0]


def evaluate_each(spark, function, values):
    df = spark.range(1).select(F.explode(F.lit(list(values))).alias("value"))
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


@pytest.mark.parametrize(
    ("score", "forecast", "outcome", "expected"),
    [
        (probabilities.rps, (0.8, 0.1, 0.1), 0, 0.025),
        (probabilities.rps, (1 / 3, 1 / 3, 1 / 3), 0, 5 / 18),
        (probabilities.rps, (0.0, 1.0, 0.0), 0, 0.5),
        (probabilities.rps, (0.0, 0.0, 1.0), 0, 1.0),
        (probabilities.log_loss, (0.5, 0.25, 0.25), 0, math.log(2)),
        (probabilities.log_loss, (1.0, 0.0, 0.0), 2, -math.log(1e-15)),
        (probabilities.brier, (0.8, 0.1, 0.1), 0, 0.06),
        (probabilities.log_loss, (0.8, 0.1, 0.1), None, None),
    ],
)
def test_scoring_rules(spark, score, forecast, outcome, expected):
    assert evaluate(
        spark, score(list(map(F.lit, forecast))), outcome=outcome
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("home_odds", "expected"),
    [
        (2.0, [0.5, 0.25, 0.25]),
        *(
            (invalid_odds, [None] * 3)
            for invalid_odds in (1.0, 0.0, math.nan, math.inf)
        ),
    ],
)
def test_implied_probabilities(spark, home_odds, expected):
    implied_probs = F.array(*probabilities.implied_probabilities())
    assert (
        evaluate(
            spark, implied_probs, odds_home=home_odds, odds_draw=4.0, odds_away=4.0
        )
        == expected
    )


def test_blend_returns_input_forecasts_at_boundary_weights(spark):
    first, second = (0.6, 0.3, 0.1), (0.2, 0.3, 0.5)
    forecast_cols = [list(map(F.lit, forecast)) for forecast in (first, second)]
    blended = evaluate_each(
        spark,
        lambda weight: F.array(*probabilities.blend_forecasts(*forecast_cols, weight)),
        [1.0, 0.0],
    )
    assert blended == [pytest.approx(first), pytest.approx(second)]


def test_low_score_factor_values_and_lower_bound(spark):
    factors = F.array(
        *(goals.low_score_factor(*score) for score in (*goals.LOW_SCORES, (2, 2)))
    )
    expected = [1.234, 0.805, 0.844, 1.13, 1.0]
    assert evaluate(
        spark, factors, lambda_home=1.5, lambda_away=1.2, rho=-0.13
    ) == pytest.approx(expected)
    assert (
        evaluate(
            spark,
            goals.low_score_factor(0, 0),
            lambda_home=4.0,
            lambda_away=4.0,
            rho=0.9,
        )
        == 1e-6
    )


def test_scoreline_grid_and_markets_for_known_rates(spark):
    rates_df = spark.sql(
        "SELECT 1.5d AS lambda_home, 1.2d AS lambda_away, -0.13d AS rho"
    )
    scoreline_probs = {
        (row.home_goals, row.away_goals): row.p
        for row in scoreline_grid(rates_df, []).collect()
    }
    assert len(scoreline_probs) == 121
    assert (
        sum(scoreline_probs.values()),
        scoreline_probs[0, 0],
        scoreline_probs[1, 1],
    ) == pytest.approx((1, 0.082932, 0.136696), abs=1e-6)
    assert derived_markets(rates_df, []).first()[:3] == pytest.approx(
        (0.425739, 0.286269, 0.287992), abs=1e-6
    )


def test_normal_quantile_in_all_three_regions(spark):
    probs = [1e-300, 1e-12, 1e-9, 0.01, 0.075, 0.3, 0.5, 0.93, 1 - 1e-13]
    expected = [NormalDist().inv_cdf(p) for p in probs]
    assert evaluate_each(spark, numeric.normal_quantile, probs) == pytest.approx(
        expected, rel=1e-14
    )


def test_log_factorial_avoids_int64_overflow(spark):
    counts = [0, 1, 20, 21, 500]
    expected = [math.lgamma(count + 1) for count in counts]
    assert evaluate_each(spark, numeric.log_factorial, counts) == pytest.approx(
        expected, rel=1e-13
    )


@pytest.mark.parametrize(
    ("hours", "half_life", "expected"),
    [(6, 1.0, 1.0), (47, 1.0, 0.5), (9000, math.inf, 1.0)],
)
def test_decay_weight_uses_whole_days(spark, hours, half_life, expected):
    kickoff = datetime(2021, 3, 13, 18)
    timestamps = {
        "kickoff_utc": matches.utc_timestamp_literal(kickoff),
        "cutoff": matches.utc_timestamp_literal(kickoff + timedelta(hours=hours)),
    }
    assert (
        evaluate(spark, matches.decay_weight(), half_life_days=half_life, **timestamps)
        == expected
    )


def test_timezone_aware_timestamps_are_converted_to_utc(spark):
    noon = datetime(2026, 3, 9, 12, tzinfo=UTC)
    assert evaluate(
        spark,
        matches.utc_timestamp_literal(noon.astimezone(timezone(timedelta(hours=9)))),
    ) == noon.replace(tzinfo=None)


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.season_code,
            {
                "2023-24": "2324",
                "1999-2000": "9900",
                "2018": None,
                "2017-xx": None,
                "20-16-17": None,
            },
        ),
        (
            text.to_whole_number,
            {
                "2": 2,
                "2.0": 2,
                "2.5": None,
                "P": None,
                "1e99": None,
                "inf": None,
                "1d": None,
            },
        ),
        (
            text.to_number,
            {
                "1.5": 1.5,
                " 3 ": 3.0,
                "#N/A": None,
                "NaN": None,
                "-": None,
                "inf": math.inf,
            },
        ),
        (
            text.to_day_first_date,
            {
                "10/08/2023": date(2023, 8, 10),
                "1/2/69": date(1969, 2, 1),
                "1/2/68": date(2068, 2, 1),
                "31/02/20": None,
            },
        ),
        (
            text.csv_fields,
            {
                "a,,b,": ["a", "", "b", ""],
                '"a,b","c""d",""': ["a,b", 'c"d', ""],
                'a"b,"c': ['a"b', "c"],
            },
        ),
    ],
)
def test_lenient_text_parsers(spark, function, cases):
    assert evaluate_each(spark, function, cases) == list(cases.values())
