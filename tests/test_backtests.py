"""Test the backtests end to end, from season files to reports."""

import math
from functools import partial

import pytest
from kickcast.errors import DataError
from kickcast.functions.probabilities import ODDS_COLS, PROB_COLS
from kickcast.operators.features import (
    FEATURES,
    build_training_features,
    build_unplayed_features,
)
from kickcast.plans import training
from tests import brute_force
from tests.builders import fixture, make_input_df, make_league_fixtures
from tests.support import column


def brute_force_baseline(train_pdf, test_pdf, features=FEATURES):
    return brute_force.logistic_probabilities(
        train_pdf[list(features)].to_numpy(float),
        train_pdf.outcome.to_numpy(),
        test_pdf[list(features)].to_numpy(float),
    )


def market_rps(matches):
    implied_probs = 1 / matches[list(ODDS_COLS)]
    return brute_force.rps(
        implied_probs.div(implied_probs.sum(axis=1), axis=0), matches.outcome
    )


def test_saved_baseline_predictions_match_freshly_trained_model(spark, tmp_path):
    fixtures = make_input_df(
        spark,
        "fixtures",
        [
            *make_league_fixtures(1, 5, 2),
            fixture(900, 100, 999),
            fixture(901, 1, 2, league_id=2),
        ],
    )
    training.train_baselines(fixtures, tmp_path)
    score = partial(training.score_with_baselines, fixtures, tmp_path)
    (row,) = score().collect()
    (expected,) = brute_force_baseline(
        build_training_features(fixtures).toPandas(),
        build_unplayed_features(fixtures).where("league_id = 1").toPandas(),
    )
    assert (row.n_train, *(row[name] for name in PROB_COLS)) == pytest.approx(
        (40, *expected)
    )
    with pytest.raises(DataError, match="other features"):
        score(FEATURES[::-1])
