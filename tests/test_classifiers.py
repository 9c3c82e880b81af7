"""Test the logistic baseline, boosted trees and calibration against reference implementations and holdout matches."""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from kickcast.functions.probabilities import PROB_COLS
from kickcast.queries import models as model_queries
from kickcast.session import run_concurrently
from tests import brute_force
from tests.support import data_dir

FEATURE_COLUMNS = ["signal", "gappy", "constant", "empty"]


@pytest.fixture(scope="module")
def rows():
    """Build training data for four leagues: all outcomes, no draws, home wins only, and a single match."""
    rng = np.random.default_rng(0)
    league_sizes = [90, 30, 5, 1]
    n = sum(league_sizes)
    pdf = pd.DataFrame(
        {
            "match_id": range(n),
            "league_id": np.repeat(range(4), league_sizes),
            "kickoff_utc": range(n),
            "signal": rng.integers(-3, 4, n) * 100.0,
            "gappy": rng.choice([0.0, 0.5, 1.0, 3.0, np.nan], n),
            "constant": 0.1,
            "empty": np.nan,
        }
    )
    outcome = np.digitize(rng.normal(0, 150, n) - pdf.signal, [-60, 60])
    return pdf.assign(
        outcome=np.select(
            [pdf.league_id == 1, pdf.league_id == 2], [outcome // 2 * 2, 0], outcome
        )
    )


def to_spark(spark, pdf):
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def collect_probabilities(forecasts_df):
    return forecasts_df.toPandas().sort_values("match_id")[list(PROB_COLS)].to_numpy()


def brute_force_baseline(train_pdf, test_pdf):
    return brute_force.logistic_probabilities(
        train_pdf[FEATURE_COLUMNS].values,
        train_pdf.outcome.values,
        test_pdf[FEATURE_COLUMNS].values,
    )


def test_boosted_trees_are_within_tolerance_of_baseline_on_holdout(spark):
    def compute_rps(query):
        forecasts_pdf = query(spark, data_dir("sf0.01")).toPandas()
        np.testing.assert_allclose(forecasts_pdf[list(PROB_COLS)].sum(axis=1), 1)
        return brute_force.rps(forecasts_pdf[list(PROB_COLS)], forecasts_pdf.outcome)

    queries = (
        model_queries.logistic_baseline,
        model_queries.boosted_outcome,
        model_queries.calibrated_boosted_outcome,
    )
    baseline_rps, boosted_rps, calibrated_rps = run_concurrently(
        spark, [partial(compute_rps, query) for query in queries]
    )
    assert baseline_rps < 0.22
    assert boosted_rps <= baseline_rps + 0.005
    assert calibrated_rps <= baseline_rps + 0.005
