"""Test the goal model and its training jobs, using MCMC samples of the exact posterior as a reference."""

from datetime import timedelta
from math import inf

import numpy as np
import pytest

from kickcast.errors import LeakageError
from kickcast.functions.goals import LOW_SCORES
from kickcast.functions.matches import utc_timestamp_literal
from kickcast.operators import posterior
from kickcast.plans import training
from kickcast.sources.store import Store
from tests import brute_force
from tests.builders import fixture, make_input_df, make_league_fixtures
from tests.support import column

MATCHES = make_league_fixtures(1, 6, 1)
TEAM_IDS = list(range(100, 106))


def weights(cutoff):
    return [0.5 ** ((cutoff - match["kickoff_utc"]).days / 365) for match in MATCHES]


def test_strengths_match_mcmc_and_fit_is_persisted(spark, tmp_path):
    # League 2 has a single outlier result. Its fit must succeed without affecting league 1.
    fixtures_df = make_input_df(
        spark,
        "fixtures",
        [*MATCHES, fixture(1, 1, 2, (12, 0), league_id=2), fixture(2, 100, 999)],
    )
    strengths_df = training.fit_league_strengths(fixtures_df, tmp_path).strengths()
    actual_pdf = strengths_df.where("league_id = 1").orderBy("team_id").toPandas()
    mcmc_samples = brute_force.sample_goal_posterior(
        MATCHES, weights(MATCHES[-1]["kickoff_utc"] + timedelta(days=1)), TEAM_IDS
    )
    for name, prefix in posterior.TEAM_PARAMETERS.items():
        np.testing.assert_allclose(
            actual_pdf[f"{prefix}_mean"], mcmc_samples[name].mean(axis=0), atol=0.03
        )
        np.testing.assert_allclose(
            actual_pdf[f"{prefix}_sd"], mcmc_samples[name].std(axis=0), rtol=0.12
        )
        assert actual_pdf[f"{prefix}_mean"].sum() == pytest.approx(0, abs=1e-9)
    for name in ("mu", "home_adv", "rho"):
        np.testing.assert_allclose(
            actual_pdf[name], mcmc_samples[name].mean(), atol=0.015
        )
    store = Store(spark, tmp_path)
    assert column(store.read(training.GOAL_FITS), "status") == ["ok", "ok"]
    sigma_samples = column(store.read(training.GOAL_SAMPLES), "sigma_att")
    assert len(sigma_samples) == 2 * training.STRENGTH_FIT.n_draws and len(
        set(sigma_samples)
    ) > 0.8 * len(sigma_samples)


def test_rejects_training_match_at_cutoff(spark, tmp_path):
    with pytest.raises(LeakageError, match="^1 training"):
        training.fit_league_strengths(
            make_input_df(spark, "fixtures", MATCHES),
            tmp_path,
            MATCHES[-1]["kickoff_utc"],
        )


def test_fitted_model_passes_sanity_checks(spark):
    fixtures_df = make_input_df(spark, "fixtures", make_league_fixtures(1, 8, 4))
    teams_df = make_input_df(spark, "teams", [])
    (report,) = training.check_goal_models(fixtures_df, teams_df).collect()
    assert report.status == "ok" and report.scorelines_ok and report.spearman < -0.5
    # Expected value: exp(0.3 + 0.25 ** 2 / 2) * (1 + exp(0.2 + 0.15 ** 2 / 2)) / (1 - 0.25 * 7 / 8)
    assert (
        report.prior_goals_per_match == pytest.approx(3.9847, abs=1e-4)
        and report.prior_ok
    )


def test_estimated_promoted_penalty_matches_mcmc(spark, tmp_path):
    fixtures_df = make_input_df(
        spark, "fixtures", [*MATCHES, fixture(1, 1, 2, (1, 0), league_id=2)]
    )
    promoted_df = spark.createDataFrame(
        [(100,), (100,), (101,), (999,)], "team_id long"
    )
    fitted_row, prior_only_row = sorted(
        training.learn_promoted_penalty(fixtures_df, promoted_df, tmp_path).collect()
    )
    cutoff = MATCHES[-1]["kickoff_utc"] + timedelta(days=1)
    mcmc_samples = brute_force.sample_goal_posterior(
        MATCHES, weights(cutoff), TEAM_IDS, promoted=[100, 101]
    )["offset"][:, 0]
    assert fitted_row == (
        1,
        2,
        18,
        pytest.approx(mcmc_samples.mean(), abs=0.015),
        pytest.approx(mcmc_samples.std(), rel=0.1),
    )
    assert fitted_row.penalty_mean > -0.18 and prior_only_row == (2, 0, 0, -0.2, 0.15)
