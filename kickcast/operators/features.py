"""The seven point-in-time model features: the Elo difference and both teams' recent form."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickcast.functions.matches import (
    LEAGUE_KEY,
    MATCH_KEY,
    TEAM_ID_COLS,
    RESULT_COLS,
    TEAM_KEY,
    is_played,
    outcome,
)
from kickcast.functions.numeric import nan_to_null
from kickcast.functions.probabilities import ODDS_COLS
from kickcast.operators import elo, form
from kickcast.operators.form import FORM, FORM_FEATURES, FORM_WINDOW
from kickcast.operators.guards import require_before_cutoff
from kickcast.operators.ordering import apply_by_group_size

FEATURES = ("elo_diff", *FORM_FEATURES)
FEATURE_ELO = elo.EloSettings(k=20.0, home_advantage=60.0)


def build_training_features(
    fixtures: DataFrame,
    cutoff: datetime | None = None,
    window: int = FORM_WINDOW,
    settings: elo.EloSettings = FEATURE_ELO,
) -> DataFrame:
    """Build one training row per played fixture with its identifiers, ``outcome``, features and closing odds.

    Raises ``LeakageError`` if any result is at or after ``cutoff``, which defaults to one day after the latest
    result. The odds columns are optional in ``fixtures``.
    """
    results = fixtures.where(is_played())
    require_before_cutoff(results, cutoff)
    odds = [
        (
            nan_to_null(name) if name in results.columns else F.lit(None).cast("double")
        ).alias(name)
        for name in ODDS_COLS
    ]

    def add_features(matches: DataFrame, split: bool) -> DataFrame:
        return elo.with_ratings(
            form.with_form_before(matches, window, split), settings, split
        )

    features = apply_by_group_size(
        results.select(*RESULT_COLS, "season", *odds), LEAGUE_KEY, add_features
    )
    return features.select(
        *MATCH_KEY,
        "season",
        "kickoff_utc",
        *TEAM_ID_COLS,
        outcome().alias("outcome"),
        *FEATURES,
        *ODDS_COLS
    )


def build_unplayed_features(
    fixtures: DataFrame,
    window: int = FORM_WINDOW,
    settings: elo.EloSettings = FEATURE_ELO,
) -> DataFrame:
    """Build features for each unplayed fixture using only results with a strictly earlier kickoff."""

    def add_features(matches: DataFrame, split: bool) -> DataFrame:
        ratings = (
            elo.with_ratings(matches, settings, split)
            .where(~is_played())
            .select(*MATCH_KEY, "elo_diff")
        )
        return form.unplayed_fixture_form(matches, window, split).join(
            ratings, list(MATCH_KEY)
        )

    return apply_by_group_size(
        fixtures.select(*RESULT_COLS), LEAGUE_KEY, add_features
    ).select(*MATCH_KEY, *FEATURES)


def team_ratings(
    fixtures: DataFrame,
    window: int = FORM_WINDOW,
    settings: elo.EloSettings = FEATURE_ELO,
) -> DataFrame:
    """Return the current match count, Elo rating and form for each team with at least one result."""

    def compute_team_ratings(results: DataFrame, split: bool) -> DataFrame:
        return form.current_form(results, window, split).join(
            elo.current_ratings(results, settings, split), list(TEAM_KEY)
        )

    teams = apply_by_group_size(
        fixtures.where(is_played()).select(*RESULT_COLS),
        LEAGUE_KEY,
        compute_team_ratings,
    )
    return teams.select(*TEAM_KEY, "n_played", "rating", *FORM)
