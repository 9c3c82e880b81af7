"""Test features against hand-computed values and check for look-ahead leakage."""

import pytest

from kickcast.errors import LeakageError
from kickcast.operators import elo, form
from kickcast.operators.features import FEATURES, build_training_features
from tests.builders import day, fixture, make_input_df, make_league_fixtures
from tests.support import assert_same_rows

THREE_WINS = [fixture(match_id, 1, 2, (match_id, 0)) for match_id in (1, 2, 3)]


def test_elo_uses_pre_match_ratings(spark):
    rows = (
        elo.pre_match_ratings(make_input_df(spark, "fixtures", THREE_WINS[:2]))
        .orderBy("match_id")
        .collect()
    )
    assert [(row.elo_diff, row.home_rating) for row in rows] == [(0, 1500), (20, 1510)]


def test_chunked_elo_matches_single_pass_when_teams_change(spark, limit_groups):
    fixtures_df = make_input_df(
        spark,
        "fixtures",
        [fixture(n, n // 4, 1 + n // 4 + n % 3, (n % 4, 1)) for n in range(20)],
    )
    expected = elo.pre_match_ratings(fixtures_df).toArrow()
    limit_groups(6)
    assert_same_rows(elo.pre_match_ratings(fixtures_df), expected)


def test_rolling_form_excludes_current_match(spark):
    rows = (
        form.rolling_form(make_input_df(spark, "fixtures", THREE_WINS), window=2)
        .orderBy("match_id")
        .collect()
    )
    assert [(row.home_gf_roll, row.away_pts_roll) for row in rows] == [
        (None, None),
        (1.0, 0.0),
        (1.5, 0.0),
    ]


def test_rejects_result_at_cutoff(spark):
    fixtures_df = make_input_df(spark, "fixtures", THREE_WINS).drop(
        "odds_home", "odds_draw", "odds_away"
    )
    with pytest.raises(LeakageError, match="^1 results"):
        build_training_features(fixtures_df, day(3))
    assert build_training_features(fixtures_df, day(3.001)).count() == 3


def test_features_ignore_own_result_later_results_and_other_leagues(spark):
    matches = make_league_fixtures(1, 4, 2)
    modified_matches = [
        *matches[:10],
        *({**match, "home_goals": 7} for match in matches[10:]),
        *make_league_fixtures(2, 4, 1),
    ]

    def build_features_through_first_change(rows):
        features_df = build_training_features(
            make_input_df(spark, "fixtures", rows).repartition(3)
        )
        return features_df.where("match_id <= 10010").select("match_id", *FEATURES)

    assert_same_rows(
        build_features_through_first_change(matches),
        build_features_through_first_change(modified_matches),
    )
