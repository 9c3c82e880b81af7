"""DuckDB reference SQL for the feature and fold queries."""

from kickcast.operators.features import FEATURES
from kickcast.queries.common_sql import RESULTS, unpivot_sides
from kickcast.queries.ingest_sql import XG_RESULTS

TEAM_ORDER = "PARTITION BY league_id, team_id ORDER BY kickoff_utc, side DESC, match_id"
_PREVIOUS_FIVE_WINDOW = f"({TEAM_ORDER} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)"
_FORM_BY_SIDE = ", ".join(
    f"avg({name}) FILTER (side = '{side}') AS {side}_{name}_roll"
    for side in ("home", "away")
    for name in ("gf", "ga", "pts")
)


def build_elo_ctes(settings: str) -> str:
    """Return recursive CTEs, ending in ``elo``, that replay ``played`` for each ``(k, home_adv)`` in ``settings``."""
    return f"""
rosters AS (SELECT league_id, list(DISTINCT team_id) AS roster FROM {unpivot_sides("played")} GROUP BY 1),
steps AS MATERIALIZED (
    SELECT league_id, match_id, 1 - outcome / 2 AS actual, len(roster) AS n_teams,
           list_position(roster, home_team_id) AS h, list_position(roster, away_team_id) AS a,
           row_number() OVER (PARTITION BY league_id ORDER BY kickoff_utc, match_id) AS step
    FROM played JOIN rosters USING (league_id)
),
ladder AS (
    SELECT league_id, k, home_adv, step, list_resize([]::DOUBLE[], n_teams, 1500) AS ratings
    FROM (SELECT *, unnest((SELECT list(s) FROM ({settings}) s), recursive := true) FROM steps WHERE step = 1)
    UNION ALL
    SELECT league_id, k, home_adv, step + 1,
           list_transform(ratings, lambda rating, place: rating + ((place = h)::INT - (place = a)::INT)
               * k * (actual - 1 / (1 + pow(10, -(ratings[h] + home_adv - ratings[a]) / 400))))
    FROM ladder JOIN steps USING (league_id, step)
),
elo AS MATERIALIZED (
    SELECT league_id, match_id, k, home_adv, ratings[h] AS home_rating, ratings[a] AS away_rating,
           home_rating + home_adv - away_rating AS elo_diff, k * (actual - 1 / (1 + pow(10, -elo_diff / 400))) AS delta
    FROM ladder JOIN steps USING (league_id, step)
)"""


FEATURE_ELO = build_elo_ctes("SELECT 20 AS k, 60 AS home_adv")
RATED_SIDES = f"""
rated_sides AS (
    SELECT s.*, CASE side WHEN 'home' THEN home_rating + delta ELSE away_rating - delta END AS rating
    FROM {unpivot_sides("played")} s JOIN elo USING (match_id)
)"""

_FORM = f"""
form AS (
    SELECT match_id, {_FORM_BY_SIDE} FROM (
        SELECT match_id, side, avg(gf) OVER w AS gf, avg(ga) OVER w AS ga, avg(pts) OVER w AS pts
        FROM {unpivot_sides("played")} WINDOW w AS {_PREVIOUS_FIVE_WINDOW})
    GROUP BY 1
)"""
_FEATURES = f"""{RESULTS}, {FEATURE_ELO}, {_FORM},
features AS (
    SELECT match_id, p.league_id, season, outcome, elo_diff, form.* EXCLUDE (match_id),
           nullif(odds_home, 'NaN') AS odds_home,
           nullif(odds_draw, 'NaN') AS odds_draw, nullif(odds_away, 'NaN') AS odds_away
    FROM played p JOIN elo USING (match_id) JOIN form USING (match_id)
)"""
_FOLDS = """
seasons AS (
    SELECT league_id, season, min(kickoff_utc) AS cutoff, count(*) AS n_matches,
           (row_number() OVER (PARTITION BY league_id ORDER BY min(kickoff_utc), season) - 1)::INT AS season_rank
    FROM played GROUP BY league_id, season
),
splits AS (
    SELECT p.*, t.season AS test_season, CASE WHEN s.season = t.season THEN 'test' ELSE 'train' END AS role
    FROM played p JOIN seasons s USING (league_id, season)
    JOIN seasons t ON t.league_id = s.league_id AND t.season_rank >= greatest(s.season_rank, 3)
)"""

TEAM_APPEARANCES = f"""
WITH {RESULTS}
SELECT match_id, side, league_id, season, kickoff_utc, team_id, opponent_id, gf, ga, pts,
       row_number() OVER ({TEAM_ORDER})::INT AS appearance_no
FROM {unpivot_sides("played")}"""

ROLLING_FORM = f"WITH {RESULTS}, {_FORM} SELECT * FROM form"

ELO_RATINGS = f"""
WITH RECURSIVE {RESULTS}, {build_elo_ctes("SELECT 20 AS k, 0 AS home_adv")}
SELECT match_id, league_id, home_rating, away_rating, elo_diff, delta FROM elo"""

SEARCH_ELO_SETTINGS = f"""
WITH RECURSIVE {RESULTS}, {build_elo_ctes("SELECT k, unnest([0, 30, 60, 90]) AS home_adv FROM unnest([10, 20, 30, 40]) ks(k)")},
errors AS (
    SELECT league_id, k, home_adv, count(*) AS n_matches, avg(pow(delta / k, 2)) AS mse,
           mse - min(mse) OVER (PARTITION BY league_id) > 1e-12 AS behind
    FROM elo GROUP BY league_id, k, home_adv
)
SELECT * EXCLUDE (behind), row_number() OVER (PARTITION BY league_id ORDER BY behind, k, home_adv) = 1 AS is_best
FROM errors"""

FEATURE_MATRIX = f"WITH RECURSIVE {_FEATURES} SELECT * FROM features"

UPCOMING_FIXTURE_FEATURES = f"""
WITH RECURSIVE {RESULTS}, {FEATURE_ELO}, {RATED_SIDES},
recent AS (
    SELECT u.match_id, u.league_id, u.side, r.gf, r.ga, r.pts,
           first(coalesce(rating, 1500))
               OVER (PARTITION BY u.match_id, u.side ORDER BY r.kickoff_utc DESC, r.match_id DESC)
               AS last_rating
    FROM {unpivot_sides("fixtures")} u LEFT JOIN rated_sides r
      ON r.league_id = u.league_id AND r.team_id = u.team_id AND r.kickoff_utc < u.kickoff_utc
    WHERE u.pts IS NULL
    QUALIFY row_number() OVER (PARTITION BY u.match_id, u.side ORDER BY r.kickoff_utc DESC, r.side,
        r.match_id DESC) <= 5
)
SELECT match_id, league_id,
       max(last_rating) FILTER (side = 'home') + 60 - max(last_rating) FILTER (side = 'away') AS elo_diff,
       {_FORM_BY_SIDE}
FROM recent GROUP BY ALL"""

XG_FORM = f"""
WITH {XG_RESULTS}
SELECT match_id, side, team_id, count(report_id) OVER w AS n_reported,
       avg(if(side = 'home', home_xg, away_xg)) OVER w AS xg_for_roll,
       avg(if(side = 'home', away_xg, home_xg)) OVER w AS xg_against_roll
FROM {unpivot_sides("xg_results")} WINDOW w AS {_PREVIOUS_FIVE_WINDOW}"""

SQUAD_VALUE_DELTA = f"""
WITH valued AS (
    SELECT match_id, side, arg_max(squad_value, (as_of, squad_value)) AS value
    FROM {unpivot_sides("fixtures")} s LEFT JOIN teams t USING (team_id)
    LEFT JOIN squad_values v ON v.value_ref = t.value_ref AND as_of < kickoff_utc::DATE AND squad_value IS NOT NULL
    GROUP BY ALL
)
SELECT match_id, max(value) FILTER (side = 'home') AS home_value, max(value) FILTER (side = 'away') AS away_value,
       home_value - away_value AS value_delta
FROM valued GROUP BY match_id"""

SEASON_FOLDS = f"""
WITH {RESULTS}, {_FOLDS}
SELECT league_id, season, season_rank, cutoff, n_matches,
       (sum(n_matches) OVER (league ORDER BY season_rank) - n_matches)::BIGINT AS n_train,
       season_rank >= 3 AS is_held_out,
       CASE WHEN count(*) OVER league >= 3 THEN
           CASE count(*) OVER league - season_rank WHEN 1 THEN 'test'
               WHEN 2 THEN 'tune' ELSE 'train' END END AS nested_role
FROM seasons WINDOW league AS (PARTITION BY league_id)"""

EXPANDING_SPLITS = f"WITH {RESULTS}, {_FOLDS} SELECT test_season, match_id, league_id, role FROM splits"

FOLD_TEAMS = f"""
WITH {RESULTS}, {_FOLDS}
SELECT league_id, test_season, team_id,
       (row_number() OVER (PARTITION BY league_id, test_season ORDER BY team_id) - 1)::INT AS team_index,
       count(*) FILTER (role = 'train') AS n_train, count(*) FILTER (role = 'test') AS n_test, n_train = 0 AS promoted
FROM {unpivot_sides("splits")} GROUP BY league_id, test_season, team_id"""

PROMOTED_TEAMS = f"""
WITH {RESULTS},
newest AS (
    SELECT league_id, season, min(kickoff_utc) AS cutoff FROM fixtures GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY league_id ORDER BY cutoff DESC, season DESC) = 1
),
earlier AS (
    SELECT league_id, team_id, count(*) AS n FROM {unpivot_sides("played")} JOIN newest USING (league_id)
    WHERE kickoff_utc < cutoff GROUP BY ALL
)
SELECT s.league_id, season AS target_season, team_id, coalesce(n, 0) AS n_earlier, n IS NULL AS promoted,
       is_promoted AS flagged, promoted IS NOT DISTINCT FROM flagged AS flag_agrees
FROM (SELECT DISTINCT league_id, season, team_id FROM {unpivot_sides("fixtures")} JOIN newest USING (league_id, season)) s
LEFT JOIN earlier USING (league_id, team_id) LEFT JOIN teams USING (team_id)
WHERE s.league_id IN (SELECT league_id FROM earlier)"""

IMPUTE_AND_SCALE = f"""
WITH RECURSIVE {_FEATURES}, {_FOLDS},
long AS (
    SELECT match_id, s.league_id, test_season, role, unnest({list(FEATURES)}) AS feature,
           unnest([{", ".join(FEATURES)}]) AS value
    FROM splits s JOIN features USING (match_id)
),
filled AS (
    SELECT *, coalesce(value, median(value) FILTER (role = 'train')
        OVER (PARTITION BY league_id, test_season, feature), 0) AS x
    FROM long
),
moments AS (
    SELECT league_id, test_season, feature, avg(x) AS centre, if(min(x) = max(x), 1, stddev_pop(x)) AS spread
    FROM filled WHERE role = 'train' GROUP BY ALL
)
SELECT match_id, league_id, test_season AS season,
       {", ".join(f"max((x - centre) / spread) FILTER (feature = '{name}') AS {name}" for name in FEATURES)}
FROM filled JOIN moments USING (league_id, test_season, feature) WHERE role = 'test' GROUP BY ALL"""

RATING_HISTORY = f"""
WITH RECURSIVE {RESULTS}, {FEATURE_ELO}, {RATED_SIDES},
mondays AS (
    SELECT DISTINCT league_id, time_bucket(INTERVAL 28 DAYS, kickoff_utc::DATE, DATE '1970-01-05') + 28 AS as_of
    FROM played
),
aged AS (
    SELECT *, row_number() OVER (PARTITION BY league_id, team_id, as_of ORDER BY kickoff_utc DESC, side, match_id DESC)
              AS age
    FROM rated_sides JOIN mondays USING (league_id) WHERE kickoff_utc < as_of
)
SELECT league_id, team_id, as_of, count(*) AS n_played, arg_max(rating, (kickoff_utc, match_id)) AS rating,
       avg(gf) FILTER (age <= 5) AS gf_roll, avg(ga) FILTER (age <= 5) AS ga_roll,
       avg(pts) FILTER (age <= 5) AS pts_roll
FROM aged GROUP BY ALL"""

REST_AND_CONGESTION = """
WITH kickoffs AS (
    SELECT DISTINCT * FROM (SELECT league_id, kickoff_utc, unnest([home_team_id, away_team_id]) AS team FROM fixtures)
),
measured AS (
    SELECT own.*, (epoch_us(own.kickoff_utc) - epoch_us(max(earlier.kickoff_utc))) // 86400000000 AS rest_days,
           count(*) FILTER (earlier.kickoff_utc >= own.kickoff_utc - INTERVAL 14 DAY) AS congestion
    FROM kickoffs own LEFT JOIN kickoffs earlier
        ON earlier.league_id = own.league_id AND earlier.team = own.team AND earlier.kickoff_utc < own.kickoff_utc
    GROUP BY own.league_id, own.kickoff_utc, own.team
)
SELECT match_id, h.rest_days AS home_rest_days, a.rest_days AS away_rest_days,
       h.congestion AS home_congestion, a.congestion AS away_congestion
FROM fixtures f
JOIN measured h ON h.league_id = f.league_id AND h.kickoff_utc = f.kickoff_utc AND h.team = home_team_id
JOIN measured a ON a.league_id = f.league_id AND a.kickoff_utc = f.kickoff_utc AND a.team = away_team_id"""
