"""DuckDB SQL batch queries defining each streaming job's expected output once all input is processed."""

from kickcast.queries.common_sql import (
    DECIDING_MESSAGES,
    FINAL_FORECASTS,
    PROBS_IN_RANGE,
    KICKOFF_VERDICTS,
    MEAN_SCORES,
    PLAYED,
    SCORES,
    STANDINGS_ORDER,
    unpivot_sides,
)
from kickcast.queries.features_sql import FEATURE_ELO, RATED_SIDES
from kickcast.queries.ingest_sql import SEASON_LINES
from kickcast.queries.scoring_sql import (
    BINS_OF_SCORED,
    TOTAL_VARIATION_DISTANCE,
    RUNNING_MEANS_OF_SCORED,
)
from kickcast.queries.standings_sql import TOTALS

_REPORTED = f"""{DECIDING_MESSAGES},
reported AS (
    SELECT f.* REPLACE (d.home_goals AS home_goals, d.away_goals AS away_goals) FROM fixtures f
    JOIN deciding d USING (match_id)
)"""
_UPDATED_FIXTURES = (
    "(FROM reported UNION ALL FROM fixtures ANTI JOIN deciding USING (match_id))"
)
_SCORED = f"""{_REPORTED}, {PLAYED.format(source="reported")}, {FINAL_FORECASTS},
scored AS (SELECT *, {SCORES} FROM final JOIN played USING (match_id))"""

STREAM_SCORE_RESULTS = f"""
WITH {_SCORED}
SELECT league_id, season, gameweek, model_variant, count(*) AS n_matches, {MEAN_SCORES} FROM scored GROUP BY ALL"""

STREAM_RUNNING_CALIBRATION = f"WITH {_SCORED}, {RUNNING_MEANS_OF_SCORED}"

STREAM_RELIABILITY_BINS = f"WITH {_SCORED}, {BINS_OF_SCORED}"

STREAM_LIVE_STANDINGS = f"""
WITH {_REPORTED}, {PLAYED.format(source="reported")}
SELECT *, row_number() OVER (PARTITION BY league_id, season {STANDINGS_ORDER})::INT AS position
FROM (SELECT league_id, season, team_id, {TOTALS} FROM {unpivot_sides("played")} GROUP BY ALL)"""

STREAM_TEAM_RATINGS = f"""
WITH RECURSIVE {_REPORTED}, {PLAYED.format(source=_UPDATED_FIXTURES)}, {FEATURE_ELO}, {RATED_SIDES}
SELECT league_id, team_id, count(*) AS n_played, arg_max(rating, (kickoff_utc, match_id)) AS rating,
       avg(gf) FILTER (age <= 5) AS gf_roll, avg(ga) FILTER (age <= 5) AS ga_roll,
       avg(pts) FILTER (age <= 5) AS pts_roll
FROM (SELECT *, row_number() OVER (PARTITION BY league_id, team_id ORDER BY kickoff_utc DESC, side, match_id DESC)
    AS age
      FROM rated_sides)
GROUP BY ALL"""

STREAM_GUARDED_PREDICTIONS = f"""
WITH {KICKOFF_VERDICTS}
SELECT run_id, verdict, count(*) AS n_predictions, min(prediction_id) AS first_id, max(prediction_id) AS last_id
FROM verdicts GROUP BY ALL"""

STREAM_MOVED_KICKOFFS = f"""
WITH {KICKOFF_VERDICTS}, {DECIDING_MESSAGES}
SELECT run_id, v.verdict AS logged_verdict,
       CASE WHEN v.verdict NOT IN ('accepted', 'late') OR d.kickoff_utc IS NULL THEN v.verdict
            WHEN created_at >= d.kickoff_utc THEN 'late' ELSE 'accepted' END AS verdict,
       count(*) AS n_predictions, min(prediction_id) AS first_id, max(prediction_id) AS last_id
FROM verdicts v LEFT JOIN deciding d USING (match_id) GROUP BY 1, 2, 3"""

STREAM_BLEND_DRIFT = f"""
WITH sent AS (
    SELECT * FROM predictions WHERE run_id IS NOT NULL AND match_id IS NOT NULL AND {PROBS_IN_RANGE}
    QUALIFY row_number() OVER (PARTITION BY run_id, match_id, model_variant ORDER BY prediction_id DESC) = 1
)
SELECT run_id, count({TOTAL_VARIATION_DISTANCE}) AS n_pairs, count(*) - n_pairs AS n_unpaired,
       avg({TOTAL_VARIATION_DISTANCE}) AS mean_distance, max({TOTAL_VARIATION_DISTANCE}) AS max_distance
FROM (FROM sent WHERE model_variant = 'blend') a
FULL JOIN (FROM sent WHERE model_variant = 'bayes') b USING (run_id, match_id)
GROUP BY run_id"""

STREAM_SEASON_FILES = f"""
WITH {SEASON_LINES}
SELECT f.league_id, f.season, file_id, count(line_no) AS n_matches,
       coalesce(sum(home_goals + away_goals), 0)::BIGINT AS total_goals,
       count(*) FILTER (odds_home > 1 AND odds_draw > 1 AND odds_away > 1) AS n_quoted,
       min(match_date) AS first_date, max(match_date) AS last_date
FROM valid_files f LEFT JOIN match_lines USING (file_id) WHERE f.is_chosen GROUP BY ALL"""
