"""DuckDB SQL reference implementations of the validation and monitoring queries."""

from kickcast.queries.common_sql import (
    PROBS_IN_RANGE,
    IS_VARIANT,
    KICKOFF_VERDICTS,
    RESULTS,
)

CUTOFF_GUARD = f"""
WITH {RESULTS}
SELECT fit_id, count(match_id) AS n_matches, count(*) FILTER (kickoff_utc >= cutoff) AS n_leaking,
       arg_min(match_id, (kickoff_utc, match_id)) FILTER (kickoff_utc >= cutoff) AS first_leak_id,
       n_leaking = 0 AS passed, max(kickoff_utc) + INTERVAL 24 HOURS AS safe_cutoff
FROM fits LEFT JOIN played USING (league_id) GROUP BY fit_id"""

KICKOFF_GUARD = f"WITH {KICKOFF_VERDICTS} SELECT prediction_id, match_id, verdict, lead_micros FROM verdicts"

_UNIQUE_COLUMNS = (
    "teams.team_id",
    "teams.slug",
    "fixtures.match_id",
    "model_runs.run_id",
    "predictions.prediction_id",
)
_NOT_NULL_COLUMNS = (
    "teams.team_name",
    "teams.slug",
    "fixtures.season",
    "fixtures.gameweek",
    "fixtures.kickoff_utc",
    "model_runs.status",
    "predictions.run_id",
    "predictions.match_id",
    "predictions.model_variant",
)
_MEMBERSHIP_RULES = (
    ("fixtures.home_team_id", "reference", "SELECT team_id FROM teams"),
    ("fixtures.away_team_id", "reference", "SELECT team_id FROM teams"),
    ("predictions.run_id", "reference", "SELECT run_id FROM model_runs"),
    ("predictions.match_id", "reference", "SELECT match_id FROM fixtures"),
    ("fixtures.status", "enum", "'scheduled', 'finished'"),
    ("model_runs.status", "enum", "'ok', 'gated', 'failed'"),
    ("predictions.model_variant", "enum", "'bayes', 'xgb', 'blend', 'market'"),
)
_CHECKS = (
    *(
        (column, "unique", f"count({column}) - count(DISTINCT {column})")
        for column in _UNIQUE_COLUMNS
    ),
    *(
        (column, "not_null", f"count(*) - count({column})")
        for column in _NOT_NULL_COLUMNS
    ),
    *(
        (column, rule, f"count({column}) FILTER ({column} NOT IN ({allowed_values}))")
        for column, rule, allowed_values in _MEMBERSHIP_RULES
    ),
)
INTEGRITY_REPORT = "\nUNION ALL ".join(
    f"""SELECT split_part('{column}', '.', 1) AS table_name, split_part('{column}', '.', 2) AS column_name,
        '{rule}' AS rule, count(*) AS n_rows, {count_expr} AS n_violations FROM {column.partition(".")[0]}"""
    for column, rule, count_expr in _CHECKS
)

VALIDATE_FORECASTS = f"""
WITH {RESULTS},
offered AS (
    SELECT DISTINCT *, coalesce(NOT (isnan(p_home) OR isnan(p_draw) OR isnan(p_away)), false) AS complete
    FROM predictions
)
SELECT model_variant, count(*) AS n_forecasts, count(*) FILTER (NOT complete) AS n_incomplete,
       count(*) FILTER (complete AND NOT ({PROBS_IN_RANGE})) AS n_out_of_range,
       count(*) - count(f.match_id) AS n_unknown_match, count(f.match_id) - count(p.match_id) AS n_no_outcome,
       (SELECT count(*) FROM played) - count(DISTINCT p.match_id) AS n_unforecast
FROM offered o LEFT JOIN fixtures f ON o.match_id = f.match_id LEFT JOIN played p ON o.match_id = p.match_id
GROUP BY model_variant"""

APPEND_PREDICTIONS = f"""
WITH {KICKOFF_VERDICTS},
checked AS (
    SELECT *, NOT coalesce(status = 'ok' AND verdict = 'accepted' AND {IS_VARIANT}, false) AS bad
    FROM verdicts LEFT JOIN model_runs USING (run_id)
)
SELECT run_id, count(*) AS n_offered, count(*) FILTER (bad) AS n_bad, min(prediction_id) FILTER (bad) AS first_bad_id,
       if(n_bad = 0, n_offered, 0) AS n_stored
FROM checked GROUP BY run_id"""

FORECAST_COVERAGE = f"""
WITH sound AS (
    SELECT match_id, created_at FROM predictions JOIN model_runs USING (run_id)
    WHERE model_variant = 'blend' AND {PROBS_IN_RANGE} AND status = 'ok'
),
timed AS (
    SELECT *, CASE WHEN EXISTS (FROM sound s WHERE s.match_id = f.match_id AND created_at < deadline) THEN 'on_time'
                   WHEN EXISTS (FROM sound s WHERE s.match_id = f.match_id AND created_at < kickoff_utc) THEN 'late'
                   ELSE 'missing' END AS timing
    FROM (SELECT *, min(kickoff_utc) OVER (PARTITION BY league_id, season, gameweek) AS deadline FROM fixtures) f
)
SELECT league_id, season, gameweek, deadline, count(*) AS n_fixtures, count(*) FILTER (timing = 'on_time') AS n_on_time,
       count(*) FILTER (timing = 'late') AS n_last_minute, count(*) FILTER (timing = 'missing') AS n_missing,
       bool_and(timing = 'on_time') AS is_complete
FROM timed GROUP BY ALL"""

RUN_HEALTH = """
WITH runs AS (
    SELECT *, status = 'ok' AS ok, date_trunc('week', run_started_at) AS week,
           nullif(r_hat_max, 'NaN') AS r_hat, nullif(ess_bulk_min, 'NaN') AS ess
    FROM model_runs
)
SELECT league_id, count(*) FILTER (ok) AS n_ok, count(*) FILTER (status = 'gated') AS n_gated,
       count(*) FILTER (status = 'failed') AS n_failed, count(DISTINCT week) AS n_weeks,
       count(DISTINCT week) FILTER (ok) / n_weeks AS success_rate, success_rate > 0.9 AS meets_target,
       n_ok - count(*) FILTER (ok AND r_hat < 1.01 AND ess > 400 AND divergences = 0) AS n_unsound,
       max(r_hat) FILTER (ok) AS worst_r_hat, min(ess) FILTER (ok) AS worst_ess
FROM runs GROUP BY league_id"""

LATEST_GOOD_FORECAST = f"""
WITH {RESULTS}, {KICKOFF_VERDICTS},
newest AS (
    SELECT * FROM model_runs WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY league_id ORDER BY run_started_at DESC, run_id DESC) = 1
)
SELECT prediction_id, league_id, run_id, run_started_at AS computed_at, match_id, model_variant,
       nullif(p_home, 'NaN') AS p_home, nullif(p_draw, 'NaN') AS p_draw, nullif(p_away, 'NaN') AS p_away,
       EXISTS (FROM played p WHERE p.league_id = newest.league_id AND kickoff_utc > run_started_at) AS is_stale
FROM newest JOIN verdicts USING (run_id) WHERE verdict = 'accepted' AND {IS_VARIANT}"""

_IMPORT_CTES = f"""
team_rows AS (
    SELECT *, [CASE WHEN team_name IS NULL OR slug IS NULL THEN 'not_null' END,
               CASE WHEN count(slug) OVER (PARTITION BY slug) > 1 OR count(team_id) OVER (PARTITION BY team_id) > 1
                    THEN 'unique' END] AS rules
    FROM (SELECT DISTINCT * FROM teams)
),
stored_teams AS (FROM team_rows QUALIFY max(list_count(rules)) OVER (PARTITION BY league_id) = 0),
fixture_rows AS (
    SELECT *, [CASE WHEN status NOT IN ('scheduled', 'finished') THEN 'enum' END,
               CASE WHEN season IS NULL OR gameweek IS NULL OR kickoff_utc IS NULL THEN 'not_null' END,
               CASE WHEN home_team_id NOT IN (SELECT team_id FROM stored_teams)
                      OR away_team_id NOT IN (SELECT team_id FROM stored_teams) THEN 'reference' END] AS rules
    FROM (SELECT DISTINCT * FROM fixtures)
),
stored_fixtures AS (FROM fixture_rows QUALIFY max(list_count(rules)) OVER (PARTITION BY league_id) = 0),
run_rows AS (
    SELECT run_id, [CASE WHEN status IS NULL THEN 'not_null'
                         WHEN status NOT IN ('ok', 'gated', 'failed') THEN 'enum' END] AS rules
    FROM model_runs
    UNION ALL
    SELECT run_id, [CASE WHEN NOT {IS_VARIANT} THEN 'enum' END,
                    CASE WHEN run_id IS NULL OR match_id IS NULL OR model_variant IS NULL THEN 'not_null' END,
                    CASE WHEN run_id IS NOT NULL AND run_id NOT IN (SELECT run_id FROM model_runs)
                           OR match_id IS NOT NULL AND kickoff_utc IS NULL THEN 'reference' END,
                    CASE WHEN coalesce(created_at, '2026-03-02 12:00:00') >= kickoff_utc THEN 'kickoff' END]
    FROM (SELECT DISTINCT * FROM predictions) LEFT JOIN stored_fixtures USING (match_id)
),
transactions AS (
    SELECT stage, unit_id, count(*) AS n_offered, count(*) FILTER (list_count(rules) > 0) AS n_bad,
           coalesce(array_to_string(list_sort(list_distinct(flatten(list(rules)))), ','), '') AS reasons,
           CASE WHEN n_bad = 0 THEN n_offered ELSE 0 END AS n_stored
    FROM (
        SELECT 'teams' AS stage, league_id AS unit_id, rules FROM team_rows
        UNION ALL SELECT 'fixtures', league_id, rules FROM fixture_rows
        UNION ALL SELECT 'run', run_id, rules FROM run_rows
    )
    GROUP BY stage, unit_id
)"""

IMPORT_SERVING_STORE = f"WITH {_IMPORT_CTES} SELECT * FROM transactions"

SERVE_IMPORTED_FORECASTS = f"""
WITH {_IMPORT_CTES},
newest AS (
    FROM model_runs
    WHERE status = 'ok' AND run_id IN (SELECT unit_id FROM transactions WHERE stage = 'run' AND n_bad = 0)
    QUALIFY row_number() OVER (PARTITION BY league_id ORDER BY run_started_at DESC, run_id DESC) = 1
)
SELECT DISTINCT prediction_id, league_id, run_id, run_started_at AS computed_at, match_id, model_variant,
       nullif(p_home, 'NaN') AS p_home, nullif(p_draw, 'NaN') AS p_draw, nullif(p_away, 'NaN') AS p_away,
       EXISTS (
           FROM stored_fixtures f
           WHERE f.league_id = newest.league_id AND kickoff_utc > run_started_at AND home_goals + away_goals IS NOT NULL
       ) AS is_stale
FROM newest JOIN predictions USING (run_id)"""
