"""DuckDB SQL reference implementations of the standings queries."""

from kickcast.queries.common_sql import RESULTS, STANDINGS_ORDER, unpivot_sides

TOTALS = """count(pts) AS played, coalesce(sum(pts), 0)::BIGINT AS points,
    coalesce(sum(gf) FILTER (pts IS NOT NULL), 0)::BIGINT AS goals_for,
    coalesce(sum(gf - ga) FILTER (pts IS NOT NULL), 0)::BIGINT AS goal_difference"""
_SCENARIO_SET_KEYS = "league_id, season, with_param_uncertainty"

_FINAL_TABLES = f"""
outcomes AS (
    SELECT {_SCENARIO_SET_KEYS}, scenario_no, home_team_id, away_team_id,
           if(f.home_goals + f.away_goals IS NULL, s.home_goals, f.home_goals) AS home_goals,
           if(f.home_goals + f.away_goals IS NULL, s.away_goals, f.away_goals) AS away_goals
    FROM (SELECT DISTINCT {_SCENARIO_SET_KEYS}, scenario_no FROM scenario_scores) JOIN fixtures f USING (league_id, season)
    LEFT JOIN scenario_scores s USING ({_SCENARIO_SET_KEYS}, scenario_no, match_id)
),
final_tables AS (
    SELECT *, row_number() OVER (scenario {STANDINGS_ORDER})::INT AS position, count(*) OVER scenario AS n_teams
    FROM (SELECT {_SCENARIO_SET_KEYS}, scenario_no, team_id, {TOTALS} FROM {unpivot_sides("outcomes")} GROUP BY ALL)
    WINDOW scenario AS (PARTITION BY {_SCENARIO_SET_KEYS}, scenario_no)
)"""

STANDINGS = f"""
SELECT league_id, season, team_id, played, won, drawn, lost, goals_for, goals_against, points,
       goals_against / nullif(played, 0) AS conceded_per_match,
       row_number() OVER (PARTITION BY league_id, season {STANDINGS_ORDER})::INT AS position
FROM (SELECT league_id, season, team_id, {TOTALS}, count(*) FILTER (gf > ga) AS won, count(*) FILTER (gf = ga) AS drawn,
             count(*) FILTER (gf < ga) AS lost, coalesce(sum(ga) FILTER (gf IS NOT NULL), 0)::BIGINT AS goals_against
      FROM {unpivot_sides("fixtures")} GROUP BY ALL)"""

STANDINGS_BY_GAMEWEEK = f"""
WITH {RESULTS},
so_far AS (
    SELECT league_id, season, w.gameweek, team_id, gf, ga, CASE WHEN s.gameweek <= w.gameweek THEN pts END AS pts
    FROM (SELECT DISTINCT league_id, season, gameweek FROM played) w
    JOIN {unpivot_sides("fixtures")} s USING (league_id, season)
)
SELECT *, row_number() OVER (PARTITION BY league_id, season, gameweek {STANDINGS_ORDER})::INT AS position
FROM (SELECT league_id, season, gameweek, team_id, {TOTALS} FROM so_far GROUP BY ALL)"""

SCENARIO_STANDINGS = f"""
WITH {_FINAL_TABLES} SELECT {_SCENARIO_SET_KEYS}, scenario_no, team_id, points, goals_for, goal_difference, position
FROM final_tables"""

SEASON_OUTLOOK = f"""
WITH {RESULTS}, {_FINAL_TABLES}
SELECT {_SCENARIO_SET_KEYS}, team_id, coalesce(last_week, 0) AS gameweek, count(*) AS n_scenarios,
       avg((position = 1)::INT) AS p_title, avg((position <= 4)::INT) AS p_top4, avg((position <= 6)::INT) AS p_top6,
       avg((position > n_teams - 3)::INT) AS p_relegation, avg(points) AS exp_points,
       quantile_cont(points, 0.1) AS points_p10, quantile_cont(points, 0.9) AS points_p90, avg(position) AS exp_position
FROM final_tables
LEFT JOIN (SELECT league_id, season, max(gameweek) AS last_week FROM played GROUP BY ALL) USING (league_id, season)
GROUP BY ALL"""

POSITION_DISTRIBUTION = f"""
WITH {_FINAL_TABLES}
SELECT {_SCENARIO_SET_KEYS}, team_id, place AS position, count(*) FILTER (t.position = place) AS n_scenarios,
       avg((t.position = place)::INT) AS p, avg((t.position <= place)::INT) AS p_or_better
FROM (SELECT *, unnest(range(1, n_teams + 1))::INT AS place FROM final_tables) t GROUP BY 1, 2, 3, 4, 5"""

UNCERTAINTY_COMPARISON = f"""
WITH outlook AS ({SEASON_OUTLOOK})
SELECT league_id, season, team_id, a.p_title AS p_title_with, b.p_title AS p_title_without,
       a.points_p90 - a.points_p10 AS width_with, b.points_p90 - b.points_p10 AS width_without,
       width_with - width_without > 1e-9 AS is_wider
FROM outlook a JOIN outlook b USING (league_id, season, team_id)
WHERE a.with_param_uncertainty AND NOT b.with_param_uncertainty"""
