"""DuckDB SQL reference implementations of the scoring and blending queries."""

from kickcast.queries.common_sql import (
    FINAL_FORECASTS,
    IMPLIED,
    PROBS_IN_RANGE,
    IS_QUOTED,
    MARKET_CELLS,
    MEAN_SCORES,
    OVERROUND,
    RESULTS,
    SCORES,
    grid,
    rps,
    tau,
)
from kickcast.queries.ingest_sql import SEASON_LINES, odds_columns

_PROBS = ("p_home", "p_draw", "p_away")
_MARKET_PROB_COLUMNS = ", ".join(
    f"CASE WHEN {IS_QUOTED} THEN {expr} END AS {name}"
    for expr, name in zip(IMPLIED, _PROBS)
)
_MARKET_RPS = rps(*IMPLIED[:2])
_SCORED = f"{RESULTS}, {FINAL_FORECASTS}, scored AS (SELECT *, {SCORES} FROM final JOIN played USING (match_id))"
_HAS_RATES = """model_variant = 'bayes' AND lambda_home > 0 AND lambda_away > 0
    AND isfinite(lambda_home) AND isfinite(lambda_away) AND isfinite(rho)"""
_BLEND_MASS = "(weight * (b.p_home + b.p_draw + b.p_away) + (1 - weight) * (x.p_home + x.p_draw + x.p_away))"
_BLENDED = {
    name: f"((weight * b.{name} + (1 - weight) * x.{name}) / {_BLEND_MASS})"
    for name in _PROBS
}
TOTAL_VARIATION_DISTANCE = "(abs(a.p_home - b.p_home) + abs(a.p_draw - b.p_draw) + abs(a.p_away - b.p_away)) / 2"

_WEIGHT_GRID = f"""{RESULTS}, {FINAL_FORECASTS},
parts AS (SELECT * FROM final WHERE p_home + p_draw + p_away > 0),
tried AS (
    SELECT league_id, season, step, weight, count(*) AS n, min(kickoff_utc) AS first_kickoff,
           avg({rps(_BLENDED["p_home"], _BLENDED["p_draw"])}) AS rps,
           rps - min(rps) OVER (PARTITION BY league_id, season) > 1e-12 AS behind
    FROM (SELECT *, step / 20 AS weight FROM (SELECT *, unnest(range(21))::INT AS step FROM played))
    JOIN parts b USING (match_id) JOIN parts x USING (match_id)
    WHERE b.model_variant = 'bayes' AND x.model_variant = 'xgb' GROUP BY league_id, season, step, weight
),
weights AS (
    SELECT *, row_number() OVER (PARTITION BY league_id, season ORDER BY behind, abs(step - 10), step) = 1 AS is_best,
           dense_rank() OVER (PARTITION BY league_id ORDER BY first_kickoff DESC, season DESC) AS age
    FROM tried
)"""

MARKET_PROBS = f"""
SELECT match_id,
       CASE WHEN odds_home <= 1 OR odds_draw <= 1 OR odds_away <= 1 THEN 'invalid'
            WHEN {IS_QUOTED} THEN 'valid' ELSE 'missing' END AS quote_state,
       CASE WHEN {IS_QUOTED} THEN {OVERROUND} END AS overround, {_MARKET_PROB_COLUMNS}
FROM fixtures"""

MARKET_SCORECARD = f"""
WITH {RESULTS},
quoted AS (SELECT match_id, {SCORES} FROM (SELECT *, {_MARKET_PROB_COLUMNS} FROM played WHERE {IS_QUOTED}))
SELECT league_id, season, count(*) AS n_matches, count(quoted.rps) AS n_market, {MEAN_SCORES}
FROM played LEFT JOIN quoted USING (match_id) GROUP BY ALL"""

ODDS_SOURCE_SCORECARD = f"""
WITH {SEASON_LINES},
quotes AS (
    SELECT season, odds_prefix, 1 - sign(home_goals - away_goals) AS outcome, {odds_columns("odds_prefix")}
    FROM (SELECT *, unnest(prefixes) AS odds_prefix FROM match_lines WHERE is_chosen)
)
SELECT season, odds_prefix, count(*) AS n_matches, count(*) FILTER ({IS_QUOTED}) AS n_quoted,
       avg({OVERROUND}) FILTER ({IS_QUOTED}) AS mean_overround, avg({_MARKET_RPS}) FILTER ({IS_QUOTED}) AS rps
FROM quotes GROUP BY ALL"""

FORECAST_RECORD = f"""
WITH {RESULTS}, {FINAL_FORECASTS}
SELECT match_id, model_variant, prediction_id, git_sha, cutoff_date, outcome, {SCORES}
FROM final LEFT JOIN played USING (match_id) LEFT JOIN model_runs USING (run_id)"""

MODEL_SCORECARD = f"""
WITH {_SCORED} SELECT league_id, season, model_variant, count(*) AS n, {MEAN_SCORES} FROM scored GROUP BY ALL"""

MODEL_LEADERBOARD = f"""
WITH cards AS (
    SELECT *, (rps - min(rps) OVER (PARTITION BY league_id, season) > 1e-12,
               list_position(['bayes', 'xgb', 'blend', 'market'], model_variant)) AS place
    FROM ({MODEL_SCORECARD})
)
SELECT league_id, season, count(*) AS n_models, arg_min(model_variant, place) AS best_model,
       arg_min(rps, place) AS best_rps,
       CASE WHEN count(*) FILTER (model_variant <> 'market') = 3 THEN
           min(rps) FILTER (model_variant IN ('bayes', 'xgb')) - min(rps) FILTER (model_variant = 'blend') > 1e-12
       END AS blend_beats_both
FROM cards GROUP BY ALL"""

POOLED_MARKET_GAP = f"""
WITH {_SCORED}
SELECT CASE WHEN league_id IS NULL THEN 'all' WHEN season IS NULL THEN 'league' ELSE 'season' END AS level,
       league_id, season, count(*) AS n, avg(rps) AS blend_rps, avg({_MARKET_RPS}) AS market_rps,
       blend_rps - market_rps AS gap, gap <= 0.005 AS on_target
FROM scored WHERE model_variant = 'blend' AND {IS_QUOTED} GROUP BY ROLLUP (league_id, season) HAVING n > 0"""

BINS_OF_SCORED = """
single AS (
    SELECT model_variant, outcome AS actual, unnest([0, 1, 2]) AS class, unnest([p_home, p_draw, p_away]) AS p
    FROM scored
)
SELECT model_variant, class AS outcome, least(floor(10 * p), 9)::INT AS bin, count(*) AS n, avg(p) AS mean_forecast,
       avg((actual = class)::INT) AS observed_rate,
       CASE WHEN bin BETWEEN 2 AND 7 THEN abs(mean_forecast - observed_rate) <= 0.05 END AS on_target
FROM single GROUP BY 1, 2, 3"""
RELIABILITY_BINS = f"WITH {_SCORED}, {BINS_OF_SCORED}"

RUNNING_MEANS_OF_SCORED = f"""
weeks AS (SELECT DISTINCT league_id, season, model_variant, gameweek AS through_gameweek FROM scored)
SELECT league_id, season, model_variant, through_gameweek, count(*) AS n_matches, {MEAN_SCORES},
       count(*) FILTER (recent) AS rolling_n, avg(rps) FILTER (recent) AS rolling_rps,
       avg(log_loss) FILTER (recent) AS rolling_log_loss, avg(brier) FILTER (recent) AS rolling_brier
FROM (SELECT *, gameweek > through_gameweek - 5 AS recent FROM weeks
    JOIN scored USING (league_id, season, model_variant))
WHERE gameweek <= through_gameweek GROUP BY ALL"""
RUNNING_CALIBRATION = f"WITH {_SCORED}, {RUNNING_MEANS_OF_SCORED}"

ACCURACY_THRESHOLD_CHECK = f"""
WITH {_SCORED}
SELECT league_id, model_variant, count(*) AS n,
       count(*) FILTER (list_position([p_home, p_draw, p_away], greatest(p_home, p_draw, p_away)) = outcome + 1)
           AS n_correct,
       n_correct / n AS accuracy, accuracy > 0.55 AS suspicious
FROM scored GROUP BY 1, 2"""

BLEND_FORECASTS = f"""
WITH sent AS (
    SELECT * FROM predictions
    WHERE run_id IS NOT NULL AND match_id IS NOT NULL AND {PROBS_IN_RANGE} AND p_home + p_draw + p_away > 0
    QUALIFY row_number() OVER (PARTITION BY run_id, match_id, model_variant ORDER BY prediction_id DESC) = 1
)
SELECT run_id, match_id,
       CASE WHEN b.p_home + x.p_home IS NULL THEN 'unpaired' WHEN weight BETWEEN 0 AND 1 THEN 'blended'
            ELSE 'bad_weight' END AS state,
       {", ".join(f"CASE WHEN state = 'blended' THEN {expr} END AS {name}" for name, expr in _BLENDED.items())}
FROM (FROM sent WHERE model_variant = 'bayes') b
FULL JOIN (FROM sent WHERE model_variant = 'xgb') x USING (run_id, match_id)
LEFT JOIN (SELECT run_id, blend_weight AS weight FROM model_runs) USING (run_id)"""

SELECT_BLEND_WEIGHT = f"WITH {_WEIGHT_GRID} SELECT league_id, season, step, weight, n, rps, is_best FROM weights"

BLEND_HOLDOUT = f"""
WITH {_WEIGHT_GRID}
SELECT league_id, tune.season AS tune_season, test.season AS test_season, tune.weight AS w_star, test.n AS n_test,
       max(test.rps) FILTER (test.step = tune.step) AS blend_rps, max(test.rps) FILTER (test.step = 20) AS bayes_rps,
       max(test.rps) FILTER (test.step = 0) AS xgb_rps, least(bayes_rps, xgb_rps) - blend_rps > 1e-12 AS beats_both
FROM weights tune JOIN weights test USING (league_id)
WHERE tune.age = 2 AND tune.is_best AND test.age = 1 GROUP BY 1, 2, 3, 4, 5"""

BLEND_DRIFT = f"""
WITH {FINAL_FORECASTS}
SELECT league_id, season, gameweek, count(*) AS n, avg({TOTAL_VARIATION_DISTANCE}) AS mean_distance, max({TOTAL_VARIATION_DISTANCE}) AS max_distance,
       sum(sum({TOTAL_VARIATION_DISTANCE})) OVER so_far / sum(count(*)) OVER so_far AS season_mean_distance
FROM fixtures JOIN final a USING (match_id) JOIN final b USING (match_id)
WHERE a.model_variant = 'blend' AND b.model_variant = 'bayes' GROUP BY 1, 2, 3
WINDOW so_far AS (PARTITION BY league_id, season ORDER BY gameweek)"""

SCORELINE_GRID = f"""
WITH rates AS (
    SELECT match_id, lambda_home AS lh, lambda_away AS la, rho FROM predictions JOIN fixtures USING (match_id)
    WHERE {_HAS_RATES} AND created_at < kickoff_utc AND home_goals + away_goals IS NULL
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY created_at DESC, prediction_id DESC) = 1
)
SELECT match_id, i AS home_goals, j AS away_goals, p FROM {grid("rates", "match_id", tau("i", "j"))}"""

OUTCOME_PROBS = f"""
SELECT match_id, sum(p) FILTER (home_goals > away_goals) AS p_home, sum(p) FILTER (home_goals = away_goals) AS p_draw,
       sum(p) FILTER (home_goals < away_goals) AS p_away
FROM ({SCORELINE_GRID}) GROUP BY 1"""

DERIVED_MARKETS = f"""
WITH rates AS (SELECT DISTINCT prediction_id, lambda_home AS lh, lambda_away AS la, rho FROM predictions
    WHERE {_HAS_RATES})
SELECT prediction_id, {", ".join(f"sum(p) FILTER ({predicate}) AS {name}" for name, predicate in MARKET_CELLS.items())}
FROM {grid("rates", "prediction_id", tau("i", "j"))} GROUP BY 1"""
