"""DuckDB SQL equivalents of the trace queries. DuckDB lacks the normal quantile needed for R-hat and bulk ESS."""

from kickcast.queries.common_sql import MARKET_CELLS, RESULTS, grid, unpivot_sides, tau

_SAMPLE_KEYS = "fit_id, chain_no, draw_no"
_TRAINING_FILTER = "kickoff_utc < cutoff AND home_goals + away_goals IS NOT NULL"
_AGE_DAYS = "(epoch_us(cutoff) - epoch_us(kickoff_utc)) // 86400000000"
_GRID = grid("rates", f"{_SAMPLE_KEYS}, match_id", f"greatest({tau('i', 'j')}, 1e-6)")

THIN_DRAWS = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY fit_id ORDER BY chain_no, draw_no) - 1 AS sample_no FROM fit_draws
),
wanted AS (
    SELECT fit_id, thin_no, thin_no * (n - 1) // greatest(least(n, 500) - 1, 1) AS sample_no
    FROM (SELECT fit_id, count(*) AS n, unnest(range(least(count(*), 500)))::INT AS thin_no FROM fit_draws GROUP BY 1)
)
SELECT fit_id, thin_no, sample_no, chain_no, draw_no FROM wanted JOIN numbered USING (fit_id, sample_no)"""


def _build_rates_ctes(kind: str, match_filter: str, thinned: bool = False) -> str:
    thinning_join = (
        f"SEMI JOIN ({THIN_DRAWS}) USING ({_SAMPLE_KEYS})" if thinned else ""
    )
    return f"""
strengths AS (
    SELECT {_SAMPLE_KEYS}, team_id, defence, mu + attack + if(is_promoted, coalesce(promoted_penalty, 0), 0) AS scoring,
           home_adv, rho
    FROM fit_draws {thinning_join} JOIN team_draws USING ({_SAMPLE_KEYS}) LEFT JOIN teams USING (team_id)
),
rates AS (
    SELECT fits.fit_id, h.chain_no, h.draw_no, match_id, home_goals, away_goals, h.rho,
           pow(0.5, {_AGE_DAYS} / half_life_days) AS weight,
           exp(h.scoring + h.home_adv - a.defence) AS lh, exp(a.scoring - h.defence) AS la
    FROM fits JOIN fixtures USING (league_id)
    JOIN strengths h ON h.fit_id = fits.fit_id AND h.team_id = home_team_id
    JOIN strengths a ON a.fit_id = h.fit_id AND a.chain_no = h.chain_no AND a.draw_no = h.draw_no
        AND a.team_id = away_team_id
    WHERE kind = '{kind}' AND {match_filter}
)"""


DECAY_WEIGHTS = f"""
SELECT fit_id, match_id, ({_AGE_DAYS})::INT AS age_days, pow(0.5, age_days / half_life_days) AS weight
FROM fits JOIN fixtures USING (league_id) WHERE {_TRAINING_FILTER}"""

EXPECTED_GOALS = f"""
WITH {_build_rates_ctes("posterior", "kickoff_utc >= cutoff")}
SELECT fit_id, match_id, count(*) AS n_samples, avg(lh) AS lambda_home, avg(la) AS lambda_away,
       stddev_pop(lh) AS sd_home, stddev_pop(la) AS sd_away
FROM rates GROUP BY ALL"""

POSTERIOR_OUTCOME_PROBS = f"""
WITH {_build_rates_ctes("posterior", "kickoff_utc >= cutoff", thinned=True)}
SELECT fit_id, match_id, count(*) // 121 AS n_samples,
       {", ".join(f"sum(p) FILTER ({predicate}) / n_samples AS {market}" for market, predicate in MARKET_CELLS.items())}
FROM {_GRID} GROUP BY 1, 2"""

POSTERIOR_SCORELINE_GRID = f"""
WITH {_build_rates_ctes("posterior", "kickoff_utc >= cutoff", thinned=True)}
SELECT fit_id, match_id, i AS home_goals, j AS away_goals, avg(p) AS p FROM {_GRID} GROUP BY ALL"""

LOW_SCORE_CORRECTION = f"""
WITH {_build_rates_ctes("posterior", f"{_TRAINING_FILTER} AND home_goals <= 1 AND away_goals <= 1")}
SELECT fit_id, home_goals || '-' || away_goals AS scoreline, count(DISTINCT match_id) AS n_matches, count(*) AS n_pairs,
       count(*) FILTER (tau < 1e-6) AS n_floored, avg(greatest(tau, 1e-6)) AS mean_tau,
       min(greatest(tau, 1e-6)) AS min_tau
FROM (SELECT *, {tau("home_goals", "away_goals")} AS tau FROM rates) GROUP BY ALL"""

WEIGHTED_LOGLIK = f"""
WITH {_build_rates_ctes("posterior", _TRAINING_FILTER)},
terms AS (
    SELECT {_SAMPLE_KEYS}, weight * (home_goals * ln(lh) - lh - lgamma(home_goals + 1) + away_goals * ln(la) - la
        - lgamma(away_goals + 1) + ln(greatest({tau("home_goals", "away_goals")}, 1e-6))) AS term
    FROM rates
)
SELECT {_SAMPLE_KEYS}, count(term) AS n_matches, coalesce(sum(term), 0) AS loglik
FROM fits JOIN fit_draws USING (fit_id) LEFT JOIN terms USING ({_SAMPLE_KEYS}) WHERE kind = 'posterior' GROUP BY ALL"""

STRENGTH_SUMMARY = f"""
WITH sorted AS (
    SELECT fit_id, team_id, param, list(value ORDER BY value) AS v, avg(value) AS mean, count(*) AS n,
           94 * n // 100 AS m
    FROM (SELECT *, unnest(['att', 'def']) AS param, unnest([attack, defence]) AS value FROM team_draws)
    JOIN fits USING (fit_id) WHERE kind = 'posterior' GROUP BY 1, 2, 3
),
narrowest AS (
    SELECT *, list_min(list_transform(range(1, n - m + 1), lambda i: [v[i + m] - v[i], v[i], v[i + m]])) AS best,
           best[2] AS hdi_low, best[3] AS hdi_high
    FROM sorted
)
SELECT fit_id, team_id, n AS n_samples,
       {", ".join(f"max({stat}) FILTER (param = '{param}') AS {param}_{stat}"
                  for param in ("att", "def") for stat in ("mean", "hdi_low", "hdi_high"))}
FROM narrowest GROUP BY ALL"""

SCORELINE_CHECK = f"""
WITH {RESULTS}, {_build_rates_ctes("posterior", _TRAINING_FILTER, thinned=True)},
cells AS (
    SELECT fit_id, match_id, list_transform(range(11), lambda i: list_transform(range(11), lambda j:
               pow(lh, i) / gamma(i + 1) * pow(la, j) / gamma(j + 1) * greatest({tau("i", "j")}, 1e-6))) AS masses
    FROM rates
),
checked AS (
    SELECT fit_id, match_id, unnest(['0-0', '1-0', '1-1', '2-1']) AS scoreline,
           unnest([masses[1][1], masses[2][1], masses[2][2], masses[3][2]]) / list_sum(flatten(masses)) AS p
    FROM cells
)
SELECT fit_id, scoreline, count(DISTINCT match_id) AS n_matches, avg(p) AS predicted,
       count(DISTINCT match_id) FILTER (home_goals || '-' || away_goals = scoreline) / n_matches AS observed
FROM checked JOIN played USING (match_id) GROUP BY 1, 2"""

GOAL_RATE_CHECK = f"""
WITH {_build_rates_ctes("prior", _TRAINING_FILTER)}
SELECT fit_id, count(DISTINCT (chain_no, draw_no)) AS n_draws, count(DISTINCT match_id) AS n_matches,
       avg(lh + la) AS mean_goals_per_match,
       avg(1 - exp(-lh - la) * list_sum(list_transform(range(6), lambda i: pow(lh, i) / gamma(i + 1)))
                             * list_sum(list_transform(range(6), lambda j: pow(la, j) / gamma(j + 1)))) AS p_six_plus,
       mean_goals_per_match BETWEEN 2 AND 4 AS plausible
FROM rates GROUP BY 1"""

DEFENCE_SIGN_CHECK = f"""
WITH conceded AS (
    SELECT fit_id, team_id, sum(ga) / count(*) AS x FROM fits JOIN {unpivot_sides("fixtures")} USING (league_id)
    WHERE {_TRAINING_FILTER} GROUP BY ALL
),
ranks AS (
    SELECT fit_id, rank() OVER (PARTITION BY fit_id ORDER BY x) + count(*) OVER (PARTITION BY fit_id, x) / 2 AS x,
           rank() OVER (PARTITION BY fit_id ORDER BY y) + count(*) OVER (PARTITION BY fit_id, y) / 2 AS y
    FROM conceded JOIN (SELECT fit_id, team_id, favg(defence) AS y FROM team_draws GROUP BY ALL) USING (fit_id, team_id)
)
SELECT fit_id, count(x) AS n_teams, nullif(corr(x, y), 'NaN') AS spearman, coalesce(spearman < -1e-12, false) AS passed
FROM fits LEFT JOIN ranks USING (fit_id) WHERE kind = 'posterior' GROUP BY 1"""

CHAIN_HEALTH = """
SELECT fit_id, chain_no, count(*) AS n_draws, count(*) FILTER (diverging) AS n_divergent,
       CASE WHEN count(energy) = count(*) AND count(DISTINCT energy) > 1 THEN avg(move * move) / var_samp(energy) END
           AS bfmi
FROM (SELECT *, energy - lag(energy) OVER (PARTITION BY fit_id, chain_no ORDER BY draw_no) AS move FROM fit_draws)
JOIN fits USING (fit_id) WHERE kind = 'posterior' GROUP BY ALL"""
