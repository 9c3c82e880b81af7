"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

PLAYED = """
played AS (
    SELECT *, CASE WHEN home_goals > away_goals THEN 0 WHEN home_goals = away_goals THEN 1 ELSE 2 END AS outcome
    FROM {source} WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL
)"""
RESULTS = PLAYED.format(source="fixtures")

PROBS_IN_RANGE = (
    "p_home BETWEEN 0 AND 1 AND p_draw BETWEEN 0 AND 1 AND p_away BETWEEN 0 AND 1"
)
IS_VARIANT = "model_variant IN ('bayes', 'xgb', 'blend', 'market')"
IS_QUOTED = " AND ".join(
    f"odds_{side} > 1 AND isfinite(odds_{side})" for side in ("home", "draw", "away")
)
OVERROUND = "(1 / odds_home + 1 / odds_draw + 1 / odds_away)"
IMPLIED = tuple(f"(1 / odds_{side} / {OVERROUND})" for side in ("home", "draw", "away"))
STANDINGS_ORDER = "ORDER BY points DESC, goal_difference DESC, goals_for DESC, team_id"

FINAL_FORECASTS = f"""
final AS (
    SELECT p.* FROM predictions p JOIN fixtures f USING (match_id)
    WHERE {IS_VARIANT} AND {PROBS_IN_RANGE} AND created_at < kickoff_utc
    QUALIFY row_number() OVER (PARTITION BY match_id, model_variant ORDER BY created_at DESC, prediction_id DESC) = 1
)"""

KICKOFF_VERDICTS = """
verdicts AS (
    SELECT p.*, epoch_us(kickoff_utc) - epoch_us(created_at) AS lead_micros,
           CASE WHEN f.match_id IS NULL THEN 'unknown_match' WHEN created_at IS NULL THEN 'no_time'
                WHEN created_at >= kickoff_utc THEN 'late' ELSE 'accepted' END AS verdict
    FROM (SELECT DISTINCT * FROM predictions) p LEFT JOIN fixtures f ON p.match_id = f.match_id
)"""

DECIDING_MESSAGES = """
deciding AS (
    SELECT * REPLACE (lower(status) AS status),
           CASE WHEN lower(status) = 'finished' THEN score.home END AS home_goals,
           CASE WHEN lower(status) = 'finished' THEN score.away END AS away_goals
    FROM result_feed
    WHERE match_id IS NOT NULL AND updated_at IS NOT NULL
      AND (lower(status) = 'scheduled' OR lower(status) = 'finished' AND score.home + score.away IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC, message_id DESC) = 1
)"""


def unpivot_sides(matches: str) -> str:
    """Return a subquery that unpivots ``matches`` into one row per team per match."""
    return f"""(
    SELECT *, CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 WHEN gf < ga THEN 0 END AS pts FROM (
        SELECT *, 'home' AS side, home_team_id AS team_id, away_team_id AS opponent_id,
               home_goals AS gf, away_goals AS ga FROM {matches}
        UNION ALL SELECT *, 'away', away_team_id, home_team_id, away_goals, home_goals FROM {matches}))"""


def rps(p_home: str = "p_home", p_draw: str = "p_draw") -> str:
    """Return the SQL expression for the ranked probability score against ``outcome``."""
    return f"((pow({p_home} - (outcome = 0)::INT, 2) + pow({p_home} + {p_draw} - (outcome <= 1)::INT, 2)) / 2)"


SCORES = f"""{rps()} AS rps,
    CASE WHEN outcome IS NOT NULL
         THEN -ln(least(greatest([p_home, p_draw, p_away][outcome + 1], 1e-15), 1 - 1e-15)) END AS log_loss,
    pow(p_home - (outcome = 0)::INT, 2) + pow(p_draw - (outcome = 1)::INT, 2)
        + pow(p_away - (outcome = 2)::INT, 2) AS brier"""
MEAN_SCORES = "avg(rps) AS rps, avg(log_loss) AS log_loss, avg(brier) AS brier"


def tau(home: str, away: str) -> str:
    """Return the SQL expression for the unclamped Dixon-Coles low-score correction from ``lh``, ``la`` and ``rho``."""
    return f"""(CASE WHEN {home} = 0 AND {away} = 0 THEN 1 - lh * la * rho
        WHEN {home} = 0 AND {away} = 1 THEN 1 + lh * rho
        WHEN {home} = 1 AND {away} = 0 THEN 1 + la * rho WHEN {home} = 1 AND {away} = 1 THEN 1 - rho ELSE 1 END)"""


def grid(rates: str, keys: str, correction: str) -> str:
    """Return a subquery with the normalised 11x11 scoreline grid ``(i, j, p)`` for each row of ``rates``."""
    return f"""(
    SELECT *, mass / nullif(sum(mass) OVER (PARTITION BY {keys}), 0) AS p FROM (
        SELECT {keys}, i, j, exp(-lh) * pow(lh, i) / gamma(i + 1) * exp(-la) * pow(la, j) / gamma(j + 1) * {correction}
            AS mass
        FROM (SELECT *, unnest(range(11))::INT AS j FROM (SELECT *, unnest(range(11))::INT AS i FROM {rates}))))"""


MARKET_CELLS = {
    "p_home": "i > j",
    "p_draw": "i = j",
    "p_away": "i < j",
    "p_over_2_5": "i + j > 2",
    "p_btts": "i > 0 AND j > 0",
    "p_home_cs": "j = 0",
    "p_away_cs": "i = 0",
}
