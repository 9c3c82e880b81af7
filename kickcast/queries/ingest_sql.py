"""DuckDB reference SQL for the ingestion queries."""

from kickcast.queries.common_sql import DECIDING_MESSAGES, RESULTS

ODDS_PREFIXES = "['AvgC', 'B365C', 'MaxC', 'Avg', 'B365', 'BbAv']"


def field(name: str) -> str:
    """Return SQL that looks up a CSV field by header ``name`` (an SQL expression), giving null if empty or absent."""
    return f"nullif(fields[list_position(header, {name})], '')"


def odds_columns(prefix: str) -> str:
    """Return SQL that selects the home, draw and away odds for header ``prefix`` (an SQL expression)."""
    return ", ".join(
        f"""nullif(try_cast({field(f"{prefix} || '{side[0].upper()}'")} AS DOUBLE), 'NaN') AS odds_{side}"""
        for side in ("home", "draw", "away")
    )


def _parse_int(name: str) -> str:
    as_double = f"try_cast({field(repr(name))} AS DOUBLE)"
    return f"CASE WHEN {as_double} = floor({as_double}) THEN try_cast({as_double} AS INT) END"


SEASON_LINES = rf"""
bodies AS (
    SELECT *, try(decode(file_bytes)) IS NOT NULL AS is_utf8, regexp_replace(hex(file_bytes), '^EFBBBF', '') AS body
    FROM season_files
),
valid_files AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY league_id, season ORDER BY landed_at DESC, file_id DESC) = 1 AS is_chosen,
           CASE WHEN is_utf8 THEN try(decode(unhex(body))) ELSE array_to_string(
               list_transform(regexp_extract_all(body, '..'), lambda pair: chr(('0x' || pair)::INT)), '') END AS content
    FROM bodies WHERE regexp_matches(body, '^(09|0A|0B|0C|0D|20)*' || hex('Div,'))
),
all_lines AS MATERIALIZED (
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda raw: CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END) AS fields
    FROM (SELECT file_id, league_id, season, is_chosen, unnest(texts) AS line_text,
                 generate_subscripts(texts, 1)::INT AS line_no
          FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS texts FROM valid_files))
    WHERE regexp_matches(line_text, '\S')
),
headers AS (
    SELECT *, list_filter({ODDS_PREFIXES}, lambda p: list_has_all(header, [p || 'H', p || 'D', p || 'A'])) AS prefixes
    FROM (SELECT file_id, min(line_no) AS header_no, arg_min(fields, line_no) AS header FROM all_lines GROUP BY 1)
),
typed_lines AS (
    SELECT *, {field("'HomeTeam'")} AS home_team, {field("'AwayTeam'")} AS away_team,
           {_parse_int("FTHG")} AS home_goals, {_parse_int("FTAG")} AS away_goals,
           try_strptime({field("'Date'")}, ['%d/%m/%y', '%d/%m/%Y'])::DATE AS match_date,
           CASE sign(home_goals - away_goals) WHEN 1 THEN 'H' WHEN 0 THEN 'D' ELSE 'A' END AS true_result,
           CASE WHEN 'FTR' IN header THEN {field("'FTR'")} ELSE true_result END AS result
    FROM all_lines JOIN headers USING (file_id) WHERE line_no > header_no
),
match_lines AS (
    SELECT *, {odds_columns("prefixes[1]")} FROM typed_lines
    WHERE len(fields) <= len(header) AND home_goals + away_goals IS NOT NULL
)"""

XG_RESULTS = f"""{RESULTS},
xg_names AS (SELECT league_id, lower(trim(xg_name)) AS name, min(team_id) AS id
    FROM teams GROUP BY ALL HAVING count(*) = 1),
xg_resolved AS (
    SELECT r.*, h.id AS home_id, a.id AS away_id FROM xg_reports r
    JOIN xg_names h ON h.league_id = r.league_id AND h.name = lower(trim(home_team))
    JOIN xg_names a ON a.league_id = r.league_id AND a.name = lower(trim(away_team))
    WHERE isfinite(home_xg) AND isfinite(away_xg) AND home_xg >= 0 AND away_xg >= 0
),
xg_results AS (
    SELECT p.*, report_id, home_xg, away_xg FROM played p LEFT JOIN xg_resolved r
      ON r.league_id = p.league_id AND home_id = home_team_id AND away_id = away_team_id
          AND match_date = kickoff_utc::DATE
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC, report_id DESC) = 1
)"""

LOAD_MATCH_HISTORY = f"""
WITH {SEASON_LINES}
SELECT league_id, row_number() OVER (PARTITION BY league_id ORDER BY match_date NULLS LAST, season, line_no) - 1
    AS match_no,
       season, match_date, home_team, away_team, home_goals, away_goals, result, odds_home, odds_draw, odds_away
FROM match_lines WHERE is_chosen"""

REFRESH_SEASON_CACHE = f"""
WITH {SEASON_LINES},
loads AS (
    SELECT league_id, season, arg_max(file_id, (landed_at, file_id)) AS newest,
           arg_max(file_id, (landed_at, file_id)) FILTER (landed_at < '2026-01-01') AS earlier,
           CASE WHEN earlier IS NULL THEN 'new' WHEN season = '2018-19' THEN 'refreshed' ELSE 'cached' END AS origin
    FROM valid_files GROUP BY league_id, season
),
held AS (SELECT *, CASE WHEN origin = 'cached' THEN earlier ELSE newest END AS file_id FROM loads)
SELECT h.league_id, h.season, file_id, count(line_no) AS n_matches,
       coalesce(sum(home_goals + away_goals), 0)::BIGINT AS total_goals, origin
FROM held h LEFT JOIN match_lines USING (file_id) GROUP BY ALL"""

SEASON_MANIFEST = """
WITH labels AS (
    SELECT league_id, division, season, count(file_id) AS n_files, string_split(season, '-') AS halves
    FROM (SELECT league_id, division, season, file_id FROM season_files
          UNION ALL SELECT league_id, division, unnest(['2015-16', '2016-17', '2017-18', '2018-19', '2019-20']), NULL
          FROM season_files)
    GROUP BY league_id, division, season
),
coded AS (
    SELECT *, right(halves[1], 2) || right(halves[2], 2) AS digits,
           CASE WHEN len(halves) = 2 AND regexp_full_match(digits, '[0-9]{4}') THEN digits END AS season_code
    FROM labels
)
SELECT league_id, division, season, season_code, season_code || '_' || division || '.csv' AS raw_name,
       'fd_' || season_code || '.parquet' AS cache_name, n_files,
       CASE WHEN season_code IS NULL THEN 'bad_label' WHEN n_files = 0 THEN 'missing' ELSE 'landed' END AS state
FROM coded"""

SOURCE_AUDIT = f"""
WITH {SEASON_LINES}
SELECT f.file_id, f.league_id, f.season, coalesce(octet_length(f.file_bytes), 0) AS n_bytes,
       v.file_id IS NOT NULL AS is_valid, CASE is_utf8 WHEN true THEN 'utf-8' WHEN false THEN 'latin-1' END AS encoding,
       len(header)::INT AS n_columns, prefixes[1] AS odds_prefix, coalesce(is_chosen, false) AS is_chosen
FROM season_files f LEFT JOIN valid_files v ON f.file_id = v.file_id LEFT JOIN headers h ON f.file_id = h.file_id"""

SEASON_LINE_FAULTS = f"""
WITH {SEASON_LINES}
SELECT * FROM (
    SELECT file_id, line_no,
           CASE WHEN len(fields) > len(header) THEN 'too_many_fields'
                WHEN {field("'FTHG'")} IS NULL OR {field("'FTAG'")} IS NULL THEN 'unplayed'
                WHEN home_goals IS NULL OR away_goals IS NULL THEN 'bad_goals'
                WHEN match_date IS NULL THEN 'bad_date'
                WHEN home_team IS NULL OR away_team IS NULL THEN 'no_team'
                WHEN result <> true_result THEN 'wrong_result'
                WHEN row_number() OVER (PARTITION BY file_id, line_text ORDER BY line_no) > 1 THEN 'repeated' END
                    AS fault,
           line_text
    FROM typed_lines
) WHERE fault IS NOT NULL"""

RECONCILE_TEAMS = f"""
WITH {SEASON_LINES},
mentions AS (
    SELECT source, league_id, spelling, count(*) AS n_mentions FROM (
        SELECT 'csv' AS source, league_id, unnest([home_team, away_team]) AS spelling FROM match_lines WHERE is_chosen
        UNION ALL SELECT 'xg', league_id, unnest([home_team, away_team]) FROM (SELECT DISTINCT * FROM xg_reports)
        UNION ALL SELECT 'feed', league_id, unnest([home_team, away_team]) FROM (SELECT DISTINCT * FROM result_feed)
    ) WHERE league_id IS NOT NULL AND spelling IS NOT NULL GROUP BY ALL
)
SELECT m.*, CASE count(team_id) WHEN 0 THEN 'unknown' WHEN 1 THEN 'resolved' ELSE 'ambiguous' END AS state,
       CASE WHEN count(team_id) = 1 THEN min(team_id) END AS team_id
FROM mentions m LEFT JOIN teams t ON m.league_id = t.league_id
 AND lower(trim(spelling)) = lower(trim(CASE source WHEN 'csv' THEN csv_name WHEN 'xg' THEN xg_name ELSE team_name END))
GROUP BY ALL"""

MERGE_LIVE_RESULTS = f"""
WITH {DECIDING_MESSAGES},
names AS (SELECT league_id, lower(trim(team_name)) AS name, min(team_id) AS id
    FROM teams GROUP BY ALL HAVING count(*) = 1)
SELECT match_id, league_id, season, gameweek, kickoff_utc, home_team_id, away_team_id, home_goals, away_goals, status,
       'unchanged' AS change
FROM fixtures ANTI JOIN deciding USING (match_id)
UNION ALL
SELECT match_id, f.league_id, f.season, f.gameweek, coalesce(d.kickoff_utc, f.kickoff_utc), home_team_id, away_team_id,
       d.home_goals, d.away_goals, d.status,
       CASE WHEN d.status <> f.status OR d.kickoff_utc <> f.kickoff_utc OR d.home_goals IS DISTINCT FROM f.home_goals
              OR d.away_goals IS DISTINCT FROM f.away_goals THEN 'updated' ELSE 'unchanged' END
FROM fixtures f JOIN deciding d USING (match_id)
UNION ALL
SELECT match_id, d.league_id, season, gameweek, kickoff_utc, h.id, a.id, home_goals, away_goals, status, 'inserted'
FROM deciding d ANTI JOIN fixtures USING (match_id)
JOIN names h ON h.league_id = d.league_id AND h.name = lower(trim(home_team))
JOIN names a ON a.league_id = d.league_id AND a.name = lower(trim(away_team))
WHERE season IS NOT NULL AND gameweek IS NOT NULL AND kickoff_utc IS NOT NULL"""

INGEST_XG_REPORTS = f"""
WITH {XG_RESULTS}
SELECT match_id, league_id, home_team_id, away_team_id, report_id, home_xg, away_xg FROM xg_results"""
