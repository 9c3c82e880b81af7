"""DuckDB SQL reference implementations of the exact corpus queries, written from their definitions without indexes."""

from string import ascii_lowercase, ascii_uppercase

_TEXT = "coalesce(text, '')"
_LOWERED = f"translate({_TEXT}, '{ascii_uppercase}', '{ascii_lowercase}')"
_NOT_WHITE_SPACE = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words_cte(text_expr: str, pattern: str) -> str:
    """Build the CTEs ``texts``, with ``n_words``, and ``words``, with one row per zero-based position ``place``."""
    return f"""
texts AS (SELECT doc_id, regexp_extract_all({text_expr}, '{pattern}') AS listed, len(listed) AS n_words FROM documents),
words AS (SELECT doc_id, n_words, unnest(listed) AS word, unnest(range(n_words)) AS place FROM texts)"""


def _ngram_sql(width: int) -> str:
    """Build a window expression for the n-gram of up to ``width`` words starting at the current row."""
    window_spec = f"PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING"
    return f"string_agg(word, ' ') OVER ({window_spec})"


NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE {_words_cte(_LOWERED, _NOT_WHITE_SPACE)},
shingles AS (SELECT DISTINCT doc_id, {_ngram_sql(5)} AS shingle FROM words QUALIFY place <= greatest(n_words - 5, 0)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM sizes
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (doc_id) WHERE origin < other_id
)
SELECT doc_id, n_shingles, min(origin) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""

SUBSTRING_DEDUP = f"""
WITH {_words_cte(_TEXT, _NOT_WHITE_SPACE)},
runs AS (SELECT *, {_ngram_sql(35)} AS run FROM words),
starts AS (SELECT * EXCLUDE (run), place + 35 <= n_words AND count(*) OVER (PARTITION BY run) > 1 AS repeats FROM runs),
judged AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS goes FROM starts)
SELECT doc_id, n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id, n_words)
GROUP BY doc_id, n_words"""

# Covers only the licence scan columns that depend solely on the three base phrases.
LICENSE_BASE_PHRASES = f"""
WITH {_words_cte(_LOWERED, _ALPHANUMERIC)},
phrases(phrase, label) AS (
    VALUES ('mit license ', 'mit'), ('apache license ', 'apache'), ('general public license ', 'gpl')
),
places AS (FROM (SELECT doc_id, place, {_ngram_sql(3)} || ' ' AS run FROM words) JOIN phrases ON starts_with(run, phrase))
SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words"""

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array({_LOWERED}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS listed
    FROM documents
),
windows AS (SELECT lang, unnest([listed[place:place + 4] FOR place IN range(1, len(listed) + 1)]) AS run FROM pieces),
counts AS MATERIALIZED (
    SELECT lang, words, count(*) AS f
    FROM (SELECT lang, unnest([run[:size] FOR size IN range(1, len(run) + 1)]) AS words FROM windows)
    GROUP BY ALL HAVING f >= 100
),
totals AS (SELECT lang, count(*) AS n FROM windows GROUP BY lang),
phrases AS (SELECT lang, words, array_to_string(words, ' ') AS phrase, f AS a FROM counts WHERE len(words) > 1),
cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM phrases p
    WHERE NOT EXISTS (
        FROM phrases longer
        WHERE longer.lang = p.lang AND len(longer.words) > len(p.words) AND longer.a >= p.a
          AND contains(' ' || longer.phrase || ' ', ' ' || p.phrase || ' ')
    )
),
scored AS (
    SELECT c.lang, phrase, a, head.f AS l, tail.f AS r, n, (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts c JOIN totals USING (lang)
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE (lang)
FROM scored QUALIFY rank <= 2000"""
