"""Brute-force DuckDB reference implementations of the ``queries`` that SQL can express."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD = r"'[^\x20\x09-\x0D]+'"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"


def _windows_sql(size: int | str, count_expr: str) -> str:
    return f"[array_to_string(w[i + 1 : i + {size}], ' ') FOR i IN range({count_expr})]"


NEAR_DUPLICATES = f"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all({_LOWER}, {_WORD}) AS w FROM documents),
sets AS MATERIALIZED (
    SELECT doc_id,
           list_distinct({_windows_sql(5, "greatest(len(w) - 4, least(len(w), 1))")}) AS shingles
    FROM words
),
members AS (SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))
),
reached AS (
    SELECT doc_id AS origin, doc_id FROM sets
    UNION
    SELECT origin, other FROM reached JOIN links USING (doc_id)
)
SELECT origin AS doc_id, any_value(len(shingles)) AS n_shingles,
       min(reached.doc_id) AS component_id, origin = component_id AS kept
FROM reached JOIN sets ON origin = sets.doc_id GROUP BY origin
"""

REPEATED_BYTES = """
WITH texts AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits FROM documents),
windows AS (
    SELECT doc_id, start, md5_number(substring(digits, 2 * start + 1, 800)) AS content
    FROM (SELECT *, unnest(range(strlen(digits) // 2 - 399)) AS start FROM texts)
),
repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1),
gaps AS (
    SELECT *, lag(start + 400) OVER (PARTITION BY doc_id ORDER BY start) AS resume FROM repeated
),
cuts AS (
    SELECT doc_id, max(start) + 400 AS tail,
           list([coalesce(resume, 0), start] ORDER BY start)
               FILTER (resume IS NULL OR resume < start) AS pieces
    FROM gaps GROUP BY doc_id
),
rests AS (
    SELECT *, concat(array_to_string([digits[2 * p[1] + 1 : 2 * p[2]] FOR p IN pieces], ''),
                     digits[2 * coalesce(tail, 0) + 1 :]) AS rest
    FROM texts LEFT JOIN cuts USING (doc_id)
)
SELECT doc_id, strlen(digits) // 2 AS n_bytes, n_bytes - strlen(rest) // 2 AS n_removed,
       coalesce(len(pieces), 0) AS n_spans, sha256(unhex(rest)) AS kept_sha256
FROM rests
"""

REPEATED_PASSAGES = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD}) AS w FROM documents),
words AS (
    SELECT doc_id, unnest(range(len(w))) AS place, unnest(w) AS word,
           unnest({_windows_sql(50, "len(w) - 49")}) AS content
    FROM texts
),
opened AS (
    SELECT *, content IS NOT NULL AND min(doc_id) OVER (PARTITION BY content) < doc_id AS repeats
    FROM words
),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM opened
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_PLAIN_WORDS} AS w FROM documents),
tested AS (
    SELECT item_id::varchar AS item, n,
           unnest({_windows_sql("n", "len(w) - n + 1")}) AS content
    FROM (SELECT item_id, {_PLAIN_WORDS} AS w, least(len(w), 13) AS n FROM benchmark) WHERE n > 0
),
windows AS (
    SELECT doc_id, unnest(range(len(w) - n + 1)) AS start,
           unnest({_windows_sql("n", "len(w) - n + 1")}) AS content
    FROM (SELECT *, unnest((SELECT list(DISTINCT n) FROM tested)) AS n FROM texts)
),
hits AS (
    SELECT doc_id, item, unnest(range(start, start + n)) AS place
    FROM windows JOIN tested USING (content)
)
SELECT doc_id, any_value(len(w)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""
