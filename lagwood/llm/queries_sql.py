"""DuckDB reference queries for the corpus reports that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase


def _ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _words(pattern: str) -> str:
    return f"regexp_extract_all({_ascii_lower_sql("coalesce(text, '')")}, '{pattern}')"


_SPACED_WORDS = _words(r"[^\x20\x09-\x0D]+")
_PLAIN_WORDS = _words(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LINE_KEY = _ascii_lower_sql(
    r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
)

SIMILARITY_REPORT_SQL = f"""
WITH RECURSIVE
words AS (SELECT doc_id, {_SPACED_WORDS} AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(w) - 2, 2)), lambda i: array_to_string(w[i:i + 3], ' ')
    )) AS shingle
    FROM words WHERE len(w) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
),
overlap AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id
    GROUP BY 1, 2
),
links AS (
    SELECT a, b FROM overlap o JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * o.n >= 85 * (x.n + y.n - o.n)
),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles,
    (SELECT min(other) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE a = sizes.doc_id) AS n_links
FROM sizes
"""

CONTAMINATION_REPORT_SQL = f"""
WITH
words AS (SELECT doc_id, {_PLAIN_WORDS} AS w FROM documents),
items AS (SELECT item_id, {_PLAIN_WORDS} AS w, least(len(w), 13) AS n FROM benchmark),
windows AS (
    SELECT DISTINCT item_id, n, unnest(
        list_transform(range(1, len(w) - n + 2), lambda i: array_to_string(w[i:i + n - 1], ' '))
    ) AS phrase
    FROM items WHERE n > 0
),
phrases AS (
    SELECT doc_id, unnest(range(1, len(w) - n + 2)) AS first_word, unnest(
        list_transform(range(1, len(w) - n + 2), lambda i: array_to_string(w[i:i + n - 1], ' '))
    ) AS phrase
    FROM words JOIN (SELECT DISTINCT n FROM windows) ON n <= len(w)
),
hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first_word, first_word + n)) AS word
    FROM phrases JOIN windows USING (phrase)
),
counted AS (
    SELECT doc_id, any_value(n_words) AS n_words, count(DISTINCT word) AS n_hit,
        count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256
    FROM (SELECT doc_id, len(w) AS n_words FROM words) LEFT JOIN hit_words USING (doc_id)
    GROUP BY doc_id
)
SELECT *, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated FROM counted
"""

LINE_DEDUP_REPORT_SQL = f"""
WITH
texts AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS line_no FROM texts),
keyed AS (SELECT *, {_LINE_KEY} AS line_key FROM lines),
repeated AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 40
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5
),
judged AS (
    SELECT *, coalesce(doc_id <> keeper, false) AS dropped
    FROM keyed LEFT JOIN repeated USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""
