"""Brute-force DuckDB reference implementations of the corpus queries."""

from string import ascii_lowercase, ascii_uppercase

_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _split_words_sql(table: str, id_column: str, word_pattern: str) -> str:
    """Build SQL that splits each text into ``words``, keyed by ``row_no`` since ids may repeat."""
    lowered = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
    words = f"regexp_extract_all({lowered}, '{word_pattern}')"
    return f"SELECT row_number() OVER () AS row_no, {id_column}, {words} AS words FROM {table}"


def _ngrams_sql(words_table: str, width: int) -> str:
    """Build SQL for the n-gram (``run``) of up to ``width`` words at each position (``place``).

    ``is_window`` flags full-width n-grams, or the first n-gram of a text shorter than ``width``.
    """
    return f"""
    SELECT row_no, place, place <= greatest(n_words - {width - 1}, 1) AS is_window,
        list(word) OVER (
            PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING
        ) AS run
    FROM (
        SELECT row_no, len(words) AS n_words, unnest(words) AS word,
            generate_subscripts(words, 1) AS place
        FROM {words_table})"""


NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE texts AS MATERIALIZED ({_split_words_sql("documents", "doc_id", _NON_WHITESPACE_PATTERN)}),
shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, array_to_string(run, ' ') AS shingle
    FROM ({_ngrams_sql("texts", 4)}) WHERE is_window),
sized AS (SELECT *, count(*) OVER (PARTITION BY row_no) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.row_no, b.row_no AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.row_no <> b.row_no
    GROUP BY a.row_no, b.row_no, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached AS (
    SELECT row_no, doc_id FROM texts
    UNION SELECT other, doc_id FROM reached JOIN links USING (row_no))
SELECT doc_id,
    (SELECT count(*) FROM shingles s WHERE s.row_no = t.row_no) AS n_shingles,
    (SELECT min(r.doc_id) FROM reached r WHERE r.row_no = t.row_no) AS component_id,
    (SELECT count(*) FROM links l WHERE l.row_no = t.row_no) AS n_links
FROM texts t
"""

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS MATERIALIZED ({_split_words_sql("documents", "doc_id", _ALPHANUMERIC_WORD_PATTERN)}),
items AS MATERIALIZED ({_split_words_sql("benchmark", "item_id", _ALPHANUMERIC_WORD_PATTERN)}),
phrases AS (
    SELECT CAST(item_id AS VARCHAR) AS item, len(run) AS size, array_to_string(run, ' ') AS phrase
    FROM ({_ngrams_sql("items", 10)}) JOIN items USING (row_no) WHERE is_window),
passages AS (
    SELECT row_no, place, size, array_to_string(run[1:size], ' ') AS phrase
    FROM ({_ngrams_sql("texts", 10)}) JOIN (SELECT DISTINCT size FROM phrases) ON size <= len(run)),
hits AS (
    SELECT row_no, item, unnest(range(place, place + size)) AS place
    FROM passages JOIN phrases USING (size, phrase)),
found AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listing
    FROM hits GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listing, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (row_no)
"""
