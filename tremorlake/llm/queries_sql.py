"""DuckDB SQL versions of the exact queries in `queries.py`, used as an independent reference in tests."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NON_SPACE = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

LINE_DEDUP = f"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines, string_split({_LOWER}, chr(10)) AS lowered
    FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place,
           trim(unnest(lowered), concat(' ', chr(9), chr(11), chr(12), chr(13))) AS key
    FROM split
), common AS (
    SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT doc_id, place, line, coalesce(doc_id < keeper, false) AS dropped FROM lines LEFT JOIN common USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

DECONTAMINATION = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER}, {_ALPHANUMERIC}) AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, regexp_extract_all({_LOWER}, {_ALPHANUMERIC}) AS words, least(len(words), 10) width
    FROM benchmark WHERE width > 0
), item_windows AS (
    SELECT item, unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) run
    FROM items
), windows AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM texts, (SELECT DISTINCT width FROM items)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS found
    FROM (SELECT doc_id, item, unnest(range(place, place + width)) AS word FROM windows JOIN item_windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
       sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256, found IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

NEAR_DEDUP = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER}, {_NON_SPACE}) AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), meetings AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM meetings JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n + b.n - common)
), reached(doc_id, reaches) AS (
    SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, other FROM reached JOIN links ON one = reaches
)
SELECT doc_id, n AS n_shingles, min(reaches) AS component_id, doc_id = min(reaches) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

SUBSTRING_DEDUP = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_NON_SPACE}) AS words FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM texts
), windows AS (
    SELECT *, CASE WHEN place + 49 <= n THEN string_agg(word, ' ') OVER ahead END AS run FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT doc_id, place, word, bool_or(coalesce(earliest < doc_id, false)) OVER behind AS removed
    FROM windows LEFT JOIN (SELECT run, min(doc_id) AS earliest FROM windows GROUP BY run) USING (run)
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
