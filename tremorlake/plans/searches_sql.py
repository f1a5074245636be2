"""DuckDB reference SQL for the search queries, implemented with a standard inverted index."""

from tremorlake.plans import dashboards_sql
from tremorlake.plans._inputs_sql import (
    INGESTED_CTE,
    MERGED_CTE,
    MONTH,
    WORD,
    date_spine,
    extended_stats,
    search_matches,
    words,
)

_BM25 = """ln(1 + (field_docs - doc_freq + 0.5) / (doc_freq + 0.5))
    * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / mean_length))"""

_SCORE_ORDER = "round(score, 6) DESC"


def _event_texts(events_table: str = "quake_catalog") -> str:
    return f"SELECT id, unnest(['place', 'title']) AS field_name, unnest([place, title]) AS text FROM {events_table}"


def _words_cte(texts_sql: str) -> str:
    return f"""
    all_words AS (
        SELECT id, field_name, generate_subscripts(found, 1)::INT AS word_no, unnest(found) AS term
        FROM (SELECT id, field_name, {words("text")} AS found FROM ({texts_sql})))"""


def _index_cte(texts_sql: str) -> str:
    """Build the `tokens`, `postings` and `vocabulary` CTEs from a query returning (id, field_name, text)."""
    return f"""{_words_cte(texts_sql)},
    tokens AS (SELECT * FROM all_words WHERE term NOT IN (SELECT word FROM stop_words)),
    lengths AS (SELECT id, field_name, count(*) AS dl FROM tokens GROUP BY ALL),
    postings AS (SELECT id, field_name, term, count(*) AS tf, dl FROM tokens NATURAL JOIN lengths GROUP BY ALL),
    vocabulary AS (
        SELECT field_name, term, count(*) AS doc_freq, sum(tf)::BIGINT AS occurrences, field_docs, mean_length
        FROM postings
        NATURAL JOIN (SELECT field_name, count(*) AS field_docs, avg(dl) AS mean_length FROM lengths GROUP BY ALL)
        GROUP BY ALL)"""


INDEX_CTE = _index_cte(_event_texts())

_NGRAMS = """unnest(list_concat(
    list_transform(range(1, length(term) - 1), lambda start: substring(term, start, 3)),
    list_transform(range(1, length(term) - 2), lambda start: substring(term, start, 4))))"""

_NGRAM_INDEX_CTE = f"""{_words_cte(_event_texts())},
grams AS (SELECT id, field_name, {_NGRAMS} AS gram FROM all_words),
gram_vocabulary AS (
    SELECT field_name, gram, count(DISTINCT id) AS doc_freq, count(*) AS occurrences FROM grams GROUP BY ALL)"""


def _query_terms(query: str | None) -> str:
    """Build a (search_id, query_term) subquery for `query`, or for all saved searches if it is None."""
    searches = (
        "saved_searches"
        if query is None
        else f"(SELECT 0 AS search_id, '{query}' AS query_text)"
    )
    return f"(SELECT DISTINCT search_id, unnest({words('query_text')}) AS query_term FROM {searches})"


def match(field: str, query: str | None = None, boost: float = 1) -> str:
    """Build a (search_id, id, score, held) subquery of rows whose field has a query term; `held` lists those terms."""
    return f"""(
    SELECT search_id, id, {boost} * sum({_BM25}) AS score, list(term) AS held
    FROM postings NATURAL JOIN vocabulary JOIN {_query_terms(query)} ON term = query_term
    WHERE field_name = '{field}' GROUP BY ALL)"""


def _fuzzy_expansions(field: str, query: str | None) -> str:
    """Build a subquery of fuzzy expansions for each query term, computing edit distance by brute force."""
    return f"""(
    WITH RECURSIVE alignments(query_term, term, allowed, unmatched, unseen, edits) AS (
        SELECT query_term, term, allowed, query_term, term, 0
        FROM (SELECT *, least(length(query_term) // 3, 2) AS allowed FROM {_query_terms(query)})
        JOIN vocabulary ON field_name = '{field}' AND abs(length(term) - length(query_term)) <= allowed
        WHERE query_term NOT IN (SELECT word FROM stop_words)
        UNION
        SELECT query_term, term, allowed, unmatched[step[1] + 1:], unseen[step[2] + 1:], edits + step[3]
        FROM alignments, unnest([[1, 1, 0], [1, 1, 1], [1, 0, 1], [0, 1, 1], [2, 2, 1]]) steps(step)
        WHERE edits + step[3] <= allowed AND step[1] <= length(unmatched) AND step[2] <= length(unseen)
            AND (step[3] = 1 OR unmatched[1] = unseen[1])
            AND (step[1] < 2 OR unmatched[1] = unseen[2] AND unmatched[2] = unseen[1]))
    SELECT query_term, term, edits, 1 - edits / least(length(query_term), length(term)) AS weight, doc_freq
    FROM (SELECT query_term, term, min(edits) AS edits FROM alignments WHERE unmatched || unseen = '' GROUP BY ALL)
    JOIN vocabulary USING (term) WHERE field_name = '{field}'
    QUALIFY row_number() OVER (PARTITION BY query_term ORDER BY weight DESC, term) <= 50)"""


def _fuzzy_match(field: str, query: str | None = None, boost: float = 1) -> str:
    return f"""(
    SELECT search_id, id, '{field}' AS field_name, {boost} * sum(weight * {_BM25}) AS score, list(DISTINCT term) AS held
    FROM (SELECT * REPLACE (max(doc_freq) OVER (PARTITION BY query_term) AS doc_freq) FROM {_fuzzy_expansions(field, query)})
    JOIN {_query_terms(query)} USING (query_term)
    JOIN (SELECT * EXCLUDE (doc_freq) FROM postings NATURAL JOIN vocabulary WHERE field_name = '{field}') USING (term)
    GROUP BY search_id, id)"""


def _partial_match(query: str | None = None) -> str:
    return f"""(
    WITH lengths AS (
        SELECT id, count(*) AS dl FROM all_words WHERE field_name = 'place' AND length(term) >= 3 GROUP BY id),
    wanted AS (
        SELECT search_id, term, field_name, gram, max(doc_freq) OVER (PARTITION BY term) AS doc_freq
        FROM (SELECT DISTINCT search_id, term, {_NGRAMS} AS gram FROM {_query_terms(query)} asked(search_id, term))
        JOIN gram_vocabulary USING (gram) WHERE field_name = 'place')
    SELECT search_id, id, sum({_BM25}) AS score
    FROM (SELECT search_id, term, doc_freq, id, count(*) AS tf FROM grams NATURAL JOIN wanted GROUP BY ALL)
    JOIN (SELECT *, count(*) OVER () AS field_docs, avg(dl) OVER () AS mean_length FROM lengths) USING (id)
    GROUP BY ALL)"""


def marked(text: str, terms: str) -> str:
    """Build a SQL expression that highlights the `terms` list in `text`, or is NULL if there are no terms."""
    tokens = rf"regexp_extract_all({text}, '{WORD}|[^\pL\pM\pN_]+')"
    highlighted = f"list_transform({tokens}, lambda piece: if(lower(piece) IN {terms}, '<em>' || piece || '</em>', piece))"
    return f"if(len({terms}) > 0, array_to_string({highlighted}, ''), NULL)"


def _multi_match(query: str | None = None) -> str:
    return f"""(
    SELECT search_id, id, in_place.score AS place_score, in_title.score AS title_score,
        greatest(place_score, title_score) AS score, in_place.held AS place_held, in_title.held AS title_held
    FROM {match("place", query, 3)} in_place FULL JOIN {match("title", query, 2)} in_title USING (search_id, id))"""


def _top_hits_per_search(scores_sql: str) -> str:
    return f"""
    SELECT search_id, (row_number() OVER (PARTITION BY search_id ORDER BY {_SCORE_ORDER}, id))::INT AS hit_rank,
        id, score
    FROM {scores_sql} JOIN quake_catalog USING (id) JOIN saved_searches USING (search_id)
    WHERE min_magnitude IS NULL OR magnitude >= min_magnitude QUALIFY hit_rank <= coalesce(max_hits, 10)"""


TEXT_TOKENS = f"WITH {INDEX_CTE} SELECT * FROM tokens"

NGRAM_TOKENS = f"WITH {_NGRAM_INDEX_CTE} SELECT * FROM gram_vocabulary"

TERM_STATS = f"WITH {INDEX_CTE} SELECT * FROM vocabulary"

TERM_STATS_REFRESH = f"""
SELECT refreshed.*, coalesce(former.doc_freq, 0) AS previous_doc_freq
FROM (WITH {MERGED_CTE}, {_index_cte(_event_texts("merged"))} SELECT * FROM vocabulary) refreshed
LEFT JOIN ({TERM_STATS}) former USING (field_name, term)"""

INDEXED_SEARCH = (
    f"WITH {INDEX_CTE} SELECT id, score FROM {match('place', 'Oklahoma Junction')}"
)

MATCH_BM25 = (
    f"WITH {INDEX_CTE} SELECT id, score FROM {match('place', 'Alaska Islands')}"
)

MULTI_MATCH = f"""
WITH {INDEX_CTE} SELECT id, place_score, title_score, score FROM {_multi_match("California quarry blast")}"""

BOOL_QUERY = f"""
WITH {INDEX_CTE}
SELECT id, list_count(optional)::INT AS optional_matched, required + list_sum(optional) AS score
FROM (
    SELECT id, in_place.score AS required,
        [in_title.score, if(magnitude >= 4.5, 2, NULL), if(tsunami = 1, 3, NULL)] AS optional
    FROM quake_catalog JOIN {match("place", "Alaska")} in_place USING (id)
    LEFT JOIN {match("title", "Islands Gulf")} in_title USING (id)
    WHERE magnitude >= 2.5 AND status = 'reviewed')
WHERE optional_matched >= 1"""

FUNCTION_SCORE = f"""
WITH {INDEX_CTE}
SELECT id, hit.score AS text_score, hit.score * sqrt(1.2 * greatest(coalesce(magnitude, 1), 0)::DOUBLE) AS score
FROM {match("place", "Oklahoma")} hit JOIN quake_catalog USING (id)"""

FUZZY_TERMS = f"WITH {INDEX_CTE} SELECT * FROM {_fuzzy_expansions('place', None)}"

FUZZY_MATCH = f"""
WITH {INDEX_CTE} SELECT id, len(held)::INT AS matched_terms, score FROM {_fuzzy_match("place", "Califronia Alsaka")}"""

NGRAM_SEARCH = f"WITH {_NGRAM_INDEX_CTE} SELECT id, score FROM {_partial_match('Alas')}"

DOCUMENT_SEARCH = f"""
WITH {_index_cte("SELECT doc_id AS id, 'text' AS field_name, text FROM documents")}
SELECT (row_number() OVER (ORDER BY {_SCORE_ORDER}, id))::INT AS hit_rank, id AS doc_id, score,
    count(*) OVER () AS total_hits
FROM {match("text", "thing hehely orantion")} QUALIFY hit_rank <= 15"""

RANKED_SEARCH = f"""
WITH {INDEX_CTE},
hits AS (
    SELECT * REPLACE (score + if(magnitude >= 4.5, 2, 0) + if(tsunami = 1, 3, 0) AS score)
    FROM {_multi_match("California")} JOIN quake_catalog USING (id) WHERE magnitude >= 2.5 AND type = 'earthquake')
SELECT (row_number() OVER (ORDER BY {_SCORE_ORDER}, magnitude DESC, id))::INT AS hit_rank,
    id, score, title, magnitude, place, time, depth, tsunami,
    {marked("place", "place_held")} AS place_highlight, {marked("title", "title_held")} AS title_highlight,
    count(*) OVER () AS total_hits
FROM hits QUALIFY hit_rank <= 15"""

FUZZY_SEARCH = f"""
WITH {INDEX_CTE},
clauses AS (
    FROM {_fuzzy_match("place", "California", 2)} UNION ALL FROM {_fuzzy_match("place", "Alaska", 1.5)}
    UNION ALL FROM {_fuzzy_match("place", "Oklahoma")} UNION ALL FROM {_fuzzy_match("title", "seismic earthquake", 1.2)}),
hits AS (
    SELECT id, title, magnitude, place, time, depth, mag_type, sum(score) * sqrt(1.2 * magnitude::DOUBLE) AS score,
        flatten(list(held) FILTER (field_name = 'place')) AS place_held,
        flatten(list(held) FILTER (field_name = 'title')) AS title_held
    FROM clauses JOIN quake_catalog USING (id) WHERE magnitude >= 1.5 GROUP BY 1, 2, 3, 4, 5, 6, 7)
SELECT (row_number() OVER (ORDER BY {_SCORE_ORDER}, id))::INT AS hit_rank,
    id, score, title, magnitude, place, time, depth, mag_type,
    {marked("place", "place_held")} AS place_highlight, {marked("title", "title_held")} AS title_highlight,
    count(*) OVER () AS total_hits
FROM hits QUALIFY hit_rank <= 20"""

_FACET_CTE = f"""{INDEX_CTE},
hits AS (SELECT * FROM quake_catalog JOIN {match("place", "Alaska")} USING (id) WHERE magnitude >= 2)"""

FACET_HITS = f"""
WITH {_FACET_CTE}
SELECT (row_number() OVER (ORDER BY magnitude DESC, id))::INT AS hit_rank,
    id, title, magnitude, place, time, depth, latitude, longitude,
    {marked("place", "held")} AS place_highlight, count(*) OVER () AS total_hits
FROM hits QUALIFY hit_rank <= 50"""

FACET_STATS = (
    f"WITH {_FACET_CTE} SELECT {extended_stats('magnitude', 'magnitudes')} FROM hits"
)

FACET_PLACES = f"""
WITH {_FACET_CTE},
places AS (
    SELECT (row_number() OVER (ORDER BY count(*) DESC, place))::INT AS place_rank, place, count(*) AS events
    FROM hits GROUP BY place)
SELECT *, (sum(if(place_rank > 10, events, 0)) OVER ())::BIGINT AS other_events FROM places QUALIFY place_rank <= 10"""

FACET_HISTOGRAM = f"""
WITH {_FACET_CTE}, halves AS (SELECT id, floor(magnitude::DOUBLE * 2)::BIGINT AS half FROM hits)
SELECT half / 2 AS bucket_start, count(id) AS events
FROM (SELECT unnest(generate_series(min(half), max(half))) AS half FROM halves) LEFT JOIN halves USING (half)
GROUP BY half"""

HIT_DIGEST = rf"""
SELECT request_name, hit_rank, id,
    printf('%4d. [score=%s] M%s | %s | %s | prof=%skm', hit_rank, coalesce(printf('%.2f', round(score, 2)), '-'),
        coalesce(regexp_replace(magnitude::VARCHAR, '\.0$', ''), '?'), coalesce(place, 'N/A'),
        coalesce(strftime(timezone('UTC', time), '%Y-%m-%dT%H:%M:%S'), ''),
        coalesce(regexp_replace(depth::VARCHAR, '\.0$', ''), '?')) AS line
FROM (
    SELECT 'ranked_search' AS request_name, * FROM ({RANKED_SEARCH})
    UNION ALL BY NAME SELECT 'facet_hits' AS request_name, * FROM ({FACET_HITS})
    UNION ALL BY NAME SELECT 'fuzzy_search' AS request_name, * FROM ({FUZZY_SEARCH}))
WHERE hit_rank <= 10"""

# One entry per suite output: (request number, output name, SQL, column to sum for the control total).
_SUITE = (
    (1, "ranked_search", RANKED_SEARCH, "score"),
    (2, "profile_by_type", dashboards_sql.PROFILE_BY_TYPE, "events"),
    (2, "profile_by_depth", dashboards_sql.PROFILE_BY_DEPTH, "events"),
    (2, "profile_percentiles", dashboards_sql.PROFILE_PERCENTILES, "magnitude"),
    (3, "facet_hits", FACET_HITS, "magnitude"),
    (3, "facet_stats", FACET_STATS, "sum_magnitude"),
    (3, "facet_places", FACET_PLACES, "events"),
    (3, "facet_histogram", FACET_HISTOGRAM, "events"),
    (4, "fuzzy_search", FUZZY_SEARCH, "score"),
    (5, "weekly_timeline", dashboards_sql.WEEKLY_TIMELINE, "events"),
    (5, "weekly_types", dashboards_sql.WEEKLY_TYPES, "events"),
    (5, "monthly_timeline", dashboards_sql.MONTHLY_TIMELINE, "events"),
    (5, "monthly_types", dashboards_sql.MONTHLY_TYPES, "events"),
    (5, "timeline_stats", dashboards_sql.TIMELINE_STATS, "sum_magnitude"),
)
_HIT_LISTS = {1: "ranked_search", 3: "facet_hits", 4: "fuzzy_search"}
_TOTAL_EVENT_COUNT = "(SELECT count(*) AS total_hits FROM quake_catalog)"
_OUTPUTS_CTE = ", ".join(
    f"{name} AS ({output_sql})" for _, name, output_sql, _ in _SUITE
)

REQUEST_SUITE_RUN = f"WITH {_OUTPUTS_CTE}" + " UNION ALL ".join(
    f"""
    SELECT {request_no} AS request_no, '{name}' AS output_name, *
    FROM (SELECT count(*) AS row_count FROM {name})
    POSITIONAL JOIN (SELECT coalesce(max(total_hits), 0) AS total_hits FROM {_HIT_LISTS.get(request_no, _TOTAL_EVENT_COUNT)})
    POSITIONAL JOIN (SELECT coalesce(sum({control_column}::DOUBLE), 0) AS control_sum FROM {name})"""
    for request_no, name, _, control_column in _SUITE
)

HIT_COUNT = f"""
SELECT search_id, count(id) AS total_hits, least(total_hits, 10000) AS reported_hits,
    if(total_hits > 10000, 'gte', 'eq') AS relation
FROM saved_searches LEFT JOIN ({search_matches("quake_catalog", "id")}) USING (search_id) GROUP BY search_id"""

SEARCH_TIMELINES = f"""
WITH hits AS ({search_matches("quake_catalog", "id", "magnitude", f"{MONTH} AS month_start")})
SELECT search_id, strftime(month_start, '%Y-%m') AS month_key, count(id) AS events, avg(magnitude) AS mean_magnitude,
    (sum(count(id)) OVER (PARTITION BY search_id ORDER BY month_start))::BIGINT AS running_total
FROM (SELECT search_id, {date_spine("month_start", "MONTH")} FROM hits GROUP BY search_id)
LEFT JOIN hits USING (search_id, month_start) GROUP BY search_id, month_start"""

BATCH_SEARCH = f"WITH {INDEX_CTE} {_top_hits_per_search(_multi_match())}"

BATCH_FUZZY_SEARCH = f"WITH {INDEX_CTE} {_top_hits_per_search(_fuzzy_match('place'))}"

BATCH_PARTIAL_SEARCH = (
    f"WITH {_NGRAM_INDEX_CTE} {_top_hits_per_search(_partial_match())}"
)

SEARCH_RUN = f"""
WITH {INDEX_CTE},
hits AS (
    SELECT * REPLACE (score + if(magnitude >= 4.5, 2, 0) + if(tsunami = 1, 3, 0) AS score)
    FROM {_multi_match()} JOIN quake_catalog USING (id) JOIN saved_searches USING (search_id)
    WHERE (min_magnitude IS NULL OR magnitude >= min_magnitude) AND type = 'earthquake'),
listed AS (
    SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY {_SCORE_ORDER}, magnitude DESC NULLS LAST, id) AS rank
    FROM hits QUALIFY rank <= coalesce(max_hits, 10))
SELECT search_id, coalesce(rank, 0)::INT AS hit_rank, coalesce(total, 0) AS total_hits,
    id, score, title, magnitude, place, time, depth, tsunami,
    {marked("place", "place_held")} AS place_highlight, {marked("title", "title_held")} AS title_highlight
FROM saved_searches LEFT JOIN (SELECT search_id, count(*) AS total FROM hits GROUP BY ALL) USING (search_id)
LEFT JOIN listed USING (search_id)"""

FEED_TO_SEARCH = f"""
WITH {INGESTED_CTE}, quake_catalog AS (FROM ingested)
SELECT search_mode, search_id, hit_rank, id, score, magnitude, place
FROM (
    SELECT 'word' AS search_mode, * FROM ({BATCH_SEARCH})
    UNION ALL SELECT 'fuzzy', * FROM ({BATCH_FUZZY_SEARCH})
    UNION ALL SELECT 'partial', * FROM ({BATCH_PARTIAL_SEARCH}))
JOIN quake_catalog USING (id)"""

STREAM_TEXT_INDEX = f"""
WITH {MERGED_CTE}, {_index_cte(_event_texts("merged"))},
spelt AS (SELECT id, field_name, string_agg(term, ' ' ORDER BY term) AS terms FROM tokens GROUP BY ALL),
counted AS (
    SELECT id, field_name, count(DISTINCT gram) AS different, count(*) AS total
    FROM (SELECT id, field_name, {_NGRAMS} AS gram FROM all_words) GROUP BY ALL)
SELECT id, field_name, text AS field_text, coalesce(terms, '') AS terms,
    coalesce(different, 0) AS distinct_grams, coalesce(total, 0) AS gram_occurrences
FROM ({_event_texts("merged")}) NATURAL LEFT JOIN spelt NATURAL LEFT JOIN counted"""
