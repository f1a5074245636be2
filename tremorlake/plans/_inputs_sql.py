"""DuckDB SQL fragments shared by the reference queries: derived fields and parsed inputs.

Constants ending in _CTE define common table expressions for a WITH clause.
"""

from tremorlake.schema import EVENT_FIELDS

FIELDS = ", ".join(EVENT_FIELDS)
TEXT_FIELDS = [name for name, dtype in EVENT_FIELDS.items() if dtype == "string"]

SEVERITY = """CASE WHEN magnitude >= 7 THEN 'major' WHEN magnitude >= 5 THEN 'moderate'
                   WHEN magnitude >= 3 THEN 'light' WHEN magnitude IS NOT NULL THEN 'minor' END"""

REGION = """CASE WHEN contains(place, ' of ') THEN trim(string_split(place, ' of ')[-1], ' ')
                 ELSE coalesce(nullif(place, ''), 'Region inconnue') END"""

DEPTH_LABEL = """CASE WHEN depth < 10 THEN '0-10 km' WHEN depth < 50 THEN '10-50 km' WHEN depth < 100 THEN '50-100 km'
                      WHEN depth < 300 THEN '100-300 km' WHEN depth IS NOT NULL THEN '300+ km' END"""

DAY = "timezone('UTC', time)::DATE"
WEEK = "date_trunc('week', timezone('UTC', time))::DATE"
MONTH = "date_trunc('month', timezone('UTC', time))::DATE"

HAS_VALID_COORDINATES = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
MAP_CELL = """least(floor(latitude), 89)::INT AS cell_lat,
              if(longitude = 180, -180, floor(longitude))::INT AS cell_lon"""

PEARSON = """if(count(DISTINCT magnitude) FILTER (depth IS NOT NULL) > 1
                AND count(DISTINCT depth) FILTER (magnitude IS NOT NULL) > 1,
                round(corr(magnitude, depth), 4), NULL)"""

DERIVED_FIELDS = f"""time AS event_timestamp,
    if(longitude IS NULL, NULL, latitude)::DOUBLE AS location_lat,
    if(latitude IS NULL, NULL, longitude)::DOUBLE AS location_lon,
    {SEVERITY} AS severity"""


def blanks_as_null(*keep: str) -> str:
    """Build a REPLACE clause that converts empty strings to null, except in the `keep` columns."""
    return f"REPLACE ({', '.join(f'''nullif({name}, '') AS {name}''' for name in TEXT_FIELDS if name not in keep)})"


def extended_stats(column: str, count_name: str) -> str:
    value = f"{column}::DOUBLE"
    return f"""count({value}) AS {count_name}, min({value}) AS min_{column}, max({value}) AS max_{column},
    avg({value}) AS mean_{column}, coalesce(sum({value}), 0) AS sum_{column},
    coalesce(sum({value} * {value}), 0) AS sum_squares,
    var_pop({value}) AS variance_pop, var_samp({value}) AS variance_sample,
    stddev_pop({value}) AS deviation_pop, stddev_samp({value}) AS deviation_sample,
    mean_{column} - 2 * deviation_pop AS lower_pop, mean_{column} + 2 * deviation_pop AS upper_pop,
    mean_{column} - 2 * deviation_sample AS lower_sample, mean_{column} + 2 * deviation_sample AS upper_sample"""


def date_spine(column: str, unit: str) -> str:
    """Build an aggregate expression that yields one row per `unit` from the minimum to the maximum date."""
    return f"unnest(generate_series(min({column}), max({column}), INTERVAL 1 {unit}))::DATE AS {column}"


def _from_millis(expr: str) -> str:
    millis = f"try_cast({expr} AS BIGINT)"
    return f"if({millis} BETWEEN -62135596800000 AND 253402300799999, timezone('UTC', try(epoch_ms({millis}))), NULL)"


def _cast(expr: str, dtype: str) -> str:
    if dtype == "float":
        return (
            f"if(isfinite(try_cast({expr} AS FLOAT)), try_cast({expr} AS FLOAT), NULL)"
        )
    if dtype == "timestamp":
        return rf"""CASE WHEN regexp_full_match({expr}, '-?\d+') THEN {_from_millis(expr)}
            WHEN regexp_matches({expr}, 'T.*[Z+-]') THEN try_cast({expr} AS TIMESTAMPTZ)
            WHEN regexp_matches({expr}, '^\d\d\d\d-') THEN timezone('UTC', try_cast({expr} AS TIMESTAMP)) END"""
    return f"try_cast({expr} AS INT)" if dtype == "int" else expr


def _property(key: str, dtype: str, default: str = "NULL") -> str:
    path = f"'$.properties.{key}'"
    return (
        f"if(json_exists(doc, {path}), {_cast(f'(doc ->> {path})', dtype)}, {default})"
    )


def _feed_time(key: str) -> str:
    path = f"'$.properties.{key}'"
    return f"if(json_type(doc, {path}) IN ('BIGINT', 'UBIGINT'), {_from_millis(f'(doc ->> {path})')}, NULL)"


_ID = "if(json_type(doc, '$.id') = 'VARCHAR', doc ->> '$.id', NULL) AS id"
_FLAT_EVENT = ",\n".join(
    _ID if name == "id" else _cast(f"(doc ->> '$.{name}')", dtype) + f" AS {name}"
    for name, dtype in EVENT_FIELDS.items()
)

MESSAGES_CTE = f"""
message_texts AS (SELECT *, try(decode(msg_value)) AS text FROM quake_messages),
message_docs AS (SELECT *, if(json_valid(text), text, NULL)::JSON AS doc FROM message_texts),
deliveries AS (
    SELECT msg_key, msg_value, msg_partition, msg_offset, sent_at, {_FLAT_EVENT}, coalesce(id != '', false) AS is_valid
    FROM message_docs),
messages AS (SELECT DISTINCT * FROM deliveries),
valid_messages AS (SELECT * FROM messages WHERE is_valid),
last_messages AS (
    SELECT * FROM valid_messages
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_offset DESC, msg_partition DESC) = 1)"""

MERGED_CTE = f"""{MESSAGES_CTE},
merged AS (
    SELECT {FIELDS} FROM last_messages
    UNION ALL SELECT {FIELDS} FROM quake_catalog ANTI JOIN last_messages USING (id))"""

FEED_CTE = f"""
page_docs AS (SELECT *, if(json_valid(body), body, NULL)::JSON AS page FROM feed_pages),
checked_pages AS (SELECT *, coalesce(http_status = 200 AND json_type(page) = 'OBJECT', false) AS usable FROM page_docs),
feature_lists AS (
    SELECT page_id, phase, fetched_at, json_extract(page, '$.features[*]') AS docs
    FROM checked_pages WHERE usable AND json_type(page, '$.features') = 'ARRAY'),
feature_docs AS (
    SELECT page_id, phase, fetched_at, generate_subscripts(docs, 1)::INT AS feature_no, unnest(docs) AS doc
    FROM feature_lists),
features AS (
    SELECT page_id, phase, fetched_at, feature_no, {_ID},
        {_property("mag", "float")} AS magnitude,
        {_property("place", "string", "''")} AS place,
        {_feed_time("time")} AS time,
        {_feed_time("updated")} AS updated,
        {_property("type", "string", "'earthquake'")} AS type,
        {_property("title", "string", "''")} AS title,
        {_property("status", "string", "''")} AS status,
        {_property("tsunami", "int", "0")} AS tsunami,
        {_property("sig", "int", "0")} AS sig,
        {_property("net", "string", "''")} AS net,
        {_property("nst", "int")} AS nst,
        {_property("dmin", "float")} AS dmin,
        {_property("rms", "float")} AS rms,
        {_property("gap", "float")} AS gap,
        {_property("magType", "string", "''")} AS mag_type,
        {_cast("(doc ->> '$.geometry.coordinates[0]')", "float")} AS longitude,
        {_cast("(doc ->> '$.geometry.coordinates[1]')", "float")} AS latitude,
        {_cast("(doc ->> '$.geometry.coordinates[2]')", "float")} AS depth,
        {_property("url", "string", "''")} AS url,
        CASE WHEN id IS NULL THEN 'id'
             WHEN time IS NULL OR updated IS NULL THEN 'time'
             WHEN coalesce(json_array_length(doc, '$.geometry.coordinates'), 0) < 3 THEN 'coordinates'
        END AS reject_reason
    FROM feature_docs),
feed_events AS (SELECT * FROM features WHERE reject_reason IS NULL)"""

IS_PUBLISHED = f"""coalesce(phase = 'live' AND magnitude >= 1
    OR phase = 'history' AND magnitude >= 2 AND {DAY} >= DATE '2023-12-07' AND {DAY} < DATE '2024-12-01', false)"""

INGESTED_CTE = f"""{FEED_CTE},
ingested AS (
    SELECT {FIELDS} FROM feed_events WHERE id != '' AND {IS_PUBLISHED}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC, feature_no DESC) = 1)"""

EXPORT_CTE = f"""
file_docs AS (SELECT *, if(json_valid(body), body, NULL)::JSON AS file FROM export_files),
element_lists AS (
    SELECT file_id, written_at, json_extract(file, '$[*]') AS docs FROM file_docs WHERE json_type(file) = 'ARRAY'),
elements AS (
    SELECT file_id, written_at, generate_subscripts(docs, 1)::INT AS doc_no, unnest(docs) AS doc FROM element_lists),
typed_elements AS (SELECT file_id, written_at, doc_no, {_FLAT_EVENT} FROM elements WHERE json_type(doc) = 'OBJECT'),
exported AS (SELECT * {blanks_as_null()} FROM typed_elements),
last_exported AS (
    SELECT {FIELDS} FROM exported WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC, file_id DESC, doc_no DESC) = 1)"""

WORD = r"[\pL\pM\pN_]+(?:[.''’][\pL\pM\pN_]+)*"


def words(expr: str) -> str:
    """Build an expression that tokenises `expr` into a list of lowercase words."""
    return f"list_transform(regexp_extract_all({expr}, '{WORD}'), lambda word: lower(word))"


def search_matches(events_table: str, *event_cols: str) -> str:
    """Build a query that returns each saved search ID with the `event_cols` of its matching events."""
    return f"""
    SELECT DISTINCT search_id, {", ".join(event_cols)}
    FROM (SELECT *, unnest(list_concat({words("place")}, {words("title")})) AS term FROM {events_table})
    JOIN (SELECT *, unnest({words("query_text")}) AS term FROM saved_searches) USING (term)
    WHERE term NOT IN (SELECT word FROM stop_words) AND (min_magnitude IS NULL OR magnitude >= min_magnitude)"""
