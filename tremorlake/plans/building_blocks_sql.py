"""DuckDB reference SQL for the single-operator queries."""

from tremorlake.plans._inputs_sql import (
    DEPTH_LABEL,
    MESSAGES_CTE,
    PEARSON,
    REGION,
    SEVERITY,
    extended_stats,
)
from tremorlake.plans.analyses_sql import REGION_PROFILE, weekly_series
from tremorlake.plans.dashboards_sql import exact_percentiles, top_within
from tremorlake.plans.searches_sql import INDEX_CTE, marked, match
from tremorlake.schema import EVENT_FIELDS

EVENT_TIMESTAMP = f"""
WITH {MESSAGES_CTE} SELECT msg_partition, msg_offset, id, time AS event_timestamp FROM valid_messages"""

DROP_METADATA = f"""
WITH {MESSAGES_CTE}
SELECT msg_partition, msg_offset,
    array_to_string([name FOR name IN ['@version', 'event'] IF (doc ->> name) IS NOT NULL], ',') AS dropped,
    array_to_string([name FOR name IN {list(EVENT_FIELDS)} IF (doc ->> name) IS NOT NULL], ',') AS kept
FROM (SELECT *, decode(msg_value)::JSON AS doc FROM valid_messages)"""

GEO_POINT = """
SELECT id, if(longitude IS NULL, NULL, latitude)::DOUBLE AS lat, if(latitude IS NULL, NULL, longitude)::DOUBLE AS lon
FROM quake_catalog"""

SEVERITY_CLASS = f"SELECT id, magnitude, {SEVERITY} AS severity FROM quake_catalog"

REGION_EXTRACT = f"SELECT id, {REGION} AS region FROM quake_catalog"

DEPTH_BAND = f"SELECT id, depth, {DEPTH_LABEL} AS depth_band FROM quake_catalog"

SELECT_FIELDS = "SELECT id, title, magnitude, place, time, depth FROM quake_catalog"

RANGE_FILTER = "SELECT id, magnitude FROM quake_catalog WHERE magnitude >= '2.3'::FLOAT AND magnitude < '4.7'::FLOAT"

TERM_FILTER = "SELECT id, magnitude, place FROM quake_catalog WHERE type = 'earthquake' AND tsunami = 1"

NOT_NULL_FILTER = """
SELECT id, magnitude, depth, time FROM quake_catalog
WHERE magnitude IS NOT NULL AND depth IS NOT NULL AND time IS NOT NULL"""

PREDICATE_BOOST = f"""
WITH {INDEX_CTE}
SELECT id, hit.score AS text_score, hit.score + if(magnitude >= 4.5, 2, 0) + if(tsunami = 1, 3, 0) AS score
FROM {match("place", "ridge")} hit JOIN quake_catalog USING (id)"""

HIGHLIGHT = f"""
WITH {INDEX_CTE}
SELECT id, {marked("title", "held")} AS title_highlight
FROM {match("title", "quarry blast Alaska")} JOIN quake_catalog USING (id)"""

TOP_BY_SCORE = f"""
WITH {INDEX_CTE}
SELECT (row_number() OVER (ORDER BY round(score, 6) DESC, magnitude DESC NULLS LAST, id))::INT AS hit_rank,
    id, score, magnitude
FROM {match("title", "seismic zone")} JOIN quake_catalog USING (id) QUALIFY hit_rank <= 20"""

TOP_BY_FIELD = """
SELECT (row_number() OVER (ORDER BY sig DESC NULLS LAST, id))::INT AS event_rank, id, sig, magnitude, place
FROM quake_catalog QUALIFY event_rank <= 50"""

ORDERED_GROUPS = f"""
SELECT (row_number() OVER (ORDER BY min(magnitude)))::INT AS class_no, {SEVERITY} AS severity, count(*) AS events
FROM quake_catalog WHERE magnitude IS NOT NULL GROUP BY severity"""

_PER_NETWORK = "FROM quake_catalog WHERE net IS NOT NULL GROUP BY net"

BASIC_METRICS = f"""
SELECT net, count(*) AS events, count(nst) AS reported, avg(nst) AS mean_stations,
    min(nst) AS min_stations, max(nst) AS max_stations
{_PER_NETWORK}"""

EXTENDED_STATS = f"SELECT net, count(*) AS events, {extended_stats('depth', 'depths')} {_PER_NETWORK}"

PERCENTILES = f"SELECT net, {exact_percentiles('depth')} {_PER_NETWORK}"

CARDINALITY = f"SELECT net, count(*) AS events, count(DISTINCT place) AS distinct_places {_PER_NETWORK}"

FILTERED_COUNT = f"""
SELECT net, count(*) AS events, count(*) FILTER (tsunami = 1) AS tsunami_events,
    count(*) FILTER (magnitude >= 4.5) AS strong
{_PER_NETWORK}"""

CORRELATION = f"SELECT net, count(*) AS events, {PEARSON} AS pearson {_PER_NETWORK}"

TERMS_BUCKETS = """
WITH places AS (
    SELECT (row_number() OVER (ORDER BY count(*) DESC, place))::INT AS place_rank, place, count(*) AS events,
        avg(magnitude) AS mean_magnitude
    FROM quake_catalog WHERE place IS NOT NULL GROUP BY place)
SELECT place_rank, place, events, (sum(if(place_rank > 10, events, 0)) OVER ())::BIGINT AS other_events, mean_magnitude
FROM places QUALIFY place_rank <= 10"""

NESTED_TERMS = top_within("net", "net", "place", "place_rank", 3)

RANGE_BUCKETS = """
SELECT gap_range, gap_from::DOUBLE AS gap_from, gap_to::DOUBLE AS gap_to, count(id) AS events, avg(rms) AS mean_rms
FROM (VALUES ('tight', NULL, 90), ('usable', NULL, 180), ('one-sided', 180, 360), ('impossible', 360, NULL))
    ranges(gap_range, gap_from, gap_to)
LEFT JOIN quake_catalog ON gap >= coalesce(gap_from, '-infinity'::DOUBLE) AND gap < coalesce(gap_to, 'infinity'::DOUBLE)
GROUP BY ALL"""

HISTOGRAM = """
WITH layers AS (SELECT id, floor(depth::DOUBLE / 5)::BIGINT AS layer FROM quake_catalog)
SELECT layer::DOUBLE * 5 AS bucket_start, count(id) AS events
FROM (SELECT unnest(generate_series(min(layer), max(layer))) AS layer FROM layers) LEFT JOIN layers USING (layer)
GROUP BY layer"""

_NETWORK_WEEKS = weekly_series(
    "SELECT * FROM quake_catalog WHERE net IS NOT NULL", "net"
)

DATE_HISTOGRAM = (
    f"SELECT net, week_start, events, mean_magnitude FROM ({_NETWORK_WEEKS})"
)

TRAILING_AVERAGE = f"SELECT net, week_start, events, mean_magnitude, moving_events FROM ({_NETWORK_WEEKS})"

LAGGED_AVERAGE = f"SELECT net, week_start, events, mean_magnitude, moving_magnitude FROM ({_NETWORK_WEEKS})"

CUMULATIVE_SUM = f"SELECT net, week_start, events, mean_magnitude, running_total FROM ({_NETWORK_WEEKS})"

RESULT_EXPORT = REGION_PROFILE
