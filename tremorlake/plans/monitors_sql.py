"""DuckDB reference SQL for the streaming views after the whole topic has been consumed."""

from tremorlake.plans._inputs_sql import (
    MAP_CELL,
    MERGED_CTE,
    MESSAGES_CTE,
    HAS_VALID_COORDINATES,
    REGION,
    SEVERITY,
    WEEK,
    search_matches,
)

STREAM_WEEKLY_TIMELINE = f"""
WITH {MESSAGES_CTE}
SELECT {WEEK} AS week_start, count(*) AS events, count(*) FILTER (magnitude >= 4) AS significant,
    avg(magnitude) AS mean_magnitude, max(magnitude)::DOUBLE AS max_magnitude
FROM last_messages WHERE time IS NOT NULL GROUP BY ALL"""

STREAM_GEO_GRID = f"""
WITH {MERGED_CTE}
SELECT {MAP_CELL}, count(*) AS events, count(*) FILTER (tsunami = 1) AS tsunami_events,
    max(magnitude)::DOUBLE AS max_magnitude
FROM merged WHERE {HAS_VALID_COORDINATES} GROUP BY ALL"""

STREAM_SEARCH_ALERTS = f"""
WITH {MESSAGES_CTE}
SELECT * FROM ({search_matches("valid_messages", "id", "msg_partition", "msg_offset", "magnitude", "place")})
QUALIFY row_number() OVER (PARTITION BY search_id, id ORDER BY msg_offset, msg_partition) = 1"""

STREAM_SEVERITY_CHANGES = f"""
WITH {MESSAGES_CTE}
SELECT id,
    first(magnitude ORDER BY msg_offset, msg_partition) AS first_magnitude,
    first({SEVERITY} ORDER BY msg_offset, msg_partition) AS first_severity,
    last(magnitude ORDER BY msg_offset, msg_partition) AS last_magnitude,
    last({SEVERITY} ORDER BY msg_offset, msg_partition) AS last_severity,
    max(magnitude) AS peak_magnitude, if(last_magnitude > first_magnitude, 'up', 'down') AS direction
FROM valid_messages WHERE magnitude IS NOT NULL GROUP BY id HAVING first_severity != last_severity"""

STREAM_INGEST_LAG = f"""
WITH {MESSAGES_CTE}
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', sent_at))) AS hour_start, count(*) AS messages,
    count(*) FILTER (NOT is_valid) AS invalid, count(*) FILTER (delay > 60) AS late,
    avg(delay) AS mean_lag_seconds, max(delay) AS max_lag_seconds
FROM (SELECT *, if(is_valid, (epoch_us(sent_at) - epoch_us(time)) / 1e6, NULL) AS delay FROM messages) GROUP BY 1"""

STREAM_REGION_BURSTS = f"""
WITH {MESSAGES_CTE},
pauses AS (
    SELECT *, epoch_us(time) - lag(epoch_us(time)) OVER (PARTITION BY region ORDER BY time) AS pause
    FROM (SELECT id, time, magnitude, {REGION} AS region FROM valid_messages WHERE time IS NOT NULL)),
numbered AS (SELECT *, count(*) FILTER (pause > 3600e6) OVER (PARTITION BY region ORDER BY time) AS burst FROM pauses)
SELECT region, min(time) AS burst_start, max(time) AS burst_end, count(DISTINCT id) AS events,
    max(magnitude) AS max_magnitude
FROM numbered GROUP BY region, burst HAVING count(DISTINCT id) >= 2"""
