"""DuckDB reference SQL for the exact dashboard queries."""

from tremorlake.plans._inputs_sql import (
    DAY,
    MAP_CELL,
    MONTH,
    HAS_VALID_COORDINATES,
    SEVERITY,
    WEEK,
    date_spine,
    extended_stats,
    search_matches,
    words,
)


def exact_percentiles(column: str) -> str:
    return ", ".join(
        f"quantile_cont({column}::DOUBLE, {p / 100}) AS p{p}"
        for p in (25, 50, 75, 90, 99)
    )


def top_within(
    group_expr: str, group_col: str, column: str, rank_col: str, top_n: int
) -> str:
    """Build SQL for the `top_n` most frequent values of `column` in each `group_expr` group."""
    return f"""
    WITH ranked AS (
        SELECT {group_col}, (row_number() OVER (PARTITION BY {group_col} ORDER BY events DESC, {column}))::INT AS {rank_col},
            {column}, events
        FROM (SELECT {group_expr} AS {group_col}, {column}, count(*) AS events FROM quake_catalog GROUP BY ALL)
        WHERE {group_col} IS NOT NULL AND {column} IS NOT NULL)
    SELECT *, (sum(if({rank_col} > {top_n}, events, 0)) OVER (PARTITION BY {group_col}))::BIGINT AS other_events
    FROM ranked QUALIFY {rank_col} <= {top_n}"""


PROFILE_BY_TYPE = f"""
WITH scales AS (
    SELECT (row_number() OVER (ORDER BY count(*) DESC, mag_type))::INT AS type_rank, mag_type, count(*) AS events,
        {extended_stats("magnitude", "magnitudes")}, {exact_percentiles("magnitude")},
        avg(depth) AS mean_depth, count(DISTINCT place) AS distinct_places
    FROM quake_catalog WHERE mag_type IS NOT NULL GROUP BY mag_type)
SELECT type_rank, mag_type, events,
    (SELECT coalesce(sum(events), 0)::BIGINT FROM scales WHERE type_rank > 10) AS other_events,
    * EXCLUDE (type_rank, mag_type, events)
FROM scales WHERE type_rank <= 10"""

PROFILE_BY_DEPTH = """
SELECT depth_range, depth_from::DOUBLE AS depth_from, depth_to::DOUBLE AS depth_to, count(id) AS events,
    avg(magnitude) AS mean_magnitude, max(magnitude)::DOUBLE AS max_magnitude,
    count(*) FILTER (tsunami = 1) AS tsunami_events
FROM (VALUES ('superficiel (0-10 km)', 0, 10), ('peu profond (10-70 km)', 10, 70),
             ('intermediaire (70-300 km)', 70, 300), ('profond (300+ km)', 300, NULL))
    ranges(depth_range, depth_from, depth_to)
LEFT JOIN quake_catalog ON depth >= depth_from AND depth < coalesce(depth_to, 'infinity'::DOUBLE)
GROUP BY ALL"""

PROFILE_PERCENTILES = """
SELECT unnest([10, 25, 50, 75, 90, 95, 99]) AS pct,
    unnest(quantile_cont(magnitude::DOUBLE, [0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99])) AS magnitude
FROM quake_catalog"""

TIMELINE_STATS = (
    f"SELECT {extended_stats('magnitude', 'magnitudes')} FROM quake_catalog"
)

WEEKLY_TIMELINE = f"""
WITH dated AS (SELECT *, {WEEK} AS week_start FROM quake_catalog),
weeks AS (
    SELECT week_start, count(id) AS events, avg(magnitude) AS mean_magnitude, max(magnitude)::DOUBLE AS max_magnitude,
        min(magnitude)::DOUBLE AS min_magnitude, avg(depth) AS mean_depth,
        count(*) FILTER (magnitude >= 4) AS significant
    FROM (SELECT {date_spine("week_start", "WEEK")} FROM dated) LEFT JOIN dated USING (week_start) GROUP BY ALL),
lagged AS (
    SELECT week_start,
        avg(mean_magnitude) OVER (ORDER BY week_start ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS moving_magnitude
    FROM weeks WHERE mean_magnitude IS NOT NULL)
SELECT *, (sum(events) OVER (ORDER BY week_start))::BIGINT AS running_total
FROM weeks LEFT JOIN lagged USING (week_start)"""

WEEKLY_TYPES = top_within(WEEK, "week_start", "mag_type", "type_rank", 5)

MONTHLY_TIMELINE = f"""
WITH dated AS (SELECT *, {MONTH} AS month_start FROM quake_catalog)
SELECT strftime(month_start, '%Y-%m') AS month_key, count(id) AS events,
    count(*) FILTER (magnitude >= 4.5) AS significant, avg(magnitude) AS mean_magnitude
FROM (SELECT {date_spine("month_start", "MONTH")} FROM dated) LEFT JOIN dated USING (month_start) GROUP BY ALL"""

MONTHLY_TYPES = top_within(
    f"strftime({MONTH}, '%Y-%m')", "month_key", "mag_type", "type_rank", 10
)

SEVERITY_TIMELINE = f"""
WITH classed AS (SELECT *, {DAY} AS event_date, {SEVERITY} AS severity FROM quake_catalog WHERE magnitude IS NOT NULL),
slots AS (
    SELECT event_date, unnest(['minor', 'light', 'moderate', 'major']) AS severity
    FROM (SELECT {date_spine("event_date", "DAY")} FROM classed))
SELECT event_date, severity, count(id) AS events, count(*) FILTER (tsunami = 1) AS tsunami_events
FROM slots LEFT JOIN classed USING (event_date, severity) GROUP BY ALL"""

GEO_GRID = f"""
SELECT layer, {MAP_CELL}, count(*) AS events, avg(magnitude) AS mean_magnitude, max(magnitude)::DOUBLE AS max_magnitude
FROM (SELECT *, unnest(['all', {SEVERITY}]) AS layer FROM quake_catalog WHERE {HAS_VALID_COORDINATES})
WHERE layer IS NOT NULL GROUP BY ALL"""

HEATMAP_COUNTS = """
SELECT floor(magnitude::DOUBLE * 2) / 2 AS magnitude_from, floor(depth::DOUBLE / 25) * 25 AS depth_from,
    count(*) AS events
FROM quake_catalog WHERE magnitude IS NOT NULL AND depth IS NOT NULL GROUP BY ALL"""

MAP_VIEWPORT = f"""
SELECT floor(lat * 4) / 4 AS cell_lat, floor(lon * 4) / 4 AS cell_lon, count(*) AS events,
    avg(lat) AS centre_lat, avg(lon) AS centre_lon,
    first(id ORDER BY magnitude DESC NULLS LAST, id) AS strongest_id, max(magnitude) AS strongest_magnitude
FROM (SELECT *, latitude::DOUBLE AS lat, if(longitude = 180, -180, longitude)::DOUBLE AS lon FROM quake_catalog)
WHERE list_contains({words("place")}, 'alaska') AND 'alaska' NOT IN (SELECT word FROM stop_words)
    AND {DAY} >= DATE '2024-06-01' AND {DAY} < DATE '2024-12-01'
    AND lat BETWEEN 48 AND 66 AND (lon BETWEEN 170 AND 180 OR lon BETWEEN -180 AND -140)
GROUP BY ALL"""

DASHBOARD_RUN = f"""
WITH members AS (
    SELECT 'all' AS view_name, id FROM quake_catalog
    UNION ALL SELECT search_id::VARCHAR, id FROM ({search_matches("quake_catalog", "id")})),
viewed AS (
    SELECT *, floor(magnitude::DOUBLE * 2) / 2 AS size
    FROM members JOIN quake_catalog USING (id) WHERE time IS NOT NULL),
placed(view_name, magnitude, panel, x, y) AS (
    SELECT view_name, magnitude, 'map', cell_lon, cell_lat FROM (SELECT *, {MAP_CELL} FROM viewed WHERE {HAS_VALID_COORDINATES})
    UNION ALL SELECT view_name, magnitude, 'heatmap', size, floor(depth::DOUBLE / 25) * 25 FROM viewed
    UNION ALL SELECT view_name, magnitude, 'histogram', size, 0 FROM viewed
    UNION ALL SELECT view_name, magnitude, 'timeline', {DAY} - DATE '1970-01-01', 0 FROM viewed)
SELECT view_name, panel, x::DOUBLE AS bucket_x, y::DOUBLE AS bucket_y, count(*) AS events, max(magnitude) max_magnitude
FROM placed WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL"""
