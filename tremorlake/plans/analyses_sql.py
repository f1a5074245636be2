"""DuckDB reference SQL for the analysis queries."""

from tremorlake.plans._inputs_sql import (
    DAY,
    DEPTH_LABEL,
    INGESTED_CTE,
    MERGED_CTE,
    PEARSON,
    REGION,
    WEEK,
    date_spine,
)
from tremorlake.plans.ingest_sql import CATALOG_SCAN

# The six analyses read from the `measured` CTE, which contains the events with a non-null magnitude.
_GLOBAL_STATS = """
SELECT count(*) AS events, round(avg(magnitude), 3) AS mean_magnitude,
    round(stddev_samp(magnitude), 3) AS deviation_magnitude, min(magnitude) AS min_magnitude,
    max(magnitude) AS max_magnitude, round(avg(depth), 2) AS mean_depth, max(depth) AS max_depth,
    count(*) FILTER (tsunami = 1) AS tsunami_events
FROM measured"""

_TOP_REGIONS = f"""
SELECT (row_number() OVER (ORDER BY events DESC, region))::INT AS region_rank, *
FROM (
    SELECT {REGION} AS region, count(*) AS events, round(avg(magnitude), 2) AS mean_magnitude,
        round(max(magnitude)::DOUBLE, 1) AS max_magnitude, round(avg(depth), 1) AS mean_depth
    FROM measured GROUP BY ALL)
QUALIFY region_rank <= 20"""

_DAILY_ACTIVITY = f"""
SELECT *, round(avg(events) OVER (ORDER BY event_date ROWS 2 PRECEDING), 1) AS moving_events
FROM (
    SELECT {DAY} AS event_date, count(*) AS events, round(avg(magnitude), 2) AS mean_magnitude,
        max(magnitude) AS max_magnitude
    FROM measured WHERE time IS NOT NULL GROUP BY ALL)"""

_CORRELATION = f"SELECT count(depth) AS pairs, {PEARSON} AS pearson FROM measured"

_DEPTH_PROFILE = f"""
SELECT 1 + len(list_filter([10, 50, 100, 300], lambda edge: depth >= edge))::INT AS band_no,
    {DEPTH_LABEL} AS depth_band, count(*) AS events, round(avg(magnitude), 2) AS mean_magnitude
FROM measured WHERE depth IS NOT NULL GROUP BY 1, 2"""

_MAGNITUDE_TYPES = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, mag_type))::INT AS type_rank, mag_type, count(*) AS events,
    round(avg(magnitude), 2) AS mean_magnitude, round(quantile_disc(magnitude, 0.5)::DOUBLE, 2) AS median_magnitude,
    round(avg(depth), 1) AS mean_depth
FROM measured WHERE mag_type != '' GROUP BY mag_type"""


def _measured_cte(events_table: str) -> str:
    return f"measured AS (SELECT * FROM {events_table} WHERE magnitude IS NOT NULL)"


def _unpivot_measures(
    analysis_name: str, analysis_sql: str, key_col: str | None = None
) -> str:
    select_list = (
        f"{key_col}::VARCHAR AS row_key, COLUMNS(* EXCLUDE ({key_col}))"
        if key_col
        else "'all' AS row_key, COLUMNS(*)"
    )
    return f"""
    SELECT '{analysis_name}' AS analysis, row_key, measure, amount FROM (SELECT {select_list}::DOUBLE FROM ({analysis_sql}))
    UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS(* EXCLUDE (row_key))))"""


def all_measures(ctes: str, events_table: str) -> str:
    """Build SQL that unpivots and unions all six analyses of `events_table`, which `ctes` must define."""
    unpivot_queries = (
        _unpivot_measures("global_stats", _GLOBAL_STATS),
        _unpivot_measures("top_regions", _TOP_REGIONS, "region"),
        _unpivot_measures("daily_activity", _DAILY_ACTIVITY, "event_date"),
        _unpivot_measures("magnitude_depth_correlation", _CORRELATION),
        _unpivot_measures("depth_profile", _DEPTH_PROFILE, "depth_band"),
        _unpivot_measures("magnitude_types", _MAGNITUDE_TYPES, "mag_type"),
    )
    return f"WITH {ctes}, {_measured_cte(events_table)} {' UNION ALL '.join(unpivot_queries)}"


_WITH_MEASURED_CATALOG = f"WITH {_measured_cte('quake_catalog')}"

GLOBAL_STATS = f"{_WITH_MEASURED_CATALOG} {_GLOBAL_STATS}"
TOP_REGIONS = f"{_WITH_MEASURED_CATALOG} {_TOP_REGIONS}"
DAILY_ACTIVITY = f"{_WITH_MEASURED_CATALOG} {_DAILY_ACTIVITY}"
MAGNITUDE_DEPTH_CORRELATION = f"{_WITH_MEASURED_CATALOG} {_CORRELATION}"
DEPTH_PROFILE = f"{_WITH_MEASURED_CATALOG} {_DEPTH_PROFILE}"
MAGNITUDE_TYPES = f"{_WITH_MEASURED_CATALOG} {_MAGNITUDE_TYPES}"

ANALYSIS_RUN = all_measures("loaded AS (SELECT * FROM quake_catalog)", "loaded")
FEED_TO_REPORT = all_measures(INGESTED_CTE, "ingested")

VALIDATE_TABLE = f"""
SELECT column_name, column_name IN ('magnitude', 'depth') AS required, row_count - filled AS null_count,
    row_count, 22 AS column_count
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM ({CATALOG_SCAN}))
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))"""

DAILY_ACTIVITY_REFRESH = f"""
WITH {MERGED_CTE}, {_measured_cte("merged")}
SELECT refreshed.*, coalesce(former.events, 0) AS previous_events
FROM ({_DAILY_ACTIVITY}) refreshed LEFT JOIN ({DAILY_ACTIVITY}) former USING (event_date)"""


def weekly_series(events_sql: str, by: str) -> str:
    """Build SQL for a weekly time series per group, with trailing and lagged moving averages and a running total."""
    return f"""
    WITH weeks AS (
        SELECT {by}, {WEEK} AS week_start, count(*) AS found, avg(magnitude) AS mean_magnitude
        FROM ({events_sql}) WHERE time IS NOT NULL GROUP BY ALL),
    lagged AS (
        SELECT {by}, week_start, avg(mean_magnitude)
            OVER (PARTITION BY {by} ORDER BY week_start ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS moving_magnitude
        FROM weeks WHERE mean_magnitude IS NOT NULL)
    SELECT {by}, week_start, coalesce(found, 0) AS events, mean_magnitude,
        avg(coalesce(found, 0)) OVER (PARTITION BY {by} ORDER BY week_start ROWS 2 PRECEDING) AS moving_events,
        moving_magnitude, (sum(found) OVER (PARTITION BY {by} ORDER BY week_start))::BIGINT AS running_total
    FROM (SELECT {by}, {date_spine("week_start", "WEEK")} FROM weeks GROUP BY {by})
    LEFT JOIN weeks USING ({by}, week_start) LEFT JOIN lagged USING ({by}, week_start)"""


_EVENTS_WITH_REGION = (
    f"SELECT *, {REGION} AS region FROM quake_catalog WHERE magnitude IS NOT NULL"
)

REGION_WEEKLY_TREND = weekly_series(_EVENTS_WITH_REGION, "region")

REGION_PROFILE = f"""
WITH placed AS ({_EVENTS_WITH_REGION}),
usual AS (
    SELECT region, mag_type AS usual_type FROM placed WHERE mag_type != '' GROUP BY region, mag_type
    QUALIFY row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, mag_type) = 1)
SELECT region, count(*) AS events, quantile_disc(magnitude, 0.5) AS median_magnitude, {PEARSON} AS pearson, usual_type,
    first(id ORDER BY magnitude DESC, id) AS strongest_id, max(magnitude) AS strongest_magnitude
FROM placed LEFT JOIN usual USING (region) GROUP BY region, usual_type"""

ACTIVITY_SPIKES = f"""
WITH days AS (
    SELECT region, {DAY} AS event_date, count(*) AS events, max(magnitude) AS max_magnitude
    FROM ({_EVENTS_WITH_REGION}) WHERE time IS NOT NULL GROUP BY ALL)
SELECT day.region, day.event_date, day.events, coalesce(sum(earlier.events), 0)::BIGINT AS prior_events,
    day.max_magnitude
FROM days AS day LEFT JOIN days AS earlier
    ON day.region = earlier.region AND earlier.event_date BETWEEN day.event_date - 30 AND day.event_date - 1
WHERE day.events >= 3 AND day.event_date >= (SELECT min(event_date) + 30 FROM days)
GROUP BY ALL HAVING 6 * day.events >= prior_events"""
