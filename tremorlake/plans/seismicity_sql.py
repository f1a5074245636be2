"""DuckDB reference SQL for the seismicity queries with exact results, enumerating pairs and paths by brute force."""

from tremorlake.plans._inputs_sql import HAS_VALID_COORDINATES, REGION

_POINTS_CTE = f"""
points AS (
    SELECT id, net, magnitude, epoch_us(time) AS micros,
        radians(latitude::DOUBLE) AS lat, radians(longitude::DOUBLE) AS lon
    FROM quake_catalog WHERE time IS NOT NULL AND {HAS_VALID_COORDINATES})"""

_HAVERSINE_KM = """2 * 6371 * asin(least(1, sqrt(
    sin((one.lat - other.lat) / 2) ** 2 + cos(one.lat) * cos(other.lat) * sin((one.lon - other.lon) / 2) ** 2)))"""

ACTIVE_ZONES = f"""
WITH RECURSIVE
cells AS (
    SELECT least(floor(4 * latitude::DOUBLE) + 360, 719)::INT AS cell_row,
        (floor(4 * longitude::DOUBLE)::INT + 720) % 1440 AS cell_col, count(*) AS events
    FROM quake_catalog WHERE {HAS_VALID_COORDINATES} GROUP BY ALL HAVING count(*) >= 2),
active AS (SELECT *, 1440 * cell_row::BIGINT + cell_col AS cell FROM cells),
touches AS (
    SELECT cell, 1440 * (cell_row + step // 3 - 1) + (cell_col + step % 3 + 1439) % 1440 AS neighbour
    FROM (SELECT *, unnest(range(9)) AS step FROM active) WHERE neighbour IN (SELECT cell FROM active)),
reached(cell, origin) AS (
    SELECT cell, cell FROM touches GROUP BY cell HAVING cell = min(neighbour)
    UNION SELECT neighbour, origin FROM reached JOIN touches USING (cell) WHERE neighbour > origin)
SELECT cell_row, cell_col, events, zone_id, count(*) OVER (PARTITION BY zone_id) AS zone_cells,
    (sum(events) OVER (PARTITION BY zone_id))::BIGINT AS zone_events
FROM active JOIN (SELECT cell, min(origin) AS zone_id FROM reached GROUP BY cell) USING (cell)"""

AFTERSHOCK_CHAINS = f"""
WITH RECURSIVE {_POINTS_CTE},
parents AS (
    SELECT one.id, first(other.id ORDER BY other.micros DESC, other.id) AS parent_id
    FROM points one JOIN (SELECT * FROM points WHERE magnitude >= 5) other
        ON one.micros > other.micros AND one.micros <= other.micros + 7 * 86400000000
    WHERE other.magnitude > one.magnitude AND {_HAVERSINE_KM} <= 50 GROUP BY one.id),
chains(id, parent_id, root_id, generation) AS (
    SELECT id, NULL::VARCHAR, id, 0 FROM points ANTI JOIN parents USING (id) WHERE magnitude IS NOT NULL
    UNION ALL
    SELECT parents.id, parents.parent_id, root_id, generation + 1
    FROM parents JOIN chains ON parents.parent_id = chains.id)
SELECT *, count(*) OVER (PARTITION BY root_id) AS sequence_events FROM chains"""

DUPLICATE_REPORT_GROUPS = f"""
WITH RECURSIVE {_POINTS_CTE},
links AS (
    SELECT one.id, other.id AS linked
    FROM (SELECT *, micros // 4000000 + unnest([-1, 0, 1]) AS slot FROM points) one
    JOIN points other ON other.micros // 4000000 = slot AND abs(one.micros - other.micros) <= 4000000
    WHERE one.net != '' AND other.net != '' AND one.net != other.net AND {_HAVERSINE_KM} <= 20),
reached(id, origin) AS (SELECT id, id FROM links UNION SELECT linked, origin FROM reached JOIN links USING (id))
SELECT id, group_id, count(*) OVER (PARTITION BY group_id) AS group_events,
    count(DISTINCT net) OVER (PARTITION BY group_id) AS group_nets
FROM (SELECT id, min(origin) AS group_id FROM reached GROUP BY id) JOIN points USING (id)"""

MAGNITUDE_REGRESSION = """
WITH used AS (SELECT * FROM quake_catalog WHERE magnitude IS NOT NULL AND depth IS NOT NULL AND mag_type != ''),
fitted AS (
    SELECT mag_type, regr_intercept(magnitude, depth) AS a, regr_slope(magnitude, depth) AS b
    FROM used GROUP BY mag_type HAVING count(DISTINCT depth) > 1)
SELECT mag_type, count(*) AS pairs, round(a, 6) AS intercept, round(b, 6) AS slope,
    round(sqrt(avg((magnitude - a - b * depth) ** 2)), 6) AS rmse
FROM used LEFT JOIN fitted USING (mag_type) GROUP BY mag_type, a, b"""

MAGNITUDE_FREQUENCY_FIT = f"""
WITH binned AS (
    SELECT {REGION} AS region, round(magnitude::DOUBLE, 1) AS size
    FROM quake_catalog WHERE type = 'earthquake' AND magnitude IS NOT NULL),
modes AS (
    SELECT region, size AS completeness FROM binned GROUP BY region, size
    QUALIFY row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, size) = 1)
SELECT region, count(*) AS events, completeness, count(*) FILTER (size >= completeness) AS fitted_events,
    if(fitted_events >= 50, 1 / (ln(10) * (avg(size) FILTER (size >= completeness) - completeness + 0.05)), NULL)
        AS b_value,
    log10(fitted_events) + b_value * completeness AS a_value
FROM binned JOIN modes USING (region) GROUP BY region, completeness"""

DECLUSTERED_FREQUENCY_FIT = f"""
WITH traced AS (SELECT * FROM quake_catalog JOIN ({AFTERSHOCK_CHAINS}) USING (id) WHERE type = 'earthquake'),
fitted AS (WITH quake_catalog AS (FROM traced WHERE parent_id IS NULL) FROM ({MAGNITUDE_FREQUENCY_FIT}))
SELECT region, regions.events, coalesce(fitted.events, 0) AS main_shocks, completeness,
    coalesce(fitted_events, 0) AS fitted_events, b_value, a_value
FROM (SELECT {REGION} AS region, count(*) AS events FROM traced GROUP BY ALL) regions LEFT JOIN fitted USING (region)"""
