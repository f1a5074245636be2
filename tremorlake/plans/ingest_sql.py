"""DuckDB reference SQL for the ingest queries."""

from tremorlake.plans._inputs_sql import (
    DAY,
    DERIVED_FIELDS,
    EXPORT_CTE,
    FEED_CTE,
    FIELDS,
    INGESTED_CTE,
    IS_PUBLISHED,
    MERGED_CTE,
    MESSAGES_CTE,
    SEVERITY,
    blanks_as_null,
)
from tremorlake.schema import EVENT_FIELDS

GEOJSON_SCAN = (
    f"WITH {FEED_CTE} SELECT page_id, feature_no, id, reject_reason FROM features"
)

NORMALIZE_EVENTS = (
    f"WITH {FEED_CTE} SELECT page_id, feature_no, {FIELDS} FROM feed_events"
)

SLICED_BACKFILL = f"""
WITH {FEED_CTE},
slices AS (
    SELECT n::INT AS slice_no, DATE '2024-12-01' - 30 * (13 - slice_no) AS slice_start, slice_start + 30 AS slice_end
    FROM range(1, 13) numbers(n)),
published AS (SELECT {DAY} AS event_date FROM feed_events WHERE phase = 'history' AND magnitude >= 2)
SELECT slice_no, slice_start, slice_end, count(event_date) AS events,
    (sum(count(event_date)) OVER (ORDER BY slice_no))::BIGINT AS running_total
FROM slices LEFT JOIN published ON event_date >= slice_start AND event_date < slice_end
GROUP BY slice_no, slice_start, slice_end"""

INCREMENTAL_INGEST = f"""
WITH {FEED_CTE}
SELECT page_id, feature_no, nullif(id, '') AS msg_key, magnitude, place, time
FROM feed_events WHERE phase = 'live' AND magnitude >= 1"""

MESSAGE_DECODE = f"WITH {MESSAGES_CTE} SELECT msg_partition, msg_offset, sent_at, {FIELDS} FROM valid_messages"

MESSAGE_SAMPLE = f"""
WITH {MESSAGES_CTE}
SELECT row_number() OVER (ORDER BY msg_offset, msg_partition) AS message_no, msg_partition, msg_offset,
    event.id, event.magnitude, event.place, event.time
FROM messages LEFT JOIN valid_messages event USING (msg_partition, msg_offset)
QUALIFY message_no % 100 = 0"""

STREAM_ENRICH = f"""
WITH {MESSAGES_CTE} SELECT msg_partition, msg_offset, {FIELDS}, {DERIVED_FIELDS} FROM deliveries WHERE is_valid"""

STREAM_UPSERT = f"WITH {MERGED_CTE} SELECT *, {DERIVED_FIELDS} FROM merged"

CATALOG_UPSERT = f"""
WITH {MERGED_CTE}
SELECT *, CASE WHEN id NOT IN (SELECT id FROM quake_catalog) THEN 'created'
               WHEN id IN (SELECT id FROM valid_messages) THEN 'replaced' ELSE 'kept' END AS outcome
FROM merged"""

FEED_TO_CATALOG = f"WITH {INGESTED_CTE} SELECT *, {DERIVED_FIELDS} FROM ingested"

INGEST_RECONCILIATION = f"""
WITH {FEED_CTE},
sifted AS (
    SELECT *, CASE WHEN reject_reason IS NOT NULL THEN 'rejected' WHEN NOT {IS_PUBLISHED} THEN 'filtered'
                   WHEN id = '' THEN 'empty_id' END AS early_fate,
        row_number() OVER (PARTITION BY early_fate, id ORDER BY fetched_at DESC, page_id DESC, feature_no DESC) AS age
    FROM features),
fates AS (SELECT page_id, coalesce(early_fate, if(age = 1, 'stored', 'superseded')) AS fate FROM sifted)
SELECT page_id, phase, usable, count(fate) AS features, count(*) FILTER (fate = 'rejected') AS rejected,
    count(*) FILTER (fate = 'filtered') AS filtered, count(*) FILTER (fate = 'empty_id') AS empty_id,
    count(*) FILTER (fate = 'superseded') AS superseded, count(*) FILTER (fate = 'stored') AS stored, 0::BIGINT AS lost
FROM checked_pages LEFT JOIN fates USING (page_id) GROUP BY page_id, phase, usable"""

CATALOG_COMPACT = f"""
WITH {MERGED_CTE}
SELECT merged.*, {DERIVED_FIELDS}, msg_partition, msg_offset
FROM merged LEFT JOIN (SELECT id, msg_partition, msg_offset FROM last_messages) USING (id)"""

CATALOG_CREATE = f"WITH {EXPORT_CTE} SELECT *, {DERIVED_FIELDS} FROM last_exported"

CATALOG_SCAN = f"SELECT * {blanks_as_null('id')}, time AS event_timestamp, {SEVERITY} AS severity FROM quake_catalog"

JSON_SCAN = f"WITH {EXPORT_CTE} SELECT file_id, doc_no, {FIELDS} FROM exported"

SNAPSHOT_EXPORT = f"SELECT {FIELDS}, time AS event_timestamp, {SEVERITY} AS severity FROM quake_catalog"

REVISION_HISTORY = f"""
WITH {MESSAGES_CTE},
versions AS (
    SELECT * FROM valid_messages
    QUALIFY row({FIELDS}) IS DISTINCT FROM lag(row({FIELDS})) OVER (PARTITION BY id ORDER BY msg_offset, msg_partition))
SELECT id, row_number() OVER in_id AS version_no, msg_offset, sent_at AS valid_from,
    lead(sent_at) OVER in_id AS valid_to, magnitude, lag(magnitude) OVER in_id AS previous_magnitude, updated,
    coalesce(updated < max(updated) OVER in_id, false) AS stale
FROM versions WINDOW in_id AS (PARTITION BY id ORDER BY msg_offset, msg_partition)"""

TOPIC_AUDIT = f"""
WITH {MESSAGES_CTE}
SELECT msg_partition, count(*) AS deliveries, count(DISTINCT msg_offset) AS messages,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    last_offset - first_offset + 1 - count(DISTINCT msg_offset) AS missing_offsets,
    count(DISTINCT msg_offset) FILTER (NOT is_valid) AS invalid,
    count(DISTINCT msg_offset) FILTER (msg_key IS NULL) AS keyless,
    count(DISTINCT msg_offset) FILTER (is_valid) - count(DISTINCT msg_value) FILTER (is_valid) AS replays,
    count(DISTINCT id) FILTER (is_valid) AS distinct_ids
FROM deliveries GROUP BY msg_partition"""

FEED_COVERAGE_GAPS = f"""
WITH {FEED_CTE},
asked AS (SELECT window_start, window_end, usable FROM checked_pages WHERE window_end > window_start),
covered AS (
    SELECT window_start, window_end FROM asked WHERE usable
    UNION SELECT min(window_start), min(window_start) FROM asked
    UNION SELECT max(window_end), max(window_end) FROM asked),
gaps AS (
    SELECT max(window_end) OVER (ORDER BY window_start, window_end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS gap_start, window_start AS gap_end
    FROM covered QUALIFY gap_start < gap_end)
SELECT gap_start, gap_end, count(window_start) AS failed_pages
FROM gaps LEFT JOIN (SELECT * FROM asked WHERE NOT usable) ON window_start < gap_end AND window_end > gap_start
GROUP BY ALL"""

MISSED_REVISIONS = f"""
WITH {FEED_CTE},
newest AS (
    SELECT * FROM feed_events WHERE id != ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC, page_id DESC, feature_no DESC) = 1)
SELECT newest.id, if(kept.id IS NULL, 'missing', 'outdated') AS finding,
    newest.updated AS feed_updated, newest.magnitude AS feed_magnitude,
    kept.updated AS catalog_updated, kept.magnitude AS catalog_magnitude
FROM newest LEFT JOIN quake_catalog kept ON newest.id = kept.id
WHERE kept.updated IS NULL OR kept.updated < newest.updated"""

_DIFFERING_FIELDS = ", ".join(
    f"if(dump.{name} IS DISTINCT FROM kept.{name}, '{name}', NULL)"
    for name in sorted(EVENT_FIELDS)
)

EXPORT_DRIFT = f"""
WITH {EXPORT_CTE}
SELECT coalesce(dump.id, kept.id) AS id,
    CASE WHEN kept.id IS NULL THEN 'only_export' WHEN dump.id IS NULL THEN 'only_catalog' ELSE 'changed' END AS drift,
    if(drift = 'changed', concat_ws(',', {_DIFFERING_FIELDS}), NULL) AS changed_fields
FROM last_exported dump FULL JOIN (SELECT * {blanks_as_null("id")} FROM quake_catalog) kept ON dump.id = kept.id
WHERE changed_fields IS DISTINCT FROM ''"""
