"""Explicit schema definitions. The library never uses schema inference."""

from collections.abc import Mapping


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert a name-to-type mapping to a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


EVENT_FIELDS = {
    "id": "string",
    "magnitude": "float",
    "place": "string",
    "time": "timestamp",
    "updated": "timestamp",
    "type": "string",
    "title": "string",
    "status": "string",
    "tsunami": "int",
    "sig": "int",
    "net": "string",
    "nst": "int",
    "dmin": "float",
    "rms": "float",
    "gap": "float",
    "mag_type": "string",
    "longitude": "float",
    "latitude": "float",
    "depth": "float",
    "url": "string",
}

# Input schema for the analyses: the event fields plus two flat derived fields.
ANALYSIS_FIELDS = {**EVENT_FIELDS, "event_timestamp": "timestamp", "severity": "string"}

# Catalog storage schema: the analysis fields plus the geo point.
DOCUMENT_FIELDS = {**ANALYSIS_FIELDS, "location": "struct<lat: double, lon: double>"}

# Sort key for the versions of an event. For a topic message it holds the offset and the partition;
# for a feed feature, the fetch time, the page and the position in the page.
ARRIVAL_TYPE = "struct<position: bigint, source: bigint, item: int>"

EVENT_SCHEMA = to_ddl(EVENT_FIELDS)

MESSAGE_SCHEMA = "msg_key binary, msg_value binary, msg_partition int, msg_offset bigint, sent_at timestamp"

FEED_PAGE_SCHEMA = (
    "page_id bigint, phase string, window_start timestamp, window_end timestamp, "
    "fetched_at timestamp, http_status int, body string"
)

EXPORT_FILE_SCHEMA = "file_id bigint, written_at timestamp, body string"

SAVED_SEARCH_SCHEMA = (
    "search_id bigint, query_text string, min_magnitude float, max_hits int"
)

STOP_WORD_SCHEMA = "word string, lang string"

LONG_TEXT_SCHEMA = "doc_id bigint, text string"
