"""JSON parsing and serialization for events."""

import secrets
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions import utc
from tremorlake.functions.conversions import convert, strict_variant_get
from tremorlake.operators.rows import with_column_evaluated_once
from tremorlake.schema import EVENT_FIELDS, to_ddl
from tremorlake.session import built_once

DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

_SENTINEL = secrets.token_hex(8)


def raw_event_schema(fields: Iterable[str] = EVENT_FIELDS) -> str:
    """Return the DDL schema used to parse a flat event.

    Fields are read as strings and converted individually, so one bad value does not affect the others.
    The id is read as a variant to preserve its JSON type, because only string ids are valid.
    """
    return f"struct<{to_ddl({name: 'variant' if name == 'id' else 'string' for name in fields})}>"


def with_parsed_json(df: DataFrame, name: str, text: Column, schema: str) -> DataFrame:
    """Parse `text` into the struct or array column `name`; null unless it is exactly one JSON value of `schema`.

    Spark's parser returns partial results on error and ignores anything after the first value.
    To detect both cases, the text is wrapped in an array between two random sentinels that the input
    cannot forge. Anything other than one complete value then invalidates the array.

    Duplicate keys take their last value. Spark only supports this through a setting read at task
    execution time, so this function enables it on the session of `df` as a side effect.
    """
    df.sparkSession.conf.set(DUPLICATE_KEYS_SETTING, "true")
    if schema.startswith("struct<"):
        element_schema, sentinel_json, sentinel_accessor = (
            schema.replace("<", "<_seal: string, ", 1),
            f'{{"_seal":"{_SENTINEL}"}}',
            "{}._seal",
        )
    else:
        element_schema, sentinel_json, sentinel_accessor = (
            schema,
            f'["{_SENTINEL}"]',
            "try_cast(get({}, 0) AS string)",
        )
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"values":[{sentinel_json},'), text, F.lit(f",{sentinel_json}]}}")
        ),
        f"values array<{element_schema}>, damaged string",
        {"columnNameOfCorruptRecord": "damaged", "allowSingleQuotes": "false"},
    )
    sentinels_match = " AND ".join(
        f"{sentinel_accessor.format(f'get({name}.values, {index})')} = '{_SENTINEL}'"
        for index in (0, 2)
    )
    is_valid = (
        f"{name}.damaged IS NULL AND size({name}.values) = 3 AND {sentinels_match}"
    )
    return with_column_evaluated_once(df, name, envelope).withColumn(
        name, F.expr(f"if({is_valid}, {name}.values[1], NULL)")
    )


@built_once
def typed_field(parsed: str, name: str) -> Column:
    """Extract an event field from a `raw_event_schema` column and convert it to its target type."""
    raw_value = F.col(parsed)[name]
    return (
        strict_variant_get(raw_value, "string")
        if name == "id"
        else convert(raw_value, EVENT_FIELDS[name])
    ).alias(name)


@built_once
def event_json() -> Column:
    """Serialize the row's event fields as a JSON object with explicit nulls and ISO 8601 timestamps."""
    fields = (
        utc.format_iso_timestamp(name).alias(name) if data_type == "timestamp" else name
        for name, data_type in EVENT_FIELDS.items()
    )
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
