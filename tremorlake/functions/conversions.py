"""Strict type conversions for JSON values. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts alone would also accept '1.5f', 'NaN', hexadecimal floats and a bare year.
NUMBER_PATTERN = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
INTEGER_PATTERN = r"^-?\d+\z"
ISO_COMPLETE_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?Z\z"
ISO_PARTS_PATTERN = r"^(\d{4}-\d\d-\d\d)(?:([T ]\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
ISO_DEFAULTS = ("", "T00:00", ":00", "Z")

# The first and last millisecond of the years 1 to 9999.
EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def to_float(text: Column) -> Column:
    """Parse a string as a finite 32-bit float."""
    number = text.try_cast("float")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def to_int(text: Column) -> Column:
    """Parse a string as a 32-bit integer; '5.0' becomes 5 and '5.5' becomes null."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(NUMBER_PATTERN) & (number == F.rint(number)), number.try_cast("int")
    )


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if outside the years 1 to 9999."""
    return F.when(millis.between(*EPOCH_MILLIS_RANGE), F.timestamp_millis(millis))


def to_instant(text: Column) -> Column:
    """Parse epoch milliseconds or ISO 8601 as a timestamp. The time defaults to midnight and the zone to UTC."""

    def fill_iso_defaults(iso_text: Column) -> Column:
        parts = (
            F.nullif(F.regexp_extract(iso_text, ISO_PARTS_PATTERN, group), F.lit(""))
            for group in range(1, 5)
        )
        return F.concat(
            *(
                F.coalesce(part, F.lit(default))
                for part, default in zip(parts, ISO_DEFAULTS)
            )
        )

    # The lambda deliberately keeps the projection out of whole-stage code generation. Fused into one
    # method, an event's conversions exceed the JVM's JIT method size limit and run far slower.
    normalized_iso = F.transform(
        F.array(F.translate(text, " ", "T")), fill_iso_defaults
    )[0]
    return (
        F.when(text.rlike(ISO_COMPLETE_PATTERN), text.try_cast("timestamp"))
        .when(text.rlike(INTEGER_PATTERN), from_epoch_millis(text.try_cast("bigint")))
        .when(text.rlike(ISO_PARTS_PATTERN), normalized_iso.try_cast("timestamp"))
    )


def convert(text: Column, data_type: str) -> Column:
    """Convert a string column to one of the data types in the event schema."""
    if data_type == "string":
        return text
    return {"float": to_float, "int": to_int, "timestamp": to_instant}[data_type](text)


def strict_variant_get(variant: Column, data_type: str) -> Column:
    """Return a variant's value if its JSON type matches `data_type` ('string' or 'bigint'), else null."""
    return F.when(
        F.schema_of_variant(variant) == data_type.upper(), variant.try_cast(data_type)
    )
