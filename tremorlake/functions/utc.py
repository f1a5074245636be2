"""Date and time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY))


def period_start(timestamp: Column | str, unit: str) -> Column:
    """Truncate a timestamp to the first date of its 'day', 'week' (starting Monday), 'month' or 'year'."""
    return day(timestamp) if unit == "day" else F.trunc(day(timestamp), unit)


def month_key(date: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return F.date_format(date, "yyyy-MM")


def start_of_day(date: object) -> Column:
    """Return the midnight UTC timestamp for a `datetime.date` or a yyyy-MM-dd string."""
    return F.lit(f"{date}T00:00:00Z").cast("timestamp")


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 with a Z suffix, including six fractional digits unless all are zero."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01'")
    utc_string = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch).cast(
        "string"
    )
    is_whole_second = F.unix_micros(timestamp) % MICROS_PER_SECOND == 0
    width = F.when(is_whole_second, len("yyyy-MM-dd HH:mm:ss")).otherwise(
        len("yyyy-MM-dd HH:mm:ss.SSSSSS")
    )
    return F.concat(
        F.replace(F.rpad(utc_string, width, "0"), F.lit(" "), F.lit("T")), F.lit("Z")
    )
