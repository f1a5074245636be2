"""Numeric bucketing and formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Nine significant digits uniquely identify any 32-bit float.
FLOAT_DIGITS = 9


def bucket_start(value: Column, width: float) -> Column:
    """Round `value` down to a multiple of `width`."""
    quotient = value.cast("double") / width
    # `floor` returns a 64-bit integer; a double large enough to overflow it has no fractional part.
    return (
        F.when(F.abs(quotient) < 2**62, F.floor(quotient)).otherwise(quotient) * width
    )


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer floor division, exact for all 64-bit values."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def shortest_decimal(value: Column) -> Column:
    """Format a 32-bit float as the shortest plain decimal that round-trips, such as 2.7 or 10."""

    def format_float(number: Column, precision: Column, specifier: str) -> Column:
        return F.printf(
            F.concat(F.lit("%."), precision.cast("string"), F.lit(specifier)),
            number.cast("double"),
        )

    candidates = F.transform(
        F.sequence(F.lit(0), F.lit(FLOAT_DIGITS - 1)),
        lambda n: format_float(value, n, "e"),
    )
    shortest = F.get(
        F.filter(candidates, lambda text: text.try_cast("float") == value), 0
    )
    fraction_digits = F.length(F.regexp_extract(shortest, r"\.(\d+)", 1))
    exponent = F.substring_index(shortest, "e", -1).cast("int")
    return F.when(
        value.isNotNull(),
        format_float(shortest, F.greatest(fraction_digits - exponent, F.lit(0)), "f"),
    )
