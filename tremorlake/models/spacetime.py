"""Spatial grid cubes and time slots, used as join keys to turn a proximity join into an equi-join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions import geo
from tremorlake.functions.numbers import floor_div
from tremorlake.operators.rows import drop_nulls

COORDINATES = (*geo.AXES, "t")

# Large enough to keep cube IDs unique for sides down to about 15 metres.
CUBES_PER_AXIS = 2**20


def to_spacetime_points(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Return id, `extra_cols`, x, y, z (km) and t (microseconds) for events with a time and valid coordinates."""
    valid_events = drop_nulls(events, "time").filter(geo.has_valid_coordinates())
    return valid_events.select(
        "id", *extra_cols, *geo.position(), F.unix_micros("time").alias("t")
    )


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Prefix every column name to disambiguate one side of a self-join."""
    return df.toDF(*(prefix + name for name in df.columns))


def within_km(surface_km: float, prefix: str) -> Column:
    """Return a predicate that is true when the unprefixed and prefixed points are at most `surface_km` apart."""
    squared_diffs = (
        f"({axis} - {prefix}{axis}) * ({axis} - {prefix}{axis})" for axis in geo.AXES
    )
    return F.expr(" + ".join(squared_diffs)) <= geo.chord_km(surface_km) ** 2


def cube(side_km: float) -> Column:
    """Return the ID of the grid cube that contains the point."""
    return _cube_number(*(f"floor({axis} / {side_km}D)" for axis in geo.AXES))


def slot(slot_micros: Column | int) -> Column:
    """Return the index of the time slot that contains the point."""
    return floor_div(F.col("t"), slot_micros)


def explode_to_cubes(points: DataFrame, side_km: float, radius_km: float) -> DataFrame:
    """Explode each point into one row per `cube` that may contain a point within `radius_km`."""
    exploded = points
    for axis in geo.AXES:
        first, last = (
            f"floor(({axis} {sign} {radius_km}D) / {side_km}D)" for sign in "-+"
        )
        exploded = exploded.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS _{axis}"
        )
    return exploded.select(
        *points.columns, _cube_number("_x", "_y", "_z").alias("cube")
    )


def explode_to_slots(
    points: DataFrame, slot_micros: Column | int, start: int, end: Column | int
) -> DataFrame:
    """Explode each point into one row per `slot` between `start` and `end` microseconds after its time."""
    first, last = (
        floor_div(F.col("t") + offset, slot_micros) for offset in (start, end)
    )
    return points.withColumn("slot", F.explode(F.sequence(first, last)))


def _cube_number(x: str, y: str, z: str) -> Column:
    return F.expr(f"({x} * {CUBES_PER_AXIS} + {y}) * {CUBES_PER_AXIS} + {z}")
