"""Fields derived from a seismic event."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity classes in ascending order, and the magnitude thresholds between them.
SEVERITIES = ("minor", "light", "moderate", "major")
SEVERITY_EDGES = (3, 5, 7)

# Place strings look like '12 km NW of Town, Land'; UNKNOWN_REGION is the default for a missing place.
REGION_SEPARATOR = " of "
UNKNOWN_REGION = "Region inconnue"


def bucketize(value: Column, edges: Sequence[float], labels: Sequence) -> Column:
    """Return the label of the bucket containing `value`. Lower bounds are inclusive."""
    if len(labels) != len(edges) + 1:
        raise ValueError(
            f"{len(edges)} edges need {len(edges) + 1} labels, not {len(labels)}"
        )
    bucket_expr = F.when(value.isNull(), None)
    for edge, label in zip(edges, labels):
        bucket_expr = bucket_expr.when(value < edge, label)
    return bucket_expr.otherwise(labels[-1])


def severity(magnitude_col: str = "magnitude") -> Column:
    """Return the severity class for a magnitude, or null if the magnitude is null."""
    return bucketize(F.col(magnitude_col), SEVERITY_EDGES, SEVERITIES)


def region(place_col: str = "place") -> Column:
    """Extract the trimmed text after the last ' of ', falling back to the full place, then `UNKNOWN_REGION`."""
    place = F.col(place_col)
    separator = F.lit(REGION_SEPARATOR)
    # Searching from the right is much faster than splitting, and differs only if separators overlap.
    suffix = F.substring_index(place, REGION_SEPARATOR, -1)
    has_overlap = place.contains(REGION_SEPARATOR + REGION_SEPARATOR.lstrip())
    last_part = F.when(
        has_overlap, F.split_part(place, separator, F.lit(-1))
    ).otherwise(suffix)
    return (
        F.when(place.contains(REGION_SEPARATOR), F.trim(last_part))
        .when(place != "", place)
        .otherwise(UNKNOWN_REGION)
    )


def location(
    latitude_col: str = "latitude", longitude_col: str = "longitude"
) -> Column:
    """Build a (lat, lon) struct, or null if either coordinate is null."""
    lat = F.col(latitude_col).cast("double")
    lon = F.col(longitude_col).cast("double")
    return F.when(
        lat.isNotNull() & lon.isNotNull(), F.struct(lat.alias("lat"), lon.alias("lon"))
    )


def has_tsunami_flag() -> Column:
    """Check whether the source flagged the event for a tsunami."""
    return F.col("tsunami") == 1


def strongest_id() -> Column:
    """Aggregate to the id with the highest magnitude, ordering nulls last and breaking ties by lowest id."""
    magnitude = F.col("magnitude")
    return F.min_by("id", F.struct(magnitude.isNull(), -magnitude, "id"))
