"""Find duplicate reports of the same shock from different networks, which an upsert by id cannot merge.

Two reports are linked if their networks differ and they are close in time and space. In dense areas,
enumerating all links would be quadratic, and only a few are needed to find the connected components.
Reports are therefore binned into boxes small enough that all reports in a box are in range of each other:

1. A dense box with two or more networks is connected, so it is collapsed into a single node.
2. Every report is compared with nearby probes: two representatives from each dense box, and all
   reports from the other boxes.
3. Pairs of dense boxes that are in range, and not yet entirely in one component, are bisected repeatedly.
   Sub-boxes that are entirely in range need one edge per report, while pairs that are out of range or
   already in one component are pruned. This makes the result exact.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions import geo, utc
from tremorlake.models import spacetime
from tremorlake.models.spacetime import COORDINATES, prefix_columns
from tremorlake.operators.buckets import summarise
from tremorlake.operators.graph import connected_components
from tremorlake.operators.rows import drop_nulls
from tremorlake.operators.skew import salted_join
from tremorlake.sources.scratch import materialized

# A box with more reports than this is treated as dense.
MAX_REPORTS_PER_BOX = 6

# Join cell size as a multiple of the match tolerance, chosen so that a probe is replicated to five cells on average.
CELL_REACHES = 4


@dataclass(frozen=True)
class DuplicateRule:
    """Distance and time tolerances for matching two reports of the same shock."""

    km: float = 20.0
    seconds: float = 4.0

    @property
    def micros(self) -> int:
        return round(self.seconds * utc.MICROS_PER_SECOND)


def find_duplicate_groups(
    events: DataFrame,
    rule: DuplicateRule = DuplicateRule(),
    max_reports_per_box: int = MAX_REPORTS_PER_BOX,
) -> DataFrame:
    """Return each linked report with its duplicate group's smallest id, report count and network count."""
    box_key = F.concat_ws(
        "/",
        spacetime.cube(geo.chord_km(rule.km) / math.sqrt(3)),
        spacetime.slot(rule.micros),
    )
    binned_reports = spacetime.to_spacetime_points(
        events.filter(F.col("net") != ""), "net"
    ).withColumn("box", box_key)
    dense_boxes = materialized(_find_dense_boxes(binned_reports, max_reports_per_box))
    reports = materialized(
        salted_join(binned_reports, dense_boxes, "box", "id", "left")
    )
    reports = reports.withColumn("node", F.coalesce("merged_node", "id"))

    probes = reports.filter("probes IS NULL OR array_contains(probes, id)")
    labels = connected_components(
        _links(_join_nearby(reports, probes, rule, reaches=1), rule)
    )
    if not dense_boxes.isEmpty():
        dense_edges = _link_dense_boxes(
            materialized(_with_component(drop_nulls(reports, "probes"), labels)), rule
        )
        if dense_edges:
            labels = connected_components(
                reduce(DataFrame.union, [*dense_edges, labels])
            )

    members = materialized(
        drop_nulls(_with_component(reports, labels), "component").select(
            "id", "net", "component"
        )
    )
    group_stats = members.groupBy("component").agg(
        F.min("id").alias("group_id"),
        F.count("*").alias("group_events"),
        F.count_distinct("net").alias("group_nets"),
    )
    return salted_join(members, group_stats, "component", "id").drop("component", "net")


def _find_dense_boxes(binned_reports: DataFrame, max_reports: int) -> DataFrame:
    """Return each dense box with two representative report ids as `probes`.

    If the box has multiple networks, the probes come from different ones and `merged_node` is set.
    """
    report = F.struct("net", "id")
    return (
        summarise(
            binned_reports,
            ["box"],
            [F.min(report).alias("one"), F.max(report).alias("other")],
        )
        .filter(F.col("events") > max_reports)
        .selectExpr(
            "box",
            "array(one.id, other.id) AS probes",
            "if(one.net = other.net, NULL, one.id) AS merged_node",
        )
    )


def _with_component(reports: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the `component` column, which is null for reports that are not yet linked."""
    labelled = salted_join(reports, labels, "node", "id", "left")
    return labelled.withColumn("component", F.coalesce("component", "merged_node"))


def _join_nearby(
    points: DataFrame, other_points: DataFrame, rule: DuplicateRule, reaches: int
) -> DataFrame:
    """Join each point to a superset of the `other_points` within `reaches` times the rule's tolerances."""
    side_km = rule.km * CELL_REACHES
    slot_micros = rule.micros * CELL_REACHES
    replicated = spacetime.explode_to_cubes(other_points, side_km, rule.km * reaches)
    replicated = spacetime.explode_to_slots(
        replicated, slot_micros, -rule.micros * reaches, rule.micros * reaches
    )
    same_cell = (spacetime.cube(side_km) == F.col("other_cube")) & (
        spacetime.slot(slot_micros) == F.col("other_slot")
    )
    return points.join(prefix_columns(replicated, "other_"), same_cell)


def _links(pairs: DataFrame, rule: DuplicateRule) -> DataFrame:
    """Return (source, target) edges for pairs of reports from different networks within the rule's tolerances."""
    time_matches = pairs.filter(
        f"abs(t - other_t) <= {rule.micros} AND net != other_net"
    )
    linked_pairs = time_matches.filter(spacetime.within_km(rule.km, "other_"))
    return linked_pairs.selectExpr("node AS source", "other_node AS target")


def _link_dense_boxes(dense_reports: DataFrame, rule: DuplicateRule) -> list[DataFrame]:
    """Return edge DataFrames with the same connectivity as the full set of links between dense boxes."""
    reports = materialized(
        dense_reports.selectExpr(
            "coalesce(component, node) node", "box", "net", *COORDINATES
        ).distinct()
    )
    boxes = materialized(_summarise_boxes(reports))
    # A box is smaller than the tolerance, so boxes in range have corners within twice the tolerance.
    pairs = _filter_candidate_pairs(
        _join_nearby(boxes, boxes, rule, reaches=2).filter("box < other_box"), rule
    )
    edges = []
    while not pairs.isEmpty():
        if not (linked_pairs := pairs.filter("all_linked")).isEmpty():
            edges.append(materialized(_build_spanning_edges(reports, linked_pairs)))
            labelled = salted_join(
                reports, connected_components(edges[-1]), "node", "t", "left"
            )
            reports = labelled.withColumn("node", F.coalesce("component", "node")).drop(
                "component"
            )
        pairs = pairs.filter("NOT all_linked").selectExpr(
            "box AS whole", "other_box AS other_whole"
        )
        boxes_to_split = pairs.select(
            F.explode(F.array(*pairs.columns)).alias("box")
        ).distinct()
        reports = materialized(
            _bisect_boxes(reports, boxes.join(boxes_to_split, "box"))
        )
        boxes = materialized(_summarise_boxes(reports))
        sub_boxes = boxes.withColumn(
            "whole", F.expr(f"left(box, length(box) - {len(COORDINATES)})")
        )
        pairs = _filter_candidate_pairs(
            pairs.join(sub_boxes, "whole").join(
                prefix_columns(sub_boxes, "other_"), "other_whole"
            ),
            rule,
        )
    return edges


def _summarise_boxes(reports: DataFrame) -> DataFrame:
    """Return each box's bounds, a representative `hub` node, and its node and network where all its reports agree."""
    bounds = [
        *(F.min(c).alias(c) for c in COORDINATES),
        *(F.max(c).alias(f"max_{c}") for c in COORDINATES),
    ]
    shared_values = (
        F.expr(f"if(min({name}) = max({name}), min({name}), NULL) AS {name}")
        for name in ("node", "net")
    )
    return reports.groupBy("box").agg(
        *bounds, F.min("node").alias("hub"), *shared_values
    )


def _filter_candidate_pairs(pairs: DataFrame, rule: DuplicateRule) -> DataFrame:
    """Keep box pairs that could merge two components, flagging those entirely within tolerance as `all_linked`."""

    def build_range_predicate(distance_template: str) -> str:
        squared_distance = " + ".join(
            f"pow({distance_template.format(axis)}, 2)" for axis in geo.AXES
        )
        return f"{distance_template.format('t')} <= {rule.micros} AND {squared_distance} <= {geo.chord_km(rule.km) ** 2!r}D"

    nearest_in_range = build_range_predicate(
        "greatest({0} - other_max_{0}, other_{0} - max_{0}, 0)"
    )
    farthest_in_range = build_range_predicate(
        "greatest(max_{0} - other_{0}, other_max_{0} - {0})"
    )
    candidates = pairs.filter(
        f"(node = other_node OR net = other_net) IS NOT TRUE AND {nearest_in_range}"
    )
    return materialized(
        candidates.selectExpr(
            "box", "hub", "other_box", "other_hub", f"{farthest_in_range} AS all_linked"
        )
    )


def _build_spanning_edges(reports: DataFrame, linked_pairs: DataFrame) -> DataFrame:
    """Build one edge per pair of fully linked boxes, plus one from each of their reports to its box's hub."""
    hubs = linked_pairs.selectExpr(
        "stack(2, box, hub, other_box, other_hub) AS (box, hub)"
    ).distinct()
    report_edges = salted_join(reports, hubs, "box", "node").selectExpr(
        "node AS source", "hub AS target"
    )
    return report_edges.union(linked_pairs.select("hub", "other_hub")).distinct()


def _bisect_boxes(reports: DataFrame, boxes: DataFrame) -> DataFrame:
    """Assign the reports in `boxes` to sub-boxes, appending a digit per axis (0 lower, 1 upper) to the box key."""
    bounds = boxes.selectExpr(
        "box",
        *(f"struct({c} AS low, max_{c} AS high) AS {c}_span" for c in COORDINATES),
    )
    digit_exprs = (
        f"int({c} - {c}_span.low > {c}_span.high - {c})" for c in COORDINATES
    )
    points = reports.withColumn("point", F.struct("node", *COORDINATES))
    bisected = salted_join(points, bounds, "box", "point").withColumn(
        "box", F.expr(f"concat(box, {', '.join(digit_exprs)})")
    )
    return bisected.select(reports.columns)
