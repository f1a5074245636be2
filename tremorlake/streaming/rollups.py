"""Materialized aggregates, maintained incrementally as events are added, revised or moved between groups.

A revision must retract the previous version, which Spark's streaming aggregates cannot do, and may
lower a maximum. Each rollup therefore stores three tables: each id's current group (`members`), event
counts by group and magnitude (`tally`), and totals per group (`totals`). A batch writes only the
affected ids and groups and never re-aggregates a group's events. A small batch also reads only the
Parquet pages that contain its ids.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.functions import geo, utc
from tremorlake.functions.events import has_tsunami_flag
from tremorlake.functions.measures import weighted_mean
from tremorlake.operators.latest import latest_per_key
from tremorlake.operators.rows import lookup_filter, drop_nulls
from tremorlake.reports.timelines import WEEKLY_SIGNIFICANT_MAGNITUDE
from tremorlake.schema import ARRIVAL_TYPE, to_ddl
from tremorlake.session import cached, run_concurrently
from tremorlake.sources import catalog, messages
from tremorlake.sources.store import Draft, Table, load_current_version, next_version
from tremorlake.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    TriggerConfig,
    versioned_writer,
    run,
)


@dataclass(frozen=True)
class Rollup:
    """Totals per group. `locate` derives the grouping keys from `located_by`; rows with a null key are excluded."""

    group: Mapping[str, str]
    located_by: Sequence[str]
    locate: Callable[[], Sequence[Column]]

    @property
    def fields(self) -> list[str]:
        """The event fields that the rollup reads besides the id."""
        return ["magnitude", "tsunami", *self.located_by]

    @property
    def members(self) -> Table:
        facts_type = f"struct<{self._facts}>"
        schema = f"id string, arrival {ARRIVAL_TYPE}, now {facts_type}, formerly {facts_type}"
        return Table("members", schema, key=["id"], sort_by=["id"])

    @property
    def tally(self) -> Table:
        return Table("tally", f"{self._facts}, events bigint", key=list(self.group))

    @property
    def totals(self) -> Table:
        counts = "events bigint, significant bigint, tsunami_events bigint"
        measures = f"{counts}, mean_magnitude double, max_magnitude double"
        return Table(
            "totals", f"{to_ddl(self.group)}, {measures}", key=list(self.group)
        )

    def start(self, draft: Draft, events: DataFrame) -> None:
        """Rebuild the rollup from events with unique ids. Any message with the same id supersedes its initial row."""
        members = self._as_members(
            events.withColumn("arrival", F.lit(None).cast(ARRIVAL_TYPE))
        )
        counts = self._summed(members.selectExpr("now.*", "1L AS events"))
        run_concurrently(
            draft.spark,
            lambda: draft.replace(self.members, members),
            lambda: draft.replace(
                self.totals, self._totals_of(draft.replace(self.tally, counts))
            ),
        )

    def apply(self, draft: Draft, events: DataFrame) -> None:
        """Merge events into the rollup, counting only the latest `arrival` per id across all batches."""
        with cached(
            latest_per_key(self._as_members(events), "id", "arrival")
        ) as incoming_df:
            existing_df = (
                draft.read(self.members)
                .filter(lookup_filter(incoming_df, "id"))
                .join(incoming_df, "id", "left_semi")
            )
            previous_df = existing_df.selectExpr(
                "id", "arrival AS stored_arrival", "now AS formerly"
            )
            joined_df = incoming_df.join(previous_df, "id", "left")
            upserted_df = draft.update(
                self.members,
                joined_df.filter("stored_arrival IS NULL OR stored_arrival < arrival"),
            )

        deltas = upserted_df.selectExpr(
            "stack(2, now, 1L, formerly, -1L) AS (facts, events)"
        ).select("facts.*", "events")
        affected_groups = drop_nulls(deltas, *self.group).select(*self.group).distinct()
        previous_counts = draft.read(self.tally).join(
            affected_groups, list(self.group), "left_semi"
        )
        counts = draft.update(
            self.tally,
            self._summed(previous_counts.unionByName(deltas)),
            clear=affected_groups,
        )
        draft.update(self.totals, self._totals_of(counts), clear=affected_groups)

    @property
    def _facts(self) -> str:
        return f"{to_ddl(self.group)}, magnitude float, flagged boolean"

    def _as_members(self, events: DataFrame) -> DataFrame:
        group_cols = (
            column.alias(name) for name, column in zip(self.group, self.locate())
        )
        facts = F.struct(*group_cols, "magnitude", has_tsunami_flag().alias("flagged"))
        return events.select("id", "arrival", facts.alias("now"))

    def _summed(self, counts: DataFrame) -> DataFrame:
        grouped = drop_nulls(counts, *self.group).groupBy(
            *self.group, "magnitude", "flagged"
        )
        return grouped.agg(F.sum("events").alias("events")).filter("events > 0")

    def _totals_of(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*self.group).agg(
            F.sum("events").alias("events"),
            F.expr(
                f"sum(if(magnitude >= {WEEKLY_SIGNIFICANT_MAGNITUDE}, events, 0)) AS significant"
            ),
            F.expr("sum(if(flagged, events, 0)) AS tsunami_events"),
            weighted_mean("magnitude", "events").alias("mean_magnitude"),
            F.max("magnitude").alias("max_magnitude"),
        )


WEEKLY_ROLLUP = Rollup(
    {"week_start": "date"}, ["time"], lambda: [utc.period_start("time", "week")]
)
DAILY_MAGNITUDE_ROLLUP = Rollup(
    {"event_date": "date"},
    ["time"],
    lambda: [F.when(F.isnotnull("magnitude"), utc.day("time"))],
)
MAP_CELL_ROLLUP = Rollup(
    {"cell_lat": "int", "cell_lon": "int"},
    ["latitude", "longitude"],
    lambda: [F.when(geo.has_valid_coordinates(), axis) for axis in geo.grid_cell()],
)


def keep_rollup_live(
    spark: SparkSession,
    topic: str,
    target: str,
    progress: str,
    pace: TriggerConfig = AVAILABLE_NOW_TRIGGER,
    *,
    rollup: Rollup,
    start_from: str | None = None,
) -> None:
    """Maintain `rollup.totals` at `target`, initializing a new rollup from the catalog at `start_from` if given."""
    if start_from and not load_current_version(spark, target).has(rollup.totals):
        with next_version(spark, target) as draft:
            rollup.start(draft, catalog.read_documents(spark, start_from))
    events = messages.events_with_arrival(
        messages.stream_topic(spark, topic, pace.files_per_batch), rollup.fields
    )
    run({progress: versioned_writer(events, rollup.apply, target)}, pace)
