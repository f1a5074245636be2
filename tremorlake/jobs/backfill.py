"""Backfill job: publish landed history pages as keyed messages, partitioned by time slice."""

from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.functions import utc
from tremorlake.operators.buckets import summarise
from tremorlake.operators.rows import filter_term, filter_range
from tremorlake.operators.series import running_total
from tremorlake.session import run_concurrently
from tremorlake.sources import feed, messages
from tremorlake.sources.scratch import materialized
from tremorlake.sources.store import Draft, Table, load_current_version, next_version
from tremorlake.sources.tables import literal_table

HISTORY = Table(
    "history", f"{messages.PUBLISHED}, slice_start date", partition_by=["slice_start"]
)

# Tracks which slices have already been published from each page.
PAGES_DONE = Table("pages_done", "page_id bigint, slices array<date>", key=["page_id"])


@dataclass(frozen=True)
class Backfill:
    """Backfill settings: `slices` intervals of `days` days before `as_of`, and the minimum magnitude."""

    as_of: date
    slices: int = 12
    days: int = 30
    min_magnitude: float = 2.0

    def starts(self) -> list[date]:
        """Return the start date of each slice, oldest first."""
        return [
            self.as_of - timedelta(self.days * offset)
            for offset in range(self.slices, 0, -1)
        ]

    def takes_event(self) -> Column:
        """Check whether an event meets the minimum magnitude and falls within the backfill date range."""
        in_date_range = utc.day("time").between(
            self.starts()[0], self.as_of - timedelta(1)
        )
        return in_date_range & (
            F.col("magnitude") >= F.lit(self.min_magnitude).cast("float")
        )


def publish_history(
    spark: SparkSession,
    pages: str,
    target: str,
    plan: Backfill,
    slices_per_commit: int | None = None,
) -> DataFrame:
    """Publish unprocessed slices and pages to `target`, and return message counts for all slices.

    Events are assigned to slices by event time, regardless of their source page. Pages are parsed once;
    with `slices_per_commit`, an interrupted run loses at most that many uncommitted slices.
    """
    version = load_current_version(spark, target)
    settings = [str(plan.as_of), plan.days, plan.min_magnitude]
    if version.notes.get("settings", settings) != settings:
        raise ValueError(
            f"{target} holds slices for another date, length or floor: {version.notes['settings']}"
        )
    completed_pages = version.read(PAGES_DONE).filter(
        F.size(F.array_except(F.lit(plan.starts()), "slices")) == 0
    )
    pending_pages = filter_term(feed.read_pages(spark, pages), "phase", "history").join(
        completed_pages, "page_id", "left_anti"
    )
    parsed_df = materialized(feed.parse_pages(pending_pages))
    page_ids = materialized(pending_pages.select("page_id"))
    if not page_ids.isEmpty():
        for starts in batched(plan.starts(), slices_per_commit or plan.slices):
            with next_version(spark, target) as draft:
                _publish_slices(draft, parsed_df, page_ids, plan, list(starts))
                draft.notes["settings"] = settings
    return _build_slice_report(load_current_version(spark, target).read(HISTORY), plan)


def _publish_slices(
    draft: Draft,
    unpacked: DataFrame,
    page_ids: DataFrame,
    plan: Backfill,
    starts: list[date],
) -> None:
    progress_df = draft.read(PAGES_DONE)
    event_date = utc.day("time")
    slice_start = F.date_sub(
        event_date, F.pmod(F.datediff(event_date, F.lit(plan.as_of)), F.lit(plan.days))
    )
    events = filter_range(
        feed.accepted_features(unpacked), "magnitude", plan.min_magnitude
    ).withColumn("slice_start", slice_start)
    published_keys = progress_df.select(
        "page_id", F.explode("slices").alias("slice_start")
    )
    new_events = events.filter(F.col("slice_start").isin(starts)).join(
        published_keys, published_keys.columns, "left_anti"
    )
    slices = F.array_union(F.coalesce("slices", F.array()), F.lit(starts))
    run_concurrently(
        draft.spark,
        partial(
            draft.update,
            HISTORY,
            messages.encode(new_events, *feed.ORIGIN_COLUMNS, "slice_start"),
        ),
        partial(
            draft.update,
            feed.FEED_REJECTS,
            feed.rejected(unpacked).join(progress_df, "page_id", "left_anti"),
        ),
        partial(
            draft.update,
            PAGES_DONE,
            page_ids.join(progress_df, "page_id", "left").withColumn("slices", slices),
        ),
    )


def _build_slice_report(history_df: DataFrame, plan: Backfill) -> DataFrame:
    slices_df = literal_table(
        history_df.sparkSession,
        "slice_no int, slice_start date, slice_end date",
        (
            {
                "slice_no": slice_no,
                "slice_start": start,
                "slice_end": start + timedelta(plan.days),
            }
            for slice_no, start in enumerate(plan.starts(), 1)
        ),
    )
    counts_df = slices_df.join(
        summarise(history_df, ["slice_start"]), "slice_start", "left"
    ).fillna(0, "events")
    return counts_df.select(
        *slices_df.columns,
        "events",
        running_total("events", "slice_no").alias("running_total"),
    )
