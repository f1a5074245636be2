"""Event version history (SCD Type 2), rebuilt from the topic because the catalog keeps only the latest version."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.functions.numbers import floor_div
from tremorlake.schema import EVENT_FIELDS
from tremorlake.sources import messages
from tremorlake.sources.scratch import materialized
from tremorlake.sources.store import Table

REVISIONS = Table(
    "revisions",
    "id string, version_no bigint, msg_offset bigint, valid_from timestamp, valid_to timestamp, "
    "magnitude float, previous_magnitude float, updated timestamp, stale boolean",
)


def revision_history(
    deliveries: DataFrame, offsets_per_block: int = messages.OFFSETS_PER_BLOCK
) -> DataFrame:
    """Return one row per version: a run of consecutive messages for an id with identical event fields.

    A version is `stale` if an earlier version has a later `updated` timestamp. The topic may be skewed
    towards one id, so messages are processed in offset blocks. Only the block summaries are sorted
    per id; they give each block the values it needs from the preceding and following blocks.
    """
    change_flags = materialized(
        _detect_changes_in_blocks(_fingerprint_messages(deliveries), offsets_per_block)
    )
    block_window = Window.partitionBy("id", "block").orderBy("arrival")
    preceding_rows = block_window.rowsBetween(Window.unboundedPreceding, -1)
    max_prior_updated = F.greatest(
        F.max("updated").over(preceding_rows), "updated_before"
    )
    return (
        change_flags.filter("opens_block OR changed")
        .join(_block_boundaries(change_flags), ["id", "block"])
        .filter("changed OR opens_version")
        .select(
            "id",
            (F.col("versions_before") + F.row_number().over(block_window)).alias(
                "version_no"
            ),
            F.col("arrival.position").alias("msg_offset"),
            F.col("sent_at").alias("valid_from"),
            F.coalesce(F.lead("sent_at").over(block_window), "start_after").alias(
                "valid_to"
            ),
            "magnitude",
            F.expr(
                "if(opens_block, magnitude_before, previous_magnitude) AS previous_magnitude"
            ),
            "updated",
            F.coalesce(F.col("updated") < max_prior_updated, F.lit(False)).alias(
                "stale"
            ),
        )
    )


def _fingerprint_messages(deliveries: DataFrame) -> DataFrame:
    """Deduplicate valid messages, replacing most event fields with a SHA-256 digest."""
    normalizers = {"timestamp": "unix_micros({0}) AS {0}", "float": "{0} + 0F AS {0}"}
    fields = ", ".join(
        normalizers.get(data_type, "{0}").format(name)
        for name, data_type in EVENT_FIELDS.items()
    )
    digest = f"unhex(sha2(to_json(struct({fields})), 256)) AS digest"
    events = messages.events_with_arrival(deliveries)
    return events.selectExpr(
        "id", "arrival", "sent_at", "magnitude", "updated", digest
    ).distinct()


def _detect_changes_in_blocks(
    fingerprints: DataFrame, offsets_per_block: int
) -> DataFrame:
    """Flag messages that differ from the previous message with the same id and offset block."""
    block_window = Window.partitionBy("id", "block").orderBy("arrival")
    previous_digest = F.lag("digest").over(block_window)
    return fingerprints.withColumn(
        "block", floor_div(F.col("arrival.position"), offsets_per_block)
    ).withColumns(
        {
            "opens_block": previous_digest.isNull(),
            "changed": F.coalesce(previous_digest != F.col("digest"), F.lit(False)),
            "previous_magnitude": F.lag("magnitude").over(block_window),
        }
    )


def _block_boundaries(change_flags: DataFrame) -> DataFrame:
    """Return, per id and block, whether its first message starts a version, plus context from surrounding blocks."""
    summaries = change_flags.groupBy("id", "block").agg(
        F.expr("min_by(struct(digest, sent_at), arrival) AS head"),
        F.expr("max_by(struct(digest, magnitude), arrival) AS tail"),
        F.expr("min_by(sent_at, if(changed, arrival, NULL)) AS first_change"),
        F.count_if("changed").alias("changes"),
        F.max("updated").alias("newest"),
    )
    id_window = Window.partitionBy("id").orderBy("block")
    preceding = id_window.rowsBetween(Window.unboundedPreceding, -1)
    following = (
        Window.partitionBy("id")
        .orderBy(F.desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opens_version = ~F.col("head.digest").eqNullSafe(
        F.lag("tail.digest").over(id_window)
    )
    return summaries.withColumn("opens_version", opens_version).select(
        "id",
        "block",
        "opens_version",
        F.coalesce(
            F.sum(F.expr("changes + int(opens_version)")).over(preceding), F.lit(0)
        ).alias("versions_before"),
        F.max("newest").over(preceding).alias("updated_before"),
        F.lag("tail.magnitude").over(id_window).alias("magnitude_before"),
        F.last(F.expr("if(opens_version, head.sent_at, first_change)"), True)
        .over(following)
        .alias("start_after"),
    )
