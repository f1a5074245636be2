"""Search result formatting: term highlights, fragments of long texts and summary lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions import text, utc
from tremorlake.functions.numbers import shortest_decimal
from tremorlake.operators.rows import with_column_evaluated_once
from tremorlake.search.analyzers import WordAnalyzer

FRAGMENT_LENGTH = 100
FRAGMENT_LEAD_IN = 30

# A hit's summary line: rank, score, magnitude, place, time and depth.
DIGEST_FORMAT = "%4d. [score=%s] M%s | %s | %s | prof=%skm"


def with_highlights(hits: DataFrame, *fields: str) -> DataFrame:
    """Add <field>_highlight: the full field text with matching words highlighted, or null if none match."""
    highlights = (
        f"{text.highlight(field, f'{field}_terms')} AS {field}_highlight"
        for field in fields
    )
    return hits.selectExpr("*", *highlights)


def extract_fragments(
    df: DataFrame, analyzer: WordAnalyzer, field: str, query: str
) -> DataFrame:
    """Return the rows whose `field` contains a query term, replacing the text with a short fragment.

    `matches` counts the matching words in the full text and `first_offset` is the 1-based offset of the first.
    `fragment` shows that match in context and highlights every match that fits entirely inside it.
    """
    [terms] = analyzer.analyse(df.sparkSession, [query])
    is_match = text.is_one_of("lower(piece)", terms)
    pieces = F.expr(
        f"if({text.may_contain_any(field, terms)}, {text.pieces(field)}, array())"
    )
    match_flags = F.expr(f"transform(pieces, piece -> {is_match})")
    flagged = with_column_evaluated_once(
        with_column_evaluated_once(df, "pieces", pieces), "flags", match_flags
    )

    next_piece = text.marked(
        "left(piece, so_far.room)", f"{is_match} AND length(piece) <= so_far.room"
    )
    fragments = flagged.filter("array_contains(flags, true)").selectExpr(
        "*",
        "bigint(size(array_remove(flags, false))) AS matches",
        "int(array_position(flags, true)) AS first_piece",
        "length(array_join(slice(pieces, 1, first_piece - 1), '')) + 1 AS first_offset",
        "length(element_at(pieces, first_piece)) AS first_length",
        f"greatest({FRAGMENT_LENGTH}, first_length) AS width",
        f"greatest({FRAGMENT_LEAD_IN}, width - (length({field}) - first_offset + 1)) AS wanted_lead_in",
        "least(wanted_lead_in, first_offset - 1, width - first_length) AS lead_in",
        f"""aggregate(
                slice(pieces, first_piece, width),
                struct(substring({field}, first_offset - lead_in, lead_in) AS shown, width - lead_in AS room),
                (so_far, piece) -> struct(so_far.shown || {next_piece} AS shown, so_far.room - length(piece) AS room)
            ).shown AS fragment""",
    )
    return fragments.select(
        *df.drop(field).columns, "matches", "first_offset", "fragment"
    )


def format_digest_line(score: Column) -> Column:
    """Format a ranked event as a one-line summary; `score` may be null."""
    return F.format_string(
        DIGEST_FORMAT,
        "hit_rank",
        F.when(score.isNull(), "-").otherwise(F.format_string("%.2f", score)),
        F.coalesce(shortest_decimal(F.col("magnitude")), F.lit("?")),
        F.coalesce("place", F.lit("N/A")),
        F.coalesce(
            F.substring(
                utc.format_iso_timestamp("time"), 1, len("yyyy-MM-ddTHH:mm:ss")
            ),
            F.lit(""),
        ),
        F.coalesce(shortest_decimal(F.col("depth")), F.lit("?")),
    )
