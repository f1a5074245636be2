"""Functions for combining clause scores. A null score always means that the clause did not match."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.operators.rows import with_column_evaluated_once


def max_score(*scores: Column | str) -> Column:
    """Return the maximum score, so that a word matching in two fields is not counted twice."""
    return F.array_max(F.array(*scores))


def sum_scores(*scores: Column | str) -> Column:
    """Sum the scores, treating nulls as 0."""
    return sum((F.coalesce(score, F.lit(0.0)) for score in scores), F.lit(0.0))


def constant_score(condition: Column, score: float) -> Column:
    """Return a clause that assigns the same score to every row matching the condition."""
    return F.when(condition, float(score))


def field_value_factor(
    score: Column | str, column: str, factor: float = 1.2, missing: float = 1.0
) -> Column:
    """Multiply the score by `sqrt(factor * column)`, clamping negative column values to 0."""
    value = F.greatest(
        F.coalesce(F.col(column).cast("double"), F.lit(missing)), F.lit(0.0)
    )
    return F.try_multiply(score, F.sqrt(value * factor))


def boolean_query(
    hits: DataFrame,
    must: Sequence[Column | str] = (),
    should: Sequence[Column | str] = (),
    minimum_should_match: int = 0,
) -> DataFrame:
    """Return the hits that match all `must` clauses and at least `minimum_should_match` of the `should` clauses.

    Adds `score`, the sum of all clause scores, and `optional_matched`, the number of matching `should` clauses.
    """
    clauses = F.struct(
        F.array(*must).cast("array<double>").alias("must"),
        F.array_compact(F.array(*should).cast("array<double>")).alias("should"),
    )
    return (
        with_column_evaluated_once(hits, "clauses", clauses)
        .filter("forall(clauses.must, score -> score IS NOT NULL)")
        .withColumn("optional_matched", F.size("clauses.should"))
        .filter(F.col("optional_matched") >= minimum_should_match)
        .withColumn(
            "score",
            F.expr(
                "aggregate(clauses.must || clauses.should, 0D, (total, score) -> total + score)"
            ),
        )
        .drop("clauses")
    )
