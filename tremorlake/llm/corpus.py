"""Helpers for joining per-document decisions back to the corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The join key includes the text hash so a decision is never applied to a different text with the same id.
TEXT_KEY = ["doc_id", "text_hash"]


def key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select (doc_id, text_hash, text), dropping rows with a null id or text."""
    return docs.select(*key_columns(), "text").dropna()


def hint_hash_join(decisions: DataFrame) -> DataFrame:
    """Mark `decisions` as the build side of a shuffle hash join to avoid sorting the texts.

    Decisions are much smaller than the texts, but they grow with the corpus, so they are never broadcast.
    """
    return decisions.hint("shuffle_hash")


def join_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Left join `docs` to `decisions`, nesting the original document columns in a `doc` struct.

    The struct prevents name collisions between the caller's columns and internal ones.
    """
    return docs.select(*key_columns(), F.struct("*").alias("doc")).join(
        hint_hash_join(decisions), TEXT_KEY, "left"
    )


def merge_struct_fields(df: DataFrame, result: Column) -> DataFrame:
    """Flatten the `doc` struct, adding or overwriting columns with the fields of the `result` struct."""
    df = df.select("doc", result.alias("result"))
    doc = F.col("doc")
    for name in df.schema["result"].dataType.names:
        doc = doc.withField(name, F.col("result")[name])
    return df.select(doc.alias("doc")).select("doc.*")


def with_result_columns(docs: DataFrame, result: Column) -> DataFrame:
    """Add the fields of the `result` struct to `docs`, overwriting columns with the same name."""
    return merge_struct_fields(
        docs.select(F.struct("*").alias("doc"), result.alias("result")), F.col("result")
    )
