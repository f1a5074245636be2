"""From raw documents to token ids: filter by quality, deduplicate, decontaminate and encode.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last
preserve the input columns, updating `n_chars` where the text has changed.
Nulls, empty texts, duplicate rows and empty tables follow the rules of `tremorlake.llm` and its operators.

Usage: spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.llm.bpe import Tokenizer, encode_documents
from tremorlake.llm.decontamination import decontaminate
from tremorlake.llm.line_dedup import drop_common_lines
from tremorlake.llm.near_dedup import drop_near_duplicates
from tremorlake.llm.quality import drop_low_quality
from tremorlake.llm.queries import VOCABULARY, quality_model, read_parquet_table
from tremorlake.session import build_session
from tremorlake.sources.scratch import materialized


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality model trained on the labels in `sf_dir`. Keep all if there are no labels."""
    return drop_low_quality(docs, quality_model(docs, sf_dir))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, and drop documents that become blank as a result."""
    is_unchanged_or_nonblank = (F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")
    return _apply_text_operator(
        docs,
        lambda df: drop_common_lines(df).filter(is_unchanged_or_nonblank),
        changed="n_dropped > 0",
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each connected component of near-duplicates (similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match the benchmark table in `sf_dir`, keeping the rest of each document."""
    benchmark = read_parquet_table(spark, sf_dir, "benchmark")
    return _apply_text_operator(
        docs, lambda df: decontaminate(df, benchmark), changed="n_removed > 0"
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return (doc_id, token_ids, n_tokens, round_trip), where `round_trip` is true if the ids decode to the text."""
    encoded = encode_documents(
        docs.select("doc_id", "text"),
        Tokenizer.read(spark, VOCABULARY),
        decode_again=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "decoded = binary(ifnull(text, '')) AS round_trip",
    )


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared scratch directory."""
    docs = read_parquet_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir))
    return docs


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], changed: str
) -> DataFrame:
    """Apply `operator` to the text, returning only the input columns and updating `n_chars` where `changed` is true."""
    cleaned = operator(
        docs.select("doc_id", "text", F.struct(docs.drop("text")["*"]).alias("rest"))
    )
    row_struct = F.col("rest").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row_struct = row_struct.withField(
            "n_chars",
            F.when(F.expr(changed), F.length("text")).otherwise(F.col("rest.n_chars")),
        )
    return cleaned.select(row_struct.alias("row")).select(
        *(F.col("row")[name].alias(name) for name in docs.columns)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="a folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new Parquet folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
