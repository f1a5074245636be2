"""Queries that run each operator on the tables in a data directory, hashing texts and ids for auditing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.llm.batches import batched_udf
from tremorlake.llm.boosted_trees import BoostedTrees
from tremorlake.llm.bpe import Tokenizer, encode_documents
from tremorlake.llm.decontamination import decontaminate
from tremorlake.llm.license_templates import BASE_PHRASES
from tremorlake.llm.licenses import scan_licenses
from tremorlake.llm.line_dedup import drop_common_lines
from tremorlake.llm.near_dedup import near_duplicate_groups
from tremorlake.llm.neighbours import NeighbourIndex
from tremorlake.llm.packing import write_sequences
from tremorlake.llm.quality import score_quality, train_quality_model
from tremorlake.llm.sharding import assign_shards
from tremorlake.llm.substring_dedup import drop_repeated_passages
from tremorlake.llm.words import Words
from tremorlake.sources.scratch import work_folder
from tremorlake.sources.tables import table_path

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def read_parquet_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out() -> Column:
    """Return a predicate for the third of documents held out to evaluate the quality model."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def quality_model(docs: DataFrame, data_dir: str) -> BoostedTrees:
    """Train the quality model on the labels in `data_dir`, excluding the holdout set."""
    return train_quality_model(
        docs,
        read_parquet_table(docs.sparkSession, data_dir, "labels").filter(~held_out()),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines dropped from each document and a hash of the remaining text."""
    cleaned = drop_common_lines(_read_texts(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = _read_texts(spark, data_dir)
    scored = score_quality(docs, quality_model(docs, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_parquet_table(spark, data_dir, "embeddings")
    return NeighbourIndex.build(vectors).search(
        vectors.filter("vec_id % 100 = 0"), k=10
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the positions of its base phrase matches."""
    base_labels = [phrase.label for phrase in BASE_PHRASES]
    base_matches = F.filter("licenses", lambda match: match.label.isin(base_labels))
    return (
        scan_licenses(_read_texts(spark, data_dir))
        .withColumn("base", base_matches)
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.start) AS first_word",
            "array_max(base.start) AS last_word",
            "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
            "array_join(sort_array(array_distinct(licenses.label)), ',') AS labels",
            "zeroifnull(array_max(licenses.score)) AS score",
        )
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 24 shards of roughly equal byte size."""
    manifest = assign_shards(_read_texts(spark, data_dir))
    return manifest.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(null) AS grown_shard",
        "tokens",
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words overlapping benchmark items and a hash of the matched item ids."""
    return decontaminate(
        _read_texts(spark, data_dir), read_parquet_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        F.col("n_removed").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.col("n_removed") > 0).alias("contaminated"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a 0.85 similarity threshold and whether it is kept."""
    groups = near_duplicate_groups(_read_texts(spark, data_dir), threshold=0.85)
    return groups.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words duplicated from earlier documents and a hash of the remaining words."""
    remaining_words = batched_udf(
        lambda texts: Words.of(texts).joined(), "binary", "text"
    )
    cleaned = drop_repeated_passages(_read_texts(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_words, 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and decoded bytes."""
    encoded = encode_documents(
        _read_texts(spark, data_dir),
        Tokenizer.read(spark, VOCABULARY),
        decode_again=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        # Unlike a cast to strings, to_json serializes the ids without allocating an object for each.
        "sha2(btrim(to_json(token_ids), '[]'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token training sequences, write them to a new work folder and read them back."""
    return write_sequences(
        _read_texts(spark, data_dir),
        Tokenizer.read(spark, VOCABULARY),
        work_folder(spark, "sequences"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, "documents").select("doc_id", "text")


def _sha256(text: Column) -> Column:
    return F.sha2(F.ifnull(text, F.lit("")), 256)
