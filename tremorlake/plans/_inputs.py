"""Input paths and table loaders for the named queries."""

from pyspark.sql import DataFrame, SparkSession

from tremorlake.search.analyzers import GramAnalyzer, WordAnalyzer
from tremorlake.search.scoring import Corpus
from tremorlake.sources.tables import read_table, repartition_if_needed, table_path


def catalog_path(data_dir: str) -> str:
    return table_path(data_dir, "quake_catalog")


def topic_path(data_dir: str) -> str:
    return table_path(data_dir, "quake_messages")


def pages_path(data_dir: str) -> str:
    return table_path(data_dir, "feed_pages")


def export_path(data_dir: str) -> str:
    return table_path(data_dir, "export_files")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quake_catalog")


def repartitioned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events, repartitioning if needed to parallelise expensive per-row work."""
    return repartition_if_needed(events(spark, data_dir), "id")


def saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_searches")


def word_analyzer(spark: SparkSession, data_dir: str) -> WordAnalyzer:
    return WordAnalyzer.from_table(read_table(spark, data_dir, "stop_words"))


def word_corpus(spark: SparkSession, data_dir: str) -> Corpus:
    return Corpus(repartitioned_events(spark, data_dir), word_analyzer(spark, data_dir))


def ngram_corpus(spark: SparkSession, data_dir: str) -> Corpus:
    return Corpus(repartitioned_events(spark, data_dir), GramAnalyzer())


def long_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, data_dir, "documents"), "doc_id")
