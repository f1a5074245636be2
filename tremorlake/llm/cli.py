"""One command for each operator. Each reads Parquet and writes its real result to a new Parquet folder."""

from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tremorlake.llm import (
    bpe,
    decontamination,
    licenses,
    line_dedup,
    near_dedup,
    neighbours,
    packing,
    quality,
    sharding,
    substring_dedup,
)
from tremorlake.llm.queries import VOCABULARY
from tremorlake.session import build_session
from tremorlake.sources.files import Location

Job = Callable[[DataFrame, Namespace], None]


def main(arguments: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    # Spark would refuse it too, but only after the operator has done nearly all its work.
    if Location(spark, options.output).exists():
        parser.error(f"{options.output} exists already")
    options.job(spark.read.parquet(options.input), options)


def filter_quality(docs: DataFrame, options: Namespace) -> None:
    """Learn from labelled documents, and keep those that the model accepts."""
    model = quality.train_quality_model(
        docs, docs.sparkSession.read.parquet(options.labels), options.max_rows
    )
    quality.drop_low_quality(docs, model, options.min_score).write.parquet(
        options.output
    )


def dedup_lines(docs: DataFrame, options: Namespace) -> None:
    """Take out the long lines that many documents share."""
    line_dedup.drop_common_lines(
        docs, options.min_characters, options.min_documents
    ).write.parquet(options.output)


def dedup_documents(docs: DataFrame, options: Namespace) -> None:
    """Keep one document of each group of near copies."""
    near_dedup.drop_near_duplicates(
        docs, options.threshold, options.shingle_words
    ).write.parquet(options.output)


def dedup_passages(docs: DataFrame, options: Namespace) -> None:
    """Cut out the passages that a document with a smaller id holds too."""
    substring_dedup.drop_repeated_passages(docs, options.window).write.parquet(
        options.output
    )


def decontaminate(docs: DataFrame, options: Namespace) -> None:
    """Cut out the passages of benchmark items."""
    items = docs.sparkSession.read.parquet(options.benchmark)
    decontamination.decontaminate(
        docs, items, options.min_words, options.min_coverage
    ).write.parquet(options.output)


def scan_licenses(docs: DataFrame, options: Namespace) -> None:
    """Add to each document the licenses that it states."""
    licenses.scan_licenses(docs).write.parquet(options.output)


def shard(docs: DataFrame, options: Namespace) -> None:
    """Write the texts as shards that are even in bytes, tokens and rows."""
    sharding.write_shards(
        docs, sharding.assign_shards(docs, options.shards), options.output
    )


def encode(docs: DataFrame, options: Namespace) -> None:
    """Replace each text by its token ids."""
    bpe.encode_documents(docs, _load_tokenizer(docs, options)).drop(
        "text"
    ).write.parquet(options.output)


def decode(encoded: DataFrame, options: Namespace) -> None:
    """Replace each list of token ids by the bytes that it spells."""
    bpe.decode_documents(encoded, _load_tokenizer(encoded, options)).drop(
        "token_ids"
    ).write.parquet(options.output)


def pack(docs: DataFrame, options: Namespace) -> None:
    """Encode the texts and pack them into training sequences of one length."""
    packing.write_sequences(
        docs, _load_tokenizer(docs, options), options.output, options.length
    )


def find_neighbours(vectors: DataFrame, options: Namespace) -> None:
    """List the nearest embeddings of the input for each embedding of another table."""
    queries = vectors.sparkSession.read.parquet(options.queries)
    found = neighbours.NeighbourIndex.build(vectors).search(
        queries, options.k, options.confidence
    )
    found.write.parquet(options.output)


def _load_tokenizer(rows: DataFrame, options: Namespace) -> bpe.Tokenizer:
    return bpe.Tokenizer.read(
        rows.sparkSession, options.vocabulary, options.vocabulary_dir
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m tremorlake.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(job: Job, *tables: str, **defaults: int | float | str) -> None:
        texts = {"help": job.__doc__, "description": job.__doc__}
        own = commands.add_parser(
            _to_kebab_case(job.__name__),
            formatter_class=ArgumentDefaultsHelpFormatter,
            **texts,
        )
        for name in ("input", *tables):
            own.add_argument(name, help="a Parquet file or folder")
        own.add_argument("output", help="a folder that does not exist yet")
        for name, default in defaults.items():
            own.add_argument(
                f"--{_to_kebab_case(name)}",
                type=type(default),
                default=default,
                help=name.replace("_", " "),
            )
        own.set_defaults(job=job)

    vocabulary = {"vocabulary": VOCABULARY, "vocabulary_dir": ""}
    command(
        filter_quality,
        "labels",
        min_score=quality.MIN_SCORE,
        max_rows=quality.MAX_TRAINING_ROWS,
    )
    command(
        dedup_lines,
        min_characters=line_dedup.MIN_CHARACTERS,
        min_documents=line_dedup.MIN_DOCUMENTS,
    )
    command(
        dedup_documents,
        threshold=near_dedup.THRESHOLD,
        shingle_words=near_dedup.SHINGLE_WORDS,
    )
    command(dedup_passages, window=substring_dedup.WINDOW_WORDS)
    command(
        decontaminate,
        "benchmark",
        min_words=decontamination.MIN_WORDS,
        min_coverage=1.0,
    )
    command(scan_licenses)
    command(shard, shards=sharding.SHARDS)
    command(encode, **vocabulary)
    command(decode, **vocabulary)
    command(pack, length=packing.SEQUENCE_LENGTH, **vocabulary)
    command(find_neighbours, "queries", k=10, confidence=neighbours.CONFIDENCE)
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
