"""Small test corpora and shared helpers. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]


def corpus(
    spark: SparkSession, rows: Iterable[Document], id_column: str = "doc_id"
) -> DataFrame:
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def generate_text(seed: int, n_words: int) -> str:
    """Generate random text that in practice shares no word 5-grams with text from another seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 11)))
        for _ in range(n_words)
    )


def edge_case_documents() -> list[Document]:
    """Return documents covering nulls, blanks, non-ASCII text, very long texts and words, and duplicate rows and ids."""
    return [
        *((-3, None), (-2, None), (-1, ""), (900, " \t\r\n\v\f"), (None, None)),
        *(
            (901, "İstanbul ǅ 地震\u00a0\u2028 🌋 \x00 e\u0301"),
            (902, "x" * 300_000),
            (903, generate_text(903, 200_000)),
        ),
        *(
            (None, generate_text(904, 70)),
            (904, generate_text(904, 70)),
            (905, generate_text(905, 70)),
            (905, generate_text(905, 70)),
        ),
        *(
            (906, generate_text(906, 70)),
            (906, generate_text(907, 70)),
            (2**62, generate_text(907, 70)),
        ),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns to `docs` whose names collide with the operators' internal columns."""
    names = "doc result row rest text_hash digest size node spans shard start keep_bitmap quality `odd.name`"
    return docs.selectExpr("*", *(f"'mine' AS {name}" for name in names.split()))


def assert_columns_preserved(result: DataFrame, docs: DataFrame) -> None:
    assert result.columns[: len(docs.columns)] == docs.columns
    rows = result.collect()
    assert rows and all(set(row[2 : len(docs.columns)]) == {"mine"} for row in rows)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


@contextmanager
def scattered(
    spark: SparkSession, partitions: int, rows_per_batch: int
) -> Iterator[None]:
    """Temporarily configure Spark so that small inputs span many shuffle partitions and Arrow batches."""
    settings = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch,
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
