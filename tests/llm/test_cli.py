"""End-to-end CLI tests with Parquet input and output. All texts are synthetic."""

from collections import Counter
from itertools import count

import pytest
from pyspark.sql import DataFrame

from tests.llm.samples import collect_multiset, corpus, generate_text
from tremorlake.llm.cli import main


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a CLI command with the given tables and options and reads back its output."""
    paths = (str(tmp_path / str(index)) for index in count())

    def write_input(df):
        df.write.parquet(path := next(paths))
        return path

    def run_command(name, *tables, **options):
        input_paths = [
            write_input(table if isinstance(table, DataFrame) else corpus(spark, table))
            for table in tables
        ]
        flags = [
            f"--{option.replace('_', '-')}={value}" for option, value in options.items()
        ]
        main([name, *input_paths, output_path := next(paths), *flags])
        return spark.read.parquet(output_path)

    return run_command


def collect_texts_by_id(docs):
    return dict(collect_multiset(docs, "doc_id", "text").elements())


def test_cleaning_commands_can_be_chained(spark, run):
    docs = [
        (1, "one two three\nmenu"),
        (2, "one two three four\nmenu"),
        (3, "the answer stays"),
        (4, None),
    ]
    line_deduped = run("dedup-lines", docs, min_characters=4, min_documents=2)
    passage_deduped = run("dedup-passages", line_deduped, window=3)
    cleaned_texts = collect_texts_by_id(
        run(
            "decontaminate",
            passage_deduped,
            corpus(spark, [(1, "The answer")], "item_id"),
        )
    )
    words = {doc_id: text and text.split() for doc_id, text in cleaned_texts.items()}
    assert words == {
        1: ["one", "two", "three"],
        2: ["four", "menu"],
        3: ["stays"],
        4: None,
    }


def test_dedup_documents_removes_near_duplicates(run):
    docs = [
        (1, generate_text(1, 100)),
        (2, generate_text(1, 99)),
        (3, generate_text(3, 100)),
    ]
    assert collect_texts_by_id(run("dedup-documents", docs)) == dict([docs[0], docs[2]])


def test_filter_quality_trains_on_given_labels(spark, run):
    docs = [
        (n, generate_text(n, 60) if n % 2 else "$$$ " * (n + 1)) for n in range(200)
    ]
    labels = spark.range(150).selectExpr("id AS doc_id", "int(id % 2) AS quality")
    assert collect_texts_by_id(run("filter-quality", docs, labels)) == dict(docs[1::2])


def test_scan_licenses_adds_licenses_column(run):
    scanned = run(
        "scan-licenses", [(1, "All rights reserved."), (2, "nothing")]
    ).collect()
    assert {row.doc_id: [match.label for match in row.licenses] for row in scanned} == {
        1: ["reserved"],
        2: [],
    }


def test_shard_writes_each_document_exactly_once(run):
    docs = [(n, generate_text(n, 20)) for n in range(30)]
    shards = run("shard", docs, shards=3)
    assert collect_multiset(shards, "doc_id", "text") == Counter(docs) and set(
        collect_multiset(shards, "shard")
    ) == {(0,), (1,), (2,)}


def test_encode_decode_round_trip(run):
    docs = [(1, "地震 🌋 again"), (2, "")]
    decoded = run("decode", run("encode", docs)).collect()
    assert {row.doc_id: bytes(row.decoded).decode() for row in decoded} == dict(docs)


def test_pack_splits_long_text_across_sequences(run, expected_ids):
    text = " word" * 40
    assert (
        len(expected_ids(text)) == 40
        and run("pack", [(1, text)], length=16).count() == 3
    )


def test_find_neighbours_accepts_separate_query_table(spark, run):
    vectors = spark.range(1, 9).selectExpr(
        "id AS vec_id", "array(float(id), 1F) AS embedding"
    )
    queries = spark.sql("SELECT 100L AS vec_id, array(3.25F, 1F) AS embedding")
    assert sorted(run("find-neighbours", vectors, queries, k=2).collect()) == [
        (100, 1, 3, 0.25),
        (100, 2, 4, 0.75),
    ]


def test_fails_fast_when_output_path_exists(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["dedup-documents", str(tmp_path / "never read"), str(tmp_path)])
    assert "exists already" in capsys.readouterr().err
