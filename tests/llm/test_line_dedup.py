"""Test line deduplication against a brute-force reference."""

import random
from collections import Counter, defaultdict

import pytest

from tests.llm.samples import (
    assert_columns_preserved,
    collect_multiset,
    with_conflicting_columns,
    corpus,
    edge_case_documents,
    generate_text,
    scattered,
)
from tremorlake.llm.line_dedup import drop_common_lines, build_keep_bitmaps

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def brute_force(rows, min_documents=5):
    def normalize_line(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize_line(line)) >= 40:
                doc_ids_by_line[normalize_line(line)].add(doc_id)
    duplicate_ids_by_line = {
        line: ids - {max(ids)}
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id not in duplicate_ids_by_line.get(normalize_line(line), ())
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(
    "partitions, rows_per_batch, min_documents", [(1, 3, 5), (7, 1000, 2), (60, 2, 5)]
)
def test_deduplicates_across_partition_and_batch_boundaries(
    spark, partitions, rows_per_batch, min_documents
):
    rng = random.Random(partitions)
    lines = [generate_text(seed, 12) for seed in range(40)]
    weights = [20] + [1] * 39
    rows = [
        (doc_id, "\n".join(rng.choices(lines, weights, k=rng.randint(1, 7))))
        for doc_id in range(70)
    ]
    with scattered(spark, partitions, rows_per_batch):
        actual = collect_multiset(
            drop_common_lines(corpus(spark, rows), min_documents=min_documents),
            *RESULT_COLUMNS,
        )
    assert actual == Counter(brute_force(rows, min_documents))


def test_dedup_keys_use_code_point_length_and_ascii_only_normalization(spark):
    long_line, short_line = "é" * 39 + "a", "é" * 39
    variants = [
        long_line,
        f" \t{long_line}\r",
        "é" * 39 + "A",
        f"{long_line}\n\n{long_line}",
        long_line.upper(),
        f"\u00a0{long_line}",
    ]
    rows = [
        (doc_id, f"{short_line}\n{text}")
        for doc_id, text in enumerate([*variants, f"{long_line}\n{long_line}"])
    ]
    actual = collect_multiset(drop_common_lines(corpus(spark, rows)), *RESULT_COLUMNS)
    assert actual == Counter(brute_force(rows))
    assert [row[3] for row in sorted(actual)] == [1, 1, 1, 2, 0, 0, 0]


def test_edge_case_rows_match_brute_force(spark):
    common_line = generate_text(1, 12)
    rare_line = generate_text(2, 12)
    rows = (
        edge_case_documents()
        + [(doc_id, common_line) for doc_id in (None, 1, 1, 2, 3, 4, 9)]
        + [(7, rare_line)] * 6
    )
    rows += [
        (2, f"own\n{common_line}"),
        (5, "\n".join([common_line, "short"] * 20_000)),
    ]
    assert collect_multiset(
        drop_common_lines(corpus(spark, rows)), *RESULT_COLUMNS
    ) == Counter(brute_force(rows))


def test_bitmaps_are_compact_and_built_only_for_changed_documents(spark):
    rows = [(doc_id, "\n".join([generate_text(1, 12)] * 4_000)) for doc_id in range(5)]
    bitmaps = build_keep_bitmaps(corpus(spark, rows)).collect()
    assert sorted(row.doc_id for row in bitmaps) == [0, 1, 2, 3]
    assert all(len(row.keep_bitmap) < 20 for row in bitmaps)


def test_empty_table_and_conflicting_columns(spark):
    assert not collect_multiset(drop_common_lines(corpus(spark, [])), *RESULT_COLUMNS)
    docs = with_conflicting_columns(
        corpus(spark, [(doc_id, generate_text(1, 12)) for doc_id in range(5)])
    )
    result = drop_common_lines(docs.selectExpr("*", "'old' AS n_dropped"))
    assert_columns_preserved(result, docs)
    assert collect_multiset(result, "n_dropped") == {(1,): 4, (0,): 1}
