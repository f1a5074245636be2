"""Test sequence packing against a naive best-fit implementation and by unpacking the output."""

from collections import Counter
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    with_conflicting_columns,
    corpus,
    edge_case_documents,
    generate_text,
    scattered,
)
from tremorlake.llm import queries
from tremorlake.llm.packing import (
    Layout,
    best_fit_decreasing,
    pack_documents,
    write_sequences,
)


def extract_segments(sequences_df, layout):
    """Validate positions and padding, then return a Counter of (doc_id, offset, token_ids) segments."""
    segments = Counter()
    table = sequences_df.toArrow()
    assert (
        table.group_by(["pool", "sequence_no"]).aggregate([]).num_rows == table.num_rows
    )
    for batch in table.to_batches():
        for row, ids, positions in zip(
            batch.to_pylist(), *layout.matrices(batch), strict=True
        ):
            assert (
                row["cu_seqlens"][0] == 0 and row["cu_seqlens"][-1] == row["n_tokens"]
            )
            assert (ids[row["n_tokens"] :] == layout.end_id).all() and not positions[
                row["n_tokens"] :
            ].any()
            segment_keys = zip(row["doc_ids"], row["doc_offsets"], strict=True)
            for (start, end), segment_key in zip(
                pairwise(row["cu_seqlens"]), segment_keys, strict=True
            ):
                assert positions[start:end].tolist() == list(range(end - start))
                segments[(*segment_key, tuple(ids[start:end].tolist()))] += 1
    return segments


def expected_segments(rows, layout, expected_ids):
    encoded_docs = (
        (doc_id, (*expected_ids(text), layout.end_id)) for doc_id, text in rows
    )
    length = layout.length
    return Counter(
        (doc_id, offset, ids[offset : offset + length])
        for doc_id, ids in encoded_docs
        for offset in range(0, len(ids), length)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16), max_size=60), st.sampled_from([16, 17, 31]))
def test_segment_tree_best_fit_matches_linear_search(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    assignments = best_fit_decreasing(np.array(lengths, np.int64), capacity)
    assert sorted(np.bincount(assignments, lengths)) == sorted(bin_loads)


def test_packs_sample_documents_losslessly_with_minimal_padding(
    spark, data_dir, tokenizer, expected_ids
):
    rows = (
        queries.read_parquet_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    layout = Layout.of(tokenizer)
    sequences_df = queries.packed_sequences(spark, data_dir)
    assert extract_segments(sequences_df, layout) == expected_segments(
        rows, layout, expected_ids
    )
    assert sequences_df.selectExpr("avg(n_tokens)").first()[0] > 0.99 * layout.length


def test_packs_edge_cases_across_pools_regardless_of_partitioning(
    spark, tokenizer, expected_ids
):
    rows = (
        edge_case_documents()
        + [(7, generate_text(7, 20))] * 200
        + [(n, "a" + " a" * n) for n in range(120, 135)]
    )
    docs_df = with_conflicting_columns(corpus(spark, rows))
    layout = Layout.of(tokenizer, 128)
    sequences_df = pack_documents(docs_df, tokenizer, length=128, pool_bytes=5_000)
    assert extract_segments(sequences_df, layout) == expected_segments(
        rows, layout, expected_ids
    )
    expected = sorted(sequences_df.collect())
    with scattered(spark, partitions=3, rows_per_batch=7):
        assert (
            sorted(
                pack_documents(
                    docs_df.repartition(5), tokenizer, 128, pool_bytes=5_000
                ).collect()
            )
            == expected
        )


def test_token_id_dtype_widens_with_vocabulary_size():
    assert (Layout(2048, 65_535).id_type, Layout(2048, 65_536).id_type) == (
        "<u2",
        "<u4",
    )


def test_empty_table(spark, tokenizer, tmp_path):
    assert (
        write_sequences(
            corpus(spark, []), tokenizer, str(tmp_path / "sequences")
        ).collect()
        == []
    )
