"""Test that shards are balanced, colocate duplicates, and contain every row exactly once."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.samples import (
    collect_multiset,
    with_conflicting_columns,
    corpus,
    edge_case_documents,
    scattered,
)
from tremorlake.llm import sharding
from tremorlake.llm.sharding import (
    assign_shards,
    assign_groups_to_shards,
    join_texts_to_manifest,
    write_shards,
)


def generate_skewed_rows(num_rows):
    """Generate rows with skewed text lengths and varying bytes-per-token ratios."""
    rng = random.Random(0)
    return [
        (i, f"{i} " + ("x" * rng.randint(1, 30) + " ") * int(rng.lognormvariate(2, 1)))
        for i in range(num_rows)
    ]


def get_shard_loads(manifest, divided_groups=0):
    """Validate slots and the number of split groups, then return byte, token and row counts per shard."""
    rows_by_shard = defaultdict(list)
    shards_by_digest = defaultdict(set)
    for row in manifest:
        rows_by_shard[row.shard].append(row)
        shards_by_digest[bytes(row.digest)].add(row.shard)
    assert (
        sum(len(shard_ids) > 1 for shard_ids in shards_by_digest.values())
        == divided_groups
    )
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in rows_by_shard.values()
    )
    return np.array(
        [
            np.sum([(row["size"], row.tokens, 1) for row in rows], axis=0)
            for rows in rows_by_shard.values()
        ]
    )


def test_assigns_each_group_to_best_fitting_shard():
    residual = np.array([[1.0, 0.2, 0.9], [1.0, 0.9, 0.2], [0.05, 2.0, 2.0]])
    assert assign_groups_to_shards(
        np.array([[0.1, 0.3, 0.0], [0.1, 0.0, 0.3], [0.01, 0.1, 0.1]]), residual
    ).tolist() == [1, 0, 2]


def test_balances_bytes_tokens_and_rows_with_many_lanes_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "ROWS_PER_LANE", 1_500)
    docs_df = corpus(spark, generate_skewed_rows(9_000))
    manifest = assign_shards(docs_df, shards=8).collect()
    loads = get_shard_loads(manifest)
    assert len(manifest) == 9_000 and loads / loads.mean(axis=0) == pytest.approx(
        np.ones((8, 3)), abs=0.02
    )
    with scattered(spark, partitions=5, rows_per_batch=100):
        assert sorted(
            assign_shards(docs_df.repartition(3), shards=8).collect()
        ) == sorted(manifest)


def test_balances_bytes_when_a_third_of_texts_are_empty(spark):
    rows = generate_skewed_rows(4_000) + [(-i, "") for i in range(1, 2_000)]
    sizes = get_shard_loads(assign_shards(corpus(spark, rows), shards=8).collect())[
        :, 0
    ]
    assert sizes / sizes.mean() == pytest.approx(np.ones(8), abs=0.02)


def test_splits_only_oversized_groups(spark):
    rows = (
        generate_skewed_rows(4_000)
        + [(-i, "copy " * 50) for i in range(1, 2_000)]
        + [(None, "copy " * 50)] * 2
    )
    rows += [(5_000 + i, "fewer " * 50) for i in range(100)]
    loads = get_shard_loads(
        assign_shards(corpus(spark, rows), shards=8).collect(), divided_groups=1
    )
    assert loads[:, 2].sum() == len(rows) and loads / loads.mean(
        axis=0
    ) == pytest.approx(np.ones((8, 3)), abs=0.02)


def test_oversized_group_gets_dedicated_shard_when_splitting_is_disabled(spark):
    rows = generate_skewed_rows(4_000) + [(-i, "copy " * 50) for i in range(1, 2_000)]
    sizes = np.sort(
        get_shard_loads(
            assign_shards(
                corpus(spark, rows), shards=8, max_group_shares=math.inf
            ).collect()
        )[:, 0]
    )
    assert sizes[-1] == 1_999 * 258 and sizes[-2] < 1.05 * sizes[0]


def test_edge_case_rows_are_measured_and_written_exactly_once(spark, tmp_path):
    rows = edge_case_documents()
    docs_df = with_conflicting_columns(corpus(spark, rows))
    manifest_df = assign_shards(docs_df, shards=3)
    assert len(get_shard_loads(manifest_df.collect())) == 3
    expected = [
        (i, 8, None) if t is None else (i, len(t.encode()) + 8, zlib.crc32(t.encode()))
        for i, t in rows
    ]
    assert collect_multiset(manifest_df, "doc_id", "size", "text_crc32") == Counter(
        expected
    )
    write_shards(docs_df, manifest_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_multiset(written_df, "doc_id", "text") == Counter(rows)
    assert collect_multiset(written_df, "doc_id", "shard", "slot") == collect_multiset(
        manifest_df, "doc_id", "shard", "slot"
    )


def test_empty_table(spark):
    assert assign_shards(corpus(spark, [])).collect() == []


def test_text_deduplication_and_manifest_join_share_one_shuffle(spark, capsys):
    rows = [
        (1, "same"),
        (1, "same"),
        (1, "other"),
        (None, "same"),
        (None, None),
        (11, None),
        (11, ""),
    ]
    docs_df = corpus(spark, rows)
    joined_df = join_texts_to_manifest(docs_df, assign_shards(docs_df, shards=2))
    joined_df.explain("formatted")
    plan_nodes = capsys.readouterr().out.split("\n\n")[1:]
    assert sum(") Exchange" in node and "text#" in node for node in plan_nodes) == 2
    assert collect_multiset(joined_df, "doc_id", "text") == Counter(rows)
