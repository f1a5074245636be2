"""Tests for versioned tables and the shared scratch directory."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.samples import create_df
from tremorlake.sources import scratch, store
from tremorlake.sources.files import Location
from tremorlake.sources.store import Table, load_current_version, next_version, publish

PAIRS = Table("pairs", "name string, amount int", key=["name"])
LOG = Table("log", "name string, amount int")


def pairs(spark, *rows):
    return create_df(spark, PAIRS.schema, rows)


def read_sorted_rows(spark, root, table=PAIRS):
    return sorted(load_current_version(spark, str(root)).read(table).collect())


def test_unwritten_table_is_empty_with_declared_schema(spark, tmp_path):
    df = load_current_version(spark, str(tmp_path / "new")).read(PAIRS)
    assert df.isEmpty() and df.dtypes == [("name", "string"), ("amount", "int")]


def test_failed_write_commits_no_tables(spark, tmp_path):
    publish(str(tmp_path), {PAIRS: pairs(spark, ("a", 1))})
    with pytest.raises(RuntimeError), next_version(spark, str(tmp_path)) as draft:
        draft.update(PAIRS, pairs(spark, ("a", 2)))
        draft.update(LOG, pairs(spark, ("a", 2)))
        raise RuntimeError("stopped")
    assert (
        read_sorted_rows(spark, tmp_path),
        read_sorted_rows(spark, tmp_path, LOG),
    ) == ([("a", 1)], [])

    publish(str(tmp_path), {LOG: pairs(spark, ("b", 3))})
    assert (
        read_sorted_rows(spark, tmp_path),
        read_sorted_rows(spark, tmp_path, LOG),
    ) == ([("a", 1)], [("b", 3)])


def test_reader_keeps_snapshot_and_old_files_are_retained(spark, tmp_path):
    snapshot_df = publish(str(tmp_path), {PAIRS: pairs(spark, ("a", 1))}).read(PAIRS)
    new_version = publish(str(tmp_path), {PAIRS: pairs(spark, ("b", 2))})
    assert snapshot_df.collect() == [("a", 1)]
    [unused_dir] = new_version.unused_folders()
    assert Path(unused_dir).is_dir() and not unused_dir.endswith(new_version.name)


def test_second_concurrent_commit_fails(spark, tmp_path):
    publish(str(tmp_path), {PAIRS: pairs(spark, ("a", 1))})
    with pytest.raises(FileExistsError), next_version(
        spark, str(tmp_path)
    ) as slow_writer:
        slow_writer.replace(PAIRS, slow_writer.read(PAIRS))
        with next_version(spark, str(tmp_path)) as fast_writer:
            fast_writer.update(PAIRS, pairs(spark, ("b", 2)))
    assert read_sorted_rows(spark, tmp_path) == [("a", 1), ("b", 2)]
    assert fast_writer.unused_folders() == [f"{tmp_path}/{slow_writer.name}"]


def test_current_version_is_resolved_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(Location, "names")
    for version_number in range(20):
        assert load_current_version(spark, str(tmp_path)).number == version_number
        with next_version(spark, str(tmp_path)):
            pass


@pytest.mark.parametrize(
    "rewrite_share", [0, 1_000], ids=["rewriting all", "merging the newest"]
)
def test_upserts_and_deletes_match_reference_dict_across_compactions(
    spark, tmp_path, monkeypatch, rewrite_share
):
    monkeypatch.setattr(store, "MAX_PARTS", 3)
    monkeypatch.setattr(store, "REWRITE_SHARE", rewrite_share)
    rng, expected = random.Random(1), {}
    for step in range(7):
        *upserted_keys, deleted_key = rng.sample("abcdef", 3)
        expected.pop(deleted_key, None)
        expected.update(
            {name: [step, -step][: rng.randint(1, 2)] for name in upserted_keys}
        )
        with next_version(spark, str(tmp_path)) as draft:
            updates_df = pairs(
                spark,
                *(
                    (name, amount)
                    for name in upserted_keys
                    for amount in expected[name]
                ),
            )
            draft.update(
                PAIRS,
                updates_df,
                clear=pairs(spark, (deleted_key, None), (upserted_keys[0], None)),
            )
            draft.update(LOG, pairs(spark, ("step", step)))
        assert len(draft.parts[PAIRS.name]) <= 3
        assert read_sorted_rows(spark, tmp_path) == sorted(
            (name, n) for name, amounts in expected.items() for n in amounts
        )
    assert read_sorted_rows(spark, tmp_path, LOG) == [
        ("step", step) for step in range(7)
    ]


def fake_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={scratch.CHECKPOINT_DIR_SETTING: checkpoint_dir}
    )


def test_work_folder_uses_configured_checkpoint_dir():
    folder = scratch.work_folder(fake_session("yarn", "hdfs:///shared/"), "job")
    assert folder.startswith("hdfs:///shared/tremorlake/job-")


def test_work_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_SETTING):
        scratch.work_folder(fake_session("yarn", None), "job")
