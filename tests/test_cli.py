"""End-to-end tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from tests.samples import feature
from tremorlake import cli
from tremorlake.sources.store import load_current_version
from tremorlake.sources.tables import table_path


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        cli.main(list(map(str, args)), spark)
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([name, "--help"])
    assert exc_info.value.code == 0 and f"tremorlake {name}" in capsys.readouterr().out


def test_options_are_passed_to_job(run, small_data_dir, tmp_path):
    output = run(
        "backfill",
        table_path(small_data_dir, "feed_pages"),
        tmp_path,
        "2024-12-01",
        "--slices",
        2,
    )
    assert "2024-10-02" in output and "2024-09-02" not in output


def test_search_returns_same_hits_with_persisted_index(run, small_data_dir, tmp_path):
    catalog_path, stop_words_path = (
        table_path(small_data_dir, name) for name in ("quake_catalog", "stop_words")
    )
    run("build-index", catalog_path, tmp_path, "--stop-words", stop_words_path)
    search_args = (
        "search",
        catalog_path,
        "Califronia",
        "--fuzzy",
        "--stop-words",
        stop_words_path,
    )
    output = run(*search_args, "--index", tmp_path)
    assert "California" in output and output == run(*search_args)


def test_named_query_writes_parquet_output(run, spark, small_data_dir, tmp_path):
    run("query", "top_regions", small_data_dir, "--output", tmp_path / "regions")
    assert spark.read.parquet(str(tmp_path / "regions")).count() == 20


def test_show_prints_live_view(run, small_data_dir, tmp_path):
    run(
        "watch",
        "lag",
        table_path(small_data_dir, "quake_messages"),
        tmp_path / "view",
        tmp_path / "progress",
    )
    assert "hour_start" in run("show", tmp_path / "view", "hours")
    with pytest.raises(SystemExit, match="seen_offsets"):
        run("show", tmp_path / "view", "minutes")


def test_search_prints_and_saves_all_requested_hits(
    run, spark, small_data_dir, tmp_path
):
    options = (
        "--min-magnitude",
        2.3,
        "--event-type",
        "earthquake",
        "--size",
        100,
        "--results",
        tmp_path,
    )
    output = run(
        "search", table_path(small_data_dir, "quake_catalog"), "Alaska", *options
    )
    saved_version = load_current_version(spark, str(tmp_path))
    hits = spark.read.json(saved_version.path("responses.json")).collect()
    assert (
        "|     100|" in output
        and len(hits) == 100
        and all(hit.magnitude >= 2.3 for hit in hits)
    )
    assert (
        spark.read.json(saved_version.path("requests.json")).first().query_text
        == "Alaska"
    )
    summary = "".join(
        part.read_text()
        for part in sorted(Path(saved_version.path("summary.txt")).glob("part-*"))
    )
    assert summary.startswith(f"Search 1, 'Alaska': {hits[0].total_hits} hits\n")
    assert summary.count("[score=") == 10 and "<em>Alaska</em>" in summary


def test_upserted_event_matches_only_updated_search_terms(run, tmp_path):
    (tmp_path / "answers").mkdir()
    index_args = ("--index", tmp_path / "index")
    for place in ("Oldtown", "Newhaven"):
        response = {"features": [feature("a", mag=1.2, place=place)]}
        (tmp_path / "answers" / f"{place}.geojson").write_text(json.dumps(response))
        run(
            "collect", tmp_path / "out", "2024-12-01", "--answers", tmp_path / "answers"
        )
        run(
            "upsert",
            tmp_path / "out/topic",
            tmp_path / "catalog",
            tmp_path / "progress",
            *index_args,
        )
    assert "<em>Newhaven</em>" in run(
        "search", tmp_path / "catalog", "newhaven", *index_args
    )
    assert "Newhaven" in run(
        "search", tmp_path / "catalog", "haven", "--grams", *index_args
    )
    assert "Newhaven" not in run("search", tmp_path / "catalog", "oldtown", *index_args)
