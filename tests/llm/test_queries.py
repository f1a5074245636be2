"""Compare exact queries with their reference SQL and check that per-document plans do not shuffle text."""

import duckdb
import pytest

from tests.compare import assert_same_table
from tremorlake.llm import queries, queries_sql


@pytest.mark.parametrize(
    "name", ["line_dedup", "decontamination", "near_dedup", "substring_dedup"]
)
def test_corpus_query_matches_reference_sql(spark, data_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "name", ["quality_scores", "license_scan", "decontamination", "bpe_round_trip"]
)
def test_per_document_query_scans_once_without_shuffle(
    spark, small_data_dir, name, capsys
):
    getattr(queries, name)(spark, small_data_dir).explain()
    plan = capsys.readouterr().out
    assert (
        "Exchange" not in plan
        and plan.count("ArrowEvalPython") == plan.count("FileScan") == 1
    )
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
