"""A stored catalog whose word and n-gram indexes are updated on every upsert.

The indexes are committed first, and the catalog's manifest then records their versions. A search that starts
from the catalog therefore sees a consistent snapshot of all three, and a failed batch is visible in none.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.operators.rows import lookup_filter
from tremorlake.schema import DOCUMENT_FIELDS
from tremorlake.search.analyzers import GramAnalyzer, WordAnalyzer
from tremorlake.search.index import TextIndex
from tremorlake.search.requests import TEXT_FIELDS
from tremorlake.search.scoring import Corpus
from tremorlake.session import cached, run_concurrently
from tremorlake.sources.catalog import CATALOG
from tremorlake.sources.store import Draft, Version, load_current_version, next_version

WORDS, GRAMS = "words", "grams"


def attach_indexes(
    spark: SparkSession, catalog_path: str, index_path: str, analyzer: WordAnalyzer
) -> None:
    """Build both indexes at `index_path`, unless the catalog already has them there with the same analyzer."""
    index_config = {"path": index_path, "stop_words": sorted(analyzer.stop_words)}
    if load_current_version(spark, catalog_path).notes.get("indexes") != index_config:
        with next_version(spark, catalog_path) as draft:
            draft.notes["indexes"] = index_config
            _update_indexes(draft, lambda index: index.build(draft.read(CATALOG)))


def refresh_indexes(draft: Draft, existing: DataFrame, changed: DataFrame) -> None:
    """Apply the `changed` rows to the catalog's indexes, if any. `existing` holds its rows before the upsert."""
    if indexes_of(draft):
        replaced = existing.filter(lookup_filter(changed, "id")).join(
            changed.select("id"), "id", "left_semi"
        )
        with cached(replaced.select("id", *TEXT_FIELDS)) as previous:
            _update_indexes(
                draft,
                lambda index: index.refresh(
                    changed.select("id", *TEXT_FIELDS), previous
                ),
            )


def indexes_of(catalog: Version) -> Mapping[str, TextIndex]:
    """Return the `WORDS` and `GRAMS` indexes as of this catalog version, or an empty mapping if it has none."""
    if "indexes" not in catalog.notes:
        return {}
    config = catalog.notes["indexes"]
    versions = catalog.notes.get("index_versions", {})
    return {
        kind: TextIndex(
            catalog.spark,
            f"{config['path']}/{kind}",
            analyzer,
            TEXT_FIELDS,
            versions.get(kind),
        )
        for kind, analyzer in (
            (WORDS, WordAnalyzer(frozenset(config["stop_words"]))),
            (GRAMS, GramAnalyzer()),
        )
    }


def indexed_corpus(catalog: Version, kind: str) -> Corpus:
    """Return this catalog version as a `Corpus` backed by its `WORDS` or `GRAMS` index."""
    return indexes_of(catalog)[kind].corpus(
        catalog.read(CATALOG).select(*DOCUMENT_FIELDS)
    )


def indexed_fields(catalog: Version) -> DataFrame:
    """Return one row per event and text field with the text, its sorted indexed terms and its n-gram counts."""

    def aggregate_per_field(suffix: str, template: str) -> list[Column]:
        filters = {
            field: f"FILTER (WHERE field_name = '{field}')" for field in TEXT_FIELDS
        }
        return [
            F.expr(template.format(clause)).alias(f"{field}_{suffix}")
            for field, clause in filters.items()
        ]

    indexes = indexes_of(catalog)
    terms_sql = "flatten(collect_list(array_repeat(term, term_count)) {})"
    words = indexes[WORDS].per_event(
        *aggregate_per_field("terms", f"array_join(sort_array({terms_sql}), ' ')")
    )
    counts = *aggregate_per_field("grams", "count(*) {}"), *aggregate_per_field(
        "sum", "sum(term_count) {}"
    )
    grams = indexes[GRAMS].per_event(*counts)
    stack_args = ", ".join(
        f"'{field}', {field}, {field}_terms, {field}_grams, {field}_sum"
        for field in TEXT_FIELDS
    )
    columns = "field_name, field_text, terms, distinct_grams, gram_occurrences"
    # Force sort-merge joins: the aggregates have one row per event, however small their files look to the planner.
    return (
        catalog.read(CATALOG)
        .join(words.hint("merge"), "id", "left")
        .join(grams.hint("merge"), "id", "left")
        .selectExpr("id", f"stack({len(TEXT_FIELDS)}, {stack_args}) AS ({columns})")
        .fillna({"terms": "", "distinct_grams": 0, "gram_occurrences": 0})
    )


def _update_indexes(draft: Draft, write_index: Callable[[TextIndex], int]) -> None:
    indexes = indexes_of(draft)
    versions = run_concurrently(
        draft.spark, *(partial(write_index, index) for index in indexes.values())
    )
    draft.notes["index_versions"] = dict(zip(indexes, versions))
