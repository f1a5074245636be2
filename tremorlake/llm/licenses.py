"""Detect licenses in documents by exact matching on the required text of license templates."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from tremorlake.llm.arrays import struct_array
from tremorlake.llm.batches import batched_udf
from tremorlake.llm.corpus import with_result_columns
from tremorlake.llm.license_templates import LICENSE_TEMPLATES
from tremorlake.llm.template_automaton import (
    MAX_REGION_WORDS,
    Template,
    TemplateAutomaton,
)
from tremorlake.llm.words import Words

_RESULT_SCHEMA = "n_words long, licenses array<struct<label: string, start: long, end: long, score: double>>"
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "label": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = LICENSE_TEMPLATES,
    max_region_words: int = MAX_REGION_WORDS,
) -> DataFrame:
    """Add `n_words` and `licenses`, an array of all template matches sorted by start and then label.

    Each match has a label, zero-based start and end word offsets (end exclusive), and a score: the fraction
    of its words fixed by the template. Rows are processed independently in one pass with no shuffle.
    Null or empty text yields no words and no licenses.
    """
    automaton_bc = docs.sparkSession.sparkContext.broadcast(
        TemplateAutomaton(templates, max_region_words)
    )

    def scan(texts: pa.Array) -> pa.StructArray:
        words = Words.normalised(texts)
        matches = [[] for _ in range(len(texts))]
        for text_idx, *match_fields in automaton_bc.value.matches(words):
            matches[text_idx].append(tuple(match_fields))
        return struct_array(
            n_words=words.counts, licenses=pa.array(matches, _MATCHES_TYPE)
        )

    return with_result_columns(docs, batched_udf(scan, _RESULT_SCHEMA, "text"))
