"""Test license template matching against regular expressions and handwritten notices."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    assert_columns_preserved,
    with_conflicting_columns,
    corpus,
    edge_case_documents,
)
from tremorlake.llm import queries
from tremorlake.llm.license_templates import LICENSE_TEMPLATES
from tremorlake.llm.licenses import scan_licenses
from tremorlake.llm.template_automaton import Template, TemplateAutomaton
from tremorlake.llm.words import LOWER_ALPHANUMERIC, Words

LICENSE_AUTOMATON = TemplateAutomaton(LICENSE_TEMPLATES)

# The copyright holder in this notice is fictional.
BSD_NOTICE = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
 * Redistributions of source code must retain the above copyright notice, this list of conditions and the
   following disclaimer.
 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
   following disclaimer in the documentation and/or other materials provided with the distribution.
 3. Neither the name of Example Widgets nor the names of its contributors may be used to endorse or promote
   products derived from this software without specific prior written permission."""


def matches(automaton, *texts):
    return list(automaton.matches(Words.normalised(pa.array(texts, pa.string()))))


@pytest.mark.parametrize(
    "text, labels",
    [
        (BSD_NOTICE, ["bsd-3-clause"]),
        (BSD_NOTICE.replace("must retain", "need not retain"), []),
        ("Released under the MIT License.", ["mit"]),
        ("She studied at MIT, license in hand.", []),
        ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
        ("under the GNU General Public License, version 3.", ["gpl-3.0", "gpl"]),
        ("GNU Lesser General Public License v2.1", ["lgpl-2.1", "gpl"]),
        ("Licensed under CC BY-NC 4.0.", ["cc-by-nc", "cc-by"]),
        ("// SPDX-License-Identifier: MPL-2.0", ["mpl-2.0"]),
        ("ALL RIGHTS\nRESERVED; all rights reserved", ["reserved", "reserved"]),
    ],
)
def test_known_notices(text, labels):
    assert [match.label for match in matches(LICENSE_AUTOMATON, text)] == labels


def test_matches_do_not_cross_document_boundaries():
    assert matches(LICENSE_AUTOMATON, "all rights", "reserved cc", None, "by") == []


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("abcx", max_size=14))
def test_template_matching_agrees_with_equivalent_regex(letters):
    markup = """<<beginOptional>>c<<endOptional>> a <<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>>
        <<var;name="free";original="x";match=".*">> b <<var;match="a|c c">>"""
    pattern = re.compile("c?a(bc?)?.{0,2}b(a|cc)")
    expected = []
    last_match_end = 0
    for start in range(len(letters)):
        end = max(
            (
                end
                for end in range(len(letters) + 1)
                if pattern.fullmatch(letters[start:end])
            ),
            default=0,
        )
        if end > last_match_end:
            expected.append((start, last_match_end := end))
    actual = matches(
        TemplateAutomaton([Template("t", markup)], max_region_words=2),
        " ".join(letters),
    )
    assert [(match.start, match.end) for match in actual] == expected and all(
        0 < m.score <= 1 for m in actual
    )


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "a <<beginOptional>>",
        "a <<endOptional>>",
        "a <<other>>",
        "a <<var;",
        '<<var;match=".+">> a',
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        TemplateAutomaton([Template("t", markup)])


def test_base_phrases_match_brute_force_with_edge_case_rows(spark, data_dir, tmp_path):
    rows = [
        *queries.read_parquet_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect(),
        *edge_case_documents(),
    ]
    corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    phrases = {
        "cc-by": b"cc by",
        "gpl": b"general public license",
        "reserved": b"all rights reserved",
    }
    expected = []
    for doc_id, text in rows:
        words = re.findall(LOWER_ALPHANUMERIC + b"+", (text or "").encode().lower())
        normalized_text = b" %b " % b" ".join(words)
        hits = [
            (label, hit.start())
            for label, p in phrases.items()
            for hit in re.finditer(b"(?= %b )" % p, normalized_text)
        ]
        starts = sorted(
            normalized_text.count(b" ", 0, offset) for _, offset in hits
        ) or [None]
        labels = sorted(dict(hits))
        expected.append(
            (doc_id, len(words), len(hits), starts[0], starts[-1], ",".join(labels))
        )
    actual = queries.license_scan(spark, str(tmp_path)).collect()
    assert sorted((row[:6] for row in actual), key=str) == sorted(expected, key=str)
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in actual
    )
    assert all(
        0 <= row.score <= 1 and bool(row.score) == bool(row.labels) for row in actual
    )
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc", "gpl,gpl-3.0"} <= {
        row.labels for row in actual
    }


def test_empty_table_and_conflicting_columns(spark):
    assert scan_licenses(corpus(spark, [])).collect() == []
    docs = with_conflicting_columns(corpus(spark, [(1, BSD_NOTICE)]))
    assert_columns_preserved(
        scan_licenses(docs.selectExpr("*", "'old' AS licenses")), docs
    )
