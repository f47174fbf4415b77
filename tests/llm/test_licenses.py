"""Test license scanning against regexes. Documents and copyright holders are synthetic."""

import re

import numpy as np
import pytest

from termlens.llm import queries
from termlens.llm.license_templates import LicenseTemplate
from termlens.llm.licenses import scan_licenses
from termlens.llm.template_automaton import TemplateAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import generate_all_strings, rows_of

LICENSE_BY_PHRASE = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
MIT_LICENSE_TEXT = """
    # Copyright (c) 2031 Ada Example and the Made-Up Society
    # Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    # and associated documentation files (the "Software"), to deal in the Software without
    # restriction, including without limitation the rights to use, copy, modify, merge, publish,
    # distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    # Software is furnished to do so, subject to the following conditions:
    # The above copyright notice and this permission notice shall be included in all copies or
    # substantial portions of the Software.
"""
BSD_LICENSE_TEXT = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    * Redistributions of source code must retain the above copyright notice, this list of conditions
      and the following disclaimer.
    * Redistributions in binary form must reproduce the above copyright notice, this list of
      conditions and the following disclaimer in the documentation and/or other materials provided
      with the distribution. {}
    THIS SOFTWARE IS PROVIDED BY EXAMPLE LTD "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES
"""
BSD_THIRD_CLAUSE = """
    * Neither the name of Example Ltd nor the names of its contributors may be used to endorse or
      promote products derived from this software without specific prior written permission.
"""


def base_columns(text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in LICENSE_BY_PHRASE.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    first = min(starts, default=None)
    last = max(starts, default=None)
    return len(words), len(matches), first, last, ",".join(labels)


@pytest.mark.parametrize(
    ("markup", "pattern"),
    [
        ("a b a", "aba"),
        ("a <<beginOptional>>b c<<endOptional>> a", "a(bc)?a"),
        (
            "a <<beginOptional>>b <<beginOptional>>b<<endOptional>><<endOptional>> c",
            "a(bb?)?c",
        ),
        ('a <<var;name="x";original="y";match=".+">> b', "a.{1,2}b"),
        ('a <<var;name="x";original="y > z";match=".*">> b b', "a.{0,2}bb"),
        ('a <<var;name="x";match="b b|c|">> a', "a(bb|c|)a"),
        ('<<var;name="x";match=".+">> c <<var;name="y">> c', "c.{1,2}c"),
    ],
)
def test_automaton_matches_equivalent_regex(markup, pattern):
    texts = generate_all_strings("abcd", 6)
    automaton = TemplateAutomaton.compile([markup], max_replaced_words=2)
    symbols, _, _ = automaton.read_words(
        np.frombuffer(" ".join("".join(texts)).encode(), np.uint8)
    )
    offsets = np.cumsum([0, *map(len, texts)])
    spans = automaton.find(symbols, offsets)
    assert all(
        re.fullmatch(pattern, "".join(texts)[a:b])
        for a, b in zip(spans.start, spans.end)
    )
    matched = {texts[index] for index in offsets.searchsorted(spans.start, "right") - 1}
    assert matched == {text for text in texts if re.search(pattern, text)}


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "<<var>>",
        "a<<beginOptional>>",
        "a<<endOptional>>",
        "<<beginOptional>>a<<endOptional>>",
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        TemplateAutomaton.compile([markup], 3)


def test_distinguishes_standard_licenses_and_ignores_altered_wording(spark):
    expected = {
        MIT_LICENSE_TEXT: {"mit"},
        MIT_LICENSE_TEXT.replace("free of charge", "for a charge"): set(),
        MIT_LICENSE_TEXT.replace("and/or sell", ""): set(),
        BSD_LICENSE_TEXT.format(""): {"bsd-2-clause"},
        BSD_LICENSE_TEXT.format(BSD_THIRD_CLAUSE): {"bsd-3-clause"},
        "Licensed under the GNU Lesser General Public Licence, version 2.1": {"lgpl"},
        "This work is licensed under the GNU General Public License, version 3.": {
            "gpl"
        },
        "Licensed under CC BY 4.0": {"cc-by"},
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 License": {
            "cc-by-sa"
        },
        "The license of the MIT is under the apache.": set(),
    }
    result_df = scan_licenses(make_documents_df(spark, expected)).select(
        "text", "licenses.label"
    )
    assert {text: set(labels) for text, labels in rows_of(result_df)} == expected


def test_match_reports_span_text_and_optional_word_coverage(spark):
    markup = '<<beginOptional>>Hereby<<endOptional>> lent to <<var;match=".+">> forever'
    templates = [
        LicenseTemplate("loan", "x", markup),
        LicenseTemplate("tie", "y", "lent to"),
    ]
    docs = make_documents_df(
        spark, ["É: HEREBY lent to Zoë Q., forever; lent-to me forever"]
    )
    assert list(map(tuple, scan_licenses(docs, templates).first().licenses)) == [
        ("x", "loan", 1, 7, 1.0, "HEREBY lent to Zoë Q., forever"),
        ("y", "tie", 2, 4, 1.0, "lent to"),
        ("x", "loan", 7, 11, 0.75, "lent-to me forever"),
        ("y", "tie", 7, 9, 1.0, "lent-to"),
    ]


def test_filtering_results_evaluates_scan_udf_once(spark, typical_data):
    docs = spark.read.parquet(f"{typical_data}/documents.parquet")
    plan = get_physical_plan(
        scan_licenses(docs).filter("size(licenses) > 0 AND lang = 'en'")
    )
    assert plan.count("ArrowEvalPython") == 1 and "EqualTo(lang,en)" in plan


def test_query_handles_edge_case_long_and_duplicate_rows(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "cc by",
        "nc and under the MIT licenseé",
        "CC_BY_NC cc by cc\nby\0nc under the mit license, Apache License, Version 2.0",
        "filler " * 300_000 + "under the MIT License",
        *["cc by nc"] * 2,
    ]
    docs = make_documents_df(spark, [{"doc_id": None, "text": text} for text in texts])
    with_conflicting_columns(docs).coalesce(1).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = queries.license_findings(spark, str(tmp_path)).collect()
    assert [row[1:6] for row in actual] == list(map(base_columns, texts))
    assert actual[0][6:] == ("", 0.0, [])
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_on_full_corpus(spark, typical_data):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(typical_data, "documents")
    }
    actual = queries.license_findings(spark, typical_data).collect()
    assert {row[0]: row[1:6] for row in actual} == {
        n: base_columns(t) for n, t in texts.items()
    }
    for row in actual:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert ("gpl" in row.labels) == (
            "GNU General Public License" in texts[row.doc_id]
        )
        assert 0 < row.score <= 1 if row.labels else row.score == 0
