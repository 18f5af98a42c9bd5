"""Test exact license matches against a naive search, and fuzzy matches on handwritten notices."""

import random
import re

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    corpus,
    make_document_rows,
    physical_plan,
    prose,
)
from tests.support import rows
from tillstream.llm.license_scans import scan_licenses
from tillstream.llm.license_templates import TEMPLATES, Template

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def matches(spark, texts: list[str], **options) -> list[list[dict]]:
    scanned_df = scan_licenses(corpus(spark, make_document_rows(texts)), **options)
    return [licenses for (licenses,) in rows(scanned_df.select("licenses"))]


def test_exact_phrases_match_naive_search(spark, capsys):
    rng = random.Random(1)
    fragments = [
        *PHRASES,
        *" ".join(PHRASES).split(),
        "CC_BY-NC",
        "MİT",
        "licenseé",
        "2.0",
        "20",
    ]
    texts = [
        rng.choice(" ,\n").join(rng.choices(fragments, k=rng.randrange(25)))
        for _ in range(200)
    ]
    input_rows = (
        make_document_rows([*texts, f"{prose(1, 30_000)} cc by nc", "cc by nc " * 3000])
        + EDGE_CASE_ROWS
    )
    scanned_df = scan_licenses(corpus(spark, input_rows))
    assert_extra_columns_preserved(scanned_df)
    assert not re.search("Python|Exchange", physical_plan(scanned_df, capsys))
    actual = rows(scanned_df.select("text", "n_words", "licenses"))
    assert len(actual) == len(input_rows)
    for text, n_words, licenses in actual:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
        expected_matches = [
            (start, label)
            for start in range(len(words))
            for phrase, label in PHRASES.items()
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        ]
        assert n_words == len(words)
        assert [
            (m["start"], m["label"]) for m in licenses if m["exact"]
        ] == expected_matches


def test_template_text_matches_only_its_own_label(spark):
    texts = [
        f"{prose(1, 10)} {template.wording} {prose(2, 10)}" for template in TEMPLATES
    ]
    for template, licenses in zip(TEMPLATES, matches(spark, texts)):
        assert [(m["start"], m["label"], m["coverage"]) for m in licenses] == [
            (10, template.label, 1)
        ]


def test_fuzzy_matches_require_key_phrases(spark):
    cases = {
        "Permission is hereby granted, completely free of charge, to anyone obtaining a copy of "
        "this software and its associated documentation files": ["mit"],
        "Permission is hereby refused, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files": [],
        "Shared under the GNU General Public License (GPL), version 3.": ["gpl-3"],
        "Shared under the GNU General Public License, version 4.": [],
        f"GNU General Public License {prose(1, 20)} version 3": [],
        "The rights that all of us reserved": [],
        "// SPDX-License-Identifier: LGPL-3.0-or-later": ["lgpl-3"],
        "# SPDX-License-Identifier: BSD-3-Clause": ["bsd"],
        "SPDX-License-Identifier: Zlib, not MIT": [],
    }
    actual = matches(spark, list(cases))
    assert [[match["label"] for match in row] for row in actual] == list(cases.values())
    assert 0.75 <= actual[0][0]["coverage"] < 1


def test_custom_template_finds_overlapping_matches(spark):
    (licenses,) = matches(spark, ["ho ho ho ho"], templates=[Template("own", "Ho ho")])
    assert [match["start"] for match in licenses] == [0, 1, 2]
    with pytest.raises(ValueError, match="two words"):
        matches(spark, [], templates=[Template("own", "Ho")])
