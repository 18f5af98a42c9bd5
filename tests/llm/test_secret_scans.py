"""Test secret spans and entropy against Python references, and check redaction.

All credentials in this module are fake.
"""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    corpus,
    make_document_rows,
    physical_plan,
)
from tests.support import rows
from tillstream.llm.secret_scans import max_window_entropy, redact_secrets, scan_secrets

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RANDOM_TOKEN = "".join(
    random.Random(0).sample(string.ascii_letters + string.digits, 32)
)
HEX_TOKEN = random.Random(0).randbytes(20).hex()


def reference_spans(text: str) -> set[tuple]:
    matches = [
        ("assign", m)
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return {(kind, *match.span()) for kind, match in matches}


def plain_entropy(window: str) -> float:
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def test_pattern_spans_match_reference_regexes(spark, capsys):
    rng = random.Random(1)
    fragments = [
        "token",
        "Api_Key",
        "PASSWD",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "é",
        "abc",
    ]
    fragments += ["AKIA", "Q7W8E9R0", "0123456789ab", "token=token: abcdefgh"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)]
    input_rows = (
        make_document_rows([*texts, "é secret=abcdef " * 5000]) + EDGE_CASE_ROWS
    )
    scanned_df = scan_secrets(
        corpus(spark, input_rows).withColumn("secrets", F.lit("old"))
    )
    assert_extra_columns_preserved(scanned_df)
    assert not re.search(
        "Python|Exchange", physical_plan(redact_secrets(scanned_df), capsys)
    )
    actual = rows(scanned_df.select("text", "secrets"))
    assert len(actual) == len(input_rows)
    assert {s["kind"] for _, spans in actual for s in spans} >= {
        "assign",
        "access",
        "hex",
    }
    for text, spans in actual:
        pattern_spans = [
            (s["kind"], s["start"], s["end"]) for s in spans if s["kind"] != "entropy"
        ]
        assert sorted(pattern_spans) == sorted(reference_spans(text or ""))


def test_incremental_entropy_matches_shannon_formula(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(RANDOM_TOKEN[: 1 + n % 32], k=24 + 7 * n))
        for n in range(60)
    ]
    max_entropy_df = corpus(spark, make_document_rows(texts)).select(
        "text", max_window_entropy(F.col("text"), 24)
    )
    for text, actual in rows(max_entropy_df):
        windows = (text[start : start + 24] for start in range(len(text) - 23))
        assert actual == pytest.approx(max(map(plain_entropy, windows)), abs=1e-5)


def test_detects_high_entropy_strings_unless_allowlisted(spark):
    secret_values = [
        RANDOM_TOKEN,
        HEX_TOKEN.upper(),
        "q" * 300 + RANDOM_TOKEN + "q" * 300,
    ]
    benign_values = [
        f"{RANDOM_TOKEN}EXAMPLE",
        "3f2b8c1e-9d47-4a60-b5e3-71c0d8f2a946",
        "docs/QuickJump2/vexing-zebra_flow/v8/mighty",
        "Zwoelf_Boxkaempfer_jagen_Viktor_quer",
        "90817263540918273645509182736455",
        "a1" * 40,
    ]
    documents_df = corpus(
        spark,
        make_document_rows(f"😀 {text}." for text in secret_values + benign_values),
    )

    def find_high_entropy_strings(**options) -> list[str]:
        scanned_rows = rows(
            scan_secrets(documents_df, shapes=(), **options).select("text", "secrets")
        )
        return [
            text[span["start"] : span["end"]]
            for text, spans in scanned_rows
            for span in spans
        ]

    assert find_high_entropy_strings() == secret_values
    assert benign_values[0] in find_high_entropy_strings(allow_list=())


def test_redaction_masks_values_merges_overlaps_and_preserves_other_text(spark):
    cases = {
        f'😀 token = "{HEX_TOKEN}" é\n{RANDOM_TOKEN}': '😀 token = "[SECRET]" é\n[SECRET]',
        f"{HEX_TOKEN} first": "[SECRET] first",
        f"secret: x.{HEX_TOKEN}.y.{HEX_TOKEN}.z!": "secret: [SECRET]!",
        "password=short": "password=short",
        "é passwd=abcdef " * 3000: "é passwd=[SECRET] " * 3000,
    }
    redacted_df = redact_secrets(
        scan_secrets(corpus(spark, make_document_rows(cases) + EDGE_CASE_ROWS))
    )
    actual = rows(scan_secrets(redacted_df).select("text", "secrets"))
    assert actual == [
        (text, []) for text in [*cases.values(), *(row[1] for row in EDGE_CASE_ROWS)]
    ]
