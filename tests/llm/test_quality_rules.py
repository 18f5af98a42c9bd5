"""Test quality metrics against a Python reference, and boilerplate removal on handwritten cases."""

import random
import re
from collections import Counter

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    corpus,
    make_document_rows,
    prose,
)
from tests.support import assert_rows_equal
from tillstream.llm.quality_rules import (
    METRIC_COLUMNS,
    QualityThresholds,
    apply_quality_rules,
    measure,
)


def reference_metrics(text: str) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [x for x in text.split("\n") if re.search(word_pattern, x)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference():
    rng = random.Random(1)
    for _ in range(500):
        parts = rng.choices(
            ["a ", "é#\t", "\n", "  "], [12, 2, 2, 1], k=rng.randrange(60)
        )
        assert measure("".join(parts).encode()) == reference_metrics("".join(parts))


def test_edge_case_metrics_and_default_threshold_boundaries(spark):
    def make_distinct_words(count: int) -> str:
        return " ".join(f"w{n}" for n in range(count))

    boundary_texts = [
        make_distinct_words(19),
        make_distinct_words(20),
        "x " * 9 + make_distinct_words(21),
        "x " * 9 + make_distinct_words(20),
    ]
    input_rows = make_document_rows(boundary_texts) + EDGE_CASE_ROWS
    result_df = apply_quality_rules(
        corpus(spark, input_rows).selectExpr("*", "'old' AS kept")
    )
    assert_extra_columns_preserved(result_df)
    expected = [
        (doc_id, text, *reference_metrics(text or "")) for doc_id, text, _ in input_rows
    ]
    expected = [
        (*row, row[2] >= 20 and 100 * row[6] <= 30 * row[2]) for row in expected
    ]
    assert [row[-1] for row in expected[:4]] == [False, True, True, False]
    assert_rows_equal(
        result_df.select("doc_id", "clean_text", *METRIC_COLUMNS, "kept"), expected
    )


def test_removes_boilerplate_per_host_and_rejects_boilerplate_heavy_pages(
    spark, everything_is_hot
):
    menu = prose(0, 40).replace("\n", " ")
    input_rows, expected = [], []

    def add_page(
        text: str,
        host: str | None,
        clean_text: str,
        n_removed_lines: int,
        kept: bool = True,
    ) -> None:
        expected.append((len(input_rows), clean_text, n_removed_lines, kept))
        input_rows.append((len(input_rows), text, host))

    for host in ("shop", None):
        for n in range(1, 6):
            footer = f"{' ' * n}{'PAGE' if n % 2 else 'Page'}\t{n * 7} of  99"
            add_page(f"{menu}\n{prose(n)}\n\n{footer}", host, f"{prose(n)}\n", 2)
    add_page(f"{menu}\nnothing else here", "shop", "nothing else here", 1, kept=False)
    for n in range(1, 5):
        add_page(f"{menu}\n{prose(n)}", "only four pages", f"{menu}\n{prose(n)}", 0)
    for _ in range(9):
        add_page(prose(7), "exact copies", prose(7), 0)
    add_page("hi\n" * 7 + prose(8), "one page", "hi\n" * 7 + prose(8), 0)
    result_df = apply_quality_rules(corpus(spark, input_rows + input_rows[:1]))
    actual_df = result_df.select("doc_id", "clean_text", "n_removed_lines", "kept")
    assert_rows_equal(actual_df, expected + expected[:1])


def test_boilerplate_threshold_scales_with_host_size_up_to_ceiling(spark):
    hosts = {"small": (10, 3), "middle": (20, 4), "large": (100, 7)}
    input_rows = [
        (
            None,
            f"{prose(n, 30)}\n{'shared line' if n < n_boilerplate_pages else ''}",
            host,
        )
        for host, (n_pages, n_boilerplate_pages) in hosts.items()
        for n in range(n_pages)
    ]
    thresholds = QualityThresholds(line_share=0.2, line_floor=1, line_ceiling=6)
    result_df = apply_quality_rules(corpus(spark, input_rows), thresholds)
    removed_counts_df = result_df.groupBy("source").sum("n_removed_words")
    assert_rows_equal(removed_counts_df, [("small", 6), ("middle", 0), ("large", 14)])
