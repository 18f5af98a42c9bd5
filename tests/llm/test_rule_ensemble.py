"""Test statistics and compiled rules against known values, and learned rules on held-out texts."""

import math
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    corpus,
    make_document_rows,
    physical_plan,
    prose,
)
from tests.support import rows
from tillstream.llm.rule_ensemble import (
    Rule,
    RuleEnsemble,
    fit_rule_ensemble,
    score_quality,
)
from tillstream.llm.text_statistics import text_statistics
from tillstream.llm.training import sample_labelled_documents

LABELS_SCHEMA = "doc_id long, quality int"


def corrupt_text(text: str, kind: int) -> str:
    """Return a low-quality variant: pipe-separated (0), uppercase (1) or repeated words (2)."""
    words = text.split()
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:6] * 20)),
    ][kind]


def test_text_statistics_match_known_values(spark):
    documents_df = corpus(spark, make_document_rows(["the the É#1.\n\nok\nok", None]))
    text_stats, null_stats = (
        stats for (stats,) in rows(documents_df.select(text_statistics()))
    )
    assert set(null_stats.values()) == {0.0}
    assert list(text_stats.values()) == pytest.approx(
        [5, 19 / 5, 5 / 3, 3 / 5, 2 / 3, 2 / 5, 2 / 5, 1 / 5, 1 / 5, 1 / 19, 1 / 19]
    )


def test_compiled_ensemble_sums_matching_rule_weights(spark, capsys):
    word_count_rule = Rule.of_path(
        [("words", "<=", 9.0), ("words", ">", 1.0), ("words", "<=", 3.0)]
    )
    assert str(word_count_rule) == "words <= 3 and words > 1"
    model = RuleEnsemble(
        1.0, {word_count_rule: -3.0, Rule((("digit_share", ">", 0.0),)): 0.5}
    )
    input_rows = make_document_rows(["a", "a b c", "a 1", "a b c 1"]) + EDGE_CASE_ROWS
    scored_df = score_quality(
        corpus(spark, input_rows).withColumn("score", F.lit("old")), model
    )
    assert_extra_columns_preserved(scored_df)
    assert not re.search("Python|Exchange", physical_plan(scored_df, capsys))
    actual = rows(scored_df.select("score", "predicted", "objection"))
    assert len(actual) == len(input_rows) and all(0 < row[0] < 1 for row in actual)
    for (score, *prediction), log_odds in zip(actual, (1.0, -2.0, -1.5, 1.5, 1.0, 1.0)):
        assert score == pytest.approx(1 / (1 + math.exp(-log_odds)))
        assert prediction == ([1, None] if log_odds > 0 else [0, str(word_count_rule)])


def test_fitted_ensemble_is_sparse_and_accurate_on_held_out_texts(spark):
    texts = [prose(n, 30 + n % 200) for n in range(600)]
    texts = [
        corrupt_text(text, n % 3) if n % 4 == 0 else text
        for n, text in enumerate(texts)
    ]
    labels = [(n, int(n % 4 != 0)) for n in range(400)] + [
        (None, 0),
        (900, None),
        (1, 1),
    ]
    documents_df = corpus(spark, make_document_rows(texts) + EDGE_CASE_ROWS)
    model = fit_rule_ensemble(
        documents_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert 0 < len(model.weights) < 60
    held_out_df = score_quality(documents_df, model).filter(
        "doc_id BETWEEN 400 AND 599"
    )
    correct = [
        predicted == (n % 4 != 0)
        for n, predicted in rows(held_out_df.select("doc_id", "predicted"))
    ]
    assert sum(correct) >= 196
    assert held_out_df.filter("(predicted = 0) = (objection IS NULL)").isEmpty()


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(900, 1), (907, 1)], 0.75)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    documents_df = corpus(spark, EDGE_CASE_ROWS)
    model = fit_rule_ensemble(
        documents_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    scores_df = score_quality(documents_df, model).select("score").distinct()
    assert rows(scores_df) == [(pytest.approx(score),)]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    documents_df = corpus(spark, make_document_rows(map(str, range(500))))
    labels_df = spark.range(500).selectExpr("id AS doc_id", "id % 2 AS quality")
    samples = (
        sample_labelled_documents(documents_df, labels_df.repartition(n), "quality", 25)
        for n in (1, 7)
    )
    first, second = (sorted(rows(sample)) for sample in samples)
    assert len(first) == 25 and first == second
