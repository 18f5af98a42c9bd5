"""Spot signatures match a reference implementation, and their clusters match brute force."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    brute_force_components,
    corpus,
    make_near_duplicate,
    make_document_rows,
    physical_plan,
    prose,
)
from tests.support import assert_rows_equal, rows
from tillstream.llm.set_matching import pruned_jaccard, cluster_similar_sets
from tillstream.llm.spot_signatures import (
    ChainConfig,
    fingerprint_documents,
    cluster_by_spot_signatures,
)


def reference_signatures(
    text: str | None, config: ChainConfig = ChainConfig()
) -> set[tuple]:
    words = re.findall(r"(?:[^\W_]|\N{COMBINING DOT ABOVE})+", (text or "").lower())
    skip_words = {*config.anchors, *config.stop_words}
    signatures = set()
    for i, word in enumerate(words):
        if word in config.anchors:
            content_words = [
                token for token in words[i + 1 : i + 100] if token not in skip_words
            ]
            if chain := content_words[config.spacing - 1 :: config.spacing][
                : config.length
            ]:
                signatures.add((word, *chain))
    return (
        signatures
        or {tuple(words[i : i + 4]) for i in range(len(words))}
        or {(text or "",)}
    )


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


@pytest.mark.parametrize(
    "chains", [ChainConfig(), ChainConfig(length=2, spacing=2, anchors=("the", "is"))]
)
def test_signatures_match_reference_implementation(spark, chains):
    texts = [
        prose(1, 400),
        make_near_duplicate(prose(1, 400), 1, 30),
        "the of and one is",
        prose(2),
    ]
    actual = rows(
        fingerprint_documents(corpus(spark, make_document_rows(texts)), chains).select(
            "signatures"
        )
    )
    hashes = [set(row[0]) for row in actual]
    expected = [reference_signatures(t, chains) for t in texts]
    overlaps = [[len(a & b) for a in sets for b in sets] for sets in (hashes, expected)]
    assert overlaps[0] == overlaps[1]


def test_signatures_ignore_boilerplate_case_and_punctuation(spark, capsys):
    article = f"The {prose(1)} tail words follow"
    texts = [
        article,
        f"Home | News | Login\n{article.upper().replace('.', '!')}\nImprint | Jobs",
    ]
    signatures_df = fingerprint_documents(
        corpus(spark, make_document_rows(texts) + EDGE_CASE_ROWS)
    )
    assert_extra_columns_preserved(signatures_df)
    original, with_boilerplate, null, empty, *edge_cases = (
        row[0] for row in rows(signatures_df.select("signatures"))
    )
    assert original == with_boilerplate and null == empty and all(edge_cases)
    assert not re.search("Python|Exchange", physical_plan(signatures_df, capsys))


@pytest.mark.parametrize("threshold", [0.05, 0.5, 0.8, 1.0])
def test_length_pruning_has_no_false_negatives(spark, threshold):
    lengths = spark.range(3600).selectExpr("id % 60 + 1 AS a", "id DIV 60 + 1 AS b")
    sets = (F.sequence(F.lit(1), F.col(name)) for name in "ab")
    for a, b, actual in rows(
        lengths.select("a", "b", pruned_jaccard(*sets, threshold))
    ):
        assert actual == (
            min(a, b) / max(a, b) if min(a, b) / max(a, b) >= threshold else 0
        )


def test_clusters_match_brute_force_on_near_duplicates_and_edge_cases(spark):
    revisions = [prose(1, 300)]
    for n in range(8):
        revisions.append(make_near_duplicate(revisions[-1], n, 4))
    near_duplicates = [make_near_duplicate(prose(2, 300), n, n % 12) for n in range(80)]
    doc_rows = (
        make_document_rows([*revisions, *near_duplicates, *map(prose, range(10, 30))])
        + EDGE_CASE_ROWS
    )
    ids = [row[0] for row in doc_rows]
    sets = [reference_signatures(row[1]) for row in doc_rows]
    cluster_ids = brute_force_components(ids, sets, lambda a, b: jaccard(a, b) >= 0.8)
    assert jaccard(sets[0], sets[8]) < 0.8 and cluster_ids[8] == 0
    assert_rows_equal(
        cluster_by_spot_signatures(corpus(spark, doc_rows)), zip(ids, cluster_ids)
    )


def test_finds_edges_that_bypass_representatives(spark, everything_is_hot):
    rng = random.Random(3)
    sets = [set(rng.sample(range(24), rng.randint(1, 9))) for _ in range(150)]
    records = [(doc_id, sorted(members)) for doc_id, members in enumerate(sets)]
    actual = cluster_similar_sets(
        spark.createDataFrame(records, "doc_id long, signatures array<long>"), 0.6
    )
    cluster_ids = brute_force_components(
        range(150), sets, lambda a, b: jaccard(a, b) >= 0.6
    )
    assert len(set(cluster_ids)) < len(set(map(frozenset, sets))) - 5
    assert_rows_equal(actual, enumerate(cluster_ids))
