"""Test best-fit packing against a brute-force reference, and check packing plan invariants."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_ROWS, corpus, make_document_rows, prose
from tests.support import assert_rows_equal, rows
from tillstream.llm.packing import (
    MAX_PER_SOURCE,
    pack_best_fit,
    pack_documents,
    build_token_sequences,
    with_piece_texts,
)


def reference_best_fit(
    items: list[tuple], capacity: int, max_per_source: int
) -> list[tuple]:
    bins, placements = [], []
    for size, source, cluster in items:
        candidates = [
            (-sum(item[0] for item in bin_items), bin_id)
            for bin_id, bin_items in enumerate(bins)
            if sum(item[0] for item in bin_items) + size <= capacity
            and sum(item[1] == source != 0 for item in bin_items) < max_per_source
            and not any(item[2] == cluster != 0 for item in bin_items)
        ]
        if not candidates:
            bins.append([])
        negated_offset, bin_id = min(candidates, default=(0, len(bins) - 1))
        bins[bin_id].append((size, source, cluster))
        placements.append((bin_id, -negated_offset))
    return placements


def assert_valid_packing(plan: list, capacity: int, max_per_source: int) -> int:
    bins = defaultdict(list)
    for piece in sorted(plan, key=lambda row: (row.bin_offset, row.n_tokens)):
        assert piece.bin_offset == sum(
            previous.n_tokens for previous in bins[piece.bin_id]
        )
        assert piece.bin_offset + piece.n_tokens <= capacity
        bins[piece.bin_id].append(piece)
    for bin_pieces in bins.values():
        for column, max_count in (("source", max_per_source), ("cluster", 1)):
            counts = Counter(
                piece[column] for piece in bin_pieces if piece[column] is not None
            )
            assert max(counts.values(), default=0) <= max_count
    return len(bins)


def test_best_fit_skips_tighter_bins_with_conflicts():
    items = [(9, 1, 1), (8, 2, 2), (7, 4, 4), (6, 8, 8), (1, 1, 2)]
    assert pack_best_fit(items, 10, 1)[-1] == (2, 7)


@pytest.mark.parametrize("max_per_source", [1, 3])
def test_best_fit_matches_brute_force(max_per_source):
    rng = random.Random(1)
    items = [
        (
            rng.randrange(41),
            rng.choice([0, 1, 1, 1, 2, 4]),
            (1 << rng.randrange(70)) >> 1,
        )
        for _ in range(600)
    ]
    assert pack_best_fit(items, 100, max_per_source) == reference_best_fit(
        items, 100, max_per_source
    )


def test_edge_case_texts_can_be_reconstructed_from_packed_pieces(spark):
    input_rows = (
        make_document_rows([prose(1, 100), prose(2, 101), f"  {prose(3, 200)}\n"])
        + EDGE_CASE_ROWS
    )
    documents_df = corpus(spark, input_rows)
    plan = with_piece_texts(
        pack_documents(documents_df, 100, pool_size=50), documents_df, 100
    ).collect()
    assert_valid_packing(plan, 100, MAX_PER_SOURCE)
    reconstructed = defaultdict(str)
    for row in sorted(plan, key=lambda row: row.piece):
        assert (row.token_start, row.n_tokens) == (
            100 * row.piece,
            len(row.text.encode().split()),
        )
        reconstructed[row.doc_id, row.source, row.text_hash, row.repeat] += row.text
    actual = [
        (doc_id, text, source) for (doc_id, source, *_), text in reconstructed.items()
    ]
    assert_rows_equal(
        actual, [(doc_id, text or "", source) for doc_id, text, source in input_rows]
    )
    assert [sum(row.doc_id == n for row in plan) for n in range(3)] == [1, 2, 2]


def test_sequences_contain_each_token_once_at_planned_offset(spark):
    input_rows = (
        make_document_rows(prose(n, 10 * n) for n in range(1, 12)) + EDGE_CASE_ROWS
    )
    # Fake token IDs: one per word, incrementing from the text's byte length.
    words = F.regexp_extract_all("text", F.lit(r"\S+"), 0)
    token_ids = F.transform(words, lambda _, index: index + F.octet_length("text"))
    documents_df = corpus(spark, input_rows).withColumn("token_ids", token_ids)
    plan_df = pack_documents(documents_df, 64, size=F.size("token_ids"), pool_size=100)
    tokens_by_hash = dict(
        rows(
            documents_df.select(F.xxhash64(F.coalesce("text", F.lit(""))), "token_ids")
        )
    )
    expected = defaultdict(list)
    for row in sorted(plan_df.collect(), key=lambda row: row.bin_offset):
        expected[row.bin_id] += (tokens_by_hash[row.text_hash] or [])[
            row.token_start :
        ][: row.n_tokens]

    actual = rows(build_token_sequences(plan_df, documents_df))
    token_counts = Counter()
    assert {bin_id: tokens for bin_id, tokens, *_ in actual} == expected
    for _, tokens, doc_ids, sizes in actual:
        assert sum(sizes) == len(tokens) <= 64
        for doc_id, size in zip(doc_ids, sizes, strict=True):
            token_counts[doc_id] += size
    assert token_counts == Counter(
        row[0] for row in input_rows for _ in (row[1] or "").encode().split()
    )
    assert rows(build_token_sequences(plan_df.limit(0), documents_df)) == []


def test_duplicate_rows_are_packed_into_separate_bins(spark):
    plan_df = pack_documents(
        corpus(spark, [(1, "the same", "site")] * 2001), pool_size=500
    )
    repeat_indices, bin_ids = zip(*rows(plan_df.select("repeat", "bin_id")))
    assert sorted(repeat_indices) == list(range(2001)) and len(set(bin_ids)) == 2001


def test_packing_is_dense_and_deterministic_with_skewed_source_and_cluster(spark):
    documents_df = spark.range(6000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "if(id % 3 = 0, 0, id % 17) AS source",
        "pmod(hash(id), 800) AS tokens",
        "if(id % 3 = 1, 0, nullif(id, 2)) AS copy_of",
    )
    options = {"size": F.col("tokens"), "cluster": F.col("copy_of"), "pool_size": 1500}
    plan_df = pack_documents(documents_df, 1000, 1, **options)
    pieces = plan_df.collect()
    assert sum(row.n_tokens for row in pieces) > 0.93 * 1000 * assert_valid_packing(
        pieces, 1000, 1
    )
    assert len({row.bin_id >> 32 for row in pieces}) == 4
    assert_rows_equal(
        pack_documents(documents_df.repartition(3), 1000, 1, **options), rows(plan_df)
    )
