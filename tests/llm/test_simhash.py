"""SimHash clusters match a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    brute_force_components,
    corpus,
    make_near_duplicate,
    make_document_rows,
    prose,
)
from tests.support import assert_rows_equal, rows
from tillstream.llm import golay, simhash

BASE_TEXT = prose(1, 900)
DOCUMENT_ROWS = make_document_rows(
    [
        BASE_TEXT,
        BASE_TEXT.upper(),
        *(make_near_duplicate(BASE_TEXT, n, 1 + n % 4) for n in range(60)),
    ]
)
DOCUMENT_ROWS += EDGE_CASE_ROWS


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in shingle_starts
    ]
    bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return to_signed_int64(sum(1 << bit for bit in bits))


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    ids = [row[0] for row in DOCUMENT_ROWS]
    fingerprints = [reference_simhash(row[1]) for row in DOCUMENT_ROWS]
    cluster_ids = brute_force_components(
        ids, fingerprints, lambda a, b: distance(a, b) <= 2
    )
    assert len(set(cluster_ids)) < len(set(fingerprints)) - 10
    return list(zip(ids, fingerprints, cluster_ids))


def test_each_word_has_one_or_six_nearby_codewords():
    words = np.random.default_rng(1).integers(0, 2**23, 2000)
    assert {len(set(indices)) for indices in golay.nearby_indices(words)} == {1, 6}


def test_fingerprints_within_hamming_distance_two_share_a_key():
    error_masks = [
        sum(1 << b for b in bits) for n in (1, 2) for bits in combinations(range(64), n)
    ]
    rng = random.Random(2)
    for fingerprint in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(50))]:
        keys = golay.fuzzy_keys(
            np.array(
                [to_signed_int64(fingerprint ^ mask) for mask in [0, *error_masks]]
            )
        )
        assert np.isin(keys[1:], keys[0]).any(axis=1).all()


def test_unrelated_fingerprints_share_no_key():
    keys = golay.fuzzy_keys(np.random.default_rng(3).integers(-(2**63), 2**63, 20_000))
    assert len(np.unique(keys)) == sum(len(set(row)) for row in keys)


def test_clusters_match_brute_force_on_near_duplicates_and_edge_cases(spark, expected):
    assert_rows_equal(
        simhash.cluster_near_duplicates(corpus(spark, DOCUMENT_ROWS)), expected
    )


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(
    spark, expected, everything_is_hot
):
    deduplicated = rows(simhash.drop_near_duplicates(corpus(spark, DOCUMENT_ROWS)))
    representatives = {
        row
        for row, (doc_id, _, cluster_id) in zip(DOCUMENT_ROWS, expected)
        if doc_id == cluster_id
    }
    assert_rows_equal(
        deduplicated, [(*row, *CONFLICTING_COLUMNS) for row in representatives]
    )


@pytest.mark.parametrize(
    "max_distance, crowded", [(2, 1), (2, 16), (2, 10**6), (1, 1), (0, 16)]
)
def test_edges_preserve_connectivity_of_dense_fingerprints(
    spark, monkeypatch, max_distance, crowded
):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(4)
    bit_flips = (rng.sample(range(0, 64, 3), rng.randint(1, 5)) for _ in range(300))
    fingerprints = list(
        {
            to_signed_int64(0xF00D_1234_5678_9ABC ^ sum(1 << b for b in bits))
            for bits in bit_flips
        }
    )
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    ).coalesce(1)
    edges = {
        frozenset(edge)
        for edge in rows(simhash.find_fingerprint_edges(df, max_distance))
    }
    assert all(distance(*edge) <= max_distance for edge in edges)
    expected_components = brute_force_components(
        fingerprints, fingerprints, lambda a, b: distance(a, b) <= max_distance
    )
    assert (
        brute_force_components(fingerprints, fingerprints, lambda a, b: {a, b} in edges)
        == expected_components
    )


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="from 0 to 2"):
        simhash.find_fingerprint_edges(spark.range(1).toDF("fingerprint"), 3)
