"""Shard assignment follows the weights, minimizes data movement and yields contiguous slots."""

from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    corpus,
    make_document_rows,
)
from tests.support import assert_rows_equal, rows
from tillstream.llm.sharding import (
    Bay,
    Branch,
    assign_shards,
    build_uniform_tree,
    place,
    write_shards,
)
from tillstream.session import ADAPTIVE_EXECUTION, using_settings

HASHES = np.random.default_rng(1).integers(0, 2**64, 200_000, np.uint64)


def build_weighted_tree(weights: list[float]) -> Branch:
    """Build a tree with shard ``n`` in rack ``n // 2`` and region ``n // 4``."""
    nodes = [Bay(f"bay {n}", n, weight) for n, weight in enumerate(weights)]
    for level in ("rack", "region"):
        nodes = [
            Branch(f"{level} {n}", nodes[n : n + 2]) for n in range(0, len(nodes), 2)
        ]
    return Branch("all", nodes)


def assert_shard_distribution(shards: np.ndarray, weights: list[float]) -> None:
    expected = len(shards) * np.array(weights) / sum(weights)
    assert (
        abs(np.bincount(shards, minlength=len(weights)) - expected) <= 5 * expected**0.5
    ).all()


def test_shard_sizes_are_proportional_to_weights():
    weights = [1, 2, 0, 4, 0.5, 0.5, 0, 0, 3, 1, 1, 8]
    assert_shard_distribution(place(HASHES, build_weighted_tree(weights)), weights)


@pytest.mark.parametrize("shards", [1, 4, 5, 10, 17, 40])
def test_adding_shard_rebalances_rows_only_to_new_shard(shards):
    before, after = (
        place(HASHES, build_uniform_tree(count)) for count in (shards, shards + 1)
    )
    assert set(after[before != after]) == {shards}
    assert_shard_distribution(after, [1] * (shards + 1))


def test_increasing_shard_weight_moves_rows_only_into_ancestor_subtrees():
    before, after = (
        place(HASHES, build_weighted_tree([weight] + [1] * 11)) for weight in (1, 3)
    )
    for subtree_size in (4, 2, 1):
        within_parent = before < 2 * subtree_size if subtree_size < 4 else before >= 0
        changed = within_parent & (before // subtree_size != after // subtree_size)
        assert changed.any() and (after[changed] < subtree_size).all()
    assert (before == after)[after >= 4].all()


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    documents = corpus(spark, make_document_rows(map(str, range(500))) + EDGE_CASE_ROWS)
    sharded_df = assign_shards(
        documents.selectExpr("*", "0 AS slot"), build_uniform_tree(7), blocks=4
    )
    assert_extra_columns_preserved(sharded_df)
    actual = rows(sharded_df.select("doc_id", "text", "shard", "slot"))
    slots_by_shard = defaultdict(list)
    for _, _, shard, slot in actual:
        slots_by_shard[shard].append(slot)
    assert len(actual) == 500 + len(EDGE_CASE_ROWS) and set(slots_by_shard) == set(
        range(7)
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(row[0], row[2]) for row in actual}) == len({row[0] for row in actual})
    repartitioned_df = assign_shards(
        documents.repartition(5), build_uniform_tree(7), blocks=4
    )
    assert_rows_equal(
        repartitioned_df.select("doc_id", "text", "shard", "slot"), actual
    )


def test_hot_keys_are_split_across_tasks_without_changing_slots(spark, request):
    documents = corpus(
        spark, [([None, 7, 8, n][n % 4], str(n), "site") for n in range(800)]
    )

    def collect_assignments() -> list[tuple]:
        with using_settings(spark, {ADAPTIVE_EXECUTION: "false"}):
            result = assign_shards(documents, build_uniform_tree(1), blocks=2)
            return rows(result.select("doc_id", "text", "slot", F.spark_partition_id()))

    baseline = collect_assignments()
    request.getfixturevalue("everything_is_hot")
    split = collect_assignments()
    assert len(split) == 800 and {row[:3] for row in split} == {
        row[:3] for row in baseline
    }
    assert [
        len({row[3] for row in run if row[0] is None}) for run in (baseline, split)
    ] == [1, 4]


def test_files_have_contiguous_slots_and_text_key_colocates_duplicates(spark, home):
    documents = corpus(spark, make_document_rows(str(n % 50) for n in range(100)))
    write_shards(
        assign_shards(documents, build_uniform_tree(3), key="text"),
        home,
        rows_per_file=8,
    )
    file_slots = [
        pq.read_table(file)["slot"].to_pylist()
        for file in Path(home).rglob("*.parquet")
    ]
    assert sum(map(len, file_slots)) == 100
    assert all(
        slots == list(range(slots[0], slots[0] + len(slots))) and len(slots) <= 8
        for slots in file_slots
    )
    assert spark.read.parquet(home).select("text", "shard").distinct().count() == 50


def test_rejects_invalid_trees(spark):
    with pytest.raises(ValueError, match="no shard"):
        assign_shards(corpus(spark, []), build_uniform_tree(0))
    with pytest.raises(ValueError, match="different names"):
        Branch("rack", [Bay("bay", 0), Bay("bay", 1)])
