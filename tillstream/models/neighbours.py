"""Approximate nearest-neighbour search over products by cosine similarity.

To avoid comparing all pairs, products are partitioned into cells around pivot products, as in an
IVF index, and each query probes only its closest cells. The probe count is calibrated by searching
all cells for a sample of products and measuring how many probes reach the target recall.

Cells are bucketed into a few cell groups (the ``district`` column). A vector is replicated once per
group, regardless of how many cells it probes there.
"""

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillstream.operators.ordering import top_n_per_group
from tillstream.storage.scratch import materialize

PLACES = 10
RECALL = 0.98

# The number of cells is the square root of the product count, capped at this value.
MAX_CELLS = 10_000

_SAMPLE = 500

# Vectors are compared in blocks of about this size, so a skewed cell is split across many tasks.
_BLOCK = 200_000
_FEWEST_BLOCKS = 4

# Maximum number of vectors on either side of one matrix multiplication.
_TILE = 512

_PLACED = """product_id string, vector array<double>, district int,
    cells array<smallint>, probes array<smallint>"""
_FOUND = "product_id string, other_id string, similarity double, probe int"


def find_nearest_products(
    vectors: DataFrame, places: int = PLACES, recall: float = RECALL
) -> DataFrame:
    """Return ``(product_id, place, other_id, similarity)`` given each product's unit ``vector``.

    Each product gets ``places`` neighbours, ranked by ``place``, if the catalogue is large enough.
    The fraction of results that are true nearest neighbours is approximately ``recall``.
    """
    vectors = vectors.select("product_id", "vector")
    num_products = vectors.count()
    hash_ordered = vectors.orderBy(F.xxhash64("product_id"))
    num_cells = min(math.isqrt(num_products), MAX_CELLS)
    pivots = np.array([row.vector for row in hash_ordered.take(num_cells)])
    num_groups = max(math.ceil(num_products / _BLOCK), _FEWEST_BLOCKS)
    members = materialize(_assign_cell_groups(vectors, pivots, 1, num_groups))

    def search(queries: DataFrame, probes: int) -> DataFrame:
        num_blocks = math.ceil(num_groups * queries.count() / max(num_products, 1))
        candidates = _search_blocks(
            _assign_cell_groups(queries, pivots, probes, num_groups),
            members,
            num_blocks,
            places,
        )
        order = [F.desc("similarity"), F.asc("other_id")]
        return materialize(top_n_per_group(candidates, ["product_id"], order, places))

    sample = vectors.orderBy(F.xxhash64("product_id").desc()).limit(_SAMPLE)
    (max_probe_rank,) = (
        search(sample, num_cells).agg(F.ceil(F.percentile("probe", recall))).first()
    )
    neighbours = search(vectors, (max_probe_rank or 0) + 1)

    # Fall back to an exhaustive search for products with too few neighbours in their probed cells.
    complete_ids = neighbours.filter(
        F.col("place") == min(places, num_products - 1)
    ).select("product_id")
    complete_ids = complete_ids.hint("shuffle_hash")
    fallback = search(vectors.join(complete_ids, "product_id", "left_anti"), num_cells)
    neighbours = neighbours.join(complete_ids, "product_id", "left_semi").unionByName(
        fallback
    )
    return neighbours.select("product_id", "place", "other_id", "similarity")


def _assign_cell_groups(
    vectors: DataFrame, pivots: np.ndarray, probes: int, num_groups: int
) -> DataFrame:
    """Replicate each row for every cell group containing one of its ``probes`` closest cells.

    Each output row lists those ``cells`` in its group, with their zero-based ranks in ``probes``.
    """

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (tile for batch in batches for tile in _split_into_tiles(batch)):
            closest_cells = np.argsort(-_to_matrix(rows) @ pivots.T)[:, :probes].astype(
                np.int16
            )
            group_ids = closest_cells % num_groups
            for group_id in np.unique(group_ids):
                in_group = group_ids == group_id
                counts = in_group.sum(axis=1)
                offsets = np.append(0, counts.cumsum())
                probe_ranks = in_group.nonzero()[1].astype(np.int16)
                columns = {
                    "product_id": rows["product_id"],
                    "vector": rows["vector"],
                    "district": np.full(len(rows), group_id, np.int32),
                    "cells": pa.ListArray.from_arrays(offsets, closest_cells[in_group]),
                    "probes": pa.ListArray.from_arrays(offsets, probe_ranks),
                }
                yield pa.record_batch(columns).filter(counts > 0)

    double_vectors = vectors.withColumn("vector", F.col("vector").cast("array<double>"))
    return double_vectors.mapInArrow(assign_batches, _PLACED)


def _search_blocks(
    queries: DataFrame, members: DataFrame, num_query_blocks: int, places: int
) -> DataFrame:
    """Find each query's top ``places`` members in every block it probes, excluding self-matches.

    Blocks are paired with a cogroup, because a join could be planned as a broadcast of all vectors.
    """
    # One row per cell group, so at most ``MAX_CELLS`` rows are broadcast.
    block_counts = members.groupBy("district").agg(
        F.ceil(F.count("*") / (2 * _BLOCK)).alias("blocks")
    )
    query_blocks = F.lit(num_query_blocks)
    member_blocks = F.col("blocks").cast("int")

    def hash_to_block(num_blocks: Column) -> Column:
        return F.pmod(F.hash("product_id"), num_blocks)

    def explode_blocks(num_blocks: Column) -> Column:
        return F.explode(F.when(num_blocks > 0, F.sequence(F.lit(0), num_blocks - 1)))

    def group_by_block(
        rows: DataFrame, query_block: Column, member_block: Column
    ) -> GroupedData:
        keys = ("district", "query_block", "member_block")
        rows = rows.join(F.broadcast(block_counts), "district").withColumn(
            "query_block", query_block
        )
        rows = rows.withColumn("member_block", member_block).drop("blocks")
        # Both sides derive from members, so re-alias the columns to avoid ambiguity in the cogroup.
        rows = rows.toDF(*rows.columns)
        return rows.repartition(
            max(num_query_blocks, _FEWEST_BLOCKS) ** 2 * 2, *keys
        ).groupBy(*keys)

    candidates = (
        group_by_block(
            queries, hash_to_block(query_blocks), explode_blocks(member_blocks)
        )
        .cogroup(
            group_by_block(
                members, explode_blocks(query_blocks), hash_to_block(member_blocks)
            )
        )
        .applyInArrow(
            lambda left, right: _top_k_members(left, right, places + 1), _FOUND
        )
    )
    return candidates.filter(F.col("product_id") != F.col("other_id"))


def _top_k_members(queries: pa.Table, members: pa.Table, count: int) -> pa.Table:
    """Return each query's ``count`` nearest members in its cells, with their ``probe`` ranks."""
    query_vectors = _to_matrix(queries)
    member_vectors = _to_matrix(members)
    query_idx = pc.list_parent_indices(queries["cells"].combine_chunks()).to_numpy()
    query_cells, probes, member_cells = map(
        _flatten_to_numpy, (queries["cells"], queries["probes"], members["cells"])
    )
    top_scores = np.full((len(queries), count), -np.inf)
    top_members, top_probes = np.zeros((2, *top_scores.shape), np.int32)
    for cell in np.unique(member_cells):
        tiles = (
            _split_into_tiles(np.flatnonzero(cells == cell))
            for cells in (query_cells, member_cells)
        )
        for probe_idx, member_idx in product(*tiles):
            scores = query_vectors[query_idx[probe_idx]] @ member_vectors[member_idx].T
            improved = scores.max(axis=1) > top_scores[query_idx[probe_idx]].min(axis=1)
            rows = query_idx[probe_idx[improved]]
            probe = probes[probe_idx[improved], None]
            merged = np.hstack([top_scores[rows], scores[improved]])
            top_idx = np.argpartition(merged, -count)[:, -count:]
            is_new = top_idx >= count
            prev_idx = (rows[:, None], top_idx.clip(max=count - 1))
            top_scores[rows] = np.take_along_axis(merged, top_idx, axis=1)
            top_members[rows] = np.where(
                is_new, member_idx[(top_idx - count).clip(min=0)], top_members[prev_idx]
            )
            top_probes[rows] = np.where(is_new, probe, top_probes[prev_idx])
    valid_idx = np.nonzero(top_scores > -np.inf)
    return pa.table(
        {
            "product_id": queries["product_id"].take(valid_idx[0]),
            "other_id": members["product_id"].take(top_members[valid_idx]),
            "similarity": top_scores[valid_idx].clip(-1, 1),
            "probe": top_probes[valid_idx],
        }
    )


def _split_into_tiles[Rows: (np.ndarray, pa.RecordBatch)](rows: Rows) -> list[Rows]:
    return [rows[start : start + _TILE] for start in range(0, len(rows), _TILE)]


def _flatten_to_numpy(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _to_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return _flatten_to_numpy(rows["vector"]).reshape(len(rows), -1 if len(rows) else 0)
