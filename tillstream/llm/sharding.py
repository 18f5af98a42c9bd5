"""Sharding by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child draws an exponentially distributed score from the hash of the key and its
own name, with a rate equal to its weight, and the lowest score is selected. Each child therefore
receives rows in proportion to its weight, and changing a weight only moves rows into or out of that
subtree (Weil et al., "CRUSH", 2006).

A rack may contain empty bays. A row routed to one is retried from the root, where only the region
that failed redraws and adds the result to its score. Filling a bay or adding a region therefore
changes no other draw: the new shard takes a proportional share from all others, and no rows move
between existing shards.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillstream.llm.columns import unique_column_name
from tillstream.operators.skew import BROADCAST_ROWS, HotKeys

_UNASSIGNED_SHARD = -1

# Rows with a hot id are split into 2**_PART_BITS sub-blocks for row numbering.
_PART_BITS = 10


@dataclass(frozen=True)
class Bay:
    """A leaf node that holds one shard or is reserved for a future one."""

    name: str
    shard: int | None
    weight: float = 1.0

    @property
    def shards(self) -> list[int]:
        return [] if self.shard is None or self.weight <= 0 else [self.shard]


@dataclass(frozen=True)
class Branch:
    """A region or rack, weighted by the sum of its children. Child names must be unique."""

    name: str
    children: Sequence["Branch | Bay"]

    def __post_init__(self) -> None:
        if len({child.name for child in self.children}) < len(self.children):
            raise ValueError(f"the children of {self.name} need different names")
        if not all(0 <= child.weight < math.inf for child in self.children):
            raise ValueError(
                f"the children of {self.name} need finite weights of 0 or more"
            )

    @property
    def weight(self) -> float:
        return sum(child.weight for child in self.children)

    @property
    def shards(self) -> list[int]:
        """The shards below this branch that can receive rows."""
        return [shard for child in self.children for shard in child.shards]


def build_uniform_tree(
    num_shards: int, racks_per_region: int = 2, bays_per_rack: int = 5
) -> Branch:
    """Build a tree of equally weighted shards 0 to ``num_shards - 1``, filling regions in order."""

    def build_rack(index: int) -> Branch:
        bay_ids = range(index * bays_per_rack, (index + 1) * bays_per_rack)
        return Branch(
            f"rack-{index}",
            [Bay(f"bay-{n}", n if n < num_shards else None) for n in bay_ids],
        )

    def build_region(index: int) -> Branch:
        rack_ids = range(index * racks_per_region, (index + 1) * racks_per_region)
        return Branch(f"region-{index}", [build_rack(n) for n in rack_ids])

    num_regions = math.ceil(num_shards / (racks_per_region * bays_per_rack))
    return Branch("corpus", [build_region(n) for n in range(num_regions)])


def shard_for_key(key: Column | str, tree: Branch) -> Column:
    """Return the shard that ``tree`` assigns to ``key``. Only the key's hash leaves the JVM."""
    if not tree.shards:
        raise ValueError("the tree holds no shard with a weight above 0")

    @F.arrow_udf("int")
    def descend_tree(hashes: pa.Array) -> pa.Array:
        return pa.array(place(hashes.to_numpy().view(np.uint64), tree))

    return descend_tree(F.xxhash64(key))


def assign_shards(
    df: DataFrame, tree: Branch, key: str = "doc_id", blocks: int = 1024
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row index within the shard.

    Rows with equal keys share a shard, so ``key="text"`` co-locates duplicates. Slots are ordered
    by id hash, which randomises each shard for training. Row numbering is split into ``blocks``
    blocks per shard, so no task holds a whole shard or duplicate group. Hot ids are split further
    by row content. ``df`` is evaluated more than once, so persist it if it is expensive to compute.

    Null keys and ids are treated as ordinary values, and rows with duplicate ids get distinct
    slots. Existing ``shard`` and ``slot`` columns are overwritten and all others are preserved.
    Empty input produces an empty result.
    """
    block_col, sub_block_col, offset_col = (
        unique_column_name(df, name) for name in ("piece", "part", "first")
    )
    id_hash = F.xxhash64("doc_id")
    hot_hashes = HotKeys.of(df.select("doc_id"), "doc_id").hashes
    row_hash = F.xxhash64(F.struct(df["*"]).dropFields("shard", "slot").cast("string"))
    block_id = shard_for_key(key, tree).cast("long") * blocks + F.pmod(
        id_hash, F.lit(blocks)
    )
    assigned = df.withColumns(
        {
            block_col: block_id,
            sub_block_col: _split_hot_keys(id_hash, row_hash, hot_hashes, blocks),
        }
    )
    shard = F.floor(F.col(block_col) / blocks).cast("int")

    preceding_rows = F.sum("count").over(
        Window.partitionBy(shard).orderBy(block_col, sub_block_col)
    ) - F.col("count")
    offsets = (
        assigned.groupBy(block_col, sub_block_col)
        .count()
        .select(block_col, sub_block_col, preceding_rows.alias(offset_col))
    )
    if (
        len(tree.shards) * (blocks + len(hot_hashes) * (2**_PART_BITS + 1))
        <= BROADCAST_ROWS
    ):
        offsets = F.broadcast(offsets)

    row_number = F.row_number().over(
        Window.partitionBy(block_col, sub_block_col).orderBy(id_hash, row_hash)
    )
    output_cols = {"shard": shard, "slot": F.col(offset_col) + row_number - 1}
    return (
        assigned.join(offsets, [block_col, sub_block_col])
        .withColumns(output_cols)
        .drop(block_col, sub_block_col, offset_col)
    )


def _split_hot_keys(
    id_hash: Column, row_hash: Column, hot_hashes: Sequence[int], blocks: int
) -> Column:
    """Return a sub-block id that splits a block before, within and after each of its hot ids.

    Sub-block ids are monotonic in ``(id_hash, row_hash)``, so slots do not depend on which ids are
    classified as hot.
    """
    if not hot_hashes:
        return F.lit(0)

    def is_at_or_before_row(hot_hash: Column) -> Column:
        return (hot_hash <= id_hash) & (
            F.pmod(hot_hash, F.lit(blocks)) == F.pmod(id_hash, F.lit(blocks))
        )

    hot_rank = F.size(F.filter(F.lit(list(hot_hashes)), is_at_or_before_row))
    salt = F.when(
        id_hash.isin(list(hot_hashes)), F.shiftright(row_hash, 64 - _PART_BITS)
    )
    return F.shiftleft(hot_rank, _PART_BITS + 1) + salt.otherwise(2**_PART_BITS)


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write a new Parquet table partitioned by shard, with a sorted range of slots per file."""
    file_index = F.floor(F.col("slot") / rows_per_file)
    ordered = sharded.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.option("maxRecordsPerFile", rows_per_file).parquet(
        path, partitionBy="shard"
    )


def place(hashes: np.ndarray, tree: Branch) -> np.ndarray:
    """Return the shard for each unsigned 64-bit key hash."""
    regions = [region for region in tree.children if region.shards]
    draws, scores = _rendezvous_draws(hashes, regions)
    shards = np.full(len(hashes), _UNASSIGNED_SHARD, np.int32)
    while (is_unassigned := shards == _UNASSIGNED_SHARD).any():
        selected_region = scores.argmin(axis=0)
        for index, region in enumerate(regions):
            rows = np.flatnonzero(is_unassigned & (selected_region == index))
            shards[rows] = _route_to_shards(draws[index, rows], region)
            draws[index, rows] = _splitmix64(draws[index, rows])
            scores[index, rows] += _exponential_variate(
                draws[index, rows], region.weight
            )
    return shards


def _route_to_shards(hashes: np.ndarray, node: Branch | Bay) -> np.ndarray:
    if isinstance(node, Bay):
        return np.full(
            len(hashes), _UNASSIGNED_SHARD if node.shard is None else node.shard
        )
    children = [child for child in node.children if child.weight > 0]
    draws, scores = _rendezvous_draws(hashes, children)
    selected_child = scores.argmin(axis=0)
    shards = np.empty(len(hashes), np.int32)
    for index, child in enumerate(children):
        is_selected = selected_child == index
        shards[is_selected] = _route_to_shards(draws[index, is_selected], child)
    return shards


def _rendezvous_draws(
    hashes: np.ndarray, nodes: Sequence[Branch | Bay]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pseudorandom draws and scores, with one row per node and one column per hash."""
    name_hashes = np.array(
        [[xxh64_intdigest(node.name.encode())] for node in nodes], np.uint64
    )
    draws = _splitmix64(hashes ^ name_hashes)
    return draws, _exponential_variate(
        draws, np.array([[node.weight] for node in nodes])
    )


def _exponential_variate(draws: np.ndarray, rate: np.ndarray | float) -> np.ndarray:
    return -np.log(((draws >> 12) + 0.5) / 2**52) / rate


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of the SplitMix64 generator, using its published constants."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
