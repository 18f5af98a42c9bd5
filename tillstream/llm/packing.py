"""Best-fit bin packing of documents into training sequences, with conflict constraints.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). A sequence never contains two pieces from the same duplicate cluster, which would
teach the model to copy, and the number of pieces per source is capped.

Pieces are hash-partitioned into pools of a few thousand and each pool is packed independently. This
spreads a skewed source or cluster across all tasks, at the cost of about one partial bin per pool.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.llm.columns import (
    WORD,
    document_key,
    key_to_string,
    let,
    deduplicate_by_key,
    text_or_empty,
)
from tillstream.storage.scratch import materialize

CAPACITY = 2048
MAX_PER_SOURCE = 4
POOL_SIZE = 4096

# bin_id = pool index * _BIN_ID_STRIDE + bin index within the pool.
_BIN_ID_STRIDE = 1 << 32

# Duplicate rows are numbered in batches of this size to keep array sizes bounded.
_RUN = 1000

# (piece size, source bitmask, cluster bitmask). A zero bitmask never conflicts.
Item = tuple[int, int, int]


@dataclass(slots=True)
class _Bin:
    """Bitmaps of a bin's contents. ``sources[n]`` marks sources with more than ``n`` pieces."""

    sources: list[int]
    clusters: int = 0

    def accepts(self, source: int, cluster: int) -> bool:
        return not (self.sources[-1] & source or self.clusters & cluster)

    def add(self, source: int, cluster: int) -> None:
        piece_count = sum(bool(bitmap & source) for bitmap in self.sources)
        self.sources[piece_count] |= source
        self.clusters |= cluster


def order_for_packing(
    items: Sequence[Item], capacity: int, max_per_source: int
) -> list[int]:
    """Return item indices in packing order, largest first.

    Sources and clusters that must span more than half of the bins take priority. If packed last,
    their small pieces would each need a new bin, as all existing bins would be full or in conflict.
    """
    sizes, sources, clusters = zip(*items)
    source_counts = Counter(filter(None, sources))
    cluster_counts = Counter(filter(None, clusters))
    min_bins = sum(sizes) / capacity

    def sort_key(i: int) -> tuple[bool, int]:
        bins_needed = max(
            source_counts[sources[i]] / max_per_source, cluster_counts[clusters[i]]
        )
        return bins_needed <= min_bins / 2, -sizes[i]

    return sorted(range(len(items)), key=sort_key)


def pack_best_fit(
    items: Sequence[Item], capacity: int, max_per_source: int
) -> list[tuple[int, int]]:
    """Pack items in the given order and return the bin index and offset of each.

    Open bins are sorted by remaining capacity. The search starts at the tightest fit and scans
    forward to the first bin without a conflict. Ties go to the older bin.
    """
    bins: list[_Bin] = []
    bins_by_remaining: list[tuple[int, int]] = []
    placements = []
    for size, source, cluster in items:
        for i in range(
            bisect_left(bins_by_remaining, (size, 0)), len(bins_by_remaining)
        ):
            if bins[bins_by_remaining[i][1]].accepts(source, cluster):
                remaining, bin_index = bins_by_remaining.pop(i)
                break
        else:
            remaining, bin_index = capacity, len(bins)
            bins.append(_Bin([0] * max_per_source))
        bins[bin_index].add(source, cluster)
        insort(bins_by_remaining, (remaining - size, bin_index))
        placements.append((bin_index, capacity - remaining))
    return placements


def pack_documents(
    documents: DataFrame,
    capacity: int = CAPACITY,
    max_per_source: int = MAX_PER_SOURCE,
    size: Column | None = None,
    cluster: Column | None = None,
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Return one row per document piece, with its position in a bin of ``capacity`` tokens.

    ``size`` is the document's token count and defaults to its word count. ``cluster`` identifies
    its duplicate cluster and defaults to its text. The result has ``doc_id``, ``text_hash``,
    ``source`` and ``cluster`` (hashed); ``piece``, ``token_start`` and ``n_tokens`` within the
    document; and ``bin_id`` and ``bin_offset``. It is independent of input order and partitioning.

    Null or empty text, or a null or negative size, produces one zero-length piece. A null source or
    cluster never conflicts. Rows with null ids are packed normally. Duplicate rows are all packed
    and are distinguished by ``repeat``. Ties in size are broken by id. Other input columns are
    ignored, and empty input returns no rows.
    """
    if min(capacity, max_per_source, pool_size) < 1:
        raise ValueError("capacity, max_per_source and pool_size must be at least 1")
    size = F.regexp_count(text_or_empty(), F.lit(WORD)) if size is None else size
    cluster = text_or_empty() if cluster is None else cluster
    pieces = materialize(_pieces(documents, capacity, size, cluster))
    num_pools = max(1, math.ceil(pieces.count() / pool_size))
    key_cols = ["doc_id", "text_hash", "source", "cluster", "repeat", "piece"]

    def pack_pool(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        pool = pool.drop_columns("pool").sort_by(
            [(name, "ascending") for name in key_cols]
        )
        items = [
            *zip(
                pool["n_tokens"].to_pylist(),
                _assign_bitmasks(pool["source"]),
                _assign_bitmasks(pool["cluster"]),
            )
        ]
        order = order_for_packing(items, capacity, max_per_source)
        bin_indices, offsets = zip(
            *pack_best_fit([items[i] for i in order], capacity, max_per_source)
        )
        bin_ids = [
            key[0].as_py() * _BIN_ID_STRIDE + bin_index for bin_index in bin_indices
        ]
        pool = pool.take(order).append_column("bin_id", pa.array(bin_ids, pa.int64()))
        return pool.append_column("bin_offset", pa.array(offsets, pa.int64()))

    schema = (
        StructType(list(pieces.schema)).add("bin_id", "long").add("bin_offset", "long")
    )
    pooled_pieces = pieces.withColumn(
        "pool", F.pmod(F.xxhash64(*key_cols), F.lit(num_pools))
    )
    return pooled_pieces.groupBy("pool").applyInArrow(pack_pool, schema)


def with_piece_texts(
    plan: DataFrame, documents: DataFrame, capacity: int = CAPACITY
) -> DataFrame:
    """Add each piece's ``text`` to a packing plan built from these documents' word counts.

    Concatenating a document's pieces in order reproduces its exact text. Null is treated as empty.
    """
    texts = documents.select(
        key_to_string(document_key()).alias("key"), text_or_empty().alias("text")
    )
    text_chunks = F.regexp_extract_all(
        "text", F.lit(rf"\G\s*+(?:\S++\s*+){{0,{capacity}}}+"), 0
    )

    def with_text(row: Column, chunks: Column) -> Column:
        return row.withField("text", F.get(chunks, row.piece))

    return _fill_pieces(plan, deduplicate_by_key(texts, "key"), text_chunks, with_text)


def build_token_sequences(plan: DataFrame, documents: DataFrame) -> DataFrame:
    """Build one training sequence per bin, given a plan based on these documents' ``token_ids``.

    The result has ``bin_id`` and unpadded ``token_ids``. ``doc_ids`` and ``lengths`` list the
    pieces in the same order, for building attention masks. A null or empty token list produces a
    zero-length piece. Rows with the same id and text are assumed to have the same tokens.
    Other columns are ignored, and an empty plan returns no rows.
    """
    token_ids = F.coalesce("token_ids", F.array()).alias("token_ids")
    tokens = documents.select(
        key_to_string(document_key()).alias("key"), token_ids
    ).dropDuplicates(["key"])

    def with_tokens(row: Column, doc_tokens: Column) -> Column:
        span = (row.token_start + 1).cast("int"), row.n_tokens.cast("int")
        return row.withField("token_ids", F.slice(doc_tokens, *span))

    pieces = F.sort_array(
        F.collect_list(F.struct("bin_offset", "n_tokens", "doc_id", "token_ids"))
    )
    return (
        _fill_pieces(plan, tokens, F.col("token_ids"), with_tokens)
        .groupBy("bin_id")
        .agg(pieces.alias("pieces"))
        .select(
            "bin_id", F.flatten("pieces.token_ids"), "pieces.doc_id", "pieces.n_tokens"
        )
        .toDF("bin_id", "token_ids", "doc_ids", "lengths")
    )


def _fill_pieces(
    plan: DataFrame,
    contents: DataFrame,
    content_expr: Column,
    fill: Callable[[Column, Column], Column],
) -> DataFrame:
    """Apply ``fill(piece, content)`` to each piece, joining once per document, not per piece."""
    join_key = key_to_string(document_key(F.col("text_hash"))).alias("key")
    pieces_by_doc = plan.groupBy(join_key, "repeat").agg(
        F.collect_list(F.struct("*")).alias("pieces")
    )
    pieces = let(
        content_expr,
        lambda content: F.transform("pieces", lambda row: fill(row, content)),
    )
    return contents.join(pieces_by_doc, "key").select(F.inline(pieces))


def _pieces(
    documents: DataFrame, capacity: int, size: Column, cluster: Column
) -> DataFrame:
    """Split documents into pieces of at most ``capacity`` tokens and number duplicate rows."""
    doc_metadata = documents.select(
        "doc_id",
        document_key()["text_hash"].alias("text_hash"),
        F.col("source").cast("string").alias("source"),
        F.when(cluster.isNotNull(), F.xxhash64(cluster)).alias("cluster"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
    )
    last_piece = F.greatest(F.ceil(F.col("size") / capacity) - 1, F.lit(0)).cast("int")
    batch_start, count = F.col("run"), F.col("count")
    return (
        doc_metadata.groupBy(*doc_metadata.columns)
        .count()
        .withColumn("run", F.explode(F.sequence(F.lit(0), count - 1, F.lit(_RUN))))
        .withColumn(
            "repeat",
            F.explode(F.sequence(batch_start, F.least(batch_start + _RUN, count) - 1)),
        )
        .withColumn("piece", F.explode(F.sequence(F.lit(0), last_piece)))
        .withColumn("token_start", F.col("piece").cast("long") * capacity)
        .withColumn(
            "n_tokens", F.least(F.col("size") - F.col("token_start"), F.lit(capacity))
        )
        .drop("count", "run", "size")
    )


def _assign_bitmasks(values: pa.ChunkedArray) -> list[int]:
    """Map each distinct value in a pool to a unique single-bit mask, and nulls to 0."""
    codes = values.combine_chunks().dictionary_encode().indices.to_pylist()
    return [0 if code is None else 1 << code for code in codes]
