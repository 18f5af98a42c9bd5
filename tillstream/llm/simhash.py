"""Near-duplicate clustering with SimHash fingerprints, bucketed by Golay-code fuzzy keys.

Texts are read once; only fingerprints are shuffled. Fingerprints are deduplicated before the
search, so each is processed once no matter how many documents share it.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillstream.llm.batches import apply_text_udf
from tillstream.llm.columns import (
    document_key,
    key_to_string,
    deduplicate_by_key,
    unique_column_name,
)
from tillstream.llm.golay import MAX_HAMMING_DISTANCE, fuzzy_keys
from tillstream.operators.graphs import connected_components
from tillstream.operators.skew import salted_join
from tillstream.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Buckets with more fingerprints than this are linked via midpoints instead of a self-join.
CROWDED = 16


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash, the bitwise majority of its shingle hashes, as a signed long.

    Only ASCII letters are lowercased, and every occurrence of a shingle counts. A text with fewer
    than ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each input row, ignoring other columns.

    Fingerprints are linked if their Hamming distance is at most ``max_distance`` (0 to 2).
    ``component_id`` is the minimum id in the connected component. Null and empty texts have
    fingerprint 0 and are matched normally. Duplicate rows are preserved. Rows with null ids are
    clustered too, but ``component_id`` is null only if every id in the cluster is null. Empty input
    produces an empty result.
    """
    return _with_cluster_leaders(documents, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the minimum id, preserving all its columns.

    Null ids sort last. Ties between rows with the same id are broken deterministically.
    """
    key_col = unique_column_name(documents, "key")
    clusters = _with_cluster_leaders(documents, shingle_words, max_distance)
    leaders = clusters.filter(F.col("key") == F.col("leader")).select(
        key_to_string(F.col("key")).alias(key_col)
    )
    deduplicated = deduplicate_by_key(
        documents.withColumn(key_col, key_to_string(document_key())), key_col
    )
    return deduplicated.join(leaders.distinct(), key_col, "semi").drop(key_col)


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges ``(a, b)`` connecting all distinct fingerprints within ``max_distance`` bits."""
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_HAMMING_DISTANCE}")
    bucketed = fingerprints.select(
        "fingerprint", F.explode(_bucket_keys("fingerprint")).alias("bucket")
    )
    shared_buckets = materialize(
        bucketed.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    members = materialize(salted_join(bucketed, shared_buckets, "bucket"))

    small_buckets = members.filter(F.col("count") <= CROWDED).select(
        "bucket", "fingerprint"
    )
    pairs = (
        small_buckets.toDF("bucket", "a")
        .join(small_buckets.toDF("bucket", "b"), "bucket")
        .filter("a < b")
    )
    large_bucket_members = (
        members.filter(F.col("count") > CROWDED).select("fingerprint").distinct()
    )
    candidates = pairs.select("a", "b").unionByName(
        _link_via_midpoints(large_bucket_members)
    )
    return candidates.filter(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, max_distance)
    )


def _bucket_keys(fingerprint_col: str) -> Column:
    @F.arrow_udf("array<bigint>")
    def golay_keys(fingerprints: pa.Array) -> pa.Array:
        keys = fuzzy_keys(fingerprints.to_numpy())
        offsets = np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, keys.ravel())

    return F.array_distinct(golay_keys(fingerprint_col))


def _link_via_midpoints(fingerprints: DataFrame) -> DataFrame:
    """Connect fingerprints from large buckets exactly, without enumerating all pairs.

    Two fingerprints within 2 bits share a midpoint at most 1 bit from each. At most 65 fingerprints
    share a midpoint, all within 2 bits of each other, so a star graph preserves their connectivity.
    """
    flip_masks = F.array(
        F.lit(0), *(F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(64))
    )
    midpoint = F.col("midpoint")
    neighbours = F.col("around")
    centre = F.when(F.array_contains(neighbours, midpoint), midpoint).otherwise(
        F.array_min(neighbours)
    )
    return (
        fingerprints.select("fingerprint", F.explode(flip_masks).alias("flip"))
        .groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("midpoint"))
        .agg(F.collect_list("fingerprint").alias("around"))
        .filter(F.size(neighbours) > 1)
        .select(centre.alias("a"), F.explode(neighbours).alias("b"))
    )


def _with_cluster_leaders(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader``, the minimum key in its cluster."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    fingerprint = apply_text_udf(lambda text: simhash(text, shingle_words), "bigint")
    doc_fingerprints = materialize(
        documents.select(document_key(), fingerprint).toDF("key", "fingerprint")
    )
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )

    components = connected_components(
        find_fingerprint_edges(distinct_fingerprints, max_distance)
    )
    labelled = distinct_fingerprints.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    leaders = materialize(
        labelled.groupBy("component").agg(F.min("first").alias("leader"))
    )
    clusters = salted_join(labelled.drop("first"), leaders, "component").drop(
        "component"
    )
    return salted_join(doc_fingerprints, clusters, "fingerprint")
