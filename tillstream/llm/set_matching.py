"""Exact Jaccard matching of signature sets, using length filtering and prefix filtering.

The Jaccard similarity of two sets is bounded by the ratio of their lengths, so sets are partitioned
by length and can only match within the same or an adjacent partition. An inverted index stores a
prefix of each set, rarest signatures first, just long enough that any two matching sets share a
posting list.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.columns import let
from tillstream.operators.graphs import connected_components
from tillstream.operators.skew import salted_join
from tillstream.storage.scratch import materialize

# Prevents floating-point rounding from pruning a pair that is exactly at the threshold.
_TOLERANCE = 1e-9

_POSTING_LIST_KEY = ("signature", "partition")
_POSTING_COLUMNS = ("rank", "length", "node", "parity")

# Number of 64-bit words in a set's parity bitmap.
_PARITY_WORDS = 16


def length_partition(length: Column, threshold: float) -> Column:
    """Return the partition for a set length. Each spans a length ratio of ``1 / threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return F.floor(F.log(length) / (_TOLERANCE - math.log(threshold)))


def pruned_jaccard(left: Column, right: Column, threshold: float) -> Column:
    """Return the Jaccard similarity of two non-empty sets, or 0 if it is below ``threshold``.

    The sets are intersected only if their length partitions and lengths allow for a match.
    """
    lengths = F.size(left), F.size(right)
    min_length = F.least(*lengths)
    max_length = F.greatest(*lengths)
    is_adjacent = (
        length_partition(max_length, threshold)
        - length_partition(min_length, threshold)
        <= 1
    )

    def score_overlap(overlap: Column) -> Column:
        similarity = overlap / (min_length + max_length - overlap)
        return F.when(similarity >= threshold, similarity).otherwise(0.0)

    jaccard = let(F.size(F.array_intersect(left, right)), score_overlap)
    return F.when(
        is_adjacent & (min_length / max_length >= threshold), jaccard
    ).otherwise(0.0)


def cluster_similar_sets(df: DataFrame, threshold: float) -> DataFrame:
    """Cluster ``(doc_id, signatures)`` rows, using each cluster's minimum id as ``class_id``.

    Posting lists are never expanded into all pairs. The first pass compares each member with its
    list's leader, which connects most of a near-duplicate group in linear time. The second compares
    only members outside their list's largest cluster with the rest, so no connection is missed.
    """
    # Deduplicate identical sets into one node, keyed by a 128-bit hash.
    hash_halves = (
        F.xxhash64(F.lit(half), "signatures").alias(half) for half in ("high", "low")
    )
    hashed = materialize(
        df.select("doc_id", F.struct(*hash_halves).alias("name"), "signatures")
    )
    nodes = hashed.dropDuplicates(["name"]).withColumn(
        "node", F.monotonically_increasing_id()
    )
    sets = materialize(nodes.drop("doc_id"))
    postings = materialize(_postings(sets, threshold))
    indexed_sets = materialize(sets.drop("name").join(postings, "node", "semi"))
    postings = materialize(postings.join(_compute_parity_bitmaps(indexed_sets), "node"))

    leaders = materialize(
        postings.groupBy(*_POSTING_LIST_KEY).agg(
            F.min(F.struct(*_POSTING_COLUMNS)).alias("other")
        )
    )
    leader_edges = _verify_candidates(
        salted_join(postings, leaders, *_POSTING_LIST_KEY), indexed_sets, threshold
    )
    initial_components = connected_components(leader_edges)
    cross_edges = _verify_candidates(
        _cross_cluster_candidates(_with_component(postings, initial_components)),
        indexed_sets,
        threshold,
    )
    components = connected_components(
        cross_edges.unionByName(initial_components.toDF("a", "b"))
    )

    clusters = _with_component(sets.select("name", "node"), components).drop("node")
    members = materialize(
        salted_join(hashed.select("doc_id", "name"), clusters, "name").drop("name")
    )
    cluster_ids = materialize(
        members.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    )
    return salted_join(members, cluster_ids, "component").select("doc_id", "class_id")


def _postings(sets: DataFrame, threshold: float) -> DataFrame:
    """Index each set's rarest signatures, with their ``rank``, in its own and the next partition.

    Signatures unique to one set rank first but are not indexed, so most unrelated sets produce no
    postings.
    """
    members = sets.select("node", F.explode("signatures").alias("signature"))
    shared_counts = materialize(
        members.groupBy("signature").count().filter(F.col("count") > 1)
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "signature")))[
        "signature"
    ]
    lengths = sets.select("node", F.size("signatures").alias("length"))
    length = F.col("length")
    partition = length_partition(F.col("length"), threshold)
    return (
        salted_join(members, shared_counts, "signature")
        .groupBy("node")
        .agg(rarest_first.alias("shared"))
        .join(lengths, "node")
        .select("node", length, (length - F.size("shared")).alias("own"), "shared")
        .select(
            "node", length, "own", F.posexplode("shared").alias("place", "signature")
        )
        .select(
            "node", length, "signature", (F.col("own") + F.col("place")).alias("rank")
        )
        .filter(length - F.col("rank") >= threshold * length - _TOLERANCE)
        .withColumn("partition", F.explode(F.array(partition, partition + 1)))
    )


def _compute_parity_bitmaps(sets: DataFrame) -> DataFrame:
    """Compute a parity bitmap per set, in which each signature toggles one bit."""
    signature = F.col("signature")
    word_index = F.pmod(F.shiftright(signature, 6), F.lit(_PARITY_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), signature.bitwiseAND(63).cast("int")
    )
    words = (
        F.bit_xor(F.when(word_index == n, bit_mask).otherwise(0))
        for n in range(_PARITY_WORDS)
    )
    members = sets.select("node", F.explode("signatures").alias("signature"))
    return members.groupBy("node").agg(F.array(*words).alias("parity"))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _cross_cluster_candidates(postings: DataFrame) -> DataFrame:
    """Pair postings outside a list's largest cluster with each ``other`` in a different cluster."""
    postings = materialize(postings)
    cluster_sizes = (
        postings.groupBy(*_POSTING_LIST_KEY, "component")
        .count()
        .groupBy(*_POSTING_LIST_KEY)
    )
    largest = F.max(F.struct("count", "component"))["component"]
    multi_cluster_lists = cluster_sizes.agg(
        largest.alias("largest"), F.count("*").alias("classes")
    ).filter("classes > 1")
    minority_postings = salted_join(
        postings, materialize(multi_cluster_lists), *_POSTING_LIST_KEY
    ).filter("component != largest")
    other = F.struct(*_POSTING_COLUMNS, "component").alias("other")
    other_postings = materialize(minority_postings.select(*_POSTING_LIST_KEY, other))
    return salted_join(postings, other_postings, *_POSTING_LIST_KEY).filter(
        "component != other.component"
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return edges ``(a, b)`` for postings whose similarity to ``other`` meets ``threshold``.

    Two filters run before the exact comparison. Positional filter: at two sets' first shared
    signature, their overlap is at most the length of the shorter suffix. Bitmap filter: their
    symmetric difference is at least as large as the Hamming distance of their parity bitmaps.
    """
    other = F.col("other")
    total_length = F.col("length") + other["length"]
    xor_words = (
        F.col("parity")[n].bitwiseXOR(other["parity"][n]) for n in range(_PARITY_WORDS)
    )
    suffix_lengths = F.col("length") - F.col("rank"), other["length"] - other["rank"]
    max_overlap = F.least(
        *suffix_lengths, (total_length - sum(map(F.bit_count, xor_words))) / 2
    )
    required_overlap = threshold / (1 + threshold) * total_length - _TOLERANCE
    pairs = candidates.filter(
        (F.col("node") != other["node"]) & (max_overlap >= required_overlap)
    )
    pairs = materialize(
        pairs.select(F.col("node").alias("a"), other["node"].alias("b")).distinct()
    )
    for side in ("b", "a"):
        signatures = sets.select("node", "signatures").toDF(side, f"{side}_set")
        pairs = salted_join(pairs, signatures, side)
    similarity = pruned_jaccard(F.col("a_set"), F.col("b_set"), threshold)
    return pairs.filter(similarity > 0).select("a", "b")
