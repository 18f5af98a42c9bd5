"""Item-to-item recommendations based on transitions from the products a user has interacted with.

A candidate's score is the maximum over its links from the user's seen products, and the model keeps
every observed link. A user with k seen products can exclude at most k entries of a ranked list, so
reading the top k + places entries of each list gives the same result as reading it in full. Cost
therefore scales with the size of user histories rather than with users times products.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.events import total
from tillstream.operators.funnels import USER_PRODUCT_KEY, filter_product_events
from tillstream.operators.journeys import compute_product_affinity
from tillstream.operators.ordering import top_n_per_group, with_preceding_sum
from tillstream.operators.skew import salted_join, task_count
from tillstream.schema import FUNNEL_TYPES
from tillstream.storage.scratch import materialize

TOP_K = 10

# Smoothing term added to a product's transition count to down-weight products with little data.
_SHRINKAGE = 5

# Ranked lists are paginated. The first page has this many entries, and the size doubles each page.
_FIRST_PAGE_SIZE = 32

# Above this read depth, a user's candidates are distributed across tasks by product.
_DEEP_READ_THRESHOLD = 256

_CANDIDATES_PER_TASK = 1_500_000

# Sentinel score for products the user has already seen. It exceeds every link score.
_SEEN_PRODUCT_SCORE = math.inf

# Popularity is ordered by user count, then by a 32-bit hash whose top 6 bits define a block.
_HASH_BITS, _BLOCK_BITS = 32, 6


def fit_neighbours(events: DataFrame) -> DataFrame:
    """Rank the products with a transition to or from each ``origin``, starting at rank 0.

    ``score`` is the product's smoothed share of the origin's transitions.
    """
    affinity = compute_product_affinity(filter_product_events(events, *FUNNEL_TYPES))
    origin_window = Window.partitionBy("origin")
    rank = F.row_number().over(origin_window.orderBy(F.desc("users"), "product_id")) - 1
    score = F.col("users") / (F.sum("users").over(origin_window) + _SHRINKAGE)
    links = affinity.toDF("origin", "product_id", "users")
    return links.select(
        "origin", "product_id", rank.alias("rank"), score.alias("score")
    )


def recommend(
    events: DataFrame, neighbours: DataFrame, places: int = TOP_K
) -> DataFrame:
    """Recommend up to ``places`` unseen products for each user in ``events``, ranked by score.

    Falls back to popular products when the user's products have too few neighbours.
    """
    seen_products = materialize(
        filter_product_events(events, *FUNNEL_TYPES)
        .select(*USER_PRODUCT_KEY)
        .distinct()
    )
    depths = seen_products.groupBy("user_id").agg(
        (F.count("*") + places).alias("depth")
    )
    lookups = salted_join(seen_products, depths, "user_id").withColumnRenamed(
        "product_id", "origin"
    )
    lookups = materialize(lookups)
    popularity_origin = F.lit("chart").alias("origin")
    neighbour_entries = _fetch_top_entries(lookups, neighbours)
    popular_entries = _fetch_top_entries(
        depths.select("*", popularity_origin),
        _rank_by_popularity(seen_products).select("*", popularity_origin),
    )
    seen_entry = F.struct(
        F.col("origin").alias("product_id"), F.lit(_SEEN_PRODUCT_SCORE).alias("score")
    )
    seen_entries = lookups.select(
        "user_id", "depth", F.array(seen_entry).alias("entries")
    )
    (estimated_candidates,) = lookups.agg(
        total(F.least("depth", F.lit(_DEEP_READ_THRESHOLD)))
    ).first()
    num_partitions = task_count(
        events.sparkSession, estimated_candidates, _CANDIDATES_PER_TASK
    )
    scored = _max_candidate_scores(
        neighbour_entries.unionByName(popular_entries).unionByName(seen_entries),
        num_partitions,
    )
    candidates = scored.filter(F.col("score") < _SEEN_PRODUCT_SCORE)
    recommendations = top_n_per_group(
        candidates, ["user_id"], [F.desc("score"), F.asc("product_id")], places
    )
    return recommendations.select("user_id", "place", "product_id")


def _rank_by_popularity(seen_products: DataFrame) -> DataFrame:
    """Rank all products by user count, assigning scores lower than any link score."""
    tie_breaker = F.shiftrightunsigned(F.xxhash64("product_id"), 64 - _HASH_BITS)
    sort_key = (F.shiftleft(-F.count("*"), _HASH_BITS) + tie_breaker).alias("order")
    products = seen_products.groupBy("product_id").agg(sort_key, F.lit(1).alias("one"))
    block = F.shiftright("order", _HASH_BITS - _BLOCK_BITS)
    ranked = with_preceding_sum(products, [], "order", block, "one", "rank")
    return ranked.select(
        "product_id", "rank", (-F.col("rank")).cast("double").alias("score")
    )


def _fetch_top_entries(lookups: DataFrame, ranked_lists: DataFrame) -> DataFrame:
    """Fetch the top ``depth`` ``entries`` for each lookup's ``origin``, in small chunks."""

    def page_index(rank: Column) -> Column:
        return F.floor(F.log2(rank / _FIRST_PAGE_SIZE + 1))

    chunk_start = (F.col("rank") - F.col("rank") % _FIRST_PAGE_SIZE).alias("first")
    ranked = F.sort_array(F.collect_list(F.struct("rank", "product_id", "score")))
    entries = F.transform(ranked, lambda entry: entry.dropFields("rank")).alias(
        "entries"
    )
    chunks = ranked_lists.groupBy("origin", chunk_start).agg(entries)
    pages = F.explode(F.sequence(F.lit(0), page_index(F.col("depth") - 1)))
    # This join fans out, so force a shuffle to balance it rather than keep the stored partitioning.
    paged_chunks = chunks.withColumn("page", page_index(F.col("first"))).hint(
        "shuffle_hash"
    )
    joined = salted_join(
        lookups.withColumn("page", pages), paged_chunks, "origin", "page"
    )
    slice_length = F.least(
        F.col("depth") - F.col("first"), F.lit(_FIRST_PAGE_SIZE)
    ).cast("int")
    sliced_entries = F.slice("entries", 1, slice_length).alias("entries")
    return joined.filter(slice_length > 0).select("user_id", "depth", sliced_entries)


def _max_candidate_scores(chunks: DataFrame, num_partitions: int) -> DataFrame:
    """Return the maximum ``score`` per user and product across chunks of ``entries``.

    Each chunk is shuffled as a single row and exploded only after repartitioning by user. Chunks
    of users above ``_DEEP_READ_THRESHOLD`` are first split and salted by product.
    """

    def with_salt(salt: Column, entries: Column) -> Column:
        return F.struct(salt.alias("lane"), entries.alias("entries"))

    salted = F.transform(
        "entries",
        lambda entry: with_salt(
            F.hash(entry.product_id) % num_partitions, F.array(entry)
        ),
    )
    unsalted = F.array(with_salt(F.lit(0), F.col("entries")))
    shuffle_rows = F.when(F.col("depth") > _DEEP_READ_THRESHOLD, salted).otherwise(
        unsalted
    )
    return (
        chunks.select("user_id", F.inline(shuffle_rows))
        .select("user_id", "lane", "entries.product_id", "entries.score")
        .repartition(num_partitions, "user_id", "lane")
        .select("user_id", "lane", F.inline(F.arrays_zip("product_id", "score")))
        .groupBy(*USER_PRODUCT_KEY, "lane")
        .agg(F.max("score").alias("score"))
    )
