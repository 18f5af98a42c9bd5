"""Exact market basket analysis: top co-purchases, connected groups and frequent itemsets."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.baskets import Baskets
from tillstream.operators.graphs import connected_components
from tillstream.operators.ordering import top_n_per_group
from tillstream.operators.overlap import Threshold
from tillstream.operators.skew import salted_join
from tillstream.storage.scratch import materialize


def top_partners(baskets: Baskets, places: int = 5, min_baskets: int = 2) -> DataFrame:
    """Return the products most often bought with each product, with confidence and lift."""
    sort_order = [F.desc("shared"), F.asc("b")]
    pairs = _symmetrize_pairs(
        baskets.narrow_pairs().filter(F.col("shared") >= min_baskets)
    )
    if baskets.any_wide:
        pairs = _merge_pair_counts(
            pairs, _get_wide_basket_candidates(baskets, places, min_baskets)
        )
    confidence = F.col("shared") / F.col("size_a")
    return baskets.with_sizes(top_n_per_group(pairs, ["a"], sort_order, places)).select(
        F.col("a").alias("product_id"),
        "place",
        F.col("b").alias("other_id"),
        F.col("shared").alias("baskets"),
        confidence.alias("confidence"),
        (confidence / (F.col("size_b") / baskets.count)).alias("lift"),
    )


def linked_groups(
    baskets: Baskets, min_baskets: int = 2, min_share: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Assign each purchased product to its connected component in the co-purchase graph.

    Two products have an edge if they co-occur in at least ``min_baskets`` baskets and in at least
    ``min_share`` of each product's baskets.
    """
    threshold = Threshold.count(min_baskets, min_share)
    pairs = baskets.narrow_pairs()
    if baskets.any_wide:
        # If wide baskets connect two products, they also connect each product to its
        # representative, and the two representatives to each other.
        pairs = pairs.union(baskets.twins.select("item", "stand_in", "wide"))
    components = connected_components(
        baskets.with_sizes(pairs).filter(threshold.is_met())
    )
    while baskets.any_wide:
        # Keep one outgoing edge per component. Each pass at least halves the number left to merge.
        edges = baskets.twin_pairs(
            min_baskets, _assign_product_groups(baskets, components)
        )
        edges = edges.filter(
            threshold.is_met() & (F.col("label_a") != F.col("label_b"))
        )
        merge_edges = materialize(
            edges.groupBy("label_a").agg(F.min("label_b")).toDF("a", "b")
        )
        if merge_edges.isEmpty():
            break
        components = connected_components(merge_edges.union(components))
    products = _assign_product_groups(baskets, components)
    group_sizes = products.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return salted_join(products, group_sizes, "group_id").select(
        "product_id", "group_id", "group_size"
    )


def frequent_sets(
    baskets: Baskets, min_baskets: int = 3, min_support: Fraction = Fraction(1, 10_000)
) -> DataFrame:
    """Find all itemsets of two or more products that meet ``min_baskets`` and ``min_support``.

    Itemsets are extended one product at a time, using only products from the same basket that form
    a frequent pair with the last one added. Cost therefore scales with the number of frequent
    itemsets rather than the number of subsets of a basket.

    ``products`` holds the sorted, comma-separated ids, with commas and backslashes in ids escaped.
    """
    min_count = max(min_baskets, math.ceil(baskets.count * min_support))
    if min_count > min_baskets:
        # With many baskets, the support threshold prunes nearly all of the catalogue.
        baskets = baskets.without_rare_products(min_count)
    # Extend itemsets from rare to frequent products so that best sellers have few extensions.
    items_by_frequency = F.sort_array(
        F.array(
            *(
                F.struct(F.col(f"size_{side}").alias("size"), F.col(side).alias("id"))
                for side in "ab"
            )
        )
    )["id"]
    pairs = baskets.with_sizes(_find_frequent_pairs(baskets, min_count)).select(
        items_by_frequency[0].alias("last"),
        items_by_frequency[1].alias("item"),
        F.col("shared").alias("baskets"),
    )
    members = baskets.members.select("token", "item")
    candidate_extensions = salted_join(members.toDF("token", "last"), pairs, "last")
    extensions = materialize(
        candidate_extensions.join(members, ["token", "item"], "left_semi")
    )
    levels = [
        extensions.select("token", F.array("last", "item").alias("items"), "baskets")
    ]
    while not levels[-1].isEmpty():
        prefixes = levels[-1].withColumn("last", F.element_at("items", -1))
        extended_items = F.array_append("items", F.col("item")).alias("items")
        candidates = salted_join(prefixes, extensions, "token", "last").select(
            "token", extended_items
        )
        counts = candidates.groupBy("items").agg(F.count("*").alias("baskets"))
        frequent = counts.filter(F.col("baskets") >= min_count)
        levels.append(materialize(salted_join(candidates, frequent, "items")))
    itemsets = (
        reduce(DataFrame.unionByName, levels).select("items", "baskets").distinct()
    )
    escaped_ids = F.transform(
        F.sort_array("items"), lambda x: F.regexp_replace(x, r"[,\\]", r"\\$0")
    )
    products = F.array_join(escaped_ids, ",")
    return itemsets.select(
        products.alias("products"), F.size("items").alias("set_size"), "baskets"
    )


def _get_wide_basket_candidates(
    baskets: Baskets, places: int, min_baskets: int
) -> DataFrame:
    """Return each product's top co-purchase candidates, counting wide baskets only.

    Equivalent items have the same counts, so only the lowest ids in each class can rank. Keeps
    ``places + 1`` candidates because a product's pair with itself is removed later.
    """
    equivalent_items = baskets.twins
    limit = places + 1
    eligible_items = materialize(
        top_n_per_group(equivalent_items, ["stand_in"], [F.asc("item")], limit)
    )
    min_ids = eligible_items.filter(F.col("place") == 1).select("stand_in", "item")
    pairs = baskets.twin_pairs(min_baskets, min_ids)
    top_pairs = top_n_per_group(
        pairs, ["tile", "a"], [F.desc("shared"), F.asc("label_b")], limit
    )
    top_pairs = materialize(
        top_pairs.select("a", F.col("b").alias("stand_in"), "shared")
    )
    candidates = salted_join(top_pairs, eligible_items, "stand_in").selectExpr(
        "a", "item AS b", "shared"
    )
    candidates = top_n_per_group(
        candidates, ["a"], [F.desc("shared"), F.asc("b")], limit
    )
    return _expand_equivalent_items(candidates, "a", equivalent_items)


def _assign_product_groups(baskets: Baskets, components: DataFrame) -> DataFrame:
    return baskets.sizes.join(
        components, F.col("item") == F.col("node"), "left"
    ).select(
        F.col("item").alias("product_id"),
        F.coalesce("component", "item").alias("group_id"),
    )


def _find_frequent_pairs(baskets: Baskets, min_count: int) -> DataFrame:
    pairs = baskets.narrow_pairs().filter(F.col("shared") >= min_count)
    if not baskets.any_wide:
        return pairs
    wide_pairs = baskets.twin_pairs(min_count).select("a", "b", "shared")
    wide_pairs = _expand_equivalent_items(
        _expand_equivalent_items(wide_pairs, "a", baskets.twins), "b", baskets.twins
    )
    return _merge_pair_counts(pairs, wide_pairs.filter(F.col("a") < F.col("b")))


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions. Self-pairs are emitted only once."""
    reversed_pair = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    return pairs.select(
        F.inline(F.array_distinct(F.array(F.struct("a", "b"), reversed_pair))), "shared"
    )


def _expand_equivalent_items(
    pairs: DataFrame, side: str, equivalent_items: DataFrame
) -> DataFrame:
    """Expand the representative on one side to all items in its class, potentially millions."""
    expanded = salted_join(
        equivalent_items.select(F.col("stand_in").alias(side), "item"), pairs, side
    )
    return expanded.withColumn(side, F.col("item")).select("a", "b", "shared")


def _merge_pair_counts(narrow_pairs: DataFrame, wide_pairs: DataFrame) -> DataFrame:
    """Merge to one row per pair. For pairs in both inputs, the narrow count covers all baskets."""
    return (
        narrow_pairs.unionByName(wide_pairs.filter(F.col("a") != F.col("b")))
        .groupBy("a", "b")
        .agg(F.max("shared").alias("shared"))
    )
