"""Exact set similarity join that uses prefix filtering to avoid comparing all pairs.

With tokens sorted by ascending frequency, two sets that share at least k tokens must share one
outside the last k - 1 of either set, so only these prefixes are joined. Frequent tokens, such as a
bot that viewed every product, are excluded from the join and only looked up to verify candidate
pairs. See Bayardo et al., "Scaling up all pairs similarity search" (2007).
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.events import total
from tillstream.functions.integers import ceil_fraction
from tillstream.operators.skew import HotKeys, salted_join
from tillstream.session import get_shuffle_partitions
from tillstream.storage.scratch import materialize

# Sets sharing a token are joined in tiles of roughly this many sets, each with its own join key.
TILE = 256


@dataclass(frozen=True)
class Threshold:
    """Minimum number of tokens two sets must share. Both functions must be non-decreasing in size.

    :param required: minimum overlap for a pair, given the smaller and the larger ``size``.
    :param at_least: lower bound on that overlap for a set of the given size and any other set.
    """

    required: Callable[[Column, Column], Column]
    at_least: Callable[[Column], Column]

    @classmethod
    def jaccard(cls, similarity: Fraction) -> "Threshold":
        """Require a Jaccard similarity of at least ``similarity``."""
        return cls(
            lambda smaller, larger: ceil_fraction(
                smaller + larger, similarity / (1 + similarity)
            ),
            lambda size: ceil_fraction(size, similarity),
        )

    @classmethod
    def count(cls, min_tokens: int, min_share: Fraction = Fraction(0)) -> "Threshold":
        """Require an overlap of at least ``min_tokens`` and at least ``min_share`` of each set."""

        def min_overlap(size: Column) -> Column:
            return F.greatest(F.lit(min_tokens), ceil_fraction(size, min_share))

        return cls(lambda smaller, larger: min_overlap(larger), min_overlap)

    def is_met(self) -> Column:
        """Return the threshold predicate over ``shared``, ``size_a`` and ``size_b``."""
        size_cols = ("size_a", "size_b")
        return F.col("shared") >= self.required(
            F.least(*size_cols), F.greatest(*size_cols)
        )


def find_overlapping_pairs(
    members: DataFrame, sizes: DataFrame, threshold: Threshold
) -> DataFrame:
    """Return all pairs of sets that meet the threshold, as ``(a, b, size_a, size_b, shared)``.

    ``members`` holds distinct ``(item, token)`` rows, and ``sizes`` holds ``(item, size)`` for the
    items to compare. Each pair appears once, with the smaller set first.
    """
    hot_items = HotKeys.of(members, "item")
    hot_tokens = HotKeys.of(members, "token")
    members = hot_items.join(members, sizes)
    degrees = (
        members.groupBy("token")
        .agg(F.count("*").alias("degree"))
        .filter(F.col("degree") > 1)
    )
    members = materialize(hot_tokens.join(members, degrees))
    members = materialize(
        hot_items.join(members, _compute_prefix_bounds(members, threshold))
    )
    candidates = materialize(_generate_candidate_pairs(members, threshold, hot_tokens))

    # Any shared token missed by the prefix join is in the suffix of the set whose prefix ends first.
    suffix_tokens = members.select(
        "item",
        "token",
        "degree",
        F.posexplode(F.array("end_a", "end_b")).alias("side", "end"),
    ).filter(F.col("degree") > F.col("end"))
    pair_items = F.array("a", "b")
    side = F.col("side")
    probes = candidates.withColumns(
        {"item": pair_items[side], "partner": pair_items[1 - side]}
    )
    lookups = salted_join(suffix_tokens, probes, "item", "side")
    return add_verified_overlap(candidates.drop("side"), lookups, members).filter(
        threshold.is_met()
    )


def add_verified_overlap(
    pairs: DataFrame, lookups: DataFrame, members: DataFrame
) -> DataFrame:
    """Increment a pair's ``shared`` count for each lookup whose ``partner`` has the ``token``."""
    partner_tokens = members.select(F.col("item").alias("partner"), "token")
    keys = [name for name in pairs.columns if name != "shared"]
    matches = salted_join(lookups, partner_tokens, "partner", "token", how="left_semi")
    return (
        pairs.unionByName(matches.select(*keys, F.lit(1).alias("shared")))
        .groupBy(*keys)
        .agg(F.sum("shared").alias("shared"))
    )


def _compute_prefix_bounds(members: DataFrame, threshold: Threshold) -> DataFrame:
    """Compute each item's maximum prefix token degree (``end``) and suffix length (``rest``).

    The smaller set of a pair (``_a``) needs a shorter prefix than the larger one (``_b``).
    Tokens that fit in one tile are kept in the shorter prefix too, because they are cheap to join
    and help prune candidates. Only an item's distinct degrees are sorted, never its tokens.
    """
    size = F.col("size")
    degree = F.col("degree")
    token_count = F.col("tokens")
    remaining_count = F.sum(token_count).over(
        Window.partitionBy("item").orderBy(degree.desc())
    )
    in_prefix_b = F.col("from_here") >= threshold.at_least(size)
    in_prefix_a = in_prefix_b & (
        (F.col("from_here") >= threshold.required(size, size)) | (degree <= TILE)
    )
    return (
        members.groupBy("item", "size", "degree")
        .agg(F.count("*").alias("tokens"))
        .withColumn("from_here", remaining_count)
        .groupBy("item")
        .agg(
            F.max(F.when(in_prefix_a, degree)).alias("end_a"),
            F.max(F.when(in_prefix_b, degree)).alias("end_b"),
            total(F.when(~in_prefix_a, token_count)).alias("rest_a"),
            total(F.when(~in_prefix_b, token_count)).alias("rest_b"),
        )
    )


def _generate_candidate_pairs(
    members: DataFrame, threshold: Threshold, hot_tokens: HotKeys
) -> DataFrame:
    """Return pairs that could meet the threshold, with their prefix overlap in ``shared``.

    ``side`` is 0 if the prefix of ``a`` ends first, else 1.
    """

    def select_prefix(side: str) -> DataFrame:
        return members.filter(F.col("degree") <= F.col(f"end_{side}")).select(
            "token",
            F.col("item").alias(side),
            F.col("size").alias(f"size_{side}"),
            f"end_{side}",
            f"rest_{side}",
        )

    tile_counts = (
        select_prefix("a")
        .groupBy("token")
        .agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    )
    hashed_tile = F.pmod(F.xxhash64("a"), "tiles")
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    smaller_sets = hot_tokens.join(select_prefix("a"), tile_counts).withColumn(
        "tile", hashed_tile
    )
    larger_sets = hot_tokens.join(select_prefix("b"), tile_counts).withColumn(
        "tile", all_tiles
    )
    min_overlap = threshold.required(F.col("size_a"), F.col("size_b"))
    a_is_smaller = (F.col("size_a") < F.col("size_b")) | (
        (F.col("size_a") == F.col("size_b")) & (F.col("a") < F.col("b"))
    )
    a_ends_first = F.col("end_a") <= F.col("end_b")
    return (
        # The join fans out, so its partition count must not be based on the input size.
        larger_sets.repartition(
            get_shuffle_partitions(members.sparkSession), "token", "tile"
        )
        .join(smaller_sets, ["token", "tile"])
        .filter(a_is_smaller & (F.col("size_a") >= min_overlap))
        .groupBy(
            "a",
            "b",
            "size_a",
            "size_b",
            F.when(a_ends_first, 0).otherwise(1).alias("side"),
            F.when(a_ends_first, F.col("rest_a"))
            .otherwise(F.col("rest_b"))
            .alias("rest"),
        )
        .agg(F.count("*").alias("shared"))
        .filter(F.col("shared") + F.col("rest") >= min_overlap)
        .drop("rest")
    )
