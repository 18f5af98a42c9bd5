"""Market baskets and product co-occurrence counts.

A basket is the set of distinct products one user bought in one window. Nearly all are *narrow*,
which bounds the number of pairs per product. A bot's basket can be *wide*, up to the whole
catalogue, and must never be exploded into pairs. Wide baskets are still counted exactly:

- For a pair that co-occurs in a narrow basket, shared wide baskets are found by lookup.
- Products in exactly the same wide baskets form an equivalence class (``twins``) with one
  representative (``stand_in``). Pairs of representatives are counted in a single pass, without
  being materialized.
"""

import math
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.events import total
from tillstream.functions.times import WINDOW, slot
from tillstream.operators.funnels import filter_product_events
from tillstream.operators.overlap import add_verified_overlap
from tillstream.operators.skew import HotKeys, salted_join
from tillstream.schema import PURCHASE
from tillstream.session import get_shuffle_partitions
from tillstream.storage.scratch import materialize

MAX_NARROW_BASKET_SIZE = 32

# Wide baskets are shuffled in chunks of about this many products.
CHUNK_SIZE = 256

_MASK_BITS = 62
_ENTRY_FIELDS = ("item", "size", "label", "mask")


class Baskets:
    """A collection of baskets, built from rows of basket id (``token``) and product (``item``).

    :param narrow_limit: maximum number of products in a narrow basket. It only shifts work between
        the two counting strategies and does not affect results.
    :ivar members: the deduplicated rows, each with its basket's product count (``width``).
    :ivar count: the number of baskets.
    """

    def __init__(
        self, basket_items: DataFrame, narrow_limit: int = MAX_NARROW_BASKET_SIZE
    ):
        members = basket_items.distinct()
        widths = members.groupBy("token").agg(F.count("*").alias("width"))
        self.members = materialize(
            HotKeys.of(basket_items, "token").join(members, widths)
        )
        self._narrow_limit = narrow_limit
        self._is_wide = F.col("width") > narrow_limit
        self.count, self.any_wide = self.members.agg(
            F.count_distinct("token"), F.count_if(self._is_wide) > 0
        ).first()

    @classmethod
    def of_events(
        cls,
        events: DataFrame,
        size: timedelta = WINDOW,
        narrow_limit: int = MAX_NARROW_BASKET_SIZE,
    ) -> "Baskets":
        """Build one basket per user and window from purchase events."""
        basket_id = F.concat_ws(":", slot("event_time", size), "user_id")
        basket_items = filter_product_events(events, PURCHASE).select(
            basket_id, "product_id"
        )
        return cls(basket_items.toDF("token", "item"), narrow_limit)

    def without_rare_products(self, min_baskets: int) -> "Baskets":
        """Return new baskets excluding products that appear in fewer than ``min_baskets``."""
        frequent_items = self.sizes.filter(F.col("size") >= min_baskets)
        filtered_members = salted_join(
            self.members.drop("width"), frequent_items, "item", how="left_semi"
        )
        return Baskets(filtered_members, self._narrow_limit)

    @cached_property
    def sizes(self) -> DataFrame:
        """The number of baskets (``size``) containing each ``item``."""
        return materialize(self.members.groupBy("item").agg(F.count("*").alias("size")))

    def with_sizes(self, pairs: DataFrame) -> DataFrame:
        """Add ``size_a`` and ``size_b`` to pairs of products."""
        return _add_item_column_to_pairs(materialize(pairs), self.sizes, "size")

    def narrow_pairs(self) -> DataFrame:
        """Return the pairs ``a < b`` that co-occur in a narrow basket.

        ``shared`` counts all baskets containing the pair, including wide ones.
        """
        subsequent_items = F.slice("items", F.col("position") + 2, F.size("items"))
        pairs = (
            self.members.filter(~self._is_wide & (F.col("width") > 1))
            .groupBy("token")
            .agg(F.sort_array(F.collect_list("item")).alias("items"))
            .select("items", F.posexplode("items").alias("position", "a"))
            .select("a", F.explode(subsequent_items).alias("b"))
            .groupBy("a", "b")
            .agg(F.count("*").alias("shared"))
        )
        return self._add_wide_baskets(materialize(pairs)) if self.any_wide else pairs

    @cached_property
    def twins(self) -> DataFrame:
        """Each wide-basket ``item``, with its ``wide`` count and representative (``stand_in``).

        Equivalent items are identified by a 128-bit checksum of their wide baskets. The
        representative is the one with the fewest baskets overall, so it meets every threshold that
        any other item in its class meets.
        """
        signature_cols = ["wide", "low_bits", "high_bits"]
        signatures = materialize(
            self._wide_members.groupBy("item")
            .agg(
                F.count("*").alias("wide"),
                F.bit_xor(F.xxhash64(F.lit("low"), "token")).alias("low_bits"),
                F.bit_xor(F.xxhash64(F.lit("high"), "token")).alias("high_bits"),
            )
            .join(self.sizes, "item")
        )
        rarest_item = F.min(F.struct("size", "item"))["item"]
        representatives = signatures.groupBy(*signature_cols).agg(
            rarest_item.alias("stand_in")
        )
        equivalent_items = salted_join(signatures, representatives, *signature_cols)
        return materialize(equivalent_items.select("item", "wide", "stand_in"))

    def twin_pairs(self, min_shared: int, labels: DataFrame | None = None) -> DataFrame:
        """Return representative pairs (``a``, ``b``) sharing at least ``min_shared`` wide baskets.

        Each pair appears in both directions, with its count in ``shared``. A representative is also
        paired with itself to cover pairs within its class. Both sides include their ``size`` and
        their ``label`` from ``labels``.

        Baskets are shuffled as chunks of products and exploded into pairs only in the task that
        counts them. All pairs for a given ``a`` are in one ``tile``, so callers can filter or rank
        them locally. The quadratic set of pairs is never shuffled row by row or materialized.
        """
        representatives = self.twins.filter(F.col("item") == F.col("stand_in"))
        representatives = representatives.filter(F.col("wide") >= min_shared).join(
            self.sizes, "item"
        )
        labels = (
            representatives.select("item", "stand_in") if labels is None else labels
        )
        representatives = representatives.join(labels.toDF("item", "label"), "item")

        # A qualifying pair must share a basket outside the ``min_shared - 1`` widest, so those need
        # not be exploded. Membership in them is tracked with a bitmask per product.
        wide_members = self.members.filter(self._is_wide)
        baskets_by_width = (
            wide_members.select("width", "token")
            .distinct()
            .orderBy(F.desc("width"), "token")
        )
        widest_basket_ids = [
            row.token for row in baskets_by_width.take(min(min_shared - 1, _MASK_BITS))
        ]
        mask_position = F.array_position(
            F.lit(widest_basket_ids).cast("array<string>"), F.col("token")
        ).cast("int")
        mask_bit = F.when(
            mask_position > 0,
            F.call_function("shiftleft", F.lit(1).cast("long"), mask_position - 1),
        )
        masks = wide_members.groupBy("item").agg(total(mask_bit).alias("mask"))
        entries = materialize(
            representatives.join(masks, "item").select(*_ENTRY_FIELDS)
        )
        members = materialize(
            salted_join(wide_members.filter(mask_position == 0), entries, "item")
        )

        num_tiles = min(
            math.ceil(entries.count() / CHUNK_SIZE) or 1,
            get_shuffle_partitions(members.sparkSession),
        )
        tile = F.pmod(F.xxhash64("item"), F.lit(num_tiles)).alias("tile")

        def build_chunks(side: str, num_products: Column, *keys: Column) -> DataFrame:
            chunk_id = F.pmod(F.hash("item"), F.ceil(num_products / CHUNK_SIZE)).alias(
                f"{side}_chunk"
            )
            chunk_entries = F.collect_list(F.struct(*_ENTRY_FIELDS)).alias(side)
            return members.groupBy("token", chunk_id, *keys).agg(chunk_entries)

        left = build_chunks("a", F.col("width") / num_tiles, tile)
        right = build_chunks("b", F.col("width"))
        pair_cols = [
            F.col(f"{side}.{name}").alias(f"{name}_{side}")
            for side in "ab"
            for name in _ENTRY_FIELDS
        ]
        mask_overlap = F.bit_count(F.col("mask_a").bitwiseAND(F.col("mask_b")))
        return (
            HotKeys.of(members, "token")
            .join(left, right)
            .repartition(num_tiles, "tile")
            .withColumn("a", F.explode("a"))
            .withColumn("b", F.explode("b"))
            .groupBy("tile", *pair_cols)
            .count()
            .withColumn("shared", F.col("count") + mask_overlap)
            .filter(F.col("shared") >= min_shared)
            .withColumnsRenamed({"item_a": "a", "item_b": "b"})
        )

    @property
    def _wide_members(self) -> DataFrame:
        return self.members.filter(self._is_wide).select("item", "token")

    def _add_wide_baskets(self, pairs: DataFrame) -> DataFrame:
        """Add shared wide baskets to each pair's count, probing from the product that has fewer."""
        wide_pairs = _add_item_column_to_pairs(pairs, self.twins, "wide")
        pair_items = F.array("a", "b")
        probe_index = (F.col("wide_b") < F.col("wide_a")).cast("int")
        probe_pairs = wide_pairs.withColumns(
            {"item": pair_items[probe_index], "partner": pair_items[1 - probe_index]}
        )
        lookups = salted_join(self._wide_members, probe_pairs, "item")
        return add_verified_overlap(pairs, lookups, self._wide_members)


def _add_item_column_to_pairs(
    pairs: DataFrame, items: DataFrame, column: str
) -> DataFrame:
    """Join a column of ``items`` to both sides of a pair, as ``<column>_a`` and ``<column>_b``."""
    joined = pairs
    for side in "ab":
        values = items.select("item", column).toDF(side, f"{column}_{side}")
        joined = HotKeys.of(pairs, side).join(joined, values)
    return joined
