"""Detect the first price drop after a product is added to a cart.

This is a next-smaller-value search over each product's price series. Joining carts to later events
would be quadratic for popular products. Instead, each series is indexed as a range-minimum tree,
and all carts traverse their trees top-down together, with one join per level.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.events import all_not_null, valid_price
from tillstream.functions.times import HOUR, slot
from tillstream.operators.funnels import (
    CART_KEY,
    USER_PRODUCT_KEY,
    filter_product_events,
)
from tillstream.operators.ordering import with_preceding_max, with_preceding_sum
from tillstream.operators.skew import HotKeys, salted_join
from tillstream.schema import CART, PURCHASE
from tillstream.storage.scratch import materialize

# Each tree node has up to 2 ** LEVEL_BITS children.
LEVEL_BITS = 5

_CART = (*CART_KEY, "cart_price")


def find_price_drops(events: DataFrame) -> DataFrame:
    """Return the first price drop after each priced cart, unless the user had purchased by then.

    When a cart or a product has several prices at the same timestamp, the minimum is used.
    """
    price_series = _build_price_series(events)
    cart_events = filter_product_events(events, CART).filter(valid_price().isNotNull())
    carts = cart_events.groupBy(*USER_PRODUCT_KEY, "event_time").agg(
        F.min("price").alias("cart_price")
    )
    indexed_carts = HotKeys.of(cart_events, "product_id", "event_time").join(
        carts, price_series.drop("price")
    )
    drop_positions = _find_next_lower_price(
        indexed_carts.withColumnRenamed("event_time", "cart_time"), price_series
    )
    price_lookup = price_series.toDF(
        "product_id", "drop_time", "drop_price", "position"
    )
    drops = salted_join(drop_positions, price_lookup, "product_id", "position")
    return _filter_drops_before_purchase(
        drops.select(*_CART, "drop_time", "drop_price"), events
    )


def _build_price_series(events: DataFrame) -> DataFrame:
    """Return the minimum price per product and timestamp, with a zero-based ``position`` in time."""
    prices = (
        events.filter(
            all_not_null("product_id", "event_time") & valid_price().isNotNull()
        )
        .groupBy("product_id", "event_time")
        .agg(F.min("price").alias("price"), F.lit(1).alias("one"))
        .withColumn("moment", F.unix_micros("event_time"))
    )
    hour_slot = slot("event_time", HOUR)
    indexed_prices = with_preceding_sum(
        prices, ["product_id"], "moment", hour_slot, "one", "position"
    )
    return materialize(
        indexed_prices.select("product_id", "event_time", "price", "position")
    )


def _find_next_lower_price(carts: DataFrame, price_series: DataFrame) -> DataFrame:
    """Replace each cart's ``position`` with that of the next lower price, dropping carts with none.

    At each node, the search follows at most two children: the one containing the cart's position,
    and the first later one with a lower price. The earliest leaf reached is the result.
    """
    (max_position,) = price_series.agg(F.max("position")).first()
    frontier = carts.withColumn("node", F.lit(0).cast("long"))
    for bits in reversed(range(0, (max_position or 1).bit_length(), LEVEL_BITS)):
        cart_node = F.shiftright("position", bits)

        def has_lower_price(child: Column) -> Column:
            return child.price < F.col("cart_price")

        containing_child = F.filter(
            "children", lambda child: (child.node == cart_node) & has_lower_price(child)
        )
        later_children = F.filter(
            "children", lambda child: (child.node > cart_node) & has_lower_price(child)
        )
        next_nodes = (
            F.concat(containing_child, F.slice(later_children, 1, 1))
            if bits
            else F.slice(later_children, 1, 1)
        )
        joined = salted_join(
            materialize(frontier),
            _build_tree_level(price_series, bits),
            "product_id",
            "node",
        )
        frontier = joined.select(
            *_CART, "position", F.explode(next_nodes["node"]).alias("node")
        )
    return materialize(frontier.groupBy(*_CART).agg(F.min("node").alias("position")))


def _build_tree_level(price_series: DataFrame, bits: int) -> DataFrame:
    """Build the nodes whose ``children`` each hold the minimum price of ``2 ** bits`` positions."""
    return (
        price_series.groupBy("product_id", F.shiftright("position", bits).alias("node"))
        .agg(F.min("price").alias("price"))
        .groupBy("product_id", F.shiftright("node", LEVEL_BITS).alias("parent"))
        .agg(F.sort_array(F.collect_list(F.struct("node", "price"))).alias("children"))
        .withColumnRenamed("parent", "node")
    )


def _filter_drops_before_purchase(drops: DataFrame, events: DataFrame) -> DataFrame:
    """Keep the price drops that precede the user's first purchase at or after the cart time.

    Timestamps are negated so that the next purchase is the maximum over the preceding rows.
    """
    purchases = (
        filter_product_events(events, PURCHASE)
        .select(*USER_PRODUCT_KEY, "event_time")
        .distinct()
    )
    negated_time = -F.unix_micros("event_time")
    # Offset carts by one microsecond so that a purchase with the same timestamp sorts first.
    timeline = drops.withColumn("back", 1 - F.unix_micros("cart_time")).unionByName(
        purchases.select(
            *USER_PRODUCT_KEY, negated_time.alias("back"), negated_time.alias("bought")
        ),
        allowMissingColumns=True,
    )
    hour_slot = slot(F.timestamp_micros("back"), HOUR)
    with_next_purchase = with_preceding_max(
        materialize(timeline), USER_PRODUCT_KEY, "back", hour_slot, "bought", "next"
    )
    is_before_purchase = F.col("next").isNull() | (
        -F.col("next") > F.unix_micros("drop_time")
    )
    return with_next_purchase.filter(
        all_not_null("cart_time") & is_before_purchase
    ).select(*drops.columns)
