"""Cart abandonment detection and open cart item tracking."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.events import is_type
from tillstream.functions.times import (
    HOUR,
    WATERMARK_DELAY,
    to_interval_string,
    to_micros,
    shift,
)
from tillstream.operators.funnels import (
    CART_DEADLINE,
    USER_PRODUCT_KEY,
    filter_product_events,
)
from tillstream.schema import CART, PURCHASE, UNCART

# Time to live for a cart item with no further activity.
CART_LIFETIME = 72 * HOUR


def find_abandoned_carts(
    events: DataFrame,
    deadline: timedelta = CART_DEADLINE,
    delay: timedelta = WATERMARK_DELAY,
    lanes: int = 2,
    list_all: bool = False,
) -> DataFrame:
    """Find distinct cart events with no purchase within ``deadline``, in batch or streaming mode.

    In streaming mode, a cart is emitted once the watermark is strictly past its deadline, and is
    dropped if it arrives after that. With ``list_all``, every cart that reaches its deadline also
    gets a row with ``is_abandoned`` set to false.

    This is a session window aggregation over deadlines. A cart spans the microsecond of its
    deadline and a purchase spans all the deadlines it satisfies, so a session with no purchase is
    an abandoned cart. Sessions merge in one sorted pass, whereas a stream-stream join would compare
    each of a bot's carts with every purchase. Adjacent sessions also merge, so consecutive
    microseconds are assigned round-robin to ``lanes`` buckets (at least two). More buckets also
    spread a single user-product key across more tasks.
    """
    if lanes < 2:
        raise ValueError("carts in successive microseconds need two lanes or more")
    event_micros = F.unix_micros("event_time")
    deadline_micros = event_micros + to_micros(deadline)

    def build_span(
        start_micros: Column,
        length_micros: Column | int,
        purchases: int,
        is_abandoned: bool,
    ) -> Column:
        return F.struct(
            F.timestamp_micros(start_micros).alias("start"),
            F.lit(length_micros).cast("long").alias("length"),
            F.lit(purchases).alias("purchases"),
            F.lit(is_abandoned).alias("is_abandoned"),
        )

    def build_purchase_span(bucket_index: int) -> Column:
        first_micros = event_micros + F.pmod(bucket_index - event_micros, F.lit(lanes))
        last_micros = deadline_micros - F.pmod(
            deadline_micros - bucket_index, F.lit(lanes)
        )
        return build_span(first_micros, last_micros + 1 - first_micros, 1, True)

    cart_spans = [
        build_span(deadline_micros, 1, 0, is_abandoned)
        for is_abandoned in (True, False)[: 1 + list_all]
    ]
    # The zero-length span creates no session, but advances the watermark as far as a cart would.
    purchase_spans = [
        *map(build_purchase_span, range(lanes)),
        build_span(deadline_micros, 0, 1, True),
    ]
    spans = F.when(is_type(CART), F.array(*cart_spans)).otherwise(
        F.array(*purchase_spans)
    )
    gap_duration = F.make_interval(secs=F.col("length") * Decimal("0.000001"))
    bucket = F.pmod(F.unix_micros("start"), F.lit(lanes))
    return (
        filter_product_events(events, CART, PURCHASE)
        .select(*USER_PRODUCT_KEY, F.inline(spans))
        .withColumn("lane", bucket)
        .withWatermark("start", to_interval_string(deadline + delay))
        .groupBy(
            *USER_PRODUCT_KEY,
            "lane",
            "is_abandoned",
            F.session_window("start", gap_duration),
        )
        .agg(F.sum("purchases").alias("purchases"))
        .filter(F.col("purchases") == 0)
        .withColumn("cart_time", shift("session_window.start", -deadline))
        .select(
            *USER_PRODUCT_KEY,
            "cart_time",
            shift("cart_time", deadline).alias("deadline"),
            "is_abandoned",
        )
    )


def to_cart_item_updates(events: DataFrame) -> DataFrame:
    """Map each event to a ``cart_time`` (added) or a ``cleared_time`` (purchased or removed)."""
    return filter_product_events(events, CART, UNCART, PURCHASE).select(
        *USER_PRODUCT_KEY,
        F.when(is_type(CART), F.col("event_time")).alias("cart_time"),
        F.when(~is_type(CART), F.col("event_time")).alias("cleared_time"),
    )


def fold_item_marks(marks: DataFrame, oldest: Column) -> DataFrame:
    """Return the latest ``cart_time`` and ``cleared_time`` per user and product.

    Updates before ``oldest`` can no longer affect the result and are dropped.
    """
    latest_times = (F.max(name).alias(name) for name in ("cart_time", "cleared_time"))
    recent_updates = marks.filter(F.greatest("cart_time", "cleared_time") >= oldest)
    return recent_updates.groupBy(*USER_PRODUCT_KEY).agg(*latest_times)


def filter_open_items(marks: DataFrame, oldest: Column) -> DataFrame:
    """Return items added at or after ``oldest`` and strictly after any ``cleared_time``."""
    cart_time = F.col("cart_time")
    cleared_time = F.col("cleared_time")
    is_open = (cart_time >= oldest) & (
        cleared_time.isNull() | (cart_time > cleared_time)
    )
    return marks.filter(is_open).select(*USER_PRODUCT_KEY, "cart_time")


def diff_open_items(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute the inserts, updates and deletes between two snapshots of open items."""
    old_time = F.col("old_time")
    new_time = F.col("cart_time")
    change_type = (
        F.when(old_time.isNull(), "insert")
        .when(new_time.isNull(), "delete")
        .otherwise("update")
    )
    joined = before.withColumnRenamed("cart_time", "old_time").join(
        after, list(USER_PRODUCT_KEY), "full"
    )
    return joined.filter(~old_time.eqNullSafe(new_time)).select(
        *USER_PRODUCT_KEY, change_type.alias("change_type"), new_time
    )
