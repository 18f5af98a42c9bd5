"""Data quality audits for spellings, categories, prices and refunds that are valid but suspicious.

Events are first aggregated by distinct value, so the shuffle volume of a bot or a best seller
depends on its number of distinct values rather than its number of events.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.events import (
    PRICE_UPPER_BOUND,
    is_type,
    all_not_null,
    valid_price,
)
from tillstream.functions.times import to_micros
from tillstream.operators.funnels import USER_PRODUCT_KEY, filter_product_events
from tillstream.operators.ordering import with_preceding_max, with_preceding_sum
from tillstream.operators.skew import HOT_SLICE, salted_join
from tillstream.schema import PURCHASE, REFUND
from tillstream.storage.scratch import materialize

TEXT_FIELDS = ("user_id", "event_type", "product_id", "category")
OUTLIER_FACTOR = 10

# Maximum number of distinct amounts per product sorted in a single task.
_CENTS_PER_BLOCK = 300_000


def find_spelling_variants(
    events: DataFrame, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Find values that differ from a more frequent one only in case, whitespace or Unicode form.

    All jobs compare strings exactly, so ``Purchase`` and ``purchase`` are counted separately.
    Matching is accent-sensitive. Ties for the most frequent spelling go to the smallest value.
    """
    values = events.select(*fields).unpivot([], list(fields), "field", "value")
    counts = (
        values.filter(all_not_null("value"))
        .groupBy("field", "value")
        .agg(_event_count())
    )
    normalized = F.trim(F.regexp_replace("value", r"(?U)\s+", " "))
    variant_window = Window.partitionBy("field", F.collate(normalized, "UNICODE_CI"))
    modal_value = _most_frequent("value").over(variant_window).alias("usual")
    return _find_non_modal_values(counts.select("*", modal_value), "field", "value")


def find_category_conflicts(events: DataFrame) -> DataFrame:
    """Find categories other than each product's most frequent one (the smallest, on a tie)."""
    categorized = events.filter(all_not_null("product_id", "category"))
    counts = materialize(
        categorized.groupBy("product_id", "category").agg(_event_count())
    )
    modal_categories = counts.groupBy("product_id").agg(
        _most_frequent("category").alias("usual")
    )
    return _find_non_modal_values(
        salted_join(counts, modal_categories, "product_id"), "product_id", "category"
    )


def find_price_outliers(events: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Find valid prices at least ``factor`` times higher or lower than the product's median.

    ``usual_price`` is the exact lower median over the product's events, rounded to whole cents.
    Unlike the mean, it is robust to the outliers being detected.
    """
    price = F.col("price")
    median_price = F.col("usual_price")
    time_bounds = F.min("event_time").alias("first_seen"), F.max("event_time").alias(
        "last_seen"
    )
    priced_events = events.filter(
        all_not_null("product_id") & valid_price().isNotNull()
    )
    prices = materialize(
        priced_events.groupBy("product_id", "price").agg(_event_count(), *time_bounds)
    )
    prices_with_median = salted_join(prices, _median_prices(prices), "product_id")
    return prices_with_median.filter(
        (price >= median_price * factor) | (price * factor <= median_price)
    )


def audit_refunds(events: DataFrame) -> DataFrame:
    """As-of join each refund to the user's latest purchase of the product and add a ``verdict``.

    Events are deduplicated by user, product, type and time, keeping the highest valid price. The
    verdict is ``no purchase``, ``above price paid`` or ``ok``. A matched refund is also ``ok``
    when either price is unknown.
    """
    is_refund = is_type(REFUND)
    event_time = F.col("event_time")
    price_paid = F.col("last.paid")
    transactions = materialize(
        filter_product_events(events, PURCHASE, REFUND)
        .groupBy(*USER_PRODUCT_KEY, "event_type", event_time)
        .agg(F.max(valid_price()).alias("price"))
    )
    refunded_keys = transactions.filter(is_refund).select(*USER_PRODUCT_KEY).distinct()
    # Sort refunds one microsecond later so they match purchases with the same timestamp.
    timeline = salted_join(
        transactions, refunded_keys, *USER_PRODUCT_KEY, how="semi"
    ).select(
        "*",
        (F.unix_micros(event_time) + is_refund.cast("long")).alias("moment"),
        F.when(~is_refund, F.struct(event_time, F.col("price").alias("paid"))).alias(
            "purchase"
        ),
    )
    block = F.floor(F.col("moment") / to_micros(HOT_SLICE))
    exceeds_price_paid = F.col("price") > price_paid
    verdict = F.when(~all_not_null("last"), "no purchase").when(
        exceeds_price_paid, "above price paid"
    )
    return (
        with_preceding_max(
            timeline, USER_PRODUCT_KEY, "moment", block, "purchase", "last"
        )
        .filter(is_refund)
        .select(
            *USER_PRODUCT_KEY,
            event_time,
            "price",
            "last.event_time",
            price_paid,
            verdict.otherwise("ok"),
        )
        .toDF(
            *USER_PRODUCT_KEY,
            "refund_time",
            "refunded",
            "purchase_time",
            "paid",
            "verdict",
        )
    )


def _event_count() -> Column:
    return F.count("*").alias("events")


def _most_frequent(value_col: str) -> Column:
    return F.min(
        F.struct((-F.col("events")).alias("rarity"), F.col(value_col).alias("value"))
    )


def _find_non_modal_values(
    counts: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Return values that differ from the mode (``usual``), with the mode and both event counts."""
    modal_value = F.col("usual.value").alias(f"usual_{value_col}")
    modal_count = (-F.col("usual.rarity")).alias("usual_events")
    return counts.filter(F.col(value_col) != modal_value).select(
        key_col, value_col, "events", modal_value, modal_count
    )


def _median_prices(prices: DataFrame) -> DataFrame:
    """Compute each product's ``usual_price``: its lower median price, weighted by event count."""
    cents = F.floor(F.least("price", F.lit(PRICE_UPPER_BOUND)) * 100 + 0.5)
    histogram = prices.groupBy("product_id", F.greatest(cents, F.lit(1)).alias("cents"))
    histogram = histogram.agg(F.sum("events").alias("events"))
    block = F.floor(F.col("cents") / _CENTS_PER_BLOCK)
    cumulative_counts = with_preceding_sum(
        histogram, ["product_id"], "cents", block, "events", "below"
    )
    totals = prices.groupBy("product_id").agg(F.sum("events").alias("total"))
    return (
        salted_join(materialize(cumulative_counts), totals, "product_id")
        .filter(2 * F.col("below") < F.col("total"))
        .groupBy("product_id")
        .agg((F.max("cents") / 100).alias("usual_price"))
    )
