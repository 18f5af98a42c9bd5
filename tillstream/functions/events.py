"""Predicates and metrics for shop event columns."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.schema import CART, PURCHASE, VIEW

# Prices at or above this bound are treated as producer errors when summing amounts in cents.
PRICE_UPPER_BOUND = 1e9


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null, in a form that supports Parquet predicate pushdown."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))


def is_type(*event_types: str) -> Column:
    """Check whether the event type is in ``event_types``, without trimming or case folding."""
    return F.col("event_type").isin(*event_types)


def funnel_counts() -> list[Column]:
    """Return the ``views``, ``carts`` and ``purchases`` count aggregates."""
    return [
        F.count_if(is_type(VIEW)).alias("views"),
        F.count_if(is_type(CART)).alias("carts"),
        F.count_if(is_type(PURCHASE)).alias("purchases"),
    ]


def valid_price() -> Column:
    """Return the price if finite and positive, else null. Spark orders NaN above infinity."""
    price = F.col("price")
    return F.when((price > 0) & (price < float("inf")), price)


def price_cents() -> Column:
    """Return the price in integer cents, rounded half up, or null if it is out of range."""
    price = F.col("price")
    cents = (price.cast("decimal(12, 2)") * 100).cast("long")
    return F.when((price > 0) & (price < PRICE_UPPER_BOUND), cents)


def total(column: Column | str) -> Column:
    """Sum a column, returning zero instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))
