"""Synthetic events generated from ticks for demos and load tests.

Every generator is a projection, so it works on batch or streaming input of any size without a
shuffle. Output is deterministic for a given ``tick_value`` and seed.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.draws import DEFAULT_SEED, DeterministicRandom
from tillstream.functions.times import SECOND, to_micros
from tillstream.schema import CART, PURCHASE, VIEW

# Defaults for minimal tick events: user count and purchase probability.
TICK_USERS = 100
TICK_PURCHASE_SHARE = 0.3

# Defaults for full shop events: ID ranges, type weights, categories, prices and maximum event lag.
USER_NUMBERS = range(1, 51)
TYPE_SHARES = {VIEW: 0.6, CART: 0.25, PURCHASE: 0.15}
PRODUCT_NUMBERS = range(100, 121)
CATEGORIES = ("electronics", "books", "fashion", "home", "sports")
PRICE_CENTS = range(10_00, 1000_00 + 1)
MAX_LAG = timedelta(seconds=300)


def derive_user_id(
    ticks: DataFrame, num_users: int = TICK_USERS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``user_id`` sampled uniformly from ``u0`` to ``u<num_users>`` (exclusive)."""
    user_id = DeterministicRandom("tick_value", seed).identifier(
        "tick user", "u", range(num_users)
    )
    return ticks.withColumn("user_id", user_id)


def derive_event_type(
    ticks: DataFrame,
    purchase_share: float = TICK_PURCHASE_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add an ``event_type``: a purchase with probability ``purchase_share``, otherwise a view."""
    weights = {VIEW: 1 - purchase_share, PURCHASE: purchase_share}
    return ticks.withColumn(
        "event_type",
        DeterministicRandom("tick_value", seed).weighted("tick type", weights),
    )


def tick_events(ticks: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate one view or purchase event per tick for a random user."""
    return derive_event_type(derive_user_id(ticks, seed=seed), seed=seed)


def shop_events(
    ticks: DataFrame,
    seed: int = DEFAULT_SEED,
    max_lag: timedelta = MAX_LAG,
    user_id_range: range = USER_NUMBERS,
    product_id_range: range = PRODUCT_NUMBERS,
) -> DataFrame:
    """Generate one full shop event per tick, timestamped up to ``max_lag`` before the tick."""
    rng = DeterministicRandom("tick_value", seed)
    lag_micros = rng.integer("lag", range(max_lag // SECOND + 1)) * to_micros(SECOND)
    return ticks.select(
        "tick_value",
        rng.identifier("user", "u", user_id_range).alias("user_id"),
        rng.weighted("type", TYPE_SHARES).alias("event_type"),
        F.timestamp_micros(F.unix_micros("tick_time") - lag_micros).alias("event_time"),
        rng.identifier("product", "p", product_id_range).alias("product_id"),
        rng.choice("category", CATEGORIES).alias("category"),
        (rng.integer("price", PRICE_CENTS) / 100).alias("price"),
    )
