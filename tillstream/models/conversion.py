"""Cart conversion prediction: logistic regression on point-in-time features as of ``cart_time``."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.events import valid_price
from tillstream.functions.times import HOUR, shift, slot
from tillstream.operators.funnels import (
    CART_DEADLINE,
    CART_KEY,
    USER_PRODUCT_KEY,
    filter_product_events,
    with_conversion_label,
)
from tillstream.operators.skew import HotKeys
from tillstream.schema import CART
from tillstream.storage.scratch import materialize

FEATURES = ("user_odds", "product_odds", "log_price", "has_price")

# Pseudo-counts added to both converted and abandoned carts, to smooth the odds of short histories.
_PRIOR_CARTS = {"user_id": 2, "product_id": 10}


def get_carts_with_price(events: DataFrame) -> DataFrame:
    """Return one row per user, product and ``cart_time``, with its valid ``price``, if any."""
    carts = filter_product_events(events, CART).groupBy(
        *USER_PRODUCT_KEY, F.col("event_time").alias("cart_time")
    )
    return carts.agg(F.max(valid_price()).alias("price"))


def feature_columns() -> list[Column]:
    """Build the ``FEATURES`` from ``price`` and each key's ``<key>_bought`` and ``<key>_left``."""

    def smoothed_log_odds(key: str) -> Column:
        converted, abandoned = (
            F.coalesce(f"{key}_{n}", F.lit(0)) for n in ("bought", "left")
        )
        return F.log((converted + _PRIOR_CARTS[key]) / (abandoned + _PRIOR_CARTS[key]))

    return [
        smoothed_log_odds("user_id").alias("user_odds"),
        smoothed_log_odds("product_id").alias("product_odds"),
        F.coalesce(F.log1p("price"), F.lit(0.0)).alias("log_price"),
        F.col("price").isNotNull().cast("double").alias("has_price"),
    ]


def build_labelled_carts(events: DataFrame) -> DataFrame:
    """Return every cart with its features and ``converted`` label, materialized for reuse.

    The features summarise the outcomes of earlier carts for the user and the product. A cart counts
    only from the hour after its deadline, so no feature leaks data from after ``cart_time``.
    """
    carts = materialize(with_conversion_label(get_carts_with_price(events), events))
    enriched = carts.withColumn("hour", slot("cart_time", HOUR))
    for key in USER_PRODUCT_KEY:
        enriched = HotKeys.of(carts, key).join(
            enriched, _records(carts, key), also_on=["hour"]
        )
    return materialize(enriched.select(*CART_KEY, "converted", *feature_columns()))


def _records(carts: DataFrame, key: str) -> DataFrame:
    """Return cumulative converted and abandoned cart counts per key as of the start of each hour."""
    hours = F.array(
        slot("cart_time", HOUR), slot(shift("cart_time", CART_DEADLINE), HOUR) + 1
    )
    is_known = F.col("is_known") == 1
    converted = F.col("converted")
    window = Window.partitionBy(key).orderBy("hour")
    running_totals = (
        F.sum(name).over(window).alias(f"{key}_{name}") for name in ("bought", "left")
    )
    return (
        carts.select(key, "converted", F.posexplode(hours).alias("is_known", "hour"))
        .groupBy(key, "hour")
        .agg(
            F.count_if(is_known & converted).alias("bought"),
            F.count_if(is_known & ~converted).alias("left"),
        )
        .select(key, "hour", *running_totals)
    )


def train(carts: DataFrame, cutoff: Column, model_path: str) -> None:
    """Fit on the labelled carts whose outcome was known before the cutoff, and save the model."""
    examples = carts.filter(shift("cart_time", CART_DEADLINE) < cutoff).select(
        F.col("converted").cast("double").alias("label"), *FEATURES
    )
    # One all-zero example per class acts as a prior, so training also works on a cold start.
    prior = carts.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label"),
        *(F.lit(0.0).alias(name) for name in FEATURES),
    )
    regression = LogisticRegression(regParam=1e-3, family="binomial")
    regression.fit(_with_feature_vector(examples.unionByName(prior))).save(model_path)


def score(carts: DataFrame, model_path: str) -> DataFrame:
    """Score carts with the saved model, replacing their features with a purchase ``probability``."""
    scored = LogisticRegressionModel.load(model_path).transform(
        _with_feature_vector(carts)
    )
    passthrough_cols = [name for name in carts.columns if name not in FEATURES]
    return scored.select(
        *passthrough_cols, vector_to_array("probability")[1].alias("probability")
    )


def _with_feature_vector(carts: DataFrame) -> DataFrame:
    return carts.withColumn("features", array_to_vector(F.array(*FEATURES)))
