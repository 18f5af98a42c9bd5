"""Shop event schema.

Producers write JSON objects with a ``timestamp`` field. The library renames it to ``event_time``
to distinguish it from ``landed_at``, the ingestion time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VIEW = "view"
CART = "cart"
PURCHASE = "purchase"
UNCART = "uncart"
REFUND = "refund"
FUNNEL_TYPES = (VIEW, CART, PURCHASE)

# JSON event fields and their data types. All fields are nullable and there is no event ID.
JSON_FIELDS = {
    "user_id": "string",
    "event_type": "string",
    "timestamp": "timestamp",
    "product_id": "string",
    "category": "string",
    "price": "double",
}
JSON_SCHEMA = ", ".join(
    f"`{name}` {data_type}" for name, data_type in JSON_FIELDS.items()
)

EVENT_COLUMNS = (
    "user_id",
    "event_type",
    "event_time",
    "product_id",
    "category",
    "price",
)


def from_json_names(events: DataFrame) -> DataFrame:
    """Rename parsed JSON fields to the library's column names."""
    return events.withColumnRenamed("timestamp", "event_time")


def to_json_names(events: DataFrame) -> DataFrame:
    """Rename event columns to the JSON field names used by producers."""
    return events.withColumnRenamed("event_time", "timestamp")


def from_activity_log(activity_log: DataFrame) -> DataFrame:
    """Convert a site activity log (``ts``, numeric ``user_id``, ``event_type``) to shop events.

    The log records add-to-cart events as ``click``, and its timestamps have no time zone.
    """
    event_type = F.col("event_type")
    return activity_log.select(
        F.concat(F.lit("u"), F.col("user_id").cast("string")).alias("user_id"),
        F.when(event_type == "click", CART).otherwise(event_type).alias("event_type"),
        F.col("ts").cast("timestamp_ntz").alias("event_time"),
    )
