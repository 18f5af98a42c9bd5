"""Streaming jobs for abandoned cart alerts and the table of open cart items."""

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions.times import DAY, WATERMARK_DELAY, shift, slot, slot_start
from tillstream.operators import carts
from tillstream.operators.funnels import CART_DEADLINE, USER_PRODUCT_KEY
from tillstream.storage.batch_log import BatchLog
from tillstream.storage.layouts import ByKeyHash
from tillstream.storage.merge_table import (
    BUCKETS,
    MergeTable,
    upsert_with_aggregation,
    upsert_by_key,
)
from tillstream.storage.scratch import cached
from tillstream.streaming.job import SESSION_WINDOW_SETTINGS, StreamJob, output_path
from tillstream.streaming.outputs import dated_log_job, log_job
from tillstream.streaming.sinks import ForeachBatchSink

_CHANGE_SCHEMA = """delivery_date date, user_id string, product_id string, change_type string,
    cart_time timestamp"""


def cart_alerts_job(
    events: DataFrame,
    home: str,
    deadline: timedelta = CART_DEADLINE,
    delay: timedelta = WATERMARK_DELAY,
    today: Callable[[], date | None] | None = None,
) -> StreamJob:
    """Build a job that writes one alert for each cart item not purchased by the deadline.

    :param today: an optional callback returning the ``delivery_date`` to store with each alert.
    """
    alerts_df = carts.find_abandoned_carts(events, deadline, delay).drop("is_abandoned")
    job = (
        dated_log_job(alerts_df, home, "append", today)
        if today
        else log_job(alerts_df, home)
    )
    return job.with_defaults(SESSION_WINDOW_SETTINGS)


class OpenCarts:
    """Maintains a keyed table of open cart ``items`` and its changelog, ``changes``.

    An item expires once its last add-to-cart is more than ``lifetime`` before the end of the latest
    ingestion date. There is no watermark cutoff for late events. State is retained only for
    ``lifetime``, so the cost of a batch does not grow with the history.
    """

    def __init__(
        self,
        events: DataFrame,
        home: str,
        lifetime: timedelta = carts.CART_LIFETIME,
        buckets: int = BUCKETS,
    ):
        spark = events.sparkSession
        layout = ByKeyHash("user_id")
        updates_df = carts.to_cart_item_updates(events)
        items_df = updates_df.drop("cleared_time")
        self._lifetime = lifetime
        self._marks = MergeTable(
            spark, f"{home}/marks", updates_df.schema, layout, buckets
        )
        self.items = MergeTable(
            spark, f"{home}/items", items_df.schema, layout, buckets
        )
        self.changes = BatchLog(
            spark, output_path(home), StructType.fromDDL(_CHANGE_SCHEMA)
        )
        stream_df = events.select(
            *USER_PRODUCT_KEY, "event_type", "event_time", "landed_at"
        )
        self.job = StreamJob(
            stream_df, ForeachBatchSink(self._apply), home, stored=self.changes.read
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Reuse the logged changes on retry, as they may already be merged into the items table.
        if not self.changes.holds(batch_id):
            with cached(batch_df):
                self._log_changes(batch_df, batch_id)
        upsert = upsert_by_key(
            *USER_PRODUCT_KEY, deletes=F.col("change_type") == "delete"
        )
        self.items.merge(self.changes.read_batch(batch_id), upsert, batch_id)

    def _log_changes(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_batch_day = F.lit(self.changes.notes(batch_id - 1).get("day"))
        (latest_day,) = batch_df.agg(
            F.greatest(slot(F.max("landed_at"), DAY), previous_batch_day)
        ).first()
        delivery_day = F.lit(latest_day).cast("int")
        expiry_cutoff = shift(slot_start(delivery_day + 1, DAY), -self._lifetime)
        aggregate_fn = partial(carts.fold_item_marks, oldest=expiry_cutoff)
        self._marks.merge(
            aggregate_fn(carts.to_cart_item_updates(batch_df)),
            upsert_with_aggregation(aggregate_fn),
            batch_id,
        )
        diff_df = carts.diff_open_items(
            self.items.read(),
            carts.filter_open_items(self._marks.read(), expiry_cutoff),
        )
        changes_df = diff_df.select(
            F.date_from_unix_date(delivery_day).alias("delivery_date"), "*"
        )
        self.changes.write(changes_df, batch_id, notes=lambda: {"day": latest_day})


def open_cart_changes_job(
    events: DataFrame, home: str, buckets: int = BUCKETS
) -> StreamJob:
    """Build a job that tracks open cart items per user and emits inserts, updates and deletes."""
    return OpenCarts(events, home, buckets=buckets).job
