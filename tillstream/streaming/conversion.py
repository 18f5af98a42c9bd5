"""Streaming cart conversion scoring, with a model trained online on cart outcomes."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions.events import all_not_null, valid_price
from tillstream.models.conversion import FEATURES, feature_columns
from tillstream.models.online_logistic import OnlineLogistic
from tillstream.operators.carts import find_abandoned_carts
from tillstream.operators.feed_health import with_clock_fault
from tillstream.operators.funnels import (
    CART_KEY,
    USER_PRODUCT_KEY,
    filter_product_events,
)
from tillstream.operators.skew import HotKeys
from tillstream.operators.stragglers import Stragglers
from tillstream.schema import CART
from tillstream.storage.batch_log import BatchLog
from tillstream.storage.layouts import ByDate, ByKeyHash
from tillstream.storage.merge_table import BUCKETS, MergeTable, upsert_with_aggregation
from tillstream.storage.scratch import cached
from tillstream.streaming.job import SESSION_WINDOW_SETTINGS, StreamJob, output_path
from tillstream.streaming.sinks import ForeachBatchSink

_CART = "user_id string, product_id string, cart_time timestamp"
_FEATURES = ", ".join(f"{name} double" for name in FEATURES)
_SCORE_SCHEMA = f"{_CART}, {_FEATURES}, probability double, trained_on bigint"
_OUTCOME_SCHEMA = f"{_CART}, converted boolean"
_RECORD_SCHEMA = "kind string, id string, bought bigint, left bigint"

# Score directories below this size are compacted when new scores are appended.
_FEW_SCORES_BYTES = 2 * 2**20


class OnlineConversion:
    """A job that scores each cart once on arrival and trains on it when its outcome is known.

    Each batch is scored before it is used for training, which prevents label leakage. Pending carts
    are held in Spark's state store. The model and the outcome counts per user and product are
    persisted by batch ID under ``home``, so a restarted job resumes from them.

    Future-dated events are still scored, but do not affect outcomes or advance the watermark.
    """

    def __init__(self, events: DataFrame, home: str, buckets: int = BUCKETS):
        spark = events.sparkSession
        score_schema, outcome_schema, counts_schema = map(
            StructType.fromDDL, (_SCORE_SCHEMA, _OUTCOME_SCHEMA, _RECORD_SCHEMA)
        )
        self._scores = MergeTable(
            spark,
            output_path(home),
            score_schema,
            ByDate("cart_time"),
            small_bytes=_FEW_SCORES_BYTES,
        )
        self._outcomes = BatchLog(spark, f"{home}/outcomes", outcome_schema)
        self._records = MergeTable(
            spark, f"{home}/records", counts_schema, ByKeyHash("id"), buckets
        )
        new_carts_df = filter_product_events(events, CART).select(
            *USER_PRODUCT_KEY,
            F.col("event_time").alias("cart_time"),
            valid_price().alias("price"),
        )
        valid_events_df = with_clock_fault(events).filter(~all_not_null("reason"))
        labeled_carts_df = find_abandoned_carts(valid_events_df, list_all=True).drop(
            "deadline"
        )
        stream_df = new_carts_df.unionByName(labeled_carts_df, allowMissingColumns=True)
        self.job = StreamJob(
            stream_df,
            ForeachBatchSink(self._handle),
            home,
            "append",
            self.read,
            SESSION_WINDOW_SETTINGS,
        )

    def read(self) -> DataFrame:
        """Read scored carts, with the model's training example count at scoring as ``trained_on``.

        ``converted`` is null while the outcome is pending. It stays null if ``is_missed`` is true:
        later carts were labeled but this one was not, because of late arrival or clock skew.
        """
        outcomes_df = self._outcomes.read().drop("batch_id")
        scores_df = self._scores.read().select(*CART_KEY, "probability", "trained_on")
        is_outcome_due = (
            F.col("cart_time") <= outcomes_df.agg(F.max("cart_time")).scalar()
        )
        is_missed = F.coalesce(
            is_outcome_due & F.col("converted").isNull(), F.lit(False)
        )
        return scores_df.join(outcomes_df, list(CART_KEY), "left").withColumn(
            "is_missed", is_missed
        )

    def model_after(self, batch_id: int | None = None) -> OnlineLogistic:
        """Load the model saved with a batch (the latest by default), or an untrained model."""
        model_params = self._outcomes.notes(batch_id)
        return (
            OnlineLogistic(**model_params)
            if model_params
            else OnlineLogistic.untrained(FEATURES)
        )

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        model, is_labeled = self.model_after(batch_id - 1), all_not_null("is_abandoned")
        with cached(batch_df):
            new_count, labeled_count = batch_df.agg(
                F.count_if(~is_labeled), F.count_if(is_labeled)
            ).first()
            if new_count:
                self._scores.append(
                    self._score(batch_df.filter(~is_labeled), model), batch_id
                )
            converted = (~F.max("is_abandoned")).alias("converted")
            outcomes_df = batch_df.filter(is_labeled).groupBy(*CART_KEY).agg(converted)
            if labeled_count:
                scores_df = self._scores_near(batch_df.filter(is_labeled))
                model = self._learn(outcomes_df, scores_df, model, batch_id)
            self._outcomes.write(outcomes_df, batch_id, notes=lambda: asdict(model))

    def _score(self, new_carts_df: DataFrame, model: OnlineLogistic) -> DataFrame:
        carts_df = new_carts_df.groupBy(*CART_KEY).agg(F.max("price").alias("price"))
        carts_df = carts_df.join(
            self._scores_near(new_carts_df), list(CART_KEY), "left_anti"
        )
        counts_df = self._records.read_around(
            new_carts_df.select(F.explode(F.array(*USER_PRODUCT_KEY)).alias("id"))
        )
        for key in USER_PRODUCT_KEY:
            key_counts_df = counts_df.filter(F.col("kind") == key).select(
                "id", "bought", "left"
            )
            key_counts_df = key_counts_df.toDF(key, f"{key}_bought", f"{key}_left")
            carts_df = HotKeys.of(new_carts_df, key).join(
                carts_df, key_counts_df, "left"
            )
        return carts_df.select(*CART_KEY, *feature_columns()).withColumns(
            {
                "probability": model.probability(),
                "trained_on": F.lit(model.examples).cast("long"),
            }
        )

    def _scores_near(self, carts: DataFrame) -> DataFrame:
        """Read the stored scores for ``carts``. Pruning is best-effort, so others may be included."""
        stragglers = Stragglers.of(carts, "cart_time", *CART_KEY)
        return stragglers.narrow(self._scores.read_around(carts), "cart_time")

    def _learn(
        self,
        outcomes_df: DataFrame,
        scores_df: DataFrame,
        model: OnlineLogistic,
        batch_id: int,
    ) -> OnlineLogistic:
        self._records.merge(
            _to_outcome_counts(outcomes_df),
            upsert_with_aggregation(_aggregate_outcome_counts),
            batch_id,
        )
        with cached(outcomes_df.join(scores_df, list(CART_KEY))) as training_df:
            return model.learn(training_df, "converted")


def online_conversion_job(
    events: DataFrame, home: str, buckets: int = BUCKETS
) -> StreamJob:
    """Build a job that scores new carts and incrementally trains the model on their outcomes."""
    return OnlineConversion(events, home, buckets).job


def _to_outcome_counts(outcomes_df: DataFrame) -> DataFrame:
    entity_ids = F.create_map(
        *(col for key in USER_PRODUCT_KEY for col in (F.lit(key), F.col(key)))
    )
    converted = F.col("converted").cast("long")
    count_cols = [converted.alias("bought"), (1 - converted).alias("left")]
    return _aggregate_outcome_counts(
        outcomes_df.select(F.explode(entity_ids).alias("kind", "id"), *count_cols)
    )


def _aggregate_outcome_counts(records: DataFrame) -> DataFrame:
    return records.groupBy("kind", "id").agg(
        *(F.sum(name).alias(name) for name in ("bought", "left"))
    )
