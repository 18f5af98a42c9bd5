"""User-level plans: lifetime totals, RFM scores, sessions, carts and purchase funnels."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators import buyers, estimates, funnels
from tillstream.operators.counts import event_count
from tillstream.operators.price_drops import find_price_drops
from tillstream.plans import sql
from tillstream.plans.inputs import replay_events
from tillstream.sources.tables import read_events, stream_events
from tillstream.storage.parquet import store
from tillstream.storage.scratch import create_job_dir
from tillstream.streaming import carts, customers


def user_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's lifetime counts, spend and segment after every delivery."""
    job_dir = create_job_dir(spark, "user_totals_upsert")
    replay = replay_events(
        spark, data_dir, "user_id", "event_type", "event_time", "price"
    )
    return replay.run(customers.user_totals_job, job_dir, restart=True).read()


USER_TOTALS_UPSERT_SQL = f"""
SELECT user_id, count(*) AS event_count, count(*) FILTER (event_type = 'view') AS views,
       count(*) FILTER (event_type = 'cart') AS carts,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum({sql.VALID_PRICE}) FILTER (event_type = 'purchase'), 0) AS spend,
       max(event_time) AS last_seen, {sql.SEGMENT} AS segment
FROM shop_events WHERE user_id IS NOT NULL GROUP BY user_id
"""


def buyer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer's recency, frequency and spend (RFM) from 1 to 5 relative to all buyers."""
    return buyers.compute_rfm_scores(read_events(spark, data_dir))


BUYER_VALUE_SCORES_SQL = f"""
WITH buyers AS (
  SELECT user_id, max(event_time) AS last_purchase, count(*) AS purchases,
         coalesce(sum(CASE WHEN price > 0 AND price < 1e9
                           THEN price::VARCHAR::DECIMAL(12, 2) * 100 END), 0)::BIGINT AS spend_cents
  FROM {sql.KNOWN_EVENTS} WHERE event_type = 'purchase' GROUP BY user_id)
SELECT *,
  (1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER ())::INT AS recency_score,
  (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER ())::INT AS frequency_score,
  (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INT AS spend_score
FROM buyers
"""


def user_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all events for a deterministic 10% sample of users and summarise them per user."""
    sample = estimates.sample_users(read_events(spark, data_dir))
    return (
        store(sample, create_job_dir(spark, "user_sample"))
        .groupBy("user_id")
        .agg(
            event_count(),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's closed sessions and their segments, using a 30-minute inactivity gap."""
    job_dir = create_job_dir(spark, "user_sessions")
    return (
        customers.sessions_job(stream_events(spark, data_dir), job_dir).drain().read()
    )


USER_SESSIONS_SQL = f"""
WITH marked AS (
  SELECT *, event_time - INTERVAL 30 MINUTE
            > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS is_new
  FROM {sql.KNOWN_EVENTS}),
numbered AS (
  SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY user_id ORDER BY event_time) AS session_no
  FROM marked)
SELECT user_id, min(event_time) AS session_start,
       max(event_time) + INTERVAL 30 MINUTE AS session_end, count(*) AS event_count,
       {sql.SEGMENT} AS segment
FROM numbered GROUP BY user_id, session_no
HAVING session_end <= (SELECT {sql.watermark()} FROM marked)
"""


def abandoned_cart_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a streaming alert for each cart item not purchased within 30 minutes."""
    job_dir = create_job_dir(spark, "abandoned_cart_alerts")
    job = carts.cart_alerts_job(stream_events(spark, data_dir), job_dir)
    return job.drain().read().drop("batch_id")


ABANDONED_CART_ALERTS_SQL = f"""
WITH kept AS (SELECT * FROM {sql.PRODUCT_EVENTS} WHERE event_type IN ('cart', 'purchase')),
carts AS (
  SELECT DISTINCT user_id, product_id, event_time AS cart_time,
         event_time + INTERVAL 30 MINUTE AS deadline
  FROM kept WHERE event_type = 'cart')
SELECT * FROM carts c
WHERE deadline < (SELECT {sql.watermark()} FROM kept) AND NOT EXISTS (
  SELECT 1 FROM kept p
  WHERE p.user_id = c.user_id AND p.product_id = c.product_id AND event_type = 'purchase'
    AND event_time BETWEEN cart_time AND deadline)
"""


def abandoned_cart_alerts_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return abandoned cart alerts and their alert dates from a daily replay with a restart."""
    replay = replay_events(
        spark, data_dir, "user_id", "product_id", "event_type", "event_time"
    )
    build_job = partial(carts.cart_alerts_job, today=replay.today)
    alerts = replay.run(
        build_job, create_job_dir(spark, "abandoned_cart_alerts_resume"), restart=True
    ).read()
    return alerts.withColumn("alerted_on", F.col("delivery_date")).drop("delivery_date")


ABANDONED_CART_ALERTS_RESUME_SQL = f"""
WITH kept AS (SELECT * FROM {sql.PRODUCT_EVENTS} WHERE event_type IN ('cart', 'purchase')),
{sql.replay_ctes("kept")},
decided AS (
  SELECT user_id, product_id, event_time AS cart_time, event_time + INTERVAL 30 MINUTE AS deadline,
         min(marks.delivery_date) AS alerted_on
  FROM delivered JOIN marks ON watermark_after > event_time + INTERVAL 30 MINUTE
  WHERE event_type = 'cart' AND event_time + INTERVAL 30 MINUTE >= delivered.watermark GROUP BY ALL)
SELECT * FROM decided c WHERE NOT EXISTS (
  SELECT 1 FROM dated p
  WHERE p.user_id = c.user_id AND p.product_id = c.product_id AND event_type = 'purchase'
    AND event_time BETWEEN cart_time AND deadline AND delivery_date <= alerted_on)
"""


def open_cart_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed (inserts, updates and deletes) of open cart items per delivery."""
    columns = ("user_id", "product_id", "event_type", "event_time", "landed_at")
    replay = replay_events(spark, data_dir, *columns)
    job_dir = create_job_dir(spark, "open_cart_changes")
    return replay.run(carts.open_cart_changes_job, job_dir).read().drop("batch_id")


OPEN_CART_CHANGES_SQL = f"""
WITH {sql.replay_ctes()},
items AS (
  SELECT marks.delivery_date, user_id, product_id,
         max(event_time) FILTER (event_type = 'cart') AS carted,
         max(event_time) FILTER (event_type <> 'cart') AS cleared
  FROM marks JOIN dated ON dated.delivery_date <= marks.delivery_date
  WHERE event_type IN ('cart', 'uncart', 'purchase')
    AND user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL),
judged AS (
  SELECT *, if((cleared IS NULL OR carted > cleared)
               AND carted >= to_timestamp(epoch(delivery_date - 2)), carted, NULL) AS cart_time
  FROM items),
compared AS (
  SELECT *, lag(cart_time) OVER (PARTITION BY user_id, product_id ORDER BY delivery_date) AS earlier
  FROM judged)
SELECT delivery_date, user_id, product_id,
       CASE WHEN earlier IS NULL THEN 'insert' WHEN cart_time IS NULL THEN 'delete' ELSE 'update'
       END AS change_type, cart_time
FROM compared WHERE earlier IS DISTINCT FROM cart_time
"""


def price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first price drop for each cart item that has not yet been purchased."""
    return find_price_drops(read_events(spark, data_dir))


PRICE_DROP_ALERTS_SQL = f"""
WITH priced AS (SELECT * FROM shop_events WHERE {sql.VALID_PRICE} IS NOT NULL),
carts AS (
  SELECT user_id, product_id, event_time AS cart_time, min(price) AS cart_price
  FROM priced WHERE event_type = 'cart' AND user_id IS NOT NULL GROUP BY ALL),
drops AS (
  SELECT c.*, min(event_time) AS drop_time, first(price ORDER BY event_time, price) AS drop_price
  FROM carts c JOIN priced p
    ON p.product_id = c.product_id AND event_time > cart_time AND price < cart_price GROUP BY ALL)
SELECT * FROM drops d WHERE NOT EXISTS (
  SELECT 1 FROM shop_events p
  WHERE p.user_id = d.user_id AND p.product_id = d.product_id AND event_type = 'purchase'
    AND event_time BETWEEN cart_time AND drop_time)
"""


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ordered view-cart-purchase funnel and average time to purchase per product."""
    return funnels.ordered_funnel(read_events(spark, data_dir))


ORDERED_FUNNEL_SQL = f"""
WITH steps AS {sql.PRODUCT_EVENTS},
viewed AS (
  SELECT user_id, product_id, min(event_time) AS viewed_at
  FROM steps WHERE event_type = 'view' GROUP BY ALL),
carted AS (
  SELECT user_id, product_id, viewed_at,
         min(event_time) FILTER (event_type = 'cart' AND event_time >= viewed_at) AS carted_at
  FROM viewed JOIN steps USING (user_id, product_id) GROUP BY ALL),
bought AS (
  SELECT user_id, product_id, viewed_at, carted_at,
         min(event_time) FILTER (event_type = 'purchase' AND event_time >= carted_at) AS bought_at
  FROM carted JOIN steps USING (user_id, product_id) GROUP BY ALL)
SELECT product_id, count(*) AS viewers, count(carted_at) AS carters, count(bought_at) AS buyers,
       avg(epoch_us(bought_at) - epoch_us(viewed_at)) / 1e6 AS avg_seconds_to_buy
FROM bought GROUP BY product_id
"""


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the user's product views and last cart add in the prior 24 hours."""
    return funnels.attribute_purchases(read_events(spark, data_dir))


PURCHASE_ATTRIBUTION_SQL = f"""
WITH steps AS {sql.PRODUCT_EVENTS},
purchases AS (
  SELECT DISTINCT user_id, product_id, event_time AS purchase_time
  FROM steps WHERE event_type = 'purchase')
SELECT user_id, product_id, purchase_time, count(*) FILTER (event_type = 'view') AS view_count,
       min(event_time) FILTER (event_type = 'view') AS first_view,
       max(event_time) FILTER (event_type = 'view') AS last_view,
       max(event_time) FILTER (event_type = 'cart') AS last_cart
FROM purchases JOIN steps USING (user_id, product_id)
WHERE event_time BETWEEN purchase_time - INTERVAL 24 HOUR AND purchase_time GROUP BY ALL
"""
