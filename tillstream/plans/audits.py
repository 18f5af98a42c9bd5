"""Data quality audits of recorded events, for issues that row-level validation cannot detect."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import audits
from tillstream.plans import sql
from tillstream.sources.tables import read_events


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids, event types and categories that are spelling variants of a more frequent value."""
    return audits.find_spelling_variants(read_events(spark, data_dir))


def category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories recorded for a product that differ from its most frequent category."""
    return audits.find_category_conflicts(read_events(spark, data_dir))


CATEGORY_CONFLICTS_SQL = """
SELECT product_id, category, count(*) AS events, first(category) OVER ranked AS usual_category,
       first(count(*)) OVER ranked AS usual_events
FROM shop_events WHERE product_id IS NOT NULL AND category IS NOT NULL
GROUP BY product_id, category
WINDOW ranked AS (PARTITION BY product_id ORDER BY count(*) DESC, category)
QUALIFY category <> usual_category
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that differ from their product's median by a factor of ten or more."""
    return audits.find_price_outliers(read_events(spark, data_dir))


PRICE_OUTLIERS_SQL = f"""
WITH priced AS (
  SELECT * FROM shop_events WHERE product_id IS NOT NULL AND ({sql.VALID_PRICE}) IS NOT NULL),
medians AS (
  SELECT product_id,
         quantile_disc(greatest(floor(least(price, 1e9) * 100 + 0.5), 1), 0.5) / 100 AS usual_price
  FROM priced GROUP BY product_id)
SELECT product_id, price, count(*) AS events, min(event_time) AS first_seen,
       max(event_time) AS last_seen, usual_price
FROM priced JOIN medians USING (product_id)
WHERE price >= usual_price * 10 OR price * 10 <= usual_price GROUP BY ALL
"""


def refund_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to prior purchases, flagging those that are unmatched or exceed the price paid."""
    return audits.audit_refunds(read_events(spark, data_dir))


REFUND_AUDIT_SQL = f"""
WITH steps AS (
  SELECT user_id, product_id, event_type, event_time, max({sql.VALID_PRICE}) AS amount
  FROM {sql.PRODUCT_EVENTS} GROUP BY ALL)
SELECT r.user_id, r.product_id, r.event_time AS refund_time, r.amount AS refunded,
       p.event_time AS purchase_time, p.amount AS paid,
       CASE WHEN p.event_time IS NULL THEN 'no purchase'
            WHEN r.amount > p.amount THEN 'above price paid' ELSE 'ok' END AS verdict
FROM (FROM steps WHERE event_type = 'refund') AS r
ASOF LEFT JOIN (FROM steps WHERE event_type = 'purchase') AS p
  ON r.user_id = p.user_id AND r.product_id = p.product_id AND r.event_time >= p.event_time
"""
