"""Product analytics plans: attributes, sales, trends, co-purchases and browsing journeys."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import audiences, co_purchases, journeys
from tillstream.operators.baskets import Baskets
from tillstream.plans import sql
from tillstream.plans.inputs import replay_events
from tillstream.sources.tables import read_events, stream_events
from tillstream.storage.scratch import create_job_dir
from tillstream.streaming import products

_BASKETS = f"""
members AS (
  SELECT DISTINCT dense_rank() OVER (ORDER BY user_id, {sql.bucket()}) AS basket, product_id
  FROM {sql.PRODUCT_EVENTS} WHERE event_type = 'purchase'),
sized AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS size FROM members),
pairs AS (
  SELECT a.product_id, b.product_id AS other_id, a.size, b.size AS other_size, count(*) AS baskets
  FROM sized a JOIN sized b ON a.basket = b.basket AND a.product_id <> b.product_id
  GROUP BY ALL HAVING count(*) >= 2)"""


def product_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each product's latest price and category as deliveries arrive."""
    job_dir = create_job_dir(spark, "product_latest_upsert")
    replay = replay_events(
        spark, data_dir, "product_id", "event_time", "category", "price"
    )
    return replay.run(products.product_facts_job, job_dir).read().drop("category_time")


PRODUCT_LATEST_UPSERT_SQL = f"""
SELECT product_id,
       last(price ORDER BY event_time, price) FILTER ({sql.VALID_PRICE} IS NOT NULL) AS price,
       max(event_time) FILTER ({sql.VALID_PRICE} IS NOT NULL) AS price_time,
       last(category ORDER BY event_time, category) FILTER (category IS NOT NULL) AS category,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM shop_events WHERE product_id IS NOT NULL AND event_time IS NOT NULL GROUP BY product_id
"""


def category_window_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streaming purchases and revenue by category and 5-minute window."""
    job_dir = create_job_dir(spark, "category_window_revenue")
    return (
        products.category_revenue_job(stream_events(spark, data_dir), job_dir)
        .drain()
        .read()
    )


CATEGORY_WINDOW_REVENUE_SQL = f"""
SELECT window_start, window_end, category, count(*) AS purchases,
       count({sql.VALID_PRICE}) AS priced, coalesce(sum({sql.VALID_PRICE}), 0) AS revenue,
       avg({sql.VALID_PRICE}) AS avg_price
FROM {sql.tumbling_window_sql("shop_events")} WHERE event_type = 'purchase' GROUP BY ALL
"""


def approx_purchase_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running estimates of the purchase price distribution for each category."""
    job_dir = create_job_dir(spark, "approx_purchase_prices")
    return (
        products.purchase_prices_job(stream_events(spark, data_dir), job_dir)
        .drain()
        .read()
    )


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed products in each 5-minute window, with a 1-minute slide."""
    job_dir = create_job_dir(spark, "trending_products")
    return products.trending_job(stream_events(spark, data_dir), job_dir).drain().read()


TRENDING_PRODUCTS_SQL = f"""
SELECT window_start, window_end,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_id))::INT
         AS place,
       product_id, count(*) AS views
FROM {sql.sliding_window_sql("shop_events")} WHERE event_type = 'view' AND product_id IS NOT NULL
GROUP BY window_start, window_end, product_id QUALIFY place <= 5
"""


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-purchased products for each product, with confidence and lift."""
    return co_purchases.top_partners(Baskets.of_events(read_events(spark, data_dir)))


BOUGHT_TOGETHER_SQL = f"""
WITH {_BASKETS}
SELECT product_id,
       (row_number() OVER (PARTITION BY product_id ORDER BY baskets DESC, other_id))::INT AS place,
       other_id, baskets, baskets / size AS confidence,
       confidence / (other_size / (SELECT max(basket) FROM members)) AS lift
FROM pairs QUALIFY place <= 5
"""


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine purchase baskets for frequent itemsets of two or more products."""
    return co_purchases.frequent_sets(Baskets.of_events(read_events(spark, data_dir)))


FREQUENT_BASKETS_SQL = f"""
WITH RECURSIVE {_BASKETS},
held AS (
  SELECT basket, [product_id] AS items FROM members
  UNION ALL
  SELECT basket, list_append(items, product_id)
  FROM held JOIN members USING (basket) WHERE product_id > items[-1]
  QUALIFY count(*) OVER (PARTITION BY items, product_id)
          >= (SELECT greatest(3, max(basket) / 10000) FROM members))
SELECT array_to_string([replace(replace(id, '\\', '\\\\'), ',', '\\,') FOR id IN items], ',')
         AS products,
       len(items)::INT AS set_size, count(*) AS baskets
FROM held WHERE len(items) >= 2 GROUP BY items
"""


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components of the co-purchase graph."""
    return co_purchases.linked_groups(Baskets.of_events(read_events(spark, data_dir)))


PRODUCT_GROUPS_SQL = f"""
WITH RECURSIVE {_BASKETS},
reached AS (
  SELECT product_id, product_id AS via FROM members
  UNION
  SELECT reached.product_id, other_id FROM reached JOIN pairs ON pairs.product_id = via
  WHERE 20 * baskets >= greatest(size, other_size))
SELECT product_id, min(via) AS group_id, count(*) AS group_size FROM reached GROUP BY product_id
"""


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs whose audiences have a Jaccard similarity of at least 0.3."""
    return audiences.find_similar_audiences(read_events(spark, data_dir))


SIMILAR_PRODUCTS_SQL = """
WITH viewers AS (
  SELECT product_id, user_id, count(*) OVER (PARTITION BY product_id) AS size FROM shop_events
  WHERE event_type = 'view' AND user_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY product_id, user_id QUALIFY size >= 5)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_users,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM viewers a JOIN viewers b ON a.user_id = b.user_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.size, b.size
HAVING 10 * count(*) >= 3 * (a.size + b.size - count(*))
"""


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over users' transitions between product views."""
    return journeys.compute_product_pagerank(read_events(spark, data_dir))


def purchase_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a journey reaches a purchase from a product's view or cart."""
    return journeys.compute_purchase_probability(read_events(spark, data_dir))
