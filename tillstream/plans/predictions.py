"""Machine learning plans. Predictive models train on earlier days and score the last day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.models import (
    clusters,
    conversion,
    embeddings,
    forecast,
    recommendations,
)
from tillstream.models.holdout import last_day_start
from tillstream.models.neighbours import find_nearest_products
from tillstream.plans.inputs import replay_events
from tillstream.sources.tables import read_events
from tillstream.storage.layouts import ByKeyHash
from tillstream.storage.merge_table import MergeTable
from tillstream.storage.parquet import store
from tillstream.storage.scratch import materialize, create_job_dir
from tillstream.streaming.conversion import online_conversion_job


def cart_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model of 30-minute conversion probability and score the last day's carts."""
    events = read_events(spark, data_dir)
    model_path = create_job_dir(spark, "cart_conversion_model")
    cutoff = last_day_start(events)
    carts = conversion.build_labelled_carts(events)
    conversion.train(carts, cutoff, model_path)
    return conversion.score(carts.filter(F.col("cart_time") >= cutoff), model_path)


def online_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each cart on arrival with an online learning model that persists across a restart."""
    columns = (
        "user_id",
        "product_id",
        "event_type",
        "event_time",
        "price",
        "landed_at",
    )
    job_dir = create_job_dir(spark, "online_conversion_model")
    replay = replay_events(spark, data_dir, *columns)
    return replay.run(online_conversion_job, job_dir, restart=True).read()


def shopper_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five behavioural clusters, save their centroids and assign each user to a cluster."""
    activity = materialize(clusters.user_activity(read_events(spark, data_dir)))
    centroids = store(
        clusters.fit_centroids(activity), create_job_dir(spark, "shopper_clusters")
    )
    return clusters.assign_clusters(activity, centroids)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per user, based on events before the last day.

    The results are stored in a table hash-partitioned by user ID.
    """
    events = read_events(spark, data_dir)
    history = events.filter(F.col("event_time") < last_day_start(events))
    user_recs = recommendations.recommend(
        history, recommendations.fit_neighbours(history)
    )
    job_dir = create_job_dir(spark, "product_recommendations")
    table = MergeTable(spark, job_dir, user_recs.schema, ByKeyHash("user_id"))
    table.replace_partitions(user_recs)
    return table.read()


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last day's hourly views, carts and purchases from earlier days, with actuals."""
    events = read_events(spark, data_dir)
    return forecast.forecast_day(events, last_day_start(events))


def product_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save product embeddings. Products browsed in the same context get similar vectors."""
    vectors = embeddings.fit_embeddings(read_events(spark, data_dir))
    return store(vectors, create_job_dir(spark, "product_vectors"))


def related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's ten nearest neighbours using saved embeddings fit before the last day."""
    events = read_events(spark, data_dir)
    vectors = embeddings.fit_embeddings(
        events.filter(F.col("event_time") < last_day_start(events))
    )
    return find_nearest_products(
        store(vectors, create_job_dir(spark, "related_products"))
    )
