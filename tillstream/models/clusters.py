"""Behavioural user segmentation with k-means, as an alternative to rule-based segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.draws import DEFAULT_SEED
from tillstream.functions.events import funnel_counts, all_not_null
from tillstream.storage.scratch import materialize

NUM_CLUSTERS = 5

_COUNT_COLUMNS = ("views", "carts", "purchases")
_CENTROID_SCHEMA = (
    "cluster int, log_views double, log_carts double, log_purchases double"
)


def user_activity(events: DataFrame) -> DataFrame:
    """Count views, carts and purchases for each non-null ``user_id``."""
    return (
        events.filter(all_not_null("user_id")).groupBy("user_id").agg(*funnel_counts())
    )


def fit_centroids(
    activity: DataFrame,
    num_clusters: int = NUM_CLUSTERS,
    num_runs: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit centroids in ``log(1 + count)`` space, numbered from least to most active.

    Many users have identical counts, so training uses the distinct points weighted by user count.
    The run with the lowest training cost is kept.
    """
    distinct = activity.groupBy(*_COUNT_COLUMNS).agg(F.count("*").alias("users"))
    points = materialize(
        distinct.select(F.array(*map(F.log1p, _COUNT_COLUMNS)).alias("point"), "users")
    )
    # With no more points than clusters, each point is its own centroid.
    centroids = [row.point for row in points.take(num_clusters + 1)]
    if len(centroids) > num_clusters:
        vectors = points.withColumn("features", array_to_vector(F.col("point")))
        kmeans = KMeans(
            k=num_clusters, weightCol="users", maxIter=100, tol=5e-3, solver="row"
        )
        models = (kmeans.setSeed(seed + run).fit(vectors) for run in range(num_runs))
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        centroids = [centroid.tolist() for centroid in best_model.clusterCenters()]
    rows = [
        (cluster, *centroid)
        for cluster, centroid in enumerate(sorted(centroids, key=sum))
    ]
    return activity.sparkSession.createDataFrame(rows, _CENTROID_SCHEMA)


def assign_clusters(activity: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the ``cluster`` of the nearest centroid. The few centroids are inlined as literals."""
    distances = [
        F.struct(
            sum(
                (F.log1p(name) - centroid[f"log_{name}"]) ** 2
                for name in _COUNT_COLUMNS
            ).alias("distance"),
            F.lit(centroid.cluster).alias("cluster"),
        )
        for centroid in centroids.collect()
    ]
    nearest = (
        F.array_min(F.array(*distances))["cluster"]
        if distances
        else F.lit(None).cast("int")
    )
    return activity.withColumn("cluster", nearest)
