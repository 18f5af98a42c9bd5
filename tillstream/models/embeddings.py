"""Product embeddings learned from consecutive product views.

Skip-gram models implicitly factorise an item co-occurrence matrix (Levy and Goldberg, 2014). Here
that matrix is factorised directly with alternating least squares (ALS). Unlike Spark's Word2Vec,
which holds all vectors in one process, this keeps them distributed across the cluster.
"""

import math

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.draws import DEFAULT_SEED
from tillstream.operators.funnels import filter_product_events
from tillstream.operators.journeys import compute_product_affinity
from tillstream.operators.ordering import with_preceding_sum
from tillstream.operators.skew import HotKeys
from tillstream.schema import VIEW
from tillstream.storage.scratch import materialize

DIMENSIONS = 32

# Dense ids are assigned in 2^12 blocks, keyed by the leading bits of the product id's hash.
_BLOCK_BITS = 12

_PRODUCTS_PER_BLOCK = 400_000
_FEWEST_BLOCKS, _MOST_BLOCKS = 4, 500


def num_factor_blocks(num_products: int) -> int:
    """Return the number of ALS blocks for each side of the matrix.

    Every task holds a buffer per pair of blocks, so the count scales with catalogue size and stays
    far below a large cluster's shuffle partition count. Each iteration also sends a product's vector
    to every block containing one of its neighbours, so blocks are as large as comfortably fits in a
    task.
    """
    return min(
        max(math.ceil(num_products / _PRODUCTS_PER_BLOCK), _FEWEST_BLOCKS), _MOST_BLOCKS
    )


def fit_embeddings(
    events: DataFrame,
    dimensions: int = DIMENSIONS,
    max_iter: int = 8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a unit-length ``vector`` for each product viewed directly before or after another.

    ``neighbours`` is the number of co-occurring products that the vector was learned from.
    """
    affinity = materialize(
        compute_product_affinity(filter_product_events(events, VIEW))
    )
    products = _with_dense_ids(
        affinity.groupBy("product_id").agg(F.count("*").alias("neighbours"))
    )
    num_products = products.count()
    if num_products == 0:
        null_vector = F.lit(None).cast("array<double>").alias("vector")
        return products.select("product_id", "neighbours", null_vector)
    ratings = affinity
    for join_key, index_col in (("product_id", "row"), ("other_id", "column")):
        id_lookup = products.select("product_id", "id").toDF(join_key, index_col)
        ratings = HotKeys.of(affinity, join_key).join(ratings, id_lookup)
    num_blocks = num_factor_blocks(num_products)
    model = ALS(
        userCol="row",
        itemCol="column",
        ratingCol="users",
        implicitPrefs=True,
        rank=dimensions,
        maxIter=max_iter,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=seed,
    ).fit(ratings)
    factors = model.userFactors.select("id", F.col("features").cast("array<double>"))
    unit_vector = F.transform(
        "features", lambda x: F.coalesce(F.try_divide(x, "length"), F.lit(0.0))
    )
    return (
        products.join(factors, "id")
        .withColumn("length", F.sqrt(dot(F.col("features"), F.col("features"))))
        .select("product_id", "neighbours", unit_vector.alias("vector"))
    )


def related_products(vectors: DataFrame, product_id: str, count: int = 10) -> DataFrame:
    """Return the ``count`` products most similar to ``product_id``, by cosine ``similarity``."""
    query = vectors.filter(F.col("product_id") == product_id).select("vector").first()
    if query is None:
        raise KeyError(product_id)
    return (
        vectors.filter(F.col("product_id") != product_id)
        .select(
            "product_id", dot(F.col("vector"), F.lit(query.vector)).alias("similarity")
        )
        .orderBy(F.desc("similarity"), "product_id")
        .limit(count)
    )


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two array columns."""
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _with_dense_ids(products: DataFrame) -> DataFrame:
    """Add the dense integer ``id`` needed for ALS, assigned in ``product_id`` hash order."""
    hashed = products.withColumns({"hash": F.xxhash64("product_id"), "one": F.lit(1)})
    block = F.shiftright("hash", 64 - _BLOCK_BITS)
    indexed = with_preceding_sum(hashed, [], "hash", block, "one", "id")
    return materialize(indexed.select(*products.columns, F.col("id").cast("int")))
