"""Shared classifier training utilities: fold assignment, bounded sampling and lasso fitting."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.columns import text_or_empty
from tillstream.operators.skew import BROADCAST_ROWS
from tillstream.storage.scratch import cached, materialize

# Maximum number of labelled documents used to fit a classifier.
MAX_EXAMPLES = 20_000


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether ``doc_id`` is in a fold, by the CRC-32 of its string form. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return ``(doc_id, text, label)`` for the ``max_examples`` labelled ids that hash lowest.

    Only labels of 0 or 1 with a non-null id are used. Duplicate ids resolve to the maximum label
    and the lexicographically smallest text.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).cast("int").isin(0, 1)
    )
    valid_labels = materialize(
        valid_labels.groupBy("doc_id").agg(
            F.max(label_col).cast("double").alias("label")
        )
    )
    # Pre-filter by hash with a generous margin, so the exact top-N has few rows to sort.
    hash_fraction = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = valid_labels.filter(
        hash_fraction * valid_labels.count() <= 2 * max_examples + 100
    )
    sampled = candidates.orderBy(hash_fraction, "doc_id").limit(max_examples)
    if max_examples <= BROADCAST_ROWS:
        sampled = F.broadcast(sampled)
    texts = documents.select("doc_id", text_or_empty().alias("text")).join(
        sampled, "doc_id"
    )
    return materialize(
        texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )


def fit_lasso(
    examples: DataFrame, num_features: int, penalty: float
) -> tuple[float, list[float]]:
    """Fit an L1-regularised logistic regression for ``label`` and return its intercept and weights.

    ``features`` is an array of ``num_features`` numbers. ``penalty`` is the L1 strength relative to
    the log loss summed over all examples. If there are no features or either class is missing, the
    weights are zero and the intercept is the smoothed log-odds of label 1.
    """
    # The sample is bounded and duplicates collapse into one weighted row, so one partition is
    # enough. Sorting makes the fit deterministic.
    weighted = materialize(examples.groupBy("features", "label").count())
    weighted = weighted.coalesce(1).sortWithinPartitions("label", "features")
    with cached(
        weighted.withColumn("features", array_to_vector("features"))
    ) as vectors:
        counts = dict(vectors.groupBy("label").sum("count").collect())
        if len(counts) < 2 or not num_features:
            return (
                math.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1)),
                [0.0] * num_features,
            )
        lasso = LogisticRegression(
            weightCol="count",
            regParam=penalty / sum(counts.values()),
            elasticNetParam=1.0,
            standardization=False,
        )
        model = lasso.fit(vectors)
    return model.intercept, model.coefficients.toArray().tolist()
