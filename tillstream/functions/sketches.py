"""Mergeable distinct-count sketches of bounded size (HyperLogLog)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: a standard error of 0.8% in at most 16 KB. Small sets use far less memory.
REGISTER_BITS = 14


def distinct_sketch(column: Column | str) -> Column:
    """Aggregate non-null values into a sketch.

    The values are hashed first, because the sketch would skip empty strings.
    """
    return F.hll_sketch_agg(F.xxhash64(column), REGISTER_BITS)


def distinct_estimate(sketch: Column | str) -> Column:
    """Estimate the number of distinct values in a sketch.

    An unmerged sketch's estimate depends on insertion order. A self-union switches to an estimator
    based only on the registers, which is unaffected by duplicates or input order.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
