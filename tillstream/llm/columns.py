"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key(text_hash: Column | None = None) -> Column:
    """Build a document key that tolerates null or duplicate IDs. Keys sort by ID, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id").alias("doc_id"),
        (F.xxhash64(text_or_empty()) if text_hash is None else text_hash).alias(
            "text_hash"
        ),
    )


def key_to_string(key: Column) -> Column:
    """Cast a key to string. A join would cast a struct key and reshuffle data partitioned by it."""
    return key.cast("string")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deterministically keep one row per ``key``, assuming rows with the same key share their text.

    Spark applies the window group limit in each task before the shuffle, so duplicates are cheap.
    """
    rank_col = unique_column_name(df, "place")
    tiebreaker = F.to_json(F.struct(df.colRegex("`(?!text$).*`")))
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(tiebreaker))
    return (
        df.withColumn(rank_col, row_number).filter(F.col(rank_col) == 1).drop(rank_col)
    )


def once(value: Column) -> Column:
    """Prevent the optimizer from inlining and re-evaluating ``value`` in filters and lambdas."""
    return F.explode(F.array(value))


def with_derived_columns(
    df: DataFrame, value: Column, derive: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Evaluate an expensive ``value`` once per row and add the columns derived from it.

    Derived columns replace input columns of the same name. All other columns pass through.
    """
    tmp_col = unique_column_name(df, "_value")
    return (
        df.withColumn(tmp_col, once(value))
        .withColumns(dict(derive(F.col(tmp_col))))
        .drop(tmp_col)
    )


def constant(value: dict | list, data_type: str) -> Column:
    """Embed a nested Python value in the query plan as a single literal."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Pass ``value`` to ``body``, evaluating it once regardless of how often it is referenced."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def positions_where(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the zero-based indices of the elements that satisfy ``predicate``."""
    return F.array_compact(
        F.transform(values, lambda value, i: F.when(predicate(value), i))
    )


def slice_array(values: Column, start: Column, end: Column) -> Column:
    """Return the elements in ``[start, end)``, in time proportional to the slice length.

    Indices are zero-based, and out-of-bounds indices are skipped.
    """
    indices = F.when(start < end, F.sequence(start, end - 1)).otherwise(
        F.array().cast("array<int>")
    )
    return F.array_compact(F.transform(indices, lambda i: F.get(values, i)))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative ``combine`` function.

    Each pass doubles the stride. Appending to a growing array would take quadratic time.
    """

    def scan_step(totals: Column, stride: Column) -> Column:
        def combine_at(total: Column, i: Column) -> Column:
            return F.when(
                i >= stride, combine(F.get(totals, i - stride), total)
            ).otherwise(total)

        return F.transform(totals, combine_at)

    def scan(array: Column) -> Column:
        passes = F.sequence(F.lit(0), F.floor(F.log2(F.size(array) + 1)))
        return F.aggregate(
            F.transform(passes, lambda n: F.pow(2, n).cast("int")), array, scan_step
        )

    return let(values, scan)


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def to_hex(value: Column) -> Column:
    """Format a 64-bit long as 16 lowercase hexadecimal digits."""
    return F.format_string("%016x", value)
