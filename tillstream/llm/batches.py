"""Run small Python functions as Arrow UDFs inside Spark tasks."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillstream.llm.columns import text_or_empty


def apply_text_udf(func: Callable[[bytes], Any], return_type: str) -> Column:
    """Apply ``func`` to the UTF-8 bytes of each document's text, treating null as empty."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], arrow_type)

    return process_batch(text_or_empty().cast("binary"))
