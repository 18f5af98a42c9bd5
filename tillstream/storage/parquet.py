"""Small helpers for writing Parquet tables and reading them back."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillstream.storage.paths import StoragePath


def store(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a new Parquet table and read it back. The path must not already exist."""
    df.write.parquet(path, partitionBy=partition_by)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    # Restore the column order, since Spark puts the partition column last on read.
    return stored_df.select(*df.columns) if partition_by else stored_df


def read_folders(
    spark: SparkSession,
    base_path: StoragePath,
    folders: Collection[str],
    schema: StructType,
) -> DataFrame:
    """Read the given ``name=value`` directories. The schema may include partition columns."""
    if not folders:
        return empty_dataframe(spark, schema)
    reader = spark.read.schema(schema).option("basePath", str(base_path))
    return reader.parquet(*(str(base_path / folder) for folder in folders)).select(
        *schema.names
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    columns = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*columns).filter(F.lit(False))


def strip_watermark_metadata(schema: StructType) -> StructType:
    """Return the schema without column metadata, where streaming queries record watermarks."""
    return StructType([StructField(field.name, field.dataType) for field in schema])
