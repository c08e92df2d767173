"""Readers for tables stored as ``<name>.parquet`` files or directories in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tagstream.schemas import TABLE_SCHEMAS
from tagstream.session import get_shuffle_partitions

_BYTES_PER_TASK = 512 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's files in place, with no ordering guarantee."""
    reader = spark.readStream.option(
        "maxBytesPerTrigger", _BYTES_PER_TASK * get_shuffle_partitions(spark)
    )
    # The file source accepts directories and globs but not a single file, so use a glob.
    return reader.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{{{name}.parquet}}")
