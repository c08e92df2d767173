"""Shared scratch space, and file system operations that Spark's readers do not provide.

Intermediate results are stored under ``spark.checkpoint.dir``, which every executor can access,
so they survive executor loss.
"""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagstream.session import is_local

# Each process writes all its scratch data under a single directory.
_RUN_ID = f"tagstream-{uuid.uuid4().hex}"
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="tagstream-")
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique directory path in the shared scratch space."""
    return f"{_scratch_root(spark)}/{_RUN_ID}/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and truncate its lineage, preserving its partitions and their order."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_scratch_root(spark))
    return df.checkpoint()


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer for ``path`` that only overwrites data written by this library.

    The first write creates a marker next to the directory, shared by sibling partitions such as
    ``epoch=n``. Raises ``FileExistsError`` if the directory exists without that marker.
    """
    spark = df.sparkSession
    parent, _, name = path.rpartition("/")
    marker_path = f"{parent}/_tagstream_{name.partition('=')[0]}"
    if not exists(spark, marker_path):
        if exists(spark, path):
            raise FileExistsError(
                f"{path} was not written by tagstream and will not be replaced"
            )
        make_folder(spark, marker_path)
    return df.write.mode("overwrite").options(**_WRITE_OPTIONS)


def save(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as a Parquet table, overwriting any previous attempt, and read it back."""
    safe_overwrite_writer(df, path).parquet(
        path, partitionBy=list(partition_by) or None
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to a scratch table so later joins are planned using its actual size."""
    path = new_scratch_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_measured(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`stage` and collect aggregate metrics over all rows in the same pass."""
    observation = Observation()
    staged = stage(
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return staged, observation.get


def stage_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Run :func:`stage` and also return the row count."""
    staged, metrics = stage_measured(df, n_rows=F.count("*"))
    return staged, metrics["n_rows"]


def create_single_row_df(
    spark: SparkSession, **values: Column | float | bool
) -> DataFrame:
    """Create a single-row DataFrame from the given values, casting Python integers to long."""
    columns = (
        (F.lit(value).cast("long") if type(value) is int else F.lit(value)).alias(name)
        for name, value in values.items()
    )
    return spark.range(1, numPartitions=1).select(*columns)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in fields)
    )


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if ``path`` does not exist."""
    if not exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with the scheme of the file system that Spark resolves it to."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{path}/_SUCCESS")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of the files and directories that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        entry.getPath().getName() for entry in file_system.globStatus(hadoop_path) or ()
    ]


def latest_complete_partition(spark: SparkSession, path: str, key: str) -> int | None:
    """Return the highest ``n`` for which ``path/key=n`` is fully written, or ``None``."""
    names = glob_names(spark, f"{path}/{key}=*")
    partition_values = sorted(
        (int(name.partition("=")[2]) for name in names), reverse=True
    )
    return next(
        (n for n in partition_values if is_complete(spark, f"{path}/{key}={n}")), None
    )
