"""Read posts from JSON array or JSON Lines files, and write them as JSON Lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagstream.functions.columns import prevent_pushdown, total
from tagstream.functions.payloads import decode_json, decode_json_array
from tagstream.operators.ordered import with_rank, with_running_aggregate
from tagstream.schemas import POST_SCHEMA, only
from tagstream.session import default_settings
from tagstream.sources import storage
from tagstream.sources.raw_files import find_empty_files, split_json_arrays

BLOCK_BYTES = 8 * 1024 * 1024
BYTES_PER_MB = 1024 * 1024

# By default a task reads only 32 files, however small, which produces many small output files.
_MANY_FILES_PER_TASK = {"spark.sql.files.openCostInBytes": "64k"}


@dataclass(frozen=True)
class LoadedFiles:
    """The result of loading a dataset: its ``posts`` and the ``rejected`` files or lines."""

    posts: DataFrame
    rejected: DataFrame


@dataclass(frozen=True)
class StoredDataset:
    """A JSON Lines dataset: its ``posts`` as read back, and a ``summary`` of its size."""

    posts: DataFrame
    summary: DataFrame


def _with_file_id(files: DataFrame) -> DataFrame:
    numeric_prefix = F.regexp_extract(
        F.substring_index("path", "/", -1), r"\A-?[0-9]+", 0
    )
    return files.withColumn("file_id", numeric_prefix.try_cast("long"))


def _parse_whole_files(files: DataFrame, schema: StructType) -> DataFrame:
    return (
        _with_file_id(files)
        .withColumn("items", prevent_pushdown(decode_json_array("content", schema)))
        .withColumn("is_good", F.col("items").isNotNull())
        .select(
            "file_id",
            "path",
            "is_good",
            F.posexplode_outer("items").alias("item_no", "item"),
        )
    )


def _parse_chunked_files(
    files: DataFrame, schema: StructType, block_bytes: int
) -> DataFrame:
    """Parse like :func:`_parse_whole_files`, but in chunks. Any invalid chunk rejects its file."""
    chunk_items = storage.stage(
        split_json_arrays(files, block_bytes)
        .select("path", "start", decode_json_array("content", schema).alias("items"))
        .withColumn("n", F.array_size("items"))
        .select(
            "path", "start", "n", F.posexplode_outer("items").alias("item_no", "item")
        )
    )
    file_window = Window.partitionBy("path")
    min_items = F.when(F.count("*").over(file_window) > 1, 1).otherwise(0)
    offsets = (
        chunk_items.select("path", "start", "n")
        .distinct()
        .withColumn("is_sound", F.coalesce(F.col("n") >= min_items, F.lit(False)))
        .withColumn("is_good", F.bool_and("is_sound").over(file_window))
        .withColumn(
            "first_item", F.sum("n").over(file_window.orderBy("start")) - F.col("n")
        )
    )
    offsets = storage.stage(_with_file_id(offsets))
    item_no = (F.col("first_item") + F.col("item_no")).alias("item_no")
    valid = chunk_items.join(offsets.filter("is_good"), ["path", "start"])
    invalid = offsets.filter("not is_good and start = 0").select(
        "file_id", "path", "is_good"
    )
    return valid.select(*invalid.columns, item_no, "item").unionByName(
        invalid, allowMissingColumns=True
    )


def _parse_array_files(
    files: DataFrame, schema: StructType, block_bytes: int
) -> DataFrame:
    """Return one row per parsed object, empty array or invalid file, labelled by ``kind``."""
    is_large = F.col("length") > block_bytes
    items = _parse_whole_files(files.filter(~is_large), schema)
    large_files = files.filter(is_large).select("path", "length")
    if not large_files.isEmpty():
        items = items.unionByName(
            _parse_chunked_files(large_files, schema, block_bytes)
        )
    kind = F.when(~F.col("is_good"), "bad_file").when(
        F.col("item_no").isNull(), "empty_file"
    )
    item_no = F.col("item_no").cast("long")
    return items.select(
        "file_id", "path", item_no, "item.*", kind.otherwise("post").alias("kind")
    )


def read_json_arrays(
    spark: SparkSession,
    path: str,
    schema: StructType = POST_SCHEMA,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read JSON arrays from a file, directory or glob pattern, returning one row per object.

    Files that are not a single JSON array of objects are skipped. Each row includes its file's
    ``path``, its array index as ``item_no``, and the file name's numeric prefix, if any, as
    ``file_id``. Files larger than ``block_bytes`` are split across tasks regardless of formatting.
    """
    files = spark.read.format("binaryFile").load(path)
    return (
        _parse_array_files(files, schema, block_bytes)
        .filter(F.col("item_no").isNotNull())
        .drop("kind")
    )


def load_post_folder(spark: SparkSession, path: str, output: str) -> LoadedFiles:
    """Read posts as in :func:`read_json_arrays` and write them to ``output/loaded/kind=post``.

    Paths of files that are not a single JSON array of objects go to ``output/rejected_files``.
    """
    files = spark.read.format("binaryFile").load(path)
    with default_settings(spark, _MANY_FILES_PER_TASK):
        stored = storage.save(
            _parse_array_files(files, POST_SCHEMA, BLOCK_BYTES),
            f"{output}/loaded",
            "kind",
        )
    invalid_files = stored.filter(F.col("kind") == "bad_file").select("path")
    rejected = invalid_files.union(find_empty_files(spark, path))
    return LoadedFiles(
        posts=stored.filter(F.col("kind") == "post").drop("kind"),
        rejected=storage.save(rejected.hint("rebalance"), f"{output}/rejected_files"),
    )


def with_file_order_index(posts: DataFrame) -> DataFrame:
    """Add a zero-based ``index`` to loaded posts, ordered by file id, path and array position.

    Only the files are sorted; a post's index is its file's start index plus its array position.
    """
    sort_cols = ["file_id", "path"]
    post_counts = (
        posts.groupBy(*sort_cols).agg(F.count("*").alias("n")).orderBy(*sort_cols)
    )
    partitioned = storage.stage(post_counts.withColumn("slice", F.spark_partition_id()))
    files = with_running_aggregate(
        partitioned, "end", F.sum, "n", order=sort_cols, slices="slice"
    )
    start_indices = files.select("path", (F.col("end") - F.col("n")).alias("index"))
    return posts.join(storage.stage(start_indices), "path").withColumn(
        "index", F.col("index") + F.col("item_no")
    )


def load_post_lines(spark: SparkSession, path: str, output: str) -> LoadedFiles:
    """Load posts from a JSON Lines dataset, adding an ``index`` ordered by file and line.

    Lines that are neither blank nor a JSON object go to ``output/rejected_lines``.
    """
    lines = spark.read.text(path).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("line"),
        "value",
        prevent_pushdown(decode_json("value", POST_SCHEMA)).alias("post"),
    )
    is_post = F.col("post").isNotNull()
    posts = with_rank(
        lines.filter(is_post).drop("value"), ["file_path", "file_block_start", "line"]
    )
    rejected = lines.filter(~is_post & (F.trim("value") != "")).select(
        "file_path", "value"
    )
    return LoadedFiles(
        posts=posts.select("post.*", (F.col("rank") - 1).alias("index")),
        rejected=storage.save(rejected, f"{output}/rejected_lines"),
    )


def _with_megabytes(summary: DataFrame) -> DataFrame:
    return summary.withColumn("size_mb", F.col("size_bytes") / BYTES_PER_MB)


def summarise_array_files(files: DataFrame) -> DataFrame:
    """Summarise JSON array files in one row: file, invalid file and post counts, and total size."""
    n_posts = F.array_size(decode_json_array("content", only(POST_SCHEMA, "id")))
    file_stats = files.select(
        n_posts.alias("n_posts"), F.octet_length("content").alias("n_bytes")
    )
    summary = file_stats.agg(
        F.count("*").alias("n_files"),
        F.count_if(F.col("n_posts").isNull()).alias("n_bad_files"),
        total("n_posts").alias("n_posts"),
        total("n_bytes").alias("size_bytes"),
    )
    return _with_megabytes(summary)


def summarise_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Summarise a JSON Lines dataset in one row: ``n_posts``, ``size_bytes`` and ``size_mb``."""
    file_stats = (
        spark.read.text(path)
        .groupBy("_metadata.file_path", "_metadata.file_size")
        .count()
    )
    return _with_megabytes(
        file_stats.agg(
            total("count").alias("n_posts"), total("file_size").alias("size_bytes")
        )
    )


def write_json_lines(posts: DataFrame, output: str) -> StoredDataset:
    """Write posts as JSON Lines to ``output/posts``, overwriting any previous output.

    The post count and dataset size are written to ``output/summary``.
    """
    spark = posts.sparkSession
    path = f"{output}/posts"
    storage.safe_overwrite_writer(posts, path).json(path, ignoreNullFields=False)
    return StoredDataset(
        posts=spark.read.schema(posts.schema).json(path),
        summary=storage.save(summarise_json_lines(spark, path), f"{output}/summary"),
    )
