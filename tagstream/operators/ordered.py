"""Rankings and running aggregates that avoid moving a whole table or hot key to one partition."""

from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstream.functions.columns import ColumnOrName, as_column
from tagstream.session import get_shuffle_partitions
from tagstream.sources.storage import checkpoint

# ``monotonically_increasing_id`` uses this many low bits for the row, the rest for the partition.
ROW_BITS = 33

_BUCKETS_PER_TASK = 16
_MAX_BUCKETS = 20_000
_BUCKET_BITS = 16
_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


def top_k(
    df: DataFrame, within: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their ``rank``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` Spark also applies the limit
    before the shuffle, so a hot key shuffles at most ``k`` rows per task.
    """
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    )
    return ranked.filter(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("long")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row in ``order``."""
    return top_k(df, keys, order, 1).drop("rank")


def with_rank(
    df: DataFrame, order: Sequence[ColumnOrName], name: str = "rank"
) -> DataFrame:
    """Add a global row number in ``order``, starting at 1.

    The rows are range-partitioned and sorted once. A row's rank is its position in its partition
    plus the row count of all preceding partitions.
    """
    indexed = checkpoint(
        df.orderBy(*order).withColumn(name, F.monotonically_increasing_id())
    )
    if indexed.rdd.getNumPartitions() <= 1:
        return indexed.withColumn(name, F.col(name) + 1)
    indexed = indexed.withColumn("_part", F.shiftright(name, ROW_BITS))
    running_count = F.sum(F.count("*")).over(Window.orderBy("_part"))
    partition_offsets = indexed.groupBy("_part").agg(
        (running_count - F.max(name)).alias("_shift")
    )
    return indexed.join(F.broadcast(partition_offsets), "_part").select(
        *df.columns, (F.col(name) + F.col("_shift")).alias(name)
    )


def with_running_aggregate(
    df: DataFrame,
    name: str,
    fold: Callable[[str], Column],
    value: ColumnOrName,
    *,
    order: Sequence[ColumnOrName],
    slices: ColumnOrName,
    within: Sequence[str] = (),
    include_current: bool = True,
    overall: str | None = None,
) -> DataFrame:
    """Add a running aggregate of ``value`` within each group.

    ``fold`` is ``F.sum``, ``F.max`` or ``F.min``. ``slices`` splits each group into buckets and
    must be non-decreasing in ``order``. Each bucket is a separate window partition, seeded with
    one row holding the aggregate of all preceding buckets. The result is null until the first
    non-null value. ``overall`` optionally names a column for the aggregate of the whole group.
    """
    bucket_keys = [*within, "_slice"]
    bucketed = df.withColumns(
        {
            "_slice": as_column(slices),
            "_value": as_column(value),
            "_is_row": F.lit(True),
        }
    )
    agg_expr = fold("_value")
    group_window = Window.partitionBy(*within).orderBy("_slice")
    seeds = (
        bucketed.groupBy(*bucket_keys)
        .agg(agg_expr.alias("_value"))
        .select(
            *bucket_keys,
            agg_expr.over(group_window.rowsBetween(_FIRST, -1)).alias("_value"),
            agg_expr.over(group_window.rowsBetween(_FIRST, _LAST)).alias("_overall"),
            F.lit(False).alias("_is_row"),
        )
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy("_is_row", *order)
    running_window = bucket_window.rowsBetween(_FIRST, 0 if include_current else -1)
    new_cols = {name: agg_expr.over(running_window)}
    if overall:
        new_cols[overall] = F.first("_overall").over(running_window)
    return (
        bucketed.unionByName(seeds, allowMissingColumns=True)
        .withColumns(new_cols)
        .filter("_is_row")
        .drop("_slice", "_value", "_overall", "_is_row")
    )


def fixed_width_bucket(key: ColumnOrName) -> Column:
    """Bucket integers into ranges of 65,536. Intended for unique, fairly dense keys."""
    return F.shiftright(key, _BUCKET_BITS)


def with_quantile_buckets(df: DataFrame, key: str, name: str = "slice") -> DataFrame:
    """Add buckets of roughly equal row count, for any distribution of non-null numeric ``key``."""
    n_buckets = min(
        _BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession), _MAX_BUCKETS
    )
    bounds = df.approxQuantile(
        key, [i / n_buckets for i in range(1, n_buckets)], 0.25 / n_buckets
    )
    splits = [float("-inf"), *sorted({0.0, *bounds}), float("inf")]
    return Bucketizer(splits=splits, inputCol=key, outputCol=name).transform(df)


def with_index(df: DataFrame, key: str, name: str = "index") -> DataFrame:
    """Add a consecutive zero-based index ordered by a unique numeric ``key`` that may have gaps."""
    bucketed = with_quantile_buckets(df, key, "_even")
    numbered = with_running_aggregate(
        bucketed, name, F.sum, F.lit(1), order=[key], slices="_even"
    )
    return numbered.withColumn(name, F.col(name) - 1).drop("_even")


def with_cumulative_counts(
    histogram: DataFrame, within: Sequence[str], value: str
) -> DataFrame:
    """Add cumulative counts to a histogram ``(within, value, n)`` of integers.

    ``n_up_to`` counts the group's observations at or below the value; ``n_group`` is the group
    total. :func:`nth_value` uses them to compute exact medians and percentiles.
    """
    return with_running_aggregate(
        histogram,
        "n_up_to",
        F.sum,
        "n",
        order=[value],
        slices=fixed_width_bucket(value),
        within=within,
        overall="n_group",
    )


def nth_value(value: str, rank: Column) -> Column:
    """Aggregate :func:`with_cumulative_counts` output to the group's ``rank``-th smallest value."""
    return F.min(F.when(F.col("n_up_to") >= rank, F.col(value)))
