"""Helpers for handling data skew and balancing partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.session import get_shuffle_partitions

# The minimum support that Spark's ``freqItems`` accepts.
_MIN_FRACTION = 1e-4


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one row per non-null ``key``, letting AQE split hot keys.

    AQE splits a skewed partition only if both sides come directly from a shuffle, which is not
    the case for a table that was just grouped by the join key. Joining on a struct of the key
    forces an extra shuffle of ``lookup``, the smaller side.
    """
    join_condition = F.struct(key) == F.struct(F.col("_key").alias(key))
    return df.join(lookup.withColumnRenamed(key, "_key"), join_condition, how).drop(
        "_key"
    )


def split_hot(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` on the non-null ``key`` into rows with potentially hot keys and all other rows.

    A single pass finds every key with more than a quarter of an average task's rows, and may
    include false positives. It yields at most 10,000 keys regardless of input size.
    """
    support = max(0.25 / get_shuffle_partitions(df.sparkSession), _MIN_FRACTION)
    is_hot = F.col(key).isin(df.freqItems([key], support).first()[0])
    return df.filter(is_hot), df.filter(~is_hot)


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan of too few files to parallelise expensive per-row work.

    A scan that already has enough partitions, as any large one does, is not shuffled.
    """
    parallelism = min(
        get_shuffle_partitions(df.sparkSession),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    if 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism, key).sortWithinPartitions(key)
