import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tagstream.operators.ordered import (
    with_quantile_buckets,
    with_index,
    with_rank,
    with_running_aggregate,
)
from tagstream.session import default_settings
from tests.support import create_df, rows


@pytest.fixture
def table(spark):
    rng = random.Random(1)
    records = [
        (
            rng.choice(["hot", "hot", "cold", "", None]),
            key**3,
            rng.choice([None, -5, 1, 2, 90]),
        )
        for key in rng.sample(range(-300, 3000), 600)
    ]
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield create_df(spark, records, "group string, key long, value int")


def test_rank_across_partitions_matches_global_row_number(table):
    order = [F.desc("value"), "key"]
    global_row_number = F.row_number().over(Window.orderBy(*order))
    assert rows(with_rank(table, order)) == rows(
        table.withColumn("rank", global_row_number)
    )


@pytest.mark.parametrize("fold", [F.sum, F.max])
@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregate_across_buckets_matches_window_function(
    table, fold, include_current
):
    group_window = Window.partitionBy("group")
    running_window = group_window.orderBy("key").rowsBetween(
        Window.unboundedPreceding, include_current - 1
    )
    actual = with_running_aggregate(
        table,
        "running",
        fold,
        "value",
        order=["key"],
        slices=F.shiftright("key", 24),
        within=["group"],
        include_current=include_current,
        overall="whole",
    )
    expected = table.select(
        "*", fold("value").over(running_window), fold("value").over(group_window)
    )
    assert rows(actual) == rows(expected)


def test_index_is_contiguous_for_sparse_key(table):
    assert [row[1] for row in rows(with_index(table.select("key"), "key"))] == list(
        range(600)
    )


def test_quantile_buckets_are_balanced_for_skewed_key(table):
    bucket_sizes = with_quantile_buckets(table, "key").groupBy("slice").count()
    assert bucket_sizes.agg(F.max("count")).first()[0] < 600 / 8
