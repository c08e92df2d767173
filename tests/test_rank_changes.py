"""Test that rank changes are exact across period and band boundaries, using synthetic records."""

import random
from datetime import timedelta

import pytest

from tagstream.operators import ticks
from tagstream.plans.delivery import RANK_CHANGES_SQL, snapshot_changes
from tests.support import (
    assert_matches_sql,
    at,
    create_df,
    rows,
    measure_task_shuffles,
    write_tables,
)


def tick(n):
    return at("2024-02-01T09:00:00") + timedelta(seconds=5 * n)


def build_records_per_tick(tag_lists):
    return [
        {"arrival_no": n, "received_at": tick(n), "hashtags": tags}
        for n, tags in enumerate(tag_lists)
    ]


def test_snapshots_are_not_shuffled(spark, tmp_path):
    tags = [f"tag{n:04}" for n in range(1500)]
    n_ticks = 128
    records = build_records_per_tick([tags, *([tags[-n]] for n in range(1, n_ticks))])
    data_dir = write_tables(tmp_path, received_posts=records)
    task_metrics = measure_task_shuffles(
        spark, tmp_path, lambda: snapshot_changes(spark, data_dir)
    )
    assert 0 < task_metrics.rows_written.sum() < len(tags) * n_ticks / 10
    assert_matches_sql(snapshot_changes(spark, data_dir), data_dir, RANK_CHANGES_SQL)


@pytest.mark.parametrize("n_ticks", [1, 15, 16, 17])
def test_ranks_are_exact_across_periods_and_bands(
    spark, tmp_path, monkeypatch, n_ticks
):
    monkeypatch.setattr(ticks, "_PERIOD_STEPS", 4)
    monkeypatch.setattr(ticks, "_BAND_SPELLS", 3)
    rng = random.Random(n_ticks)
    tags = [None, "", "A", *"abcdefghij"]
    random_tag_lists = [
        rng.choices(tags, k=rng.randrange(6)) or None for _ in range(n_ticks - 1)
    ]
    records = build_records_per_tick([["once", "a"], *random_tag_lists])
    data_dir = write_tables(tmp_path, received_posts=records + records[::5])
    assert_matches_sql(snapshot_changes(spark, data_dir), data_dir, RANK_CHANGES_SQL)


def test_null_timestamp_record_adds_to_later_counts_without_own_snapshot(spark):
    null_timestamp_record = {"arrival_no": 9, "hashtags": ["b", "b", "never timed"]}
    records = [
        null_timestamp_record,
        *build_records_per_tick([["a", None], [], ["b"], ["b"]]),
    ]
    assert rows(ticks.rank_changes(create_df(spark, records, "received_posts"))) == [
        (tick(1), 1, None, 1, None, 0),
        (tick(1), 2, "a", 1, None, 0),
        (tick(3), 1, "b", 3, None, 0),
        (tick(3), 2, None, 1, 1, 1),
        (tick(3), 3, "a", 1, 2, 1),
    ]
