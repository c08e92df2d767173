"""Test sessionization for regular and hot-key users, using synthetic posts."""

from datetime import datetime, timedelta

import pytest

from tagstream.plans.streams import USER_SESSIONS_SQL, stream_user_sessions
from tagstream.session import temporary_settings
from tagstream.sources.tables import read_table, stream_table
from tagstream.streaming import sessions
from tagstream.streaming.sessions import UserSessions
from tests.support import (
    assert_matches_sql,
    at,
    rows,
    measure_task_shuffles,
    write_tables,
)
from tests.test_consumers import run_with_crash, replay_shuffled


def post(username, minute, tags):
    created_at = (datetime(2024, 1, 1) + timedelta(minutes=minute)).isoformat()
    return {
        "seq": 0,
        "id": "0",
        "username": username,
        "created_at": created_at,
        "hashtags": tags,
    }


def measure_result_shuffles(spark, work_dir, posts):
    data_dir = write_tables(work_dir, posts=posts)
    consumer = UserSessions.in_scratch(spark)
    consumer.drain(stream_table(spark, data_dir, "posts"))
    assert_matches_sql(consumer.result(spark), data_dir, USER_SESSIONS_SQL)
    return measure_task_shuffles(spark, work_dir, lambda: consumer.result(spark))


@pytest.fixture(params=["busy", "ordinary"])
def all_authors_alike(request, monkeypatch):
    def fake_split_hot(df, key):
        return (df, df.limit(0)) if request.param == "busy" else (df.limit(0), df)

    monkeypatch.setattr(sessions, "split_hot", fake_split_hot)


def test_stored_rows_are_shuffled_about_once(spark, tmp_path):
    posts = [post(f"user{n % 1000}", n, [f"tag{n % 7}"]) for n in range(5000)]
    assert (
        0
        < measure_result_shuffles(spark, tmp_path, posts).rows_written.sum()
        < 1.2 * len(posts)
    )


def test_hot_key_is_distributed_across_tasks(spark, tmp_path):
    hot_posts = [post("busy", n, [f"tag{n}"]) for n in range(4000)]
    other_posts = [post(f"user{n}", n, ["a"]) for n in range(4000)]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            measure_result_shuffles(
                spark, tmp_path, hot_posts + other_posts
            ).rows_read.max()
            < len(hot_posts) / 2
        )


def test_handles_out_of_order_edge_case_posts(spark, odd_dir, all_authors_alike):
    consumer = UserSessions.in_scratch(spark)
    run_with_crash(consumer, replay_shuffled(read_table(spark, odd_dir, "posts")))
    assert_matches_sql(consumer.result(spark), odd_dir, USER_SESSIONS_SQL)


def test_handles_session_gaps_nulls_and_duplicate_posts(
    spark, tmp_path, all_authors_alike
):
    posts = [
        post("ann", 0, ["a"]),
        post("ann", 1, ["b", None, "b", ""]),
        post("ann", 29, ["a"]),
        post("ann", 59, []),
        *2 * [post("ann", 90, [None])],
        post("", 0, None),
        post(None, 0, ["a"]),
        post("ann", 0, ["c"]) | {"created_at": None},
    ]
    start, end, next_start = (
        at(f"2024-01-01T{time}") for time in ("00:00", "00:59", "01:30")
    )
    assert rows(stream_user_sessions(spark, write_tables(tmp_path, posts=posts))) == [
        ("", start, start, 1, 0),
        ("ann", start, end, 4, 3),
        ("ann", next_start, next_start, 2, 0),
    ]
