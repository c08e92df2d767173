import time
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tagstream.operators import tags
from tagstream.plans import counting
from tagstream.sources.commit_log import CommitLog
from tagstream.sources.topics import FolderTopic
from tagstream.streaming.consumer import with_trigger
from tagstream.streaming.positions import GroupReport, OffsetTrackingCounts
from tagstream.streaming.snapshots import RankedCounts, with_heartbeat
from tests.support import (
    assert_matches_sql,
    at,
    delete_last_commit,
    create_df,
    messages,
    rows,
    run_sql,
)


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"), segment_size=2)


@pytest.fixture
def counter(tmp_path):
    return RankedCounts(str(tmp_path / "output"), str(tmp_path / "checkpoint"))


def catch_up(spark, counter, topic, start="earliest", limit=100):
    counter.drain(counter.subscribe(spark, topic, start, limit))
    return [row[1:] for row in rows(counter.result(spark))]


def corrupt_segments(topic, delivery_glob):
    segments = list(Path(topic.path).glob(f"delivery={delivery_glob}/*.parquet"))
    assert segments
    for segment in segments:
        segment.write_bytes(b"spoiled on purpose: no old message may be read again")


def statuses(spark, counter):
    return rows(counter.statuses(spark).select("epoch", "n_tags", "is_empty"))


def test_counts_and_epochs_persist_across_restarts(spark, topic, counter):
    steps = [
        ([[]], []),
        ([["tech", "food"], ["tech"]], [("tech", 2), ("food", 1)]),
        ([[]], [("tech", 2), ("food", 1)]),
        ([["food", "news"]], [("food", 2), ("tech", 2), ("news", 1)]),
    ]
    for n, (tag_lists, expected) in enumerate(steps):
        topic.append(messages(spark, tag_lists, first_offset=10 * n))
        assert catch_up(spark, counter, topic) == expected

    corrupt_segments(topic, "*")
    assert catch_up(spark, counter, topic) == steps[-1][1]
    assert statuses(spark, counter) == [
        (0, 0, True),
        (1, 2, False),
        (2, 2, False),
        (3, 3, False),
    ]


def test_replayed_micro_batch_overwrites_its_snapshot(spark, topic, counter):
    topic.append(messages(spark, [["a"], ["a"]]))
    catch_up(spark, counter, topic)
    delete_last_commit(counter)
    assert catch_up(spark, counter, topic) == [("a", 2)]
    assert statuses(spark, counter) == [(0, 1, False)]


def test_rejects_new_checkpoint_with_existing_output(spark, topic, counter, tmp_path):
    topic.append(messages(spark, [["a"]]))
    catch_up(spark, counter, topic)
    with pytest.raises(ValueError, match="another checkpoint"):
        catch_up(spark, replace(counter, checkpoint=str(tmp_path / "new")), topic)


def test_rate_limit_applies_per_micro_batch(spark, topic, counter):
    top_rows = []
    consumer = replace(
        counter, on_snapshot=lambda snapshot, _: top_rows.append(snapshot.first())
    )
    topic.append(messages(spark, [["a"]] * 10))
    catch_up(spark, consumer, topic, limit=4)
    assert [row["count"] for row in top_rows] == [4, 8, 10]
    assert all(at(row.time_label).second % 5 == 0 for row in top_rows)


def test_jobs_respect_rate_limit_on_large_topic(spark, tmp_path):
    spark.range(310_000, numPartitions=1).select(
        F.col("id").alias("msg_offset"),
        F.lit(0).cast("long").alias("partition_id"),
        F.lit(b'{"hashtags":["a"]}').alias("value"),
    ).write.parquet(f"{tmp_path}/topic_messages.parquet")
    last_snapshot = counting.stream_hashtag_counts(spark, str(tmp_path))
    history = spark.read.parquet(last_snapshot.inputFiles()[0].partition("/epoch=")[0])
    totals = [0, *(count for _, count in rows(history.select("epoch", "count")))]
    assert totals[-1] == 310_000 and len(totals) == 5
    assert all(after - before <= 100_000 for before, after in zip(totals, totals[1:]))


def test_starting_at_latest_skips_old_segments_without_extra_micro_batches(
    spark, topic, counter
):
    topic.append(messages(spark, [["old"]] * 20))
    topic.append(messages(spark, [["old"]], first_offset=20))
    corrupt_segments(topic, 0)
    assert catch_up(spark, counter, topic, "latest", limit=2) == []
    topic.publish(messages(spark, [["new"]]))
    assert catch_up(spark, counter, topic, "latest", limit=2) == [("new", 1)]
    assert statuses(spark, counter) == [(0, 1, False)]


def test_intake_log_records_each_micro_batch_once(spark, topic):
    topic.append(messages(spark, [["a"]] * 20))
    topic.append(messages(spark, [["idle"]], partition=1))
    start_offsets = create_df(spark, [(0, 14)], "partition_id long, next_offset long")
    counter = OffsetTrackingCounts.in_scratch(spark)
    catch_up(spark, counter, topic, start_offsets, limit=4)
    delete_last_commit(counter)
    assert catch_up(spark, counter, topic, start_offsets, limit=4) == [("a", 6)]
    log_rows = rows(counter.intake_log(spark).drop("next_offset"))
    # Segments within a delivery may be read in any order.
    assert log_rows in (
        [(0, 0, n), (0, 1, 0), (1, 0, 6 - n), (1, 1, 0)] for n in (2, 4)
    )
    assert rows(counter.positions(spark)) == [(0, 14, 6, 6, 20), (1, 1, 0, 0, 1)]


def test_backlog_is_consumed_from_start_offsets(spark, data_dir):
    log = counting.stream_intake_log(spark, data_dir)
    assert_matches_sql(
        log.drop("batch_counts"), data_dir, counting.BACKLOG_POSITIONS_SQL
    )
    assert all(sum(row.batch_counts) == row.n_messages for row in log.collect())
    assert len({len(row.batch_counts) for row in log.collect()}) <= 1


def test_latest_start_offsets_are_resolved_only_once(spark, topic, counter):
    topic.append(messages(spark, [["missed"]], first_offset=7))
    assert catch_up(spark, counter, topic, "latest") == []
    topic.append(messages(spark, [["after a gap"]], first_offset=90))
    topic.append(messages(spark, [["new partition"]], partition=1))
    assert catch_up(spark, counter, topic, "latest") == [
        ("after a gap", 1),
        ("new partition", 1),
    ]
    assert rows(spark.read.parquet(f"{counter.checkpoint}/start_offsets")) == [(0, 8)]


def test_high_cardinality_tags_are_ranked_in_parallel(
    spark, topic, counter, monkeypatch
):
    monkeypatch.setattr(tags, "FEW_LEADERS", 1)
    monkeypatch.setattr(tags, "ONE_TASK_TAGS", 2)
    topic.append(messages(spark, [["d", "c", "b", "a", "c"]]))
    assert catch_up(spark, replace(counter, ranks=3), topic) == [
        ("c", 2),
        ("a", 1),
        ("b", 1),
    ]


def test_consumer_group_writes_report_and_resumes_from_own_commits(
    spark, topic, tmp_path
):
    commits = CommitLog(str(tmp_path / "commits"))
    future_timestamp = at("2999-01-01T00:00:00")
    initial_commits = [
        ("ours", 0, 5, future_timestamp),
        ("theirs", 0, 1, future_timestamp),
    ]
    commits.append(create_df(spark, initial_commits, "offset_commits"))

    def run_consumer():
        counter = GroupReport.in_scratch(spark, group="ours", commits=commits)
        counter.drain(counter.resume(spark, topic))
        return counter

    topic.append(
        messages(spark, [["read"], ["b", None], ["a", "c", "c"], []], first_offset=4)
    )
    part_files = sorted(Path(run_consumer().output, "report/epoch=0").glob("part-*"))
    assert "".join(path.read_text() for path in part_files) == "#c: 2\n#a: 1\n#b: 1\n"

    topic.append(messages(spark, [["before the group joined"]], partition=1))
    assert rows(run_consumer().result(spark)) == []
    assert rows(commits.positions(spark, "ours")) == [(0, 8), (1, 1)]

    topic.append(messages(spark, [["a"]], first_offset=8))
    topic.append(messages(spark, [["a"]], first_offset=1, partition=1))
    assert rows(run_consumer().result(spark)) == [(1, "a", 2)]
    assert (
        rows(commits.read(spark).filter("group_id = 'theirs'")) == initial_commits[1:]
    )


def test_default_trigger_interval_is_five_seconds():
    writer = Mock()
    with_trigger(writer)
    writer.trigger.assert_called_once_with(processingTime="5 seconds")


def test_micro_batches_align_to_triggers_and_overrun_emits_one_late_report(
    spark, topic, counter
):
    slow_batch, end_times = 2, []

    def on_snapshot(snapshot, status):
        if len(end_times) == slow_batch:
            # Miss two triggers, resuming just after the second.
            time.sleep(10.3 - time.time() % 5)
        end_times.append(time.time())

    consumer = replace(counter, on_snapshot=on_snapshot)
    query = consumer.start(with_heartbeat(consumer.subscribe(spark, topic, "earliest")))
    try:
        while len(query.recentProgress) < slow_batch + 3:
            assert not query.awaitTermination(0.1)
    finally:
        query.stop()
    starts = [
        datetime.fromisoformat(batch.timestamp).timestamp()
        for batch in query.recentProgress
    ]
    on_time, late, next_start = starts[slow_batch : slow_batch + 3]
    assert (
        on_time % 5 < 0.25
        and late // 5 - on_time // 5 == 2
        and late - end_times[slow_batch] < 2
    )
    assert next_start % 5 < 0.25 and next_start // 5 - late // 5 == 1


def test_last_status_reports_count_table_size(spark, odd_dir):
    n_tags = run_sql(odd_dir, counting.LAST_SNAPSHOT_SQL).num_rows
    history = counting.stream_snapshot_status(spark, odd_dir).select(
        "epoch", "n_tags", "is_empty"
    )
    assert rows(history)[-1][1:] == (n_tags, False)


def test_live_reports_align_to_ticks_and_end_with_full_counts(spark, odd_dir):
    reports = counting.live_tick_reports(spark, odd_dir)
    ticks = rows(reports.groupBy("tick", "epoch").sum("count"))
    totals = [total for _, _, total in ticks]
    assert all(tick.timestamp() % 5 == 0 for tick, _, _ in ticks)
    assert len({tick for tick, _, _ in ticks}) == len(ticks) and totals == sorted(
        totals
    )
    last_report = reports.filter(f"epoch = {ticks[-1][1]}").drop("tick", "epoch")
    assert_matches_sql(last_report, odd_dir, counting.LAST_SNAPSHOT_SQL)
    assert spark.streams.active == []
