"""A consumer group commits offsets after every micro-batch without rescanning the commit log."""

from unittest.mock import Mock

import pytest

from tagstream.sources import commit_log
from tagstream.sources.commit_log import CommitLog
from tagstream.sources.topics import FolderTopic
from tagstream.streaming.positions import GroupReport
from tests.support import at, create_df, messages, rows


@pytest.fixture
def reads(monkeypatch):
    """Record the log path of every ``CommitLog.read`` call."""
    paths, original_read = [], CommitLog.read

    def spy_read(log, spark):
        paths.append(log.path)
        return original_read(log, spark)

    monkeypatch.setattr(CommitLog, "read", spy_read)
    return paths


def test_log_read_count_is_independent_of_micro_batch_count(spark, tmp_path, reads):
    def count_reads(n_batches):
        topic = FolderTopic(f"{tmp_path}/topic{n_batches}", segment_size=1)
        topic.append(messages(spark, [["a"]] * n_batches))
        commits = CommitLog(f"{tmp_path}/commits{n_batches}")
        commits.append(
            create_df(
                spark, [("ours", 0, 0, at("2999-01-01T00:00:00"))], "offset_commits"
            )
        )
        counter = GroupReport.in_scratch(spark, group="ours", commits=commits)
        counter.drain(counter.resume(spark, topic, limit=1))
        reads_during_run = reads.count(commits.path)
        assert commits.read(spark).count() == 1 + n_batches
        assert rows(commits.positions(spark, "ours")) == [(0, n_batches)]
        return reads_during_run

    assert count_reads(3) == count_reads(1)


def test_uses_latest_commit_when_clock_moves_backward(spark, tmp_path, monkeypatch):
    timestamps = [at("2024-02-02T00:00:00"), at("2024-02-01T00:00:00")]
    monkeypatch.setattr(commit_log, "datetime", Mock(now=Mock(side_effect=timestamps)))
    commits = CommitLog(f"{tmp_path}/commits")
    commit = commits.committer(spark, "ours")
    for offset in (5, 9):
        commit(create_df(spark, [(0, offset)], "partition_id long, next_offset long"))
    assert rows(commits.positions(spark, "ours")) == [(0, 9)]
