from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tagstream.operators.ordered import with_index, with_rank
from tagstream.sources import storage
from tagstream.sources.epoch_table import EpochTable
from tagstream.sources.replay import split_by_range
from tagstream.sources.topics import FolderTopic
from tests.support import create_df, rows


def test_scratch_path_is_under_shared_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in storage.new_scratch_path(
        spark, "any"
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "any")


def test_epoch_writes_are_compacted_and_idempotent(spark, tmp_path):
    def sum_by_key(changes):
        return changes.groupBy("key").agg(F.sum("n").alias("n"))

    table = EpochTable(str(tmp_path), "key long, n long", sum_by_key)
    assert rows(table.read(spark)) == []
    for epoch in [*range(16), 15, 16, 17, 17]:
        table.write(create_df(spark, [(epoch % 2, 1)], table.schema), epoch)
    assert rows(table.read(spark)) == [(0, 9), (1, 9)]
    assert rows(table.read(spark, before=3)) == [(0, 2), (1, 1)]
    assert (
        len({path.rpartition("/")[0] for path in table.read(spark).inputFiles()}) == 3
    )


def test_range_splits_are_ordered_and_complete(spark):
    keys = [2**62 + n * n for n in range(90)] + [5] * 60
    splits = split_by_range(
        create_df(spark, [(key,) for key in keys], "key long"), "key", parts=4
    )
    assert [key for split in splits for (key,) in rows(split)] == sorted(keys)


def test_task_retries_do_not_drop_or_duplicate_rows(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a made-up loss of the executor")

    flaky_df = spark.range(300, numPartitions=3).mapInArrow(
        fail_on_first_attempt, "id long"
    )
    staged_df, row_count = storage.stage_with_count(flaky_df)
    assert row_count == 300 and rows(staged_df) == [(n,) for n in range(300)]
    assert rows(with_rank(flaky_df, ["id"])) == [(n, n + 1) for n in range(300)]
    assert rows(with_index(flaky_df, "id")) == [(n, n) for n in range(300)]

    topic = FolderTopic(str(tmp_path / "topic"), segment_size=40)
    topic.publish(
        flaky_df.select(F.col("id").cast("string").cast("binary").alias("value"))
    )
    assert sorted(int(row.value) for row in topic.read(spark).collect()) == list(
        range(300)
    )
