import json
from fnmatch import fnmatchcase

import pytest

from tagstream.operators.enrich import Clock
from tagstream.schemas import TOPIC_SCHEMA
from tagstream.sources import epoch_table, topics
from tagstream.sources.replay import replay
from tagstream.sources.topics import FolderTopic, KafkaTopic, open_topic
from tagstream.streaming.end_to_end import publish_and_count
from tagstream.streaming.positions import OffsetTrackingCounts
from tagstream.streaming.producer import Producer
from tagstream.streaming.snapshots import RankedCounts
from tests.file_broker import FileBroker, append_records
from tests.support import at, create_df, messages, rows, create_tagged_posts

# Placeholder broker addresses; no test connects to them.
KAFKA = KafkaTopic("one.invalid:9092,two.invalid:9092", "posts")


def test_open_topic_parses_and_validates_uris():
    assert open_topic(f"kafka://{KAFKA.servers}/posts") == KAFKA
    assert open_topic("hdfs:///topics/posts") == FolderTopic("hdfs:///topics/posts")
    with pytest.raises(ValueError):
        open_topic("kafka://one.invalid:9092")


def test_default_source_options_start_at_latest_and_tolerate_data_loss():
    assert KAFKA.source_options() == {
        "kafka.bootstrap.servers": KAFKA.servers,
        "subscribe": "posts",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "100000",
        "kafka.max.partition.fetch.bytes": "10485760",
        "kafka.fetch.max.bytes": "52428800",
    }


def test_source_options_support_start_timestamp_or_offsets(spark):
    assert (
        KAFKA.source_options(at("1970-01-01T00:00:02"))["startingTimestamp"] == "2000"
    )
    start_offsets = create_df(
        spark, [(3, 2**40), (0, 5)], "partition_id long, next_offset long"
    )
    options = KAFKA.source_options(start_offsets)
    assert (
        json.loads(options["assign"]) == {"posts": [0, 3]}
        and "subscribe" not in options
    )
    assert json.loads(options["startingOffsets"]) == {"posts": {"0": 5, "3": 2**40}}
    assert KAFKA.source_options(start_offsets.limit(0)) == KAFKA.source_options(
        "latest"
    )


def test_custom_options_override_producer_defaults():
    options = KafkaTopic(
        KAFKA.servers, "posts", {"kafka.linger.ms": "5"}
    ).sink_options()
    assert (options["topic"], options["kafka.compression.type"]) == ("posts", "gzip")
    assert options["kafka.linger.ms"] == "5"


def test_producer_and_consumer_round_trip_through_connector(spark, tmp_path):
    spark.dataSource.register(FileBroker)
    topic = KafkaTopic(str(tmp_path), "posts", connector=FileBroker.name())
    posts = (
        create_tagged_posts(spark, [["a", "b"], ["b"], None])
        .withColumnRenamed("seq", "index")
        .coalesce(1)
    )
    producer = Producer(topic, str(tmp_path / "log"), Clock(at("2024-02-01T00:00:00")))
    counts = publish_and_count(posts, producer, RankedCounts.in_scratch(spark))
    assert rows(counts) == [(1, "b", 2, 2), (2, "a", 1, 1)]

    writer = topic.stream_writer(
        next(replay(messages(spark, [["c"]]), "msg_offset", parts=1))
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/c"
    ).awaitTermination()
    assert topic.read(spark).schema == TOPIC_SCHEMA
    assert rows(topic.read(spark).select("msg_offset", "value"))[3] == (
        3,
        b'{"hashtags": ["c"]}',
    )


@pytest.mark.parametrize("kind", ["folder", "broker"])
@pytest.mark.parametrize(
    ("start", "expected"),
    [("earliest", "abcdefg"), ("latest", "g"), ("time", "defg"), ("positions", "cdg")],
)
def test_topic_types_respect_start_position_and_rate_limit(
    spark, tmp_path, kind, start, expected
):
    spark.dataSource.register(FileBroker)
    folder_topic = FolderTopic(str(tmp_path / "topic"), segment_size=1)
    kafka_topic = KafkaTopic(str(tmp_path), "t", connector=FileBroker.name())
    topic = folder_topic if kind == "folder" else kafka_topic
    start = {
        "time": at("2024-02-01T00:00:05"),
        "positions": create_df(spark, [(0, 2)], "partition_id long, next_offset long"),
    }.get(start, start)
    counter = OffsetTrackingCounts.in_scratch(spark)

    def append_and_consume(*records):
        message_rows = [
            (
                offset,
                partition,
                at(f"2024-02-01T00:00:0{second}"),
                b'{"hashtags":["%s"]}' % tag,
            )
            for partition, offset, second, tag in records
        ]
        if kind == "folder":
            folder_topic.append(create_df(spark, message_rows, "topic_messages"))
        else:
            append_records(tmp_path / "t", message_rows)
        query = counter.start(counter.subscribe(spark, topic, start, limit=4), every=0)
        query.processAllAvailable()
        query.stop()

    # Timestamps in partition 0 are out of order around the start timestamp.
    initial_records = [
        (0, 0, 1, b"a"),
        (0, 1, 6, b"b"),
        (0, 2, 4, b"c"),
        (0, 3, 7, b"d"),
    ]
    append_and_consume(*initial_records, (1, 0, 8, b"e"), (1, 1, 8, b"f"))
    append_and_consume((1, 2, 9, b"g"))
    assert [row[1:] for row in rows(counter.result(spark))] == [
        (tag, 1) for tag in expected
    ]
    batch_sizes = counter.intake_log(spark).groupBy("epoch").sum("n_messages")
    assert all(n_messages <= 4 for _, n_messages in rows(batch_sizes))


@pytest.mark.parametrize("first", [0, 9, 10, 99, 190, 909])
def test_numeric_globs_match_numbers_at_or_above_lower_bound(first):
    patterns = topics._numeric_globs_from(first)
    for number in range(1200):
        assert sum(fnmatchcase(str(number), pattern) for pattern in patterns) == (
            number >= first
        )


def test_folder_topic_offsets_are_contiguous(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"), segment_size=2)
    values = spark.range(6, numPartitions=2).selectExpr("CAST('{}' AS BINARY) AS value")
    topic.publish(values)
    topic.publish(values)
    offsets = rows(topic.read(spark).select("partition_id", "msg_offset"))
    assert offsets == [
        (partition, offset) for partition in (0, 1) for offset in range(6)
    ]
    assert len(list(tmp_path.glob("topic/delivery=*/*.zstd.parquet"))) == 8


def test_folder_topic_index_is_compacted_correctly(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(epoch_table, "_FAN_IN", 2)
    topic = FolderTopic(str(tmp_path / "topic"))
    counter = RankedCounts.in_scratch(spark)
    for tag in "abcde":
        topic.publish(messages(spark, [[tag]]))
    assert rows(spark.read.parquet(f"{topic.path}/_index/epoch=3")) == [(0, 0, 4, 0, 3)]
    start_offsets = create_df(spark, [(0, 2)], "partition_id long, next_offset long")
    counter.drain(counter.subscribe(spark, topic, start_offsets))
    assert rows(counter.result(spark)) == [(1, "c", 1), (2, "d", 1), (3, "e", 1)]


def test_rejects_rate_limit_below_segment_size(spark, tmp_path):
    with pytest.raises(ValueError, match="below one segment"):
        FolderTopic(str(tmp_path), segment_size=10).stream(
            spark, str(tmp_path), limit=5
        )
