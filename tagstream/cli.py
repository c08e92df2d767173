"""The command line: ``python -m tagstream <command>``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from tagstream.functions.times import report_label
from tagstream.operators.enrich import BATCH_SIZE, Batching, Clock
from tagstream.plans.catalog import all_jobs
from tagstream.session import get_session
from tagstream.sources import json_files
from tagstream.sources.commit_log import CommitLog
from tagstream.sources.post_table import PostTable
from tagstream.sources.quarantine import validate_and_write_messages
from tagstream.sources.synthetic import (
    DEFAULT_TAGS,
    rank_generated_tags,
    synthetic_posts,
)
from tagstream.sources.topics import MAX_OFFSETS_PER_TRIGGER, StartPosition, open_topic
from tagstream.streaming.catalog import CONSUMERS, open_consumer
from tagstream.streaming.end_to_end import publish_and_count
from tagstream.streaming.positions import GroupReport
from tagstream.streaming.producer import TARGET_ROUND_DURATION, Producer
from tagstream.streaming.snapshots import RankedCounts, with_heartbeat

Command = Callable[[SparkSession, argparse.Namespace], None]


def _show_report(title: str, frame: DataFrame, rows: int) -> None:
    print(title)
    frame.show(rows, truncate=False)


def generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a repeatable dataset of random posts as JSON Lines, and show its tag usage."""
    pool = spark.read.parquet(args.pool) if args.pool else args.tags
    posts = synthetic_posts(spark, args.posts, args.seed, args.now, pool)
    dataset = json_files.write_json_lines(posts, args.output)
    _show_report("Dataset", dataset.summary, args.show)
    _show_report(
        "Tag usage", rank_generated_tags(dataset.posts).orderBy("rank"), args.show
    )


def _build_producer_and_posts(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[Producer, DataFrame]:
    clock = Clock(args.start, timedelta(seconds=args.step)) if args.start else None
    batching = Batching.growing(args.batch_size, args.growth)
    pace = {"wave_time": timedelta(seconds=args.wave_seconds), "retries": args.retries}
    producer = Producer(open_topic(args.topic), args.output, clock, batching, **pace)
    if args.format == "lines":
        loaded = json_files.load_post_lines(spark, args.input, args.output)
        posts = loaded.posts
    else:
        loaded = json_files.load_post_folder(spark, args.input, args.output)
        posts = json_files.with_file_order_index(loaded.posts)
    if not loaded.rejected.isEmpty():
        _show_report("Set aside as unreadable", loaded.rejected, args.show)
    return producer, posts


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send a dataset to a topic in stamped batches. The same command resumes a broken run."""
    producer, posts = _build_producer_and_posts(spark, args)
    try:
        producer.send(posts)
    finally:
        _show_report(
            "Final statistics", producer.statistics(spark).orderBy("run_id"), args.show
        )


def count(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a running count of the hashtags in a topic, with a ranked report every five seconds."""

    def show(snapshot: DataFrame, status: DataFrame) -> None:
        label, is_empty = status.select(report_label("tick"), "is_empty").first()
        if is_empty:
            print(f"{label}: no hashtags yet")
        else:
            _show_report(label, snapshot.orderBy("rank").drop("time_label"), args.show)

    topic = open_topic(args.topic)
    if args.group:
        membership = {"group": args.group, "commits": CommitLog(args.commits)}
        counter = GroupReport(
            args.output, args.checkpoint, on_snapshot=show, **membership
        )
        messages = counter.resume(spark, topic, args.limit)
    else:
        counter = RankedCounts(args.output, args.checkpoint, on_snapshot=show)
        messages = counter.subscribe(spark, topic, args.start, args.limit)
    if args.drain:
        counter.drain(messages)
    else:
        counter.start(
            with_heartbeat(messages) if args.heartbeat else messages
        ).awaitTermination()


def verify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a dataset to a new topic, count it as a stream, and fail unless the counts agree."""
    producer, posts = _build_producer_and_posts(spark, args)
    counter = RankedCounts(
        f"{args.output}/counts", f"{args.output}/checkpoint", ranks=None
    )
    comparison = publish_and_count(posts, producer, counter, args.limit)
    _show_report("The counts agree", comparison.orderBy("rank"), args.show)


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the other streaming consumers on tables to which files are being added."""
    consumer, stream = open_consumer(
        spark, args.consumer, args.data, args.output, args.checkpoint
    )
    if args.drain:
        consumer.drain(stream)
        _show_report(args.consumer, consumer.result(spark), args.show)
    else:
        consumer.start(stream).awaitTermination()


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a delivery of JSON array files into a table of posts, by id."""
    merged = PostTable(args.table).merge_files(spark, args.input)
    _show_report("Posts", merged.groupBy("outcome").count(), args.show)


def screen(spark: SparkSession, args: argparse.Namespace) -> None:
    """Decode a topic strictly into a table, and quarantine the messages that are not sound."""
    rejected = validate_and_write_messages(
        open_topic(args.topic).read(spark), args.output, args.fail
    ).rejected
    _show_report(
        "Rejected messages", rejected.groupBy("reason", "bad_field").count(), args.show
    )


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the ready-made jobs on a folder of tables."""
    result = all_jobs()[args.job](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show_report(args.job, result, args.show)


def _start_position(text: str) -> StartPosition:
    return text if text in ("earliest", "latest") else datetime.fromisoformat(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tagstream", description="Hashtag analytics on Spark."
    )
    commands = parser.add_subparsers(required=True)
    a_time = {"type": datetime.fromisoformat}
    a_topic = {
        "required": True,
        "help": "kafka://host:port/name, or a folder that stands in",
    }
    a_wave = {"type": float, "default": TARGET_ROUND_DURATION.total_seconds()}
    a_limit = {
        "type": int,
        "default": MAX_OFFSETS_PER_TRIGGER,
        "help": "messages per micro-batch",
    }

    def options_of(command: Command) -> Callable[..., argparse.Action]:
        purpose = command.__doc__
        sub = commands.add_parser(command.__name__, help=purpose, description=purpose)
        sub.set_defaults(command=command)
        sub.add_argument(
            "--show", type=int, default=20, help="rows to print of each table"
        )
        return sub.add_argument

    option = options_of(generate)
    option("--output", required=True, help="the posts go to its subfolder posts")
    option("--posts", type=int, default=10_000_000)
    option("--seed", type=int, default=42)
    option(
        "--now",
        **a_time,
        default=datetime.now(timezone.utc),
        help="the latest time of a post",
    )
    option("--tags", nargs="+", default=DEFAULT_TAGS)
    option("--pool", help="a Parquet table with a column tag, instead of --tags")

    for command in (publish, verify):
        option = options_of(command)
        option("input", help="a JSON file or a folder of them")
        option("--format", choices=["array", "lines"], default="array")
        option("--topic", **a_topic)
        option(
            "--output", required=True, help="folder for the send log and the reports"
        )
        option("--batch-size", type=int, default=BATCH_SIZE)
        option(
            "--growth",
            type=float,
            default=1.0,
            help="factor from one batch size to the next",
        )
        option(
            "--start",
            **a_time,
            help="stamp the batches from this time, not by the clock",
        )
        option(
            "--step", type=float, default=1.25, help="seconds per batch after --start"
        )
        option(
            "--wave-seconds", **a_wave, help="how much work to send and log together"
        )
        option(
            "--retries",
            type=int,
            default=3,
            help="failures in a row that do not end the run",
        )
        if command is verify:
            option("--limit", **a_limit)

    option = options_of(count)
    option("--topic", **a_topic)
    option("--output", required=True, help="folder for the snapshots")
    option(
        "--checkpoint",
        required=True,
        help="folder for the reading position and the counts",
    )
    option(
        "--start",
        type=_start_position,
        default="latest",
        help="earliest, latest or a time",
    )
    option("--limit", **a_limit)
    option("--drain", action="store_true", help="count what has arrived, then stop")
    option(
        "--heartbeat",
        action="store_true",
        help="report when idle too; fixed per checkpoint",
    )
    option(
        "--group", help="start at this consumer group's offsets, and write its new ones"
    )
    option(
        "--commits",
        help="the folder in which groups keep their offsets; needed with --group",
    )

    option = options_of(follow)
    option("consumer", choices=CONSUMERS)
    option("--data", required=True, help="the folder of tables")
    option("--output", required=True, help="folder for the consumer's tables")
    option(
        "--checkpoint", required=True, help="folder for its reading position and state"
    )
    option("--drain", action="store_true", help="take in what has arrived, then stop")

    option = options_of(merge)
    option("input", help="a JSON array file or a folder of them")
    option("--table", required=True, help="the table's folder")

    option = options_of(screen)
    option("--topic", **a_topic)
    option("--output", required=True, help="the messages go to its subfolder messages")
    option("--fail", action="store_true", help="fail if any message is rejected")

    option = options_of(run)
    option("job", choices=sorted(all_jobs()), metavar="job", help="one of: %(choices)s")
    option("--data", required=True, help="the folder of tables")
    option("--output", help="a new folder for the result, which is otherwise printed")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that ``argv`` names."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is count and bool(args.group) != bool(args.commits):
        parser.error("--group and --commits go together")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tagstream").setLevel(logging.INFO)
    args.command(get_session(), args)
