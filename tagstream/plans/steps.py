"""Jobs that run individual counting and publishing steps, for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from tagstream.functions import times
from tagstream.operators import tags
from tagstream.operators.enrich import with_batch_position
from tagstream.operators.ordered import with_index
from tagstream.plans import sql_parts as sql
from tagstream.sources.tables import read_table


def message_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each raw message's tag list, the only field needed for counting."""
    messages = read_table(spark, data_dir, "topic_messages")
    return tags.project_tags(messages, "partition_id", "msg_offset")


MESSAGE_TAG_LISTS_SQL = f"""
SELECT partition_id, msg_offset, {sql.JSON_TAGS} AS hashtags FROM {sql.MESSAGES}
"""


def tagged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts with at least one tag."""
    return tags.filter_tagged(read_table(spark, data_dir, "posts"))


TAGGED_POSTS_SQL = "SELECT * FROM posts WHERE len(hashtags) > 0"


def tag_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode posts into one row per tag occurrence."""
    return tags.explode_tags(read_table(spark, data_dir, "posts"), "seq", "id")


TAG_OCCURRENCES_SQL = "SELECT seq, id, unnest(hashtags) AS hashtag FROM posts"


def dataset_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact count of each tag in the dataset."""
    return tags.tag_counts(read_table(spark, data_dir, "posts"))


DATASET_TAG_COUNTS_SQL = f"""
SELECT hashtag, count(*) AS count FROM ({TAG_OCCURRENCES_SQL}) GROUP BY hashtag
"""


def leading_tag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset's top tags, up to the report limit, with display labels."""
    return tags.with_tag_labels(tags.top_tags(dataset_tag_counts(spark, data_dir)))


TOP_TAG_REPORT_SQL = f"""
SELECT *, '#' || hashtag AS label, label || ': ' || count AS line
FROM ({sql.ranked_counts(f"({TAG_OCCURRENCES_SQL})")}) WHERE rank <= {tags.REPORT_LIMIT}
"""


def send_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each post a send batch and a position within it, using the default batch size."""
    posts = with_index(read_table(spark, data_dir, "posts"), "seq")
    return with_batch_position(posts).select("seq", "id", "batch_no", "pos")


SEND_POSITIONS_SQL = """
SELECT seq, id, n // 1000 AS batch_no, CAST(n % 1000 AS INTEGER) AS pos
FROM (SELECT *, row_number() OVER (ORDER BY seq) - 1 AS n FROM posts)
"""


def arrival_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's formatted arrival time, last and next ticks, and first report label."""
    next_tick = times.next_tick("received_at")
    return read_table(spark, data_dir, "received_posts").select(
        "arrival_no",
        times.iso_label("received_at").alias("received_label"),
        times.align_tick("received_at").alias("last_tick"),
        next_tick.alias("next_tick"),
        times.report_label(next_tick).alias("report_label"),
    )


ARRIVAL_TIMES_SQL = f"""
SELECT arrival_no, {sql.format_iso_timestamp("make_timestamp(epoch_us(received_at))")} AS received_label,
       {sql.floor_time("received_at", 5)} AS last_tick, {sql.next_tick("received_at")} AS next_tick,
       strftime(next_tick, '%Y-%m-%d %H:%M:%S') AS report_label
FROM received_posts
"""
