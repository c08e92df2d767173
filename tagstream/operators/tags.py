"""Extract, count and rank hashtags. Extraction and counting also support streaming DataFrames.

Tags are never normalised here: case, whitespace and Unicode form are significant, and null and
the empty string each count as a distinct tag.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstream.functions.columns import ColumnOrName
from tagstream.functions.payloads import decode_json
from tagstream.functions.text import distinct_tags, format_report_line, tag_label
from tagstream.operators.ordered import with_rank
from tagstream.schemas import MESSAGE_SCHEMA, only

# Maximum number of tags in a report.
REPORT_LIMIT = 999_999

FEW_LEADERS = 2500
ONE_TASK_TAGS = 200_000


def parse_message_tags(payload: ColumnOrName = "value") -> Column:
    """Parse the tag array from a raw message. Other fields are only checked for syntax."""
    return decode_json(payload, only(MESSAGE_SCHEMA, "hashtags"))["hashtags"]


def project_tags(messages: DataFrame, *keep_cols: ColumnOrName) -> DataFrame:
    """Select ``keep_cols`` and the parsed ``hashtags``, which is null for a malformed payload."""
    return messages.select(*keep_cols, parse_message_tags().alias("hashtags"))


def filter_tagged(posts: DataFrame) -> DataFrame:
    """Return the posts whose tag array is neither null nor empty."""
    return posts.filter(F.size("hashtags") > 0)


def explode_tags(
    posts: DataFrame, *keep_cols: ColumnOrName, tags: ColumnOrName = "hashtags"
) -> DataFrame:
    """Return one ``hashtag`` row per array element, including duplicates and nulls."""
    return posts.select(*keep_cols, F.explode(tags).alias("hashtag"))


def explode_distinct_tags(posts: DataFrame, *keep_cols: ColumnOrName) -> DataFrame:
    """Return one ``hashtag`` row per post and distinct non-null tag."""
    return explode_tags(posts, *keep_cols, tags=distinct_tags())


def tag_counts(
    posts: DataFrame, *group_cols: str, tags: ColumnOrName = "hashtags"
) -> DataFrame:
    """Return the occurrence ``count`` of each tag, grouped by ``group_cols``.

    Partial aggregation runs before the shuffle, so a hot tag shuffles one row per task. To count
    raw messages, pass ``tags=parse_message_tags()``, which parses each message once.
    """
    return (
        explode_tags(posts, *group_cols, tags=tags)
        .groupBy(*group_cols, "hashtag")
        .count()
    )


def count_sort_order() -> list[Column]:
    """Return the report sort order: count descending, then tag by code point, nulls first."""
    return [F.desc("count"), F.asc_nulls_first("hashtag")]


def rank_by_count_and_name(counts: DataFrame) -> DataFrame:
    """Add a ``rank`` by descending count, breaking ties by tag name."""
    return with_rank(counts, count_sort_order()).select("rank", *counts.columns)


def top_tags(
    counts: DataFrame, n: int = REPORT_LIMIT, size: int | None = None
) -> DataFrame:
    """Return the top ``n`` tags with their ``rank``; ``size`` is the input row count, if known.

    If ``n`` or ``size`` is small enough, a single task ranks the local top ``n`` rows from every
    partition. Otherwise all counts are ranked in parallel.
    """
    if n > FEW_LEADERS and (size is None or size > ONE_TASK_TAGS):
        return rank_by_count_and_name(counts).filter(F.col("rank") <= n)
    top_counts = counts.orderBy(*count_sort_order()).limit(n)
    rank = F.row_number().over(Window.orderBy(*count_sort_order())).cast("long")
    return top_counts.select(rank.alias("rank"), *counts.columns)


def rank_by_first_seen(posts: DataFrame, seq: str = "seq") -> DataFrame:
    """Rank tags by count, breaking ties by first occurrence (``seq``, then array position)."""
    # Group by array position first so the large aggregation is numeric and uses a hash aggregate.
    counts = (
        posts.select(seq, F.posexplode("hashtags").alias("slot", "hashtag"))
        .groupBy("hashtag", "slot")
        .agg(F.count("*").alias("count"), F.min(seq).alias(seq))
        .groupBy("hashtag")
        .agg(
            F.sum("count").alias("count"),
            F.min(F.struct(seq, "slot")).alias("first_seen"),
        )
    )
    return with_rank(counts, [F.desc("count"), "first_seen"]).select(
        "rank", "hashtag", "count"
    )


def with_tag_labels(counts: DataFrame) -> DataFrame:
    """Add the display columns ``label`` (``#tag``) and ``line`` (``#tag: 3``)."""
    return counts.withColumns(
        {"label": tag_label("hashtag"), "line": format_report_line("hashtag", "count")}
    )


def compare_counts(**datasets: DataFrame) -> DataFrame:
    """Count tags across several post datasets, returning one count column per dataset."""
    occurrences = reduce(
        DataFrame.unionByName,
        (
            explode_tags(posts, F.lit(i).alias("side"))
            for i, posts in enumerate(datasets.values())
        ),
    )
    return occurrences.groupBy("hashtag").agg(
        *(F.count_if(F.col("side") == i).alias(name) for i, name in enumerate(datasets))
    )
