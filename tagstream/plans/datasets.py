"""Jobs that generate, load, validate, upsert and export post datasets."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.operators.pool import TagPool
from tagstream.operators.tags import rank_by_first_seen, with_tag_labels
from tagstream.operators.validation import failing_posts, summarise_rule_violations
from tagstream.plans import sql_parts as sql
from tagstream.schemas import POST_FIELDS
from tagstream.sources.json_files import (
    write_json_lines,
    load_post_folder,
    summarise_array_files,
)
from tagstream.sources.post_table import PostTable
from tagstream.sources.raw_files import unpack_files
from tagstream.sources.storage import save, new_scratch_path
from tagstream.sources.synthetic import synthetic_posts
from tagstream.sources.tables import read_table

SEED = 42
# Upper bound for generated post timestamps, and the start time for publishing them.
DATASET_TIME = datetime(2024, 2, 1, tzinfo=timezone.utc)


def unpack_post_files(spark: SparkSession, data_dir: str) -> str:
    """Unpack the input files in ``post_files`` into a scratch folder and return its path."""
    folder = new_scratch_path(spark, "delivery")
    unpack_files(read_table(spark, data_dir, "post_files"), folder)
    return folder


def generate_post_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate, save and reload as many synthetic posts as are stored, using the tag pool."""
    n_posts = read_table(spark, data_dir, "posts").count()
    pool = read_table(spark, data_dir, "tag_pool")
    posts = synthetic_posts(spark, n_posts, SEED, DATASET_TIME, pool)
    return write_json_lines(posts, new_scratch_path(spark, "generated")).posts


def export_posts_with_tag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the posts as JSON and rank the exported tags as a baseline for consumer output."""
    export = write_json_lines(
        read_table(spark, data_dir, "posts"), new_scratch_path(spark, "export")
    )
    return with_tag_labels(rank_by_first_seen(export.posts)).select(
        "rank", "hashtag", "label", "count"
    )


TAG_SUMMARY_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, min([seq, slot])) AS rank,
       hashtag, '#' || hashtag AS label, count(*) AS count
FROM (SELECT seq, unnest(hashtags) AS hashtag, generate_subscripts(hashtags, 1) AS slot FROM posts)
GROUP BY hashtag
"""


def load_post_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input files into a typed table, quarantining unreadable files."""
    folder = unpack_post_files(spark, data_dir)
    load_result = load_post_folder(spark, folder, new_scratch_path(spark, "load"))
    return load_result.posts.select(
        "file_id", F.col("item_no").cast("int"), *POST_FIELDS
    )


FILE_POSTS_SQL = f"SELECT * FROM {sql.FILE_POSTS}"


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the post count and total size of the input files."""
    return summarise_array_files(read_table(spark, data_dir, "post_files"))


DATASET_SUMMARY_SQL = f"""
SELECT count(*) AS n_files, count(*) - count(docs) AS n_bad_files,
       CAST(coalesce(sum(len(docs)), 0) AS BIGINT) AS n_posts,
       CAST(coalesce(sum(strlen(content)), 0) AS BIGINT) AS size_bytes,
       size_bytes / 1048576 AS size_mb
FROM {sql.FILES}
"""


def validate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the posts that fail validation and count the violations per rule."""
    pool = TagPool(read_table(spark, data_dir, "tag_pool"))
    invalid_posts = failing_posts(read_table(spark, data_dir, "posts"), pool)
    return summarise_rule_violations(
        save(invalid_posts, new_scratch_path(spark, "failing_posts"))
    )


RULE_VIOLATIONS_SQL = f"""
WITH kept AS (
    SELECT seq, unnest([
        ('id', regexp_full_match(id, '[0-9]{{6,}}')),
        ('text', text <> ''),
        ('username', username <> ''),
        ('created_at', posted_at IS NOT NULL),
        ('likes', likes BETWEEN 0 AND 500),
        ('retweets', retweets BETWEEN 0 AND 100),
        ('tag_count', len(hashtags) BETWEEN 1 AND 4),
        ('tag_repeat', hashtags IS NULL OR list_count(hashtags) = list_unique(hashtags)),
        ('tag_known', seq NOT IN (
            SELECT seq FROM (SELECT seq, unnest(hashtags) AS tag FROM posts)
            ANTI JOIN tag_pool USING (tag)))
    ]::STRUCT(rule VARCHAR, ok BOOLEAN)[], recursive := true)
    FROM (SELECT 1) LEFT JOIN {sql.DATED_POSTS} ON true)
SELECT rule, count(seq) FILTER (ok IS NOT TRUE) AS n_failed,
       min(seq) FILTER (ok IS NOT TRUE) AS first_seq
FROM kept GROUP BY rule
"""


def upsert_posts_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the input files into the stored posts by id and return each post with its outcome."""
    table = PostTable(
        new_scratch_path(spark, "posts"), initial=read_table(spark, data_dir, "posts")
    )
    return table.merge_files(spark, unpack_post_files(spark, data_dir))


MERGED_POSTS_SQL = f"""
WITH stored AS (SELECT {sql.POST_COLUMNS} FROM posts),
incoming AS (
    SELECT {sql.POST_COLUMNS} FROM {sql.FILE_POSTS} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id DESC, item_no DESC) = 1),
changes AS (SELECT * FROM incoming EXCEPT SELECT * FROM stored)
SELECT *, CASE WHEN id IN (SELECT id FROM stored) THEN 'updated' ELSE 'inserted' END AS outcome
FROM changes
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN changes USING (id)
"""
