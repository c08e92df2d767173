"""Analytics jobs for tags, authors and topics."""

from pyspark.sql import DataFrame, SparkSession

from tagstream.operators import engagement, spelling, trends
from tagstream.operators.pool import TagPool
from tagstream.plans import sql_parts as sql
from tagstream.sources.tables import read_table

_DAILY_POSTS = f"""(
    SELECT post_day, hashtag, count(*) AS n_posts FROM {sql.POST_TAGS}
    WHERE post_day IS NOT NULL GROUP BY ALL)"""
_AUTHOR_TAGS = f"""(
    SELECT username, hashtag, count(*) AS n FROM {sql.POST_TAGS}
    WHERE username IS NOT NULL GROUP BY ALL)"""


def normalized_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tags with spelling variants merged, and report each tag's most common spelling."""
    return spelling.merge_spelling_variants(read_table(spark, data_dir, "posts"))


def text_tag_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tags that appear in a post's text or its tag array, but not both."""
    return spelling.find_tag_mismatches(read_table(spark, data_dir, "posts"))


TAG_MISMATCHES_SQL = rf"""
WITH found AS (
    SELECT seq, id, token[2:] AS hashtag, 'text' AS found_in
    FROM (SELECT *, unnest(regexp_split_to_array(text, '[ \t\r\n]')) AS token FROM posts)
    WHERE token LIKE '#_%'
    UNION
    SELECT seq, id, hashtag, 'list' FROM {sql.POST_TAGS})
SELECT * FROM found QUALIFY count(*) OVER (PARTITION BY seq, hashtag) = 1
"""


def tag_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate posts, distinct authors, likes and retweets per tag."""
    return engagement.engagement_by_tag(read_table(spark, data_dir, "posts"))


TAG_ENGAGEMENT_SQL = f"""
SELECT hashtag, count(*) AS n_posts, count(DISTINCT username) AS n_users,
       CAST(coalesce(sum(likes) FILTER (likes >= 0), 0) AS BIGINT) AS sum_likes,
       CAST(coalesce(sum(retweets) FILTER (retweets >= 0), 0) AS BIGINT) AS sum_retweets,
       avg(likes) FILTER (likes >= 0) AS mean_likes,
       median(CAST(likes AS DOUBLE)) FILTER (likes >= 0) AS median_likes
FROM {sql.POST_TAGS} GROUP BY hashtag
"""


def top_viral_posts_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three posts per tag by viral score."""
    return engagement.top_viral_posts(read_table(spark, data_dir, "received_posts"))


MOST_VIRAL_SQL = f"""
SELECT hashtag,
       row_number() OVER (PARTITION BY hashtag ORDER BY max(viral_score) DESC, len(id), id) AS rank,
       id, max(viral_score) AS viral_score
FROM {sql.RECEIVED_TAGS} WHERE id IS NOT NULL AND hashtag IS NOT NULL AND isfinite(viral_score)
GROUP BY hashtag, id QUALIFY rank <= 3
"""


def daily_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten tags with their share of daily volume and previous-day rank."""
    return trends.daily_leaders(read_table(spark, data_dir, "posts"))


DAILY_TOP_TAGS_SQL = f"""
WITH ranks AS (
    SELECT post_day, row_number() OVER (PARTITION BY post_day {sql.ORDER_BY_COUNT}) AS rank,
           hashtag, count, count / sum(count) OVER (PARTITION BY post_day) AS share
    FROM (SELECT post_day, hashtag, count(*) AS count
          FROM (SELECT post_day, unnest(hashtags) AS hashtag FROM {sql.DATED_POSTS})
          WHERE post_day IS NOT NULL GROUP BY ALL))
SELECT today.*, earlier.rank AS previous_rank
FROM ranks today LEFT JOIN ranks earlier
  ON earlier.post_day = today.post_day - 1 AND earlier.hashtag IS NOT DISTINCT FROM today.hashtag
WHERE today.rank <= 10
"""


def trending_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days when a tag's usage spikes relative to the preceding seven days."""
    return trends.detect_spikes(read_table(spark, data_dir, "posts"))


TRENDING_TAGS_SQL = f"""
WITH daily AS {_DAILY_POSTS}, days AS (SELECT DISTINCT post_day AS known FROM {sql.DATED_POSTS})
SELECT *, 7 * n_posts / (prior_posts + 7) AS growth FROM (
    SELECT *, (SELECT CAST(coalesce(sum(n_posts), 0) AS BIGINT) FROM daily earlier
               WHERE earlier.hashtag = today.hashtag
                 AND today.post_day - earlier.post_day BETWEEN 1 AND 7) AS prior_posts
    FROM daily today
    WHERE (SELECT count(*) FROM days WHERE post_day - known BETWEEN 1 AND 7) = 7)
WHERE growth >= 3
"""


def tag_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's first, last and peak day, and its longest streak of active days."""
    return trends.summarise_tag_lifecycles(read_table(spark, data_dir, "posts"))


TAG_LIFECYCLE_SQL = f"""
SELECT hashtag, min(post_day) AS first_day, max(post_day) AS last_day, count(*) AS active_days,
       first(post_day ORDER BY n_posts DESC, post_day) AS peak_day, max(n_posts) AS peak_posts,
       CAST(list_max(map_values(histogram(streak))) AS BIGINT) AS longest_streak
FROM (SELECT *, post_day - CAST(row_number() OVER (PARTITION BY hashtag ORDER BY post_day)
                                AS INTEGER) AS streak FROM {_DAILY_POSTS})
GROUP BY hashtag
"""


def tag_author_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each tag's usage is among its authors."""
    return engagement.author_concentration(read_table(spark, data_dir, "posts"))


AUTHOR_CONCENTRATION_SQL = f"""
SELECT hashtag, CAST(sum(n) AS BIGINT) AS n_posts,
       first(username ORDER BY n DESC, username) AS top_user, max(n / whole) AS top_share,
       sum((n / whole) ^ 2) AS concentration,
       count(*) FILTER (2 * (so_far - n) < whole) AS users_for_half
FROM (SELECT *, sum(n) OVER (PARTITION BY hashtag) AS whole,
             sum(n) OVER (PARTITION BY hashtag ORDER BY n DESC, username) AS so_far
      FROM {_AUTHOR_TAGS})
GROUP BY hashtag
"""


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each author's activity, engagement and most used tag."""
    return engagement.build_author_profiles(read_table(spark, data_dir, "posts"))


USER_PROFILES_SQL = f"""
WITH tastes AS (
    SELECT username, count(*) AS n_tags, first(hashtag ORDER BY n DESC, hashtag) AS favourite_tag
    FROM {_AUTHOR_TAGS} GROUP BY username)
SELECT username, count(*) AS n_posts, coalesce(n_tags, 0) AS n_tags, favourite_tag,
       CAST(coalesce(sum(likes) FILTER (likes >= 0), 0) AS BIGINT) AS sum_likes,
       CAST(coalesce(sum(retweets) FILTER (retweets >= 0), 0) AS BIGINT) AS sum_retweets,
       min(posted_at) AS first_post, max(posted_at) AS last_post
FROM {sql.DATED_POSTS} LEFT JOIN tastes USING (username)
WHERE username IS NOT NULL GROUP BY username, n_tags, favourite_tag
"""


def topic_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up posts, authors and likes by topic and day, counting each post once per subtotal."""
    pool = TagPool(read_table(spark, data_dir, "tag_pool"))
    return engagement.rollup_by_topic_and_day(
        read_table(spark, data_dir, "posts"), pool
    )


TOPIC_ROLLUP_SQL = f"""
SELECT grain, topic, post_day, count(*) AS n_posts, count(DISTINCT username) AS n_users,
       CAST(coalesce(sum(likes) FILTER (likes >= 0), 0) AS BIGINT) AS sum_likes
FROM (SELECT ['topic_day', 'topic', 'day', 'all'][grouping(topic, post_day) + 1] AS grain,
             topic, post_day, username, likes
      FROM {sql.POST_TAGS} JOIN tag_pool ON tag = hashtag
      WHERE topic IS NOT NULL AND post_day IS NOT NULL
      GROUP BY seq, username, likes, CUBE (topic, post_day))
GROUP BY ALL
"""
