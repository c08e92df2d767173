"""Topic lookup against the pool of curated tags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.functions.columns import typed_literal
from tagstream.functions.text import distinct_tags
from tagstream.operators.balance import skew_aware_join

MAX_INLINE_TAGS = 10_000


class TagPool:
    """Lookup table of curated ``(tag, topic)`` rows, unique by tag.

    A pool of up to ``inline_tags`` tags is inlined as a literal hash table to avoid shuffling
    the posts. Larger pools fall back to a join.
    """

    def __init__(self, table: DataFrame, inline_tags: int = MAX_INLINE_TAGS):
        self._table = table.select("tag", "topic")
        rows = (
            self._table.withColumn("hash", F.hash("tag"))
            .limit(inline_tags + 1)
            .collect()
        )
        self._is_small = len(rows) <= inline_tags
        # Spark map lookups are linear scans, so hash the tags into many small maps.
        self._buckets: list[dict[str, str | None]] = [{} for _ in range(len(rows) + 1)]
        for tag, topic, tag_hash in rows:
            self._buckets[tag_hash % len(self._buckets)][tag] = topic

    def annotate(self, posts: DataFrame) -> DataFrame:
        """Add each post's distinct ``topics`` and a ``has_unknown_tag`` flag, both non-null."""
        annotated = self._inline(posts) if self._is_small else self._join(posts)
        return annotated.withColumns(
            {
                "topics": F.coalesce("topics", F.array()),
                "has_unknown_tag": F.coalesce("has_unknown_tag", F.lit(False)),
            }
        )

    def _inline(self, posts: DataFrame) -> DataFrame:
        buckets = typed_literal(self._buckets, "array<map<string, string>>")

        def get_bucket(tag: Column) -> Column:
            return buckets[F.pmod(F.hash(tag), F.lit(len(self._buckets)))]

        def is_unknown(tag: Column) -> Column:
            return tag.isNull() | ~F.map_contains_key(get_bucket(tag), tag)

        topics = F.transform(
            "hashtags", lambda tag: F.try_element_at(get_bucket(tag), tag)
        )
        return posts.withColumns(
            {
                "topics": distinct_tags(topics),
                "has_unknown_tag": F.exists("hashtags", is_unknown),
            }
        )

    def _join(self, posts: DataFrame) -> DataFrame:
        keyed_posts = posts.withColumn("_list", F.sha2(F.to_json("hashtags"), 256))
        topics_by_tag_list = (
            keyed_posts.select("_list", F.explode("hashtags").alias("hashtag"))
            .distinct()
            .join(self._table, F.col("hashtag") == F.col("tag"), "left")
            .groupBy("_list")
            .agg(
                F.collect_set("topic").alias("topics"),
                F.bool_or(F.col("tag").isNull()).alias("has_unknown_tag"),
            )
        )
        return skew_aware_join(keyed_posts, topics_by_tag_list, "_list", "left").drop(
            "_list"
        )
