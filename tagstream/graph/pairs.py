"""Tag co-occurrence counts and frequent itemsets.

Pairs are generated within each post's tag list, never across the posts of a tag, and are partially
aggregated before the shuffle. The cost of a hot tag is therefore just that of processing its posts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.functions.columns import int_div
from tagstream.functions.text import distinct_tags
from tagstream.session import get_shuffle_partitions
from tagstream.sources.storage import stage, stage_measured

MIN_SHARED_POSTS = 2
LONG_LIST_THRESHOLD = 256

_SHORT_LIST_THRESHOLD = 8
_PAIR_COLUMNS = ["tag_a", "tag_b"]


def tag_sets(posts: DataFrame) -> DataFrame:
    """Return each post's distinct non-null ``tags``, sorted by code point."""
    return posts.select(F.sort_array(distinct_tags()).alias("tags"))


def count_posts_per_tag(post_tags: DataFrame) -> DataFrame:
    """Count the :func:`tag_sets` rows that contain each tag, as ``(hashtag, count)``."""
    return (
        post_tags.select(F.explode("tags").alias("hashtag")).groupBy("hashtag").count()
    )


def _after(tags_col: str, position_col: str) -> Column:
    return F.slice(tags_col, F.col(position_col) + 2, F.size(tags_col))


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_COLUMNS).agg(F.sum("n_posts").alias("n_posts"))


def _aggregate_duplicate_lists(post_tags: DataFrame) -> DataFrame:
    """Return ``(tags, n_posts)``, aggregating duplicate lists unless they are cheap to pair."""
    is_short = F.size("tags") <= _SHORT_LIST_THRESHOLD
    list_counts = (
        post_tags.filter(~is_short).groupBy("tags").agg(F.count("*").alias("n_posts"))
    )
    return list_counts.union(post_tags.filter(is_short).withColumn("n_posts", F.lit(1)))


def _explode_pairs(tag_lists: DataFrame) -> DataFrame:
    exploded = tag_lists.select("*", F.posexplode("tags").alias("at", "tag_a"))
    return exploded.select(
        "tag_a", F.explode(_after("tags", "at")).alias("tag_b"), "n_posts"
    )


def _explode_pairs_by_chunk(members: DataFrame, chunk_size: int) -> DataFrame:
    """Generate the pairs in long lists in small chunks, repartitioned to spread the load."""
    chunks = members.groupBy(
        "list", "n_posts", int_div("at", chunk_size).alias("chunk")
    ).agg(F.collect_list("tag").alias("tags"))
    return (
        chunks.withColumn("chunk", F.explode(F.sequence(F.lit(0), "chunk")))
        .join(chunks.withColumnRenamed("tags", "earlier"), ["list", "n_posts", "chunk"])
        .repartition(get_shuffle_partitions(members.sparkSession))
        .withColumn("tag_a", F.explode("earlier"))
        .select("tag_a", F.explode("tags").alias("tag_b"), "n_posts")
        .filter(F.col("tag_a") < F.col("tag_b"))
    )


def _pairs_with_long_lists(tag_lists: DataFrame, long_list_threshold: int) -> DataFrame:
    """Return all candidate pairs that may share two posts, without fully expanding long lists.

    Within long lists, only tags that occur in more than one are paired. A pair with a tag that
    occurs in just one must also occur in a short list to qualify, so it has already been generated
    and is looked up in the long list instead.
    """
    is_long = F.size("tags") > long_list_threshold
    short_list_pairs = stage(
        _sum_pair_counts(_explode_pairs(tag_lists.filter(~is_long)))
    )
    long_lists = tag_lists.filter(is_long).withColumn(
        "list", F.monotonically_increasing_id()
    )
    members = stage(
        long_lists.select("list", "n_posts", F.posexplode("tags").alias("at", "tag"))
    )
    singleton_tags = stage(
        members.groupBy("tag")
        .agg(F.min("list").alias("list"), F.sum("n_posts").alias("n_posts"))
        .filter("n_posts = 1")
    )
    both_directions = F.explode(F.create_map("tag_a", "tag_b", "tag_b", "tag_a")).alias(
        "tag", "other"
    )
    matched_pairs = (
        short_list_pairs.select(*_PAIR_COLUMNS, both_directions)
        .join(singleton_tags, "tag")
        .join(
            members.select("list", F.col("tag").alias("other")),
            ["list", "other"],
            "left_semi",
        )
        .select(*_PAIR_COLUMNS, "n_posts")
        .distinct()
    )
    long_list_pairs = _explode_pairs_by_chunk(
        members.join(singleton_tags, "tag", "left_anti"), long_list_threshold
    )
    return short_list_pairs.union(matched_pairs).union(long_list_pairs)


def build_cooccurrence_edges(
    post_tags: DataFrame, long_list_threshold: int = LONG_LIST_THRESHOLD
) -> DataFrame:
    """Return ``(tag_a, tag_b, n_posts)``, ``tag_a < tag_b``, for tags sharing two or more posts."""
    max_list_size = post_tags.agg(F.max(F.size("tags"))).first()[0] or 0
    tag_lists = _aggregate_duplicate_lists(post_tags)
    if max_list_size > long_list_threshold:
        pairs = _pairs_with_long_lists(tag_lists, long_list_threshold)
    else:
        pairs = _explode_pairs(tag_lists)
    return _sum_pair_counts(pairs).filter(F.col("n_posts") >= MIN_SHARED_POSTS)


def _stage_tag_counts(post_tags: DataFrame) -> tuple[DataFrame, int]:
    """Stage counts as in :func:`count_posts_per_tag` and count tagged posts in the same pass."""
    tag_counts = (
        post_tags.select(F.posexplode("tags").alias("at", "hashtag"))
        .groupBy("hashtag")
        .agg(F.count("*").alias("count"), F.count_if(F.col("at") == 0).alias("n_first"))
    )
    tag_counts, metrics = stage_measured(tag_counts, n_tagged=F.sum("n_first"))
    return tag_counts.drop("n_first"), metrics["n_tagged"] or 0


def compute_pair_strengths(posts: DataFrame) -> DataFrame:
    """Return the edges from :func:`build_cooccurrence_edges` with their Jaccard index and lift."""
    post_tags = tag_sets(posts)
    tag_counts, n_tagged = _stage_tag_counts(post_tags)
    n_both = F.col("n_posts")
    n_a = F.col("n_a")
    n_b = F.col("n_b")
    return (
        build_cooccurrence_edges(post_tags)
        .join(tag_counts.toDF("tag_a", "n_a"), "tag_a")
        .join(tag_counts.toDF("tag_b", "n_b"), "tag_b")
        .select(
            *_PAIR_COLUMNS,
            n_both,
            (n_both / (n_a + n_b - n_both)).alias("jaccard"),
            (n_both.cast("double") * n_tagged / (n_a.cast("double") * n_b)).alias(
                "lift"
            ),
        )
    )


def find_frequent_itemsets(
    posts: DataFrame, min_posts: int = 3, one_in: int = 2000, max_size: int = 4
) -> DataFrame:
    """Find frequent itemsets of 2 to ``max_size`` tags.

    An itemset must occur in at least ``min_posts`` posts and have support of at least
    ``1 / one_in`` among tagged posts.

    Itemsets grow by one tag per iteration. Within each post, only frequent itemsets that share a
    prefix are combined, which avoids enumerating every subset of a long list. FP-growth has no
    itemset size limit and would be intractable on just three identical long lists.
    """
    post_tags = tag_sets(posts)
    tag_counts, n_tagged = _stage_tag_counts(post_tags)
    is_frequent = F.col("count") >= max(min_posts, -(-n_tagged // one_in))
    baskets = stage(
        post_tags.groupBy("tags")
        .count()
        .filter(F.size("tags") > 1)
        .withColumn("basket", F.monotonically_increasing_id())
    )
    basket_itemsets = baskets.select(
        "basket", "count", F.explode("tags").alias("tag")
    ).select("basket", "count", F.array("tag").alias("hashtags"))
    frequent = tag_counts.filter(is_frequent).select(
        F.array("hashtag").alias("hashtags"), "count"
    )
    all_frequent = frequent.limit(0)
    for size in range(1, max_size):
        basket_itemsets = _extend_itemsets(
            basket_itemsets.join(frequent, "hashtags", "left_semi"), size
        )
        counts = basket_itemsets.groupBy("hashtags").agg(F.sum("count").alias("count"))
        frequent = stage(counts.filter(is_frequent))
        all_frequent = all_frequent.union(frequent)
    support = F.try_divide("count", F.lit(n_tagged))
    return all_frequent.select(
        "hashtags", F.col("count").alias("n_posts"), support.alias("support")
    )


def _extend_itemsets(basket_itemsets: DataFrame, size: int) -> DataFrame:
    """Build ``size + 1`` candidates from each basket's itemsets that differ only in the last tag."""
    prefix_groups = stage(
        basket_itemsets.groupBy(
            "basket", "count", F.slice("hashtags", 1, size - 1).alias("stem")
        )
        .agg(F.sort_array(F.collect_list(F.col("hashtags")[size - 1])).alias("tags"))
        .filter(F.size("tags") > 1)
    )
    return (
        prefix_groups.select("*", F.posexplode("tags").alias("at", "tag_a"))
        .withColumn("tag_b", F.explode(_after("tags", "at")))
        .select(
            "basket",
            "count",
            F.concat("stem", F.array(*_PAIR_COLUMNS)).alias("hashtags"),
        )
    )
