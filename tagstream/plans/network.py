"""Jobs that analyse the tag co-occurrence graph."""

from pyspark.sql import DataFrame, SparkSession

from tagstream.graph.centrality import pagerank
from tagstream.graph.communities import detect_communities
from tagstream.graph.connectivity import connected_components, find_nearest_topics
from tagstream.graph.network import Network
from tagstream.graph.pairs import find_frequent_itemsets, compute_pair_strengths
from tagstream.operators.tags import explode_distinct_tags
from tagstream.plans import sql_parts as sql
from tagstream.sources.tables import read_table

_TAG_GRAPH_CTES = f"""
uses AS MATERIALIZED (SELECT seq, hashtag FROM {sql.POST_TAGS}),
tags AS MATERIALIZED (SELECT hashtag, count(*) AS n FROM uses GROUP BY hashtag),
arcs AS MATERIALIZED (
    SELECT a.hashtag AS src, b.hashtag AS dst, count(*) AS weight
    FROM uses a JOIN uses b ON a.seq = b.seq AND a.hashtag <> b.hashtag
    GROUP BY ALL HAVING weight >= 2)"""
_N_TAGGED = "(SELECT count(DISTINCT seq) FROM uses)"


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count, Jaccard similarity and lift of tag pairs."""
    return compute_pair_strengths(read_table(spark, data_dir, "posts"))


TAG_PAIRS_SQL = f"""
WITH {_TAG_GRAPH_CTES}
SELECT src AS tag_a, dst AS tag_b, weight AS n_posts, weight / (a.n + b.n - weight) AS jaccard,
       weight * {_N_TAGGED} / (a.n * b.n) AS lift
FROM arcs JOIN tags a ON a.hashtag = src JOIN tags b ON b.hashtag = dst WHERE src < dst
"""


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four tags."""
    return find_frequent_itemsets(read_table(spark, data_dir, "posts"))


FREQUENT_SETS_SQL = f"""
WITH RECURSIVE {_TAG_GRAPH_CTES},
needed AS (SELECT greatest(3, {_N_TAGGED} / 2000) AS n),
common AS MATERIALIZED (SELECT * FROM uses JOIN tags USING (hashtag) WHERE n >= (FROM needed)),
subsets(seq, hashtags) AS (
    SELECT seq, [hashtag] FROM common
    UNION ALL
    SELECT seq, list_append(hashtags, hashtag) FROM subsets JOIN common USING (seq)
    WHERE len(hashtags) < 4 AND hashtag > hashtags[-1])
SELECT hashtags, count(*) AS n_posts, n_posts / {_N_TAGGED} AS support
FROM subsets WHERE len(hashtags) > 1 GROUP BY hashtags HAVING n_posts >= (FROM needed)
"""


def tag_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for each tag with at least one edge."""
    return pagerank(Network.from_posts(read_table(spark, data_dir, "posts")))


TAG_PAGERANK_SQL = f"""
WITH RECURSIVE {_TAG_GRAPH_CTES},
nodes AS MATERIALIZED (
    SELECT src AS hashtag, CAST(sum(weight) AS BIGINT) AS strength, count(*) OVER () AS size
    FROM arcs GROUP BY src),
scores(step, hashtag, score) AS (
    SELECT 0, hashtag, 1 / size FROM nodes
    UNION ALL
    SELECT step + 1, dst, 0.15 / size + 0.85 * sum(score * weight / strength)
    FROM scores JOIN nodes USING (hashtag) JOIN arcs ON src = hashtag
    WHERE step < 20 GROUP BY step, dst, size)
SELECT hashtag, strength, score FROM scores JOIN nodes USING (hashtag) WHERE step = 20
"""


def tag_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the tag graph."""
    posts = read_table(spark, data_dir, "posts")
    return connected_components(
        Network.from_posts(posts), explode_distinct_tags(posts).distinct()
    )


TAG_COMPONENTS_SQL = f"""
WITH RECURSIVE {_TAG_GRAPH_CTES},
reached(root, hashtag) AS (
    SELECT hashtag, hashtag FROM tags ANTI JOIN arcs ON src = hashtag AND dst < src
    UNION
    SELECT root, dst FROM reached JOIN arcs ON src = hashtag WHERE dst > root)
SELECT hashtag, min(root) AS component, count(*) OVER (PARTITION BY min(root)) AS n_tags
FROM reached GROUP BY hashtag
"""


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of tags that co-occur more with each other than with other tags."""
    return detect_communities(Network.from_posts(read_table(spark, data_dir, "posts")))


def spread_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each tag the topic of the nearest curated tag in the graph."""
    posts = read_table(spark, data_dir, "posts")
    tag_pool = read_table(spark, data_dir, "tag_pool")
    return find_nearest_topics(
        Network.from_posts(posts), explode_distinct_tags(posts).distinct(), tag_pool
    )


NEAREST_TOPICS_SQL = f"""
WITH RECURSIVE {_TAG_GRAPH_CTES},
reached(hashtag, topic, hops) USING KEY (hashtag) AS (
    SELECT tag, topic, 0 FROM tag_pool WHERE topic IS NOT NULL
    UNION ALL
    SELECT dst, min(topic), min(hops) + 1 FROM reached JOIN arcs ON src = hashtag
    WHERE dst NOT IN (SELECT hashtag FROM recurring.reached) GROUP BY dst)
SELECT hashtag, topic, hops FROM tags LEFT JOIN reached USING (hashtag)
"""
