"""Author segmentation by topic distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagstream.operators.ordered import with_rank
from tagstream.operators.tags import explode_distinct_tags
from tagstream.sources.storage import stage_with_count, stage_measured


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector column.

    A JSON round trip is the only way to build one from its underlying fields without a Python UDF.
    """
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector = F.struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    return F.from_json(
        F.to_json(F.struct(vector)), StructType().add("vector", VectorUDT())
    ).vector


def segment_authors_by_topic(
    posts: DataFrame, tag_pool: DataFrame, k: int = 10, seed: int = 42
) -> DataFrame:
    """Cluster authors with k-means on each topic's share of their tag usage.

    Returns ``(username, n_uses, segment)``. Author profiles are sparse vectors with one dimension
    per topic.
    """
    curated_tags = tag_pool.filter(F.col("topic").isNotNull())
    topics = with_rank(curated_tags.select("topic").distinct(), ["topic"])
    topic_lookup, metrics = stage_measured(
        curated_tags.join(topics, "topic").select(
            F.col("tag").alias("hashtag"), (F.col("rank") - 1).alias("axis")
        ),
        n_topics=F.zeroifnull(F.max("axis")) + 1,
    )
    shares = F.transform("uses.count", lambda count: count / F.col("n_uses"))
    profile = _sparse_vector(metrics["n_topics"], F.col("uses.axis"), shares)
    profiles, n_authors = stage_with_count(
        explode_distinct_tags(posts.filter(F.col("username").isNotNull()), "username")
        .join(topic_lookup, "hashtag")
        .groupBy("username", "axis")
        .count()
        .groupBy("username")
        .agg(
            F.sum("count").alias("n_uses"),
            F.sort_array(F.collect_list(F.struct("axis", "count"))).alias("uses"),
        )
        .select("username", "n_uses", profile.alias("features"))
    )
    if not n_authors:
        return profiles.select("username", "n_uses", F.lit(0).alias("segment"))
    # The block solver, which Spark would pick, fails if it starts with fewer than k centres.
    kmeans = KMeans(predictionCol="segment", solver="row", k=k, seed=seed, tol=0.01)
    return kmeans.fit(profiles).transform(profiles).drop("features")
