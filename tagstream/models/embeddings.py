"""Hashtag embeddings learned from co-occurring words and tags."""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.functions.columns import evaluate_once
from tagstream.functions.text import distinct_tags, extract_words, tag_label
from tagstream.graph.pairs import LONG_LIST_THRESHOLD
from tagstream.models.neighbours import (
    N_ORDERINGS,
    TARGET_RECALL,
    find_nearest_neighbours,
)
from tagstream.operators.balance import repartition_small_scan
from tagstream.operators.ordered import with_rank
from tagstream.session import get_shuffle_partitions
from tagstream.sources.storage import (
    create_empty_df,
    stage,
    stage_with_count,
    stage_measured,
)

DIMENSIONS = 24

_PAIRS_PER_BLOCK = 100_000


def _count_cooccurrences(posts: DataFrame) -> DataFrame:
    """Count the posts in which each tag co-occurs with each term (a word or a ``#tag``).

    Returns ``(hashtag, term, count)``. To limit skew, long tag lists are split into chunks, each
    paired with the post's full term list.
    """
    post_terms = repartition_small_scan(posts, "seq").select(
        distinct_tags().alias("tags"), "text"
    )
    terms = F.concat(
        F.array_distinct(extract_words("text")), F.transform("tags", tag_label)
    )
    post_terms = post_terms.select("tags", terms.alias("terms"))
    is_long = F.size("tags") > LONG_LIST_THRESHOLD
    chunks = (
        post_terms.filter(is_long)
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(1), F.size("tags"), F.lit(LONG_LIST_THRESHOLD))),
        )
        .select(F.slice("tags", "first", LONG_LIST_THRESHOLD).alias("tags"), "terms")
        .repartition(get_shuffle_partitions(posts.sparkSession))
    )
    return (
        post_terms.filter(~is_long)
        .union(chunks)
        .select(F.explode("tags").alias("hashtag"), "terms")
        .select("hashtag", F.explode("terms").alias("term"))
        .groupBy("hashtag", "term")
        .count()
    )


def _compute_ppmi_weights(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Weight tag-context pairs by positive pointwise mutual information (PPMI) and log count.

    Returns the tag index ``(hashtag, id)`` and the weights ``(id, context, weight)``. A tag's
    contexts are all words and tags in its posts, including itself, so every tag has at least one.
    """
    cooccurrences, metrics = stage_measured(
        _count_cooccurrences(posts), n_all=F.sum("count")
    )
    tag_counts = cooccurrences.groupBy("hashtag").agg(F.sum("count").alias("n_tag"))
    tags = stage(with_rank(tag_counts, ["hashtag"], name="id"))
    term_counts = cooccurrences.groupBy("term").agg(F.sum("count").alias("n_context"))
    contexts = stage(with_rank(term_counts, ["term"], name="context"))
    pmi = F.log(F.col("count") / F.col("n_tag") * metrics["n_all"] / F.col("n_context"))
    weights = (
        cooccurrences.join(tags, "hashtag")
        .join(contexts, "term")
        .filter(pmi > 0)
        .select("id", "context", (pmi * F.log1p("count")).alias("weight"))
    )
    return tags.select("hashtag", "id"), weights


def _factorise(weights: DataFrame, dimensions: int, seed: int) -> DataFrame:
    """Fit unit vectors ``(id, vector)`` with ALS. Unlike Word2Vec, the model stays distributed."""
    spark = weights.sparkSession
    weights, n_pairs = stage_with_count(weights)
    if not n_pairs:
        return create_empty_df(spark, "id int, vector array<float>")
    n_blocks = min(get_shuffle_partitions(spark), -(-n_pairs // _PAIRS_PER_BLOCK))
    model = ALS(
        userCol="id",
        itemCol="context",
        ratingCol="weight",
        implicitPrefs=True,
        rank=dimensions,
        maxIter=6,
        regParam=0.05,
        numUserBlocks=n_blocks,
        numItemBlocks=n_blocks,
        seed=seed,
    ).fit(weights)
    l2_norm = F.sqrt(F.reduce("features", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    unit_vector = evaluate_once(
        l2_norm,
        lambda norm: F.when(norm > 0, F.transform("features", lambda x: x / norm)),
    )
    return stage(
        model.userFactors.select("id", unit_vector.cast("array<float>").alias("vector"))
    ).dropna()


def embed_tags(
    posts: DataFrame,
    k: int = 5,
    dimensions: int = DIMENSIONS,
    orders: int = N_ORDERINGS,
    seed: int = 42,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return each tag's unit ``vector``, ``k`` nearest ``neighbours`` and their ``similarities``.

    The vectors factorise the tag-context PPMI matrix, which is what skip-gram training
    approximates (Levy and Goldberg, "Neural Word Embedding as Implicit Matrix Factorization",
    2014). A tag with no informative context gets the zero vector and no neighbours.
    The neighbour search runs until it reaches the target ``recall``; 1 makes it exact.
    """
    tags, weights = _compute_ppmi_weights(posts)
    vectors = _factorise(weights, dimensions, seed)
    neighbours = (
        find_nearest_neighbours(vectors, k, orders, seed=seed, recall=recall)
        .join(tags.toDF("name", "neighbour"), "neighbour")
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "name", "similarity"))).alias(
                "nearest"
            )
        )
    )
    return (
        tags.join(vectors, "id", "left")
        .join(neighbours, "id", "left")
        .select(
            "hashtag",
            F.coalesce("vector", F.lit([0] * dimensions).cast("array<float>")).alias(
                "vector"
            ),
            F.coalesce("nearest.name", F.array()).alias("neighbours"),
            F.coalesce("nearest.similarity", F.array()).alias("similarities"),
        )
    )
