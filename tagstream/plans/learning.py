"""Machine learning jobs. Predictive models are trained only on posts before the cutoff date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.functions.times import parse_day
from tagstream.models.embeddings import embed_tags
from tagstream.models.forecast import forecast_volumes
from tagstream.models.popularity import predict_popularity
from tagstream.models.segments import segment_authors_by_topic
from tagstream.models.suggestions import TextTagger, recommend_new_tags
from tagstream.models.themes import discover_themes
from tagstream.sources.tables import read_table

CUTOFF_DATE = date(2024, 1, 25)


def _split_posts_at_cutoff(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    posts = read_table(spark, data_dir, "posts")
    post_date = parse_day("created_at")
    return posts.filter(post_date < CUTOFF_DATE), posts.filter(post_date >= CUTOFF_DATE)


def suggest_tags_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three tags from the text of each post created on or after the cutoff date."""
    training_posts, new_posts = _split_posts_at_cutoff(spark, data_dir)
    return TextTagger.fit(training_posts).suggest(new_posts.select("seq", "text"))


def predict_popular_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each new post's probability of high engagement from features known at creation."""
    training_posts, new_posts = _split_posts_at_cutoff(spark, data_dir)
    return predict_popularity(training_posts, new_posts.drop("likes", "retweets"))


def recommend_tags_to_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each author five tags they have not used yet."""
    training_posts, _ = _split_posts_at_cutoff(spark, data_dir)
    return recommend_new_tags(training_posts)


def cluster_users_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster authors into ten segments by the topic distribution of their tags."""
    posts = read_table(spark, data_dir, "posts")
    tag_pool = read_table(spark, data_dir, "tag_pool")
    return segment_authors_by_topic(posts, tag_pool)


def forecast_tag_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each curated tag's daily post count for the week starting on the cutoff date."""
    curated_tags = read_table(spark, data_dir, "tag_pool").select(
        F.col("tag").alias("hashtag")
    )
    return forecast_volumes(
        read_table(spark, data_dir, "posts"), curated_tags, CUTOFF_DATE
    )


def tag_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each tag using its context words and tags, and find its five nearest neighbours."""
    return embed_tags(read_table(spark, data_dir, "posts"))


def discover_text_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's distribution over ten text themes and its dominant theme's top terms."""
    return discover_themes(read_table(spark, data_dir, "posts")).by_post()
