"""Data quality rules that a post should pass before it is published."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.functions.columns import prevent_pushdown
from tagstream.functions.text import ID_DIGITS, distinct_tags
from tagstream.functions.times import parse_day
from tagstream.operators.pool import TagPool

# Inclusive bounds for a valid post.
MAX_LIKES = 500
MAX_RETWEETS = 100
MIN_TAGS = 1
MAX_TAGS = 4


def _validation_rules() -> dict[str, Column]:
    """Map each rule name to the predicate that a valid post satisfies."""
    has_duplicate_tags = F.size(F.array_compact("hashtags")) > F.size(distinct_tags())
    return {
        "id": F.col("id").rlike(rf"\A[0-9]{{{ID_DIGITS},}}\z"),
        "text": F.col("text") != "",
        "username": F.col("username") != "",
        "created_at": parse_day("created_at").isNotNull(),
        "likes": F.col("likes").between(0, MAX_LIKES),
        "retweets": F.col("retweets").between(0, MAX_RETWEETS),
        "tag_count": F.size("hashtags").between(MIN_TAGS, MAX_TAGS),
        "tag_repeat": F.col("hashtags").isNull() | ~has_duplicate_tags,
        "tag_known": ~F.col("has_unknown_tag"),
    }


def failing_posts(posts: DataFrame, pool: TagPool) -> DataFrame:
    """Return the posts that fail validation, with the failed rule names in ``broken_rules``."""
    violations = [
        F.when(~predicate.eqNullSafe(True), name)
        for name, predicate in _validation_rules().items()
    ]
    failed_rules = F.array_except(F.array(*violations), F.array(F.lit(None)))
    checked = pool.annotate(posts).select(
        *posts.columns, prevent_pushdown(failed_rules).alias("broken_rules")
    )
    return checked.filter(F.size("broken_rules") > 0)


def summarise_rule_violations(invalid_posts: DataFrame) -> DataFrame:
    """Return every rule's failure count and first failing ``seq`` from :func:`failing_posts`."""
    violations = invalid_posts.select(F.explode("broken_rules").alias("rule"), "seq")
    rules = invalid_posts.sparkSession.range(1).select(
        F.explode(F.lit(list(_validation_rules()))).alias("rule")
    )
    return (
        violations.unionByName(rules, allowMissingColumns=True)
        .groupBy("rule")
        .agg(F.count("seq").alias("n_failed"), F.min("seq").alias("first_seq"))
    )
