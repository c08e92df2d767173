"""Normalise tag spellings and detect mismatches between post text and tag lists."""

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.functions.columns import prevent_pushdown
from tagstream.functions.text import extract_tags
from tagstream.operators.tags import tag_counts


def normalize_tag(tag_col: str) -> Column:
    """Normalise a non-null tag to lowercase NFKC, stripping spaces and ``#`` from both ends."""

    # Spark has no Unicode normalisation, and its ``lower`` can depend on the JVM's locale.
    @F.pandas_udf("string")
    def normalize_udf(tags: pd.Series) -> pd.Series:
        return tags.map(
            lambda tag: unicodedata.normalize("NFKC", tag).lower().strip(" #")
        )

    return normalize_udf(tag_col)


def merge_spelling_variants(posts: DataFrame) -> DataFrame:
    """Count by normalised tag, with the number of spellings and the most frequent one.

    Tags are aggregated first, so the UDF processes each distinct spelling, not each occurrence.
    """
    spellings = tag_counts(posts).dropna().toDF("spelling", "n")
    return (
        spellings.withColumn("hashtag", prevent_pushdown(normalize_tag("spelling")))
        .groupBy("hashtag")
        .agg(
            F.sum("n").alias("count"),
            F.count("*").alias("n_spellings"),
            F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias("top_spelling"),
        )
        .where(F.col("hashtag") != "")
    )


def find_tag_mismatches(posts: DataFrame) -> DataFrame:
    """Find tags that appear only in a post's ``text`` or only in its ``list``. Needs no shuffle."""
    empty_tags = F.array().cast("array<string>")
    post_tags = posts.select(
        "seq",
        "id",
        F.coalesce(extract_tags("text"), empty_tags).alias("text"),
        F.coalesce("hashtags", empty_tags).alias("list"),
    )
    mismatches_by_source = F.create_map(
        F.lit("text"),
        F.array_except("text", "list"),
        F.lit("list"),
        F.array_except("list", "text"),
    )
    return (
        post_tags.select(
            "seq", "id", F.explode(mismatches_by_source).alias("found_in", "tags")
        )
        .select("seq", "id", F.explode("tags").alias("hashtag"), "found_in")
        .where(F.col("hashtag").isNotNull())
    )
