import unicodedata
from collections import Counter, defaultdict
from datetime import timedelta

from tagstream.operators import tags
from tagstream.operators.pool import TagPool
from tagstream.operators.ticks import tick_leaderboards
from tagstream.plans.analytics import normalized_tag_counts
from tagstream.sources.tables import read_table
from tests.support import at, create_df, most_common, rows, stored, create_tagged_posts

TIED_TAG_LISTS = [["tech", "food"], ["news"], ["news", "music"], [], None]


def names(ranked_df):
    return [row[1] for row in rows(ranked_df)]


def test_ties_are_broken_by_name_or_first_occurrence(spark):
    posts = create_tagged_posts(spark, TIED_TAG_LISTS)
    assert names(tags.rank_by_count_and_name(tags.tag_counts(posts))) == [
        "news",
        "food",
        "music",
        "tech",
    ]
    assert names(tags.top_tags(tags.tag_counts(posts), 2)) == ["news", "food"]
    assert names(tags.rank_by_first_seen(posts)) == ["news", "tech", "food", "music"]


def test_names_sort_by_code_point_with_nulls_first(spark):
    expected = [None, "", "Z", "a", "￮", "😀"]
    assert (
        names(
            tags.rank_by_count_and_name(
                tags.tag_counts(create_tagged_posts(spark, [expected[::-1]]))
            )
        )
        == expected
    )


def test_tag_variants_are_grouped_by_normalized_form(spark, data_dir):
    variants_by_tag = defaultdict(Counter)
    for post in stored(data_dir, "posts"):
        for tag in filter(None, post["hashtags"] or ()):
            variants_by_tag[unicodedata.normalize("NFKC", tag).lower().strip(" #")][
                tag
            ] += 1
    assert rows(normalized_tag_counts(spark, data_dir)) == [
        (normalized_tag, variants.total(), len(variants), most_common(variants)[0])
        for normalized_tag, variants in sorted(variants_by_tag.items())
        if normalized_tag
    ]


def test_large_pool_join_matches_inline_lookup(spark, odd_dir):
    posts = read_table(spark, odd_dir, "posts")
    pool = read_table(spark, odd_dir, "tag_pool")

    def collect_annotations(tag_pool):
        annotated_df = tag_pool.annotate(posts).select(
            "seq", "topics", "has_unknown_tag"
        )
        return [
            (seq, sorted(topics), unknown)
            for seq, topics, unknown in rows(annotated_df)
        ]

    assert collect_annotations(TagPool(pool, inline_tags=3)) == collect_annotations(
        TagPool(pool)
    )


def test_top_tag_is_carried_forward_across_many_ticks(spark):
    start = at("2024-02-01T00:00:00")
    counts = Counter()
    expected = []
    records = []
    for n in range(1100):
        received_at = start + timedelta(seconds=5 * n * n)
        hashtags = ["early"] * 40 if n == 1 else [f"tag{n % 37}"] * (n % 3)
        records.append(
            {"arrival_no": n, "received_at": received_at, "hashtags": hashtags}
        )
        counts.update(hashtags)
        top_tags = enumerate(most_common(counts)[:3], 1)
        tick = received_at + timedelta(seconds=5)
        expected += [(tick, rank, tag, counts[tag]) for rank, tag in top_tags]
    assert (
        rows(tick_leaderboards(create_df(spark, records, "received_posts"), places=3))
        == expected
    )
