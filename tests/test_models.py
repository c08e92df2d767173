"""Check that models return well-formed output on any input and beat baselines on held-out posts."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import permutations
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq
import pytest

from tagstream.models import embeddings, neighbours
from tagstream.models.suggestions import MIN_TAG_EVIDENCE, POPULARITY_WEIGHT, SMOOTHING
from tagstream.models.themes import discover_themes
from tagstream.plans import learning
from tagstream.plans.learning import CUTOFF_DATE
from tagstream.sources import storage
from tests.support import (
    parse_created_date,
    create_df,
    most_common,
    rows,
    stored,
    create_tagged_posts,
    get_distinct_tags,
    write_tables,
)


def split(data_dir):
    posts = [post for post in stored(data_dir, "posts") if parse_created_date(post)]
    return [p for p in posts if parse_created_date(p) < CUTOFF_DATE], [
        p for p in posts if parse_created_date(p) >= CUTOFF_DATE
    ]


def get_popular_tags(posts):
    return most_common(
        Counter(tag for post in posts for tag in get_distinct_tags(post))
    )


def tags_by_author(posts):
    author_tags = defaultdict(set)
    for post in posts:
        if post["username"] is not None and get_distinct_tags(post):
            author_tags[post["username"]] |= get_distinct_tags(post)
    return author_tags


def collect_ranked_lists(df):
    """Group ``(key, rank, hashtag)`` rows by key, asserting ranks 1..n and no duplicate tags."""
    tags_by_key = defaultdict(list)
    for key, rank, tag in rows(df):
        assert rank == len(tags_by_key[key]) + 1 and tag not in tags_by_key[key]
        tags_by_key[key].append(tag)
    return tags_by_key


def load_tag_topic_map(data_dir):
    pool = stored(data_dir, "tag_pool")
    return {row["tag"]: row["topic"] for row in pool if row["topic"] is not None}


def test_tag_suggestions_beat_popularity_baseline(spark, data_dir, sample_dir):
    train, holdout = split(data_dir)
    popular_tags = get_popular_tags(train)
    suggestions = collect_ranked_lists(learning.suggest_tags_from_text(spark, data_dir))
    assert suggestions.keys() == {post["seq"] for post in holdout}
    assert all(len(tags) == 3 for tags in suggestions.values())
    assert set().union(*suggestions.values()) <= set(popular_tags)
    if data_dir == sample_dir:
        hits = sum(
            bool(get_distinct_tags(post) & set(suggestions[post["seq"]]))
            for post in holdout
        )
        assert hits >= 2 * sum(
            bool(get_distinct_tags(post) & set(popular_tags[:3])) for post in holdout
        )


def test_tag_recommendations_beat_popularity_baseline(spark, data_dir, sample_dir):
    train, holdout = split(data_dir)
    popular_tags = get_popular_tags(train)
    train_tags = tags_by_author(train)
    holdout_tags = tags_by_author(holdout)
    candidates = {
        user: [tag for tag in popular_tags if tag not in tags]
        for user, tags in train_tags.items()
    }
    recommended = collect_ranked_lists(
        learning.recommend_tags_to_users(spark, data_dir)
    )
    assert recommended.keys() <= train_tags.keys()
    for user, tags in candidates.items():
        assert len(recommended[user]) == min(5, len(tags)) and set(
            recommended[user]
        ) <= set(tags)
    if data_dir == sample_dir:
        hits = sum(
            len(holdout_tags[user] & set(recommended[user])) for user in train_tags
        )
        assert hits >= 1.8 * sum(
            len(holdout_tags[user] & set(candidates[user][:5])) for user in train_tags
        )


def test_recommendations_match_brute_force_top_k(spark, sample_dir):
    train, _ = split(sample_dir)
    tag_counts = Counter()
    pair_counts = Counter()
    counts_by_user = defaultdict(Counter)
    for post in train:
        tag_counts.update(get_distinct_tags(post))
        pair_counts.update(permutations(get_distinct_tags(post), 2))
        counts_by_user[post["username"]].update(get_distinct_tags(post))
    conditional_probs = {
        (a, b): n / (tag_counts[a] + SMOOTHING)
        for (a, b), n in pair_counts.items()
        if n > 1
    }

    for user, recommended in collect_ranked_lists(
        learning.recommend_tags_to_users(spark, sample_dir)
    ).items():
        user_counts = counts_by_user[user]
        scores = {
            tag: POPULARITY_WEIGHT * n / len(train) for tag, n in tag_counts.items()
        }
        for (a, b), prob in conditional_probs.items():
            if a in user_counts and prob >= MIN_TAG_EVIDENCE:
                scores[b] += prob * user_counts[a] / user_counts.total()
        ranked_scores = sorted(
            (score for tag, score in scores.items() if tag not in user_counts),
            reverse=True,
        )
        assert [scores[tag] for tag in recommended] == pytest.approx(ranked_scores[:5])


def test_popularity_predictions_meet_auc_threshold(spark, data_dir, sample_dir):
    _, holdout = split(data_dir)
    predictions = rows(learning.predict_popular_posts(spark, data_dir))
    assert [seq for seq, _ in predictions] == sorted(post["seq"] for post in holdout)
    assert all(0 <= prob <= 1 for _, prob in predictions)
    if data_dir == sample_dir:
        probs = dict(predictions)
        probs_by_label = {True: [], False: []}
        for post in holdout:
            engagement = post["likes"], post["retweets"]
            if None not in engagement and min(engagement) >= 0:
                probs_by_label[sum(engagement) >= 100].append(probs[post["seq"]])
        negatives = sorted(probs_by_label[False])
        positive_ranks = [
            (bisect_left(negatives, p) + bisect_right(negatives, p)) / 2
            for p in probs_by_label[True]
        ]
        assert fmean(positive_ranks) / len(negatives) >= 0.8


def test_user_segments_group_similar_topic_profiles(spark, data_dir, sample_dir):
    topics = load_tag_topic_map(data_dir)
    topic_counts = defaultdict(Counter)
    for post in stored(data_dir, "posts"):
        for tag in (
            get_distinct_tags(post) & topics.keys()
            if post["username"] is not None
            else ()
        ):
            topic_counts[post["username"]][topics[tag]] += 1
    actual = rows(learning.cluster_users_by_topic(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (user, topic_counts[user].total()) for user in sorted(topic_counts)
    ]

    segments = defaultdict(list)
    for user, n_uses, segment in actual:
        segments[segment].append(
            tuple(topic_counts[user][t] / n_uses for t in sorted({*topics.values()}))
        )
    profiles = [profile for members in segments.values() for profile in members]
    assert segments.keys() <= set(range(10))
    assert sum(len(set(members)) for members in segments.values()) == len(set(profiles))
    if data_dir == sample_dir:
        inertia = sum(
            len(members) * np.var(members, axis=0).sum()
            for members in segments.values()
        )
        assert inertia <= 0.45 * len(profiles) * np.var(profiles, axis=0).sum()


def test_clustering_handles_fewer_profiles_than_segments(spark, tmp_path):
    user_tags = [("ann", "a"), ("bob", "b"), ("cy", "a")]
    posts = [{"username": user, "hashtags": [tag]} for user, tag in user_tags]
    data_dir = write_tables(
        tmp_path, posts=posts, tag_pool=[("a", "art"), ("b", "news")]
    )
    ann, bob, cy = (
        row[2] for row in rows(learning.cluster_users_by_topic(spark, data_dir))
    )
    assert ann == cy != bob


def test_clustering_avoids_feature_collisions_with_many_topics(spark, tmp_path):
    pool = [(f"tag{n}", f"topic{n:03}") for n in range(300)]
    posts = [
        {"username": f"user{n:03}", "hashtags": [f"tag{n}"]} for n in (0, 1, 256, 257)
    ]
    data_dir = write_tables(tmp_path, posts=posts, tag_pool=pool)
    assert (
        len({row[2] for row in rows(learning.cluster_users_by_topic(spark, data_dir))})
        == 4
    )


def test_forecast_includes_old_posts(spark, tmp_path):
    def create_daily_posts(age_days, tag):
        return [
            {
                "created_at": f"{CUTOFF_DATE - timedelta(age_days)}T00:00:00",
                "hashtags": [tag],
            }
        ] * 20

    posts = [
        post
        for age_days in range(29, 99)
        for post in create_daily_posts(age_days, "old")
    ] + create_daily_posts(28, "new")
    data_dir = write_tables(tmp_path, posts=posts, tag_pool=[("old", None)])
    assert {row[2] for row in rows(learning.forecast_tag_volume(spark, data_dir))} <= {
        18,
        19,
    }


def test_forecasts_beat_seasonal_naive_baseline(spark, data_dir, sample_dir):
    volumes = Counter(
        (tag, parse_created_date(p))
        for p in stored(data_dir, "posts")
        for tag in get_distinct_tags(p)
    )
    tags = sorted(row["tag"] for row in stored(data_dir, "tag_pool"))
    forecasts = rows(learning.forecast_tag_volume(spark, data_dir))
    forecast_dates = [CUTOFF_DATE + timedelta(n) for n in range(7)]
    assert [row[:2] for row in forecasts] == [
        (tag, day) for tag in tags for day in forecast_dates
    ]
    assert all(0 <= forecast < float("inf") for _, _, forecast in forecasts)
    if data_dir == sample_dir:
        error = sum(
            abs(forecast - volumes[tag, day]) for tag, day, forecast in forecasts
        )
        baseline_error = sum(
            abs(volumes[t, day - timedelta(7)] - volumes[t, day])
            for t, day, _ in forecasts
        )
        assert error <= 0.85 * baseline_error


@pytest.mark.parametrize(
    ("job", "change"),
    [
        (learning.suggest_tags_from_text, {"hashtags": ["a"]}),
        (learning.predict_popular_posts, {"likes": 400, "retweets": 3}),
        (learning.forecast_tag_volume, {"hashtags": ["a"]}),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, odd_dir, tmp_path, job, change
):
    train, holdout = split(odd_dir)
    posts = train + [post | change for post in holdout]
    changed_dir = write_tables(
        tmp_path, posts=posts, tag_pool=stored(odd_dir, "tag_pool")
    )
    for before, after in zip(
        rows(job(spark, odd_dir)), rows(job(spark, changed_dir)), strict=True
    ):
        assert before[:-1] == after[:-1] and before[-1] == pytest.approx(after[-1])


def test_tag_embedding_neighbours_mostly_share_topic(spark, data_dir, sample_dir):
    actual = rows(learning.tag_embeddings(spark, data_dir))
    assert [row[0] for row in actual] == sorted(
        get_popular_tags(stored(data_dir, "posts"))
    )
    assert all(
        len(set(nearest_tags) - {tag}) == 5
        for tag, vector, nearest_tags, _ in actual
        if any(vector)
    )
    if data_dir == sample_dir:
        topics = load_tag_topic_map(data_dir)
        pairs = [
            (tag, neighbour)
            for tag, _, nearest_tags, _ in actual
            for neighbour in nearest_tags
        ]
        assert (
            fmean(
                topics[a] == topics[b] for a, b in pairs if a in topics and b in topics
            )
            > 0.7
        )


@pytest.mark.parametrize("length", [57, 300])
def test_ppmi_context_includes_every_tag_in_post(spark, length):
    posts = create_tagged_posts(
        spark, [[f"tag{n}" for n in range(length)], ["apart"], [], None]
    )
    tags, weights = embeddings._compute_ppmi_weights(posts)
    n_contexts = dict(rows(weights.join(tags, "id").groupBy("hashtag").count()))
    assert n_contexts == {"apart": 1} | {f"tag{n}": length for n in range(length)}


def generate_clustered_vectors(spark, n):
    """Return ``n`` unit vectors in 20 clusters as an array and a DataFrame; a third are identical."""
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 24))[rng.integers(20, size=n)] + rng.normal(
        0, 0.6, (n, 24)
    )
    points[: n // 3] = points[0]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    return points, create_df(
        spark, list(enumerate(points.tolist())), "id int, vector array<float>"
    )


def test_approximate_neighbours_reach_90_percent_recall(spark):
    points, vectors = generate_clustered_vectors(spark, 40_000)
    result = neighbours.find_nearest_neighbours(vectors, 5).toArrow().sort_by("id")
    neighbour_ids = result["neighbour"].to_numpy().reshape(-1, 5)
    recalls = []
    for query_id in [0, *range(20_000, 40_000, 50)]:
        similarity = points @ points[query_id]
        assert query_id not in neighbour_ids[query_id]
        recalls.append(
            np.mean(
                similarity[neighbour_ids[query_id]] >= np.sort(similarity)[-6] - 1e-6
            )
        )
    assert recalls[0] == 1 and fmean(recalls) >= 0.9


def compute_recall(neighbours_df, points, query_ids):
    neighbour_ids = (
        neighbours_df.toArrow()
        .sort_by("id")["neighbour"]
        .to_numpy()
        .reshape(len(points), 5)[query_ids]
    )
    similarity = points[query_ids] @ points.T
    thresholds = np.sort(similarity)[:, [-6]]
    return np.mean(
        np.take_along_axis(similarity, neighbour_ids, axis=1) >= thresholds - 1e-6
    )


def test_neighbour_search_continues_when_first_pass_recall_is_low(spark):
    points, vectors = generate_clustered_vectors(spark, 6000)
    neighbours_df = neighbours.find_nearest_neighbours(vectors, 5, orders=2)
    assert compute_recall(neighbours_df, points, np.arange(2000, 6000, 5)) >= 0.9


def test_target_recall_of_one_returns_exact_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_TILE", 100)
    points, vectors = generate_clustered_vectors(spark, 501)
    neighbours_df = neighbours.find_nearest_neighbours(vectors, 5, orders=1, recall=1)
    assert compute_recall(neighbours_df, points, np.arange(501)) == 1


def test_comparisons_cross_batch_and_partition_boundaries(spark):
    n = 160 * neighbours.SEARCH_RADIUS
    radius = neighbours.SEARCH_RADIUS
    candidates = neighbours.generate_candidates(
        generate_clustered_vectors(spark, n)[1], 1, orders=1
    )
    assert (
        candidates.groupBy().sum("n_compared").first()[0]
        == n * (3 * radius - 1) - 2 * radius**2
    )


def test_comparisons_scale_linearly_with_vector_count(spark):
    small_total, large_total = (
        neighbours.generate_candidates(generate_clustered_vectors(spark, n)[1], 1)
        .groupBy()
        .sum("n_compared")
        .first()
        for n in (3000, 12_000)
    )
    assert large_total[0] < 4.5 * small_total[0]


def test_every_post_has_theme_distribution(spark, data_dir):
    actual = rows(learning.discover_text_themes(spark, data_dir))
    assert [row[0] for row in actual] == sorted(
        post["seq"] for post in stored(data_dir, "posts")
    )
    for _, theme, words, distribution in actual:
        assert len(distribution) == 10 and sum(distribution) == pytest.approx(1)
        assert theme is None or (words and distribution[theme] == max(distribution))


def test_recovers_synthetic_themes(spark):
    rng = random.Random(0)
    texts = [
        " ".join(f"{'xyz'[n % 3]}{rng.randrange(80)}" for _ in range(9))
        for n in range(1500)
    ]
    posts = [{"seq": n, "text": f"{text} #tag{n % 50}"} for n, text in enumerate(texts)]
    themes = discover_themes(create_df(spark, posts, "posts"), k=3)
    prefixes = ["".join({word[0] for word in words}) for words in themes.leading_words]
    assert sorted(prefixes) == ["x", "y", "z"]
    assert (
        fmean(words[0][0] == "xyz"[n % 3] for n, _, words, _ in rows(themes.by_post()))
        > 0.95
    )


def test_recovers_themes_of_frequent_words_with_default_k(spark):
    rng = random.Random(0)
    texts = [
        " ".join(f"{'xyz'[n % 3]}{rng.randrange(30)}" for _ in range(9))
        for n in range(3000)
    ]
    themes = discover_themes(
        create_df(spark, list(enumerate(texts)), "seq long, text string")
    )
    for n, _, words, _ in rows(themes.by_post()):
        assert {word[0] for word in words} == {"xyz"[n % 3]}


def test_recovers_theme_of_rare_words_in_large_vocabulary(spark):
    rng = random.Random(0)
    filler = [f"f{n}" for n in range(51_000)]
    words = [word for _ in range(7) for word in rng.sample(filler, len(filler))]
    texts = [
        " ".join(words[start : start + 100]) for start in range(0, len(words), 100)
    ]
    texts += [" ".join(f"rare{n}" for n in range(30))] * 6
    themes = discover_themes(
        create_df(spark, list(enumerate(texts)), "seq long, text string")
    )
    assert ["rare"] * 10 in [
        [word[:4] for word in words] for words in themes.leading_words
    ]


def test_extra_training_pass_does_not_materialise_per_post_rows(
    spark, tmp_path, monkeypatch
):
    texts = [f"x{n % 7} y{n % 11} z{n % 13}" for n in range(2000)]
    posts = create_df(spark, list(enumerate(texts)), "seq long, text string")

    def count_materialised_rows(passes):
        scratch_dir = tmp_path / str(passes)
        monkeypatch.setattr(storage, "_scratch_root", lambda _: str(scratch_dir))
        discover_themes(posts, k=3, passes=passes)
        return sum(
            pq.read_metadata(part).num_rows for part in scratch_dir.rglob("*.parquet")
        )

    assert 0 < count_materialised_rows(2) - count_materialised_rows(1) < 100


def test_theme_distributions_are_independent_of_block_size(spark, monkeypatch):
    rng = random.Random(0)
    texts = [
        " ".join(f"{'xyz'[n % 3]}{rng.randrange(6)}" for _ in range(5))
        for n in range(40)
    ]
    edge_cases = [(3, "x1 y1"), (None, "z1"), *((n, None) for n in range(40, 60))]
    posts = create_df(spark, [*enumerate(texts), *edge_cases], "seq long, text string")

    def compute_distributions():
        return discover_themes(posts, k=3, passes=2).mixes.orderBy("seq").collect()

    default_block_rows = compute_distributions()
    monkeypatch.setattr("tagstream.models.themes._BLOCK_BYTES", 80)
    small_block_rows = compute_distributions()
    assert [row.seq for row in small_block_rows] == [None, *sorted([3, *range(60)])]
    assert np.allclose(
        [row.mix for row in default_block_rows], [row.mix for row in small_block_rows]
    )
