import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from tagstream.graph import network
from tagstream.graph.communities import detect_communities
from tagstream.graph.connectivity import connected_components, find_nearest_topics
from tagstream.graph.network import Network
from tagstream.graph.pairs import (
    find_frequent_itemsets,
    build_cooccurrence_edges,
    tag_sets,
)
from tagstream.operators.tags import explode_distinct_tags
from tagstream.plans.network import TAG_PAGERANK_SQL, tag_communities, tag_pagerank
from tagstream.session import default_settings
from tests.support import (
    assert_matches_sql,
    create_df,
    rows,
    stored,
    create_tagged_posts,
    get_distinct_tags,
)


def count_cooccurring_pairs(tag_lists):
    counts = Counter(
        pair for tags in tag_lists for pair in combinations(sorted(tags), 2)
    )
    return {pair: n for pair, n in counts.items() if n >= 2}


def modularity(weights, labels):
    total_weight = sum(weights.values())
    internal_weight = 0
    volumes = Counter()
    for (a, b), weight in weights.items():
        internal_weight += weight * (labels[a] == labels[b])
        volumes[labels[a]] += weight
        volumes[labels[b]] += weight
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def greedy_modularity_communities(weights):
    """Merge the two communities with the highest modularity gain until no gain is positive."""
    total_weight, labels = sum(weights.values()), {
        tag: tag for pair in weights for tag in pair
    }
    while True:
        cut_weights, volumes = Counter(), Counter()
        for (a, b), weight in weights.items():
            volumes[labels[a]] += weight
            volumes[labels[b]] += weight
            if labels[a] != labels[b]:
                cut_weights[
                    min(labels[a], labels[b]), max(labels[a], labels[b])
                ] += weight
        gains = [
            (w - volumes[a] * volumes[b] / (2 * total_weight), a, b)
            for (a, b), w in cut_weights.items()
        ]
        gain, target, source = max(gains, default=(0, None, None))
        if gain <= 0:
            return labels
        labels = {
            tag: target if label == source else label for tag, label in labels.items()
        }


@pytest.mark.parametrize("long_list", [3, 8])
def test_cooccurrence_counts_are_exact_for_long_tag_lists(spark, long_list):
    rng = random.Random(long_list)
    sizes = [2] * 300 + [3] * 200 + [9, 20, 21, 30]
    tag_lists = [[f"t{n}" for n in rng.sample(range(60), size)] for size in sizes]
    tag_lists += 3 * [[f"copied{n}" for n in range(10)] + ["t1"]]
    actual = rows(
        build_cooccurrence_edges(
            tag_sets(create_tagged_posts(spark, tag_lists)), long_list
        )
    )
    assert actual == [
        (*pair, n) for pair, n in sorted(count_cooccurring_pairs(tag_lists).items())
    ]


def test_huge_tag_list_avoids_pair_explosion(spark):
    tags = [f"t{n:05}" for n in range(60_000)]
    posts = create_tagged_posts(
        spark, [tags, *([tag] for tag in tags), tags[:2], tags[:3]]
    )
    assert rows(build_cooccurrence_edges(tag_sets(posts))) == [
        (*tags[:2], 3),
        (*tags[:3:2], 2),
        (*tags[1:3], 2),
    ]
    assert rows(find_frequent_itemsets(posts, one_in=10**6)) == [
        (tags[:2], 3, 3 / 60_003)
    ]


def test_components_and_nearest_topics_on_long_path_graph(spark):
    chain = [f"t{n}" for n in random.Random(0).sample(range(700), 700)]
    posts = create_tagged_posts(spark, 2 * [list(pair) for pair in pairwise(chain)])
    graph = Network.from_posts(posts)
    tags = explode_distinct_tags(posts).distinct()
    assert rows(connected_components(graph, tags)) == [
        (tag, "t0", 700) for tag in sorted(chain)
    ]

    pool = create_df(spark, [(chain[0], "west"), (chain[600], "east")], "tag_pool")
    nearest = {
        tag: min((n, "west"), (abs(n - 600), "east")) for n, tag in enumerate(chain)
    }
    expected = [(tag, topic, hops) for tag, (hops, topic) in sorted(nearest.items())]
    assert rows(find_nearest_topics(graph, tags, pool)) == expected


def test_pagerank_matches_sql_without_broadcast_joins(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(network, "BROADCAST_NODES", 0)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(tag_pagerank(spark, odd_dir), odd_dir, TAG_PAGERANK_SQL)


def test_community_modularity_is_close_to_greedy_baseline(spark, data_dir):
    weights = count_cooccurring_pairs(
        get_distinct_tags(post) for post in stored(data_dir, "posts")
    )
    actual = rows(tag_communities(spark, data_dir))
    members = defaultdict(list)
    for tag, community, _ in actual:
        members[community].append(tag)
    assert [row[0] for row in actual] == sorted(
        {tag for pair in weights for tag in pair}
    )
    assert all(
        (label, size) == (min(members[label]), len(members[label]))
        for _, label, size in actual
    )
    if weights:
        actual_modularity = modularity(
            weights, {tag: community for tag, community, _ in actual}
        )
        assert actual_modularity >= 0.93 * modularity(
            weights, greedy_modularity_communities(weights)
        )


def test_ring_of_cliques_yields_one_community_per_clique(spark):
    cliques = [[f"{prefix}{n}" for n in range(5)] for prefix in "abcdef"]
    bridges = [
        [left[1], right[2]] for left, right in pairwise([*cliques[:5], cliques[0]])
    ]
    communities = detect_communities(
        Network.from_posts(create_tagged_posts(spark, 2 * (cliques + bridges)))
    )
    assert rows(communities) == [
        (tag, clique[0], 5) for clique in cliques for tag in clique
    ]


def test_community_modularity_is_robust_to_hub_tag(spark, sample_dir):
    posts = stored(sample_dir, "posts")[:600]
    tag_lists = [
        [*get_distinct_tags(post), *["hub"] * (n % 3 == 0)]
        for n, post in enumerate(posts)
    ]
    weights = count_cooccurring_pairs(tag_lists)
    actual = rows(
        detect_communities(Network.from_posts(create_tagged_posts(spark, tag_lists)))
    )
    actual_modularity = modularity(
        weights, {tag: community for tag, community, _ in actual}
    )
    assert actual_modularity >= 0.9 * modularity(
        weights, greedy_modularity_communities(weights)
    )
