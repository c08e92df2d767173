"""Connected components and multi-source shortest paths."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.graph.network import Network, to_directed_edges
from tagstream.sources.storage import stage, stage_with_count, stage_measured

# Most tag network searches finish within this many steps, so only longer ones build shortcuts.
_STEPS_BEFORE_SHORTCUTS = 10


def _find_local_leaders(network: Network, edges: DataFrame, phase: int) -> DataFrame:
    """Return ``(node, group)``, mapping each node to the lowest-hash node within two hops."""
    min_hash_node = F.min_by("group", F.xxhash64("group", F.lit(phase))).alias("group")
    neighbours = edges.select(
        F.col("src").alias("node"), F.explode(F.array("src", "dst")).alias("near")
    )
    one_hop_leaders = (
        neighbours.withColumnRenamed("near", "group").groupBy("node").agg(min_hash_node)
    )
    return (
        network.attach(neighbours, one_hop_leaders, "near")
        .groupBy("node")
        .agg(min_hash_node)
    )


def connected_components(network: Network, tags: DataFrame) -> DataFrame:
    """Return ``(hashtag, component, n_tags)`` for distinct ``tags``; isolated tags are singletons.

    Each phase contracts nodes into their local leaders, so even a long chain converges in a
    logarithmic number of phases (Lacki et al., "Connected Components at Scale via Local
    Contractions", 2018).
    """
    edges = network.arcs
    n_remaining = network.n_nodes
    phase_assignments = []
    while n_remaining:
        leaders = stage(_find_local_leaders(network, edges, len(phase_assignments)))
        phase_assignments.append(leaders)
        contracted_edges = network.regroup(edges.select("src", "dst"), leaders).filter(
            "src <> dst"
        )
        edges, n_remaining = stage_with_count(contracted_edges.distinct())
    return tags.join(
        network.named_groups(phase_assignments, "component"), "hashtag", "left"
    ).select(
        "hashtag",
        F.coalesce("component", "hashtag").alias("component"),
        F.coalesce("n_tags", F.lit(1)).alias("n_tags"),
    )


def _build_shortcut_arcs(edges: DataFrame) -> DataFrame:
    """Build double-length shortcuts across degree-2 nodes, given ``edges`` of equal length."""
    neighbour_stats = edges.groupBy("src", "length").agg(
        F.min("dst").alias("one"),
        F.max("dst").alias("other"),
        F.count("*").alias("degree"),
    )
    endpoints = (
        neighbour_stats.filter("degree = 2").select("one", "other", "length").distinct()
    )
    return to_directed_edges(
        endpoints.withColumn("length", 2 * F.col("length")), "one", "other"
    )


def _propagate_nearest_labels(network: Network, sources: DataFrame) -> DataFrame:
    """Return each node's nearest source as ``(node, hops, label)``, breaking ties by lowest label.

    Only nodes updated in the previous step send messages. Shortcuts represent existing paths, so
    they preserve the result while letting a chain converge in a logarithmic number of steps.
    """
    edges = shortcuts = network.arcs.select("src", "dst", F.lit(1).alias("length"))
    n_shortcuts = network.n_nodes
    distances = sources.select(
        "node", F.lit(0).alias("hops"), "label", F.lit(True).alias("is_new")
    )
    for step in count(1):
        messages = network.attach(edges, distances.filter("is_new"), "src").select(
            "dst", F.col("hops") + F.col("length"), "label", "is_new"
        )
        distances, metrics = stage_measured(
            distances.withColumn("is_new", F.lit(False))
            .union(messages)
            .groupBy("node")
            .agg(F.min(F.struct("hops", "label", "is_new")).alias("best"))
            .select("node", "best.*"),
            n_new=F.count_if("is_new"),
        )
        if not metrics["n_new"]:
            break
        if (
            step >= _STEPS_BEFORE_SHORTCUTS
            and n_shortcuts
            and 2 ** (step - _STEPS_BEFORE_SHORTCUTS) < network.n_nodes
        ):
            shortcuts, n_shortcuts = stage_with_count(_build_shortcut_arcs(shortcuts))
            edges = edges.union(shortcuts)
    return distances.drop("is_new")


def find_nearest_topics(
    network: Network, tags: DataFrame, pool: DataFrame
) -> DataFrame:
    """Return the nearest curated topic as ``(hashtag, topic, hops)`` for the distinct ``tags``.

    Ties are broken by topic in code point order. Unreachable tags have null ``topic`` and ``hops``.
    """
    curated = pool.filter(F.col("topic").isNotNull()).select(
        F.col("tag").alias("hashtag"), "topic"
    )
    sorted_topics = curated.select("topic").distinct().orderBy("topic")
    topics = stage(sorted_topics.withColumn("label", F.monotonically_increasing_id()))
    sources = network.nodes.join(curated.join(topics, "topic"), "hashtag")
    reachable_nodes = network.attach(
        network.nodes, _propagate_nearest_labels(network, sources), "node"
    )
    nearest_topics = (
        reachable_nodes.filter("hops > 0")
        .join(topics, "label")
        .select("hashtag", "topic", "hops")
        .union(curated.withColumn("hops", F.lit(0)))
    )
    return tags.join(nearest_topics, "hashtag", "left")
