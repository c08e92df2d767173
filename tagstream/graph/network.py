"""Tag co-occurrence graph, with an edge between tags that share at least two posts."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.graph.pairs import build_cooccurrence_edges, tag_sets
from tagstream.operators.balance import skew_aware_join
from tagstream.sources.storage import stage, stage_measured

# Maximum node count for broadcasting a table with a few numeric columns per node.
BROADCAST_NODES = 1_000_000


def to_directed_edges(edges: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Expand each edge into two directed ``(src, dst)`` edges, preserving its other columns."""
    forward = F.struct(F.col(left_col).alias("src"), F.col(right_col).alias("dst"))
    backward = F.struct(F.col(right_col).alias("src"), F.col(left_col).alias("dst"))
    return edges.select(
        F.inline(F.array(forward, backward)), *edges.drop(left_col, right_col).columns
    )


@dataclass(frozen=True)
class Network:
    """A graph stored as staged node and edge tables for reuse by iterative jobs.

    ``nodes`` is ``(hashtag, strength, node)``, with node IDs that increase in the code point order
    of the tags. ``arcs`` is ``(src, dst, weight, strength)`` and holds every edge in both
    directions, along with the strength of ``src`` (the sum of its edge weights).
    """

    nodes: DataFrame
    arcs: DataFrame
    n_nodes: int
    total_strength: int

    @classmethod
    def from_posts(cls, posts: DataFrame) -> Self:
        """Build the graph of co-occurring tags in ``posts``."""
        tag_arcs = to_directed_edges(
            stage(build_cooccurrence_edges(tag_sets(posts))), "tag_a", "tag_b"
        )
        nodes, metrics = stage_measured(
            tag_arcs.groupBy(F.col("src").alias("hashtag"))
            .agg(F.sum("n_posts").alias("strength"))
            .orderBy("hashtag")
            .withColumn("node", F.monotonically_increasing_id()),
            n_nodes=F.count("*"),
            total_strength=F.zeroifnull(F.sum("strength")),
        )
        arcs = (
            tag_arcs.join(nodes.toDF("src", "strength", "src_node"), "src")
            .join(nodes.drop("strength").toDF("dst", "dst_node"), "dst")
            .select("src_node", "dst_node", "n_posts", "strength")
            .toDF("src", "dst", "weight", "strength")
        )
        return cls(nodes, stage(arcs), **metrics)

    def attach(
        self, df: DataFrame, values: DataFrame, join_key: str, how: str = "inner"
    ) -> DataFrame:
        """Join ``values``, which has one row per node, to ``df`` on the node ID in ``join_key``."""
        values = values.withColumnRenamed("node", join_key)
        if self.n_nodes <= BROADCAST_NODES:
            return df.join(F.broadcast(values), join_key, how)
        return skew_aware_join(df, values, join_key, how)

    def regroup(self, arcs: DataFrame, assignments: DataFrame) -> DataFrame:
        """Replace both endpoints of each arc using the ``(node, group)`` assignments."""
        for endpoint in ("src", "dst"):
            joined = self.attach(arcs, assignments.select("node", "group"), endpoint)
            arcs = joined.drop(endpoint).withColumnRenamed("group", endpoint)
        return arcs

    def named_groups(self, merges: Sequence[DataFrame], name: str) -> DataFrame:
        """Apply successive ``(node, group)`` merges and return ``(hashtag, name, n_tags)``.

        The groups of one merge are the nodes of the next, which may omit some of them. Each
        group is named after its lexicographically smallest tag.
        """

        def compose_merges(later: DataFrame, earlier: DataFrame) -> DataFrame:
            merged = self.attach(earlier, later.toDF("node", "merged"), "group", "left")
            return merged.select("node", F.coalesce("merged", "group").alias("group"))

        singletons = self.nodes.select("node", F.col("node").alias("group"))
        assignments = reduce(compose_merges, reversed(merges or [singletons]))
        members = stage(self.attach(self.nodes, assignments, "node"))
        groups = members.groupBy("group").agg(
            F.min("hashtag").alias(name), F.count("*").alias("n_tags")
        )
        return members.join(stage(groups), "group").select("hashtag", name, "n_tags")
