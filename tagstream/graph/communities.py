"""Community detection using the parallel Louvain method for modularity optimization.

See Blondel et al., "Fast unfolding of communities in large networks", 2008, and Lu et al.,
"Parallel heuristics for scalable community detection", 2015.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.functions.columns import total
from tagstream.functions.draws import random_int
from tagstream.graph.network import Network
from tagstream.sources.storage import stage, stage_measured

# Individually beneficial moves can conflict, so apply only a sample after the first sweep.
_MOVE_FRACTION = 0.7
_SAMPLING_BUCKETS = 1000
_EPSILON = 1e-12


@dataclass(frozen=True)
class _CommunityState:
    """Assignments ``(node, strength, group)`` with each node's best move ``(target, gain)``."""

    members: DataFrame
    modularity: float
    possible_gain: float
    keenest_node: int


def _best_move(total_strength: int) -> list[Column]:
    """Build aggregates for a node's community, best target, gain and modularity contribution.

    Each input row describes a neighbouring community: its ``volume``, its ``only_node`` if it is
    a singleton, and the node's edge weight into it (``pull``). The self-loop weight, ``inner``,
    is non-null only for the node's current community.
    """

    def compute_excess_weight(weight: Column, volume: Column) -> Column:
        """Return actual minus expected edge weight into a community, divided by total weight."""
        return (weight - F.col("strength") * (volume / total_strength)) / total_strength

    is_current = F.col("inner").isNotNull()
    volume_without_node = F.col("volume") - F.when(
        is_current, F.col("strength")
    ).otherwise(0)
    score = compute_excess_weight(F.col("pull"), volume_without_node).alias("appeal")
    candidate = F.struct(score, is_current, F.xxhash64("node", "group"), "group")
    # To prevent two singletons from swapping, only the lower-strength one may join the other.
    is_weaker = F.array("volume", "only_node") < F.array("strength", "node")
    candidate_for_singleton = F.when(
        F.col("only_node").isNull() | ~is_weaker, candidate
    )
    is_singleton = F.bool_or(F.col("only_node") == F.col("node"))
    best = F.when(is_singleton, F.max(candidate_for_singleton)).otherwise(
        F.max(candidate)
    )
    current = F.max(F.when(is_current, candidate))
    return [
        current["group"].alias("group"),
        best["group"].alias("target"),
        (2 * (best["appeal"] - current["appeal"])).alias("gain"),
        F.sum(
            compute_excess_weight(F.col("pull") + F.col("inner"), F.col("volume"))
        ).alias("modularity"),
    ]


def _apply_moves(members: DataFrame, should_move: Column) -> DataFrame:
    group = F.when(should_move, F.col("target")).otherwise(F.col("group"))
    return members.select("node", "strength", group.alias("group"))


def _sample_moves(state: _CommunityState, fraction: float, seed: int) -> DataFrame:
    """Move a ``fraction`` of nodes plus the highest-gain one, which alone improves modularity."""
    is_sampled = (
        random_int("node", seed, 1, _SAMPLING_BUCKETS) <= _SAMPLING_BUCKETS * fraction
    )
    return _apply_moves(
        state.members, is_sampled | (F.col("node") == state.keenest_node)
    )


class _Louvain:
    """Louvain algorithm steps. Input ``edges`` must include a self-loop for every node."""

    def __init__(self, network: Network, tolerance: float):
        self._network = network
        self._tolerance = tolerance
        is_self_loop = F.col("src") == F.col("dst")
        self._group_sizes = [
            F.sum("strength").alias("volume"),
            F.when(F.count("*") == 1, F.min("node")).alias("only_node"),
        ]
        self._ties = [
            total(F.when(~is_self_loop, F.col("weight"))).alias("pull"),
            F.sum(F.when(is_self_loop, F.col("weight"))).alias("inner"),
        ]
        self._best_move = _best_move(network.total_strength)
        self._outlook = {
            "modularity": F.sum("modularity"),
            "possible_gain": F.sum("gain"),
            "keenest_node": F.max(F.struct("gain", "node"))["node"],
        }

    def matters(self, gain: float, state: _CommunityState) -> bool:
        """Return whether the modularity gain exceeds the convergence threshold."""
        return gain > max(self._tolerance * state.modularity, _EPSILON)

    def assess(self, edges: DataFrame, members: DataFrame) -> _CommunityState:
        """Compute the current modularity and each node's best move to a neighbouring community."""
        attach = self._network.attach
        groups = (
            members.groupBy("group")
            .agg(*self._group_sizes)
            .withColumnRenamed("group", "node")
        )
        moves = (
            attach(edges, attach(members.drop("strength"), groups, "group"), "dst")
            .groupBy(
                F.col("src").alias("node"), "strength", "group", "volume", "only_node"
            )
            .agg(*self._ties)
            .groupBy("node", "strength")
            .agg(*self._best_move)
        )
        staged_moves, metrics = stage_measured(moves, **self._outlook)
        return _CommunityState(staged_moves, **metrics)

    def improve(self, edges: DataFrame, state: _CommunityState) -> _CommunityState:
        """Move nodes until convergence, retrying non-improving sweeps with fewer moves."""
        fraction = _MOVE_FRACTION
        for sweep in count():
            if not self.matters(state.possible_gain, state):
                break
            members = (
                _sample_moves(state, fraction, sweep)
                if sweep
                else self._first_moves(state)
            )
            candidate = self.assess(edges, members)
            if candidate.modularity > state.modularity + _EPSILON:
                state = candidate
                fraction = min(1.5 * fraction, _MOVE_FRACTION)
            elif _SAMPLING_BUCKETS * fraction >= 1:
                fraction /= 2
            else:
                # Even the best single move's gain is within floating-point error.
                break
        return state

    def _first_moves(self, state: _CommunityState) -> DataFrame:
        """Move all singletons except move targets, so no node joins a vacated community."""
        targets = state.members.filter("target <> group").select(
            F.col("target").alias("node")
        )
        target_flags = targets.distinct().withColumn("is_host", F.lit(True))
        members = self._network.attach(state.members, target_flags, "node", "left")
        return _apply_moves(members, F.col("is_host").isNull())

    def coarsen(self, edges: DataFrame, members: DataFrame) -> DataFrame:
        """Aggregate edges by community, turning intra-community edges into self-loops."""
        community_edges = self._network.regroup(edges, members)
        merged_edges = community_edges.groupBy("src", "dst").agg(
            F.sum("weight").alias("weight")
        )
        strengths = (
            members.groupBy("group").agg(F.sum("strength")).toDF("node", "strength")
        )
        return stage(self._network.attach(merged_edges, strengths, "src"))


def detect_communities(network: Network, tolerance: float = 0.02) -> DataFrame:
    """Return ``(hashtag, community, n_tags)`` for every tag with at least one edge.

    Nodes move to neighbouring communities, which become the nodes of the next level. This repeats
    until a level's relative modularity gain is within ``tolerance``. Nodes only move along edges,
    so a community never spans multiple connected components.
    """
    louvain = _Louvain(network, tolerance)
    level_assignments = []
    edges = network.arcs.union(
        network.nodes.select("node", "node", F.lit(0), "strength")
    )
    while network.n_nodes:
        singletons = edges.filter("src = dst").select("src", "strength", "dst")
        initial = louvain.assess(edges, singletons.toDF("node", "strength", "group"))
        optimized = louvain.improve(edges, initial)
        level_assignments.append(optimized.members.select("node", "group"))
        if not louvain.matters(optimized.modularity - initial.modularity, optimized):
            break
        edges = louvain.coarsen(edges, optimized.members)
    return network.named_groups(level_assignments, "community")
