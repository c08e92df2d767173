"""Weighted PageRank centrality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.graph.network import Network
from tagstream.sources.storage import stage

_ITERATIONS_PER_STAGE = 4


def pagerank(
    network: Network, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute edge-weighted PageRank and return ``(hashtag, strength, score)``."""
    uniform_score = 1 / max(network.n_nodes, 1)
    scores = network.nodes.select("node", F.lit(uniform_score).alias("score"))
    incoming_score = F.sum(F.col("score") * F.col("weight") / F.col("strength"))
    for iteration in range(1, iterations + 1):
        scores = (
            network.attach(network.arcs, scores, "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(
                ((1 - damping) * uniform_score + damping * incoming_score).alias(
                    "score"
                )
            )
        )
        if iteration % _ITERATIONS_PER_STAGE == 0:
            scores = stage(scores)
    return network.attach(network.nodes, scores, "node").drop("node")
