"""Connected components, using union-find within tasks and pointer jumping across tasks.

The two steps correspond to the small-star and large-star operations of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014). Edges are partitioned by their larger
endpoint, which avoids skew when many nodes point to the same root.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.llm.corpus import stage, stage_with_metrics
from tagstream.operators.balance import skew_aware_join


def find_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to ``n_nodes - 1``."""
    parents = np.arange(n_nodes)
    while left.size:
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
        left, right = left[left != right], right[left != right]
    return parents


def _union_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on each batch, pointing nodes directly to their local component's minimum."""
    for batch in batches:
        children = np.repeat(
            batch["node"].to_numpy(), batch["roots"].value_lengths().to_numpy()
        )
        endpoints = np.concatenate([children, batch["roots"].flatten().to_numpy()])
        nodes, local_ids = np.unique(endpoints, return_inverse=True)
        roots = nodes[find_roots(len(nodes), *local_ids.reshape(2, -1))]
        is_child = nodes != roots
        is_unconverged = batch["is_unsettled"].true_count > 0
        yield pa.RecordBatch.from_pydict(
            {
                "node": nodes[is_child],
                "root": roots[is_child],
                "is_unsettled": np.full(is_child.sum(), is_unconverged),
            }
        )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node. A component's root is its smallest node.

    ``edges`` has the same two columns, with the smaller endpoint of each edge as ``root``.
    """
    edges = stage(edges)
    while True:
        parents = edges.groupBy("node").agg(F.min("root")).toDF("root", "above")
        candidate_roots = (
            skew_aware_join(edges, parents, "root", "left")
            .groupBy("node")
            .agg(
                F.collect_set(F.coalesce("above", "root")).alias("roots"),
                ((F.count("*") > 1) | (F.count("above") > 0)).alias("is_unsettled"),
            )
        )
        edges, metrics = stage_with_metrics(
            candidate_roots.mapInArrow(
                _union_batches, "node long, root long, is_unsettled boolean"
            ),
            n_unsettled=F.count_if("is_unsettled"),
        )
        edges = edges.drop("is_unsettled")
        if not metrics["n_unsettled"]:
            return edges
