"""Approximate nearest neighbour search over unit vectors, with a measured recall target.

Vectors are sorted by several random-hyperplane LSH signatures, which places similar vectors close
together, and each is compared with those nearby in each ordering (Charikar, "Similarity Estimation
Techniques from Rounding Algorithms", 2002). Sorting instead of bucketing means that dense clusters
and duplicate vectors do not cause task skew.

The recall of a single pass drops as the dataset grows, so it is measured against a brute-force
search on a sample. Passes repeat with new orderings and a larger radius until the target is met.
"""

import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.functions.columns import int_div
from tagstream.operators.ordered import top_k, with_rank
from tagstream.session import get_shuffle_partitions
from tagstream.sources.storage import create_empty_df, stage

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TARGET_RECALL = 0.9
# Number of orderings per pass, and the search radius of the first pass.
N_ORDERINGS = 12
SEARCH_RADIUS = 128

_RADIUS_GROWTH_FACTOR = 4
_N_HYPERPLANES = 63
# Regardless of the radius, a task holds at most two tiles of an ordering in memory and compares
# one segment at a time.
_TILE = 16_384
_SEGMENT_SIZE = 128
_RECALL_SAMPLE_SIZE = 2000
# Probability that a search below the target recall passes the sample check.
_SIGNIFICANCE_LEVEL = 0.001
_ROUNDING_TOLERANCE = 1e-6
_PAIR_SCHEMA = "id int, neighbour int, similarity float"
_CANDIDATE_SCHEMA = f"{_PAIR_SCHEMA}, n_compared long"


def _to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(len(batch), -1)


def _hash_vectors(
    orders: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each vector once per ordering, with its LSH signature packed into an integer."""
    for batch in batches:
        points = _to_matrix(batch)
        rng = np.random.default_rng(seed)
        for ordering in range(orders):
            sign_bits = points @ rng.normal(size=(points.shape[1], _N_HYPERPLANES)) > 0
            with_ordering = batch.append_column(
                "order", pa.array(np.full(len(batch), ordering))
            )
            yield with_ordering.append_column(
                "sides", pa.array(sign_bits @ (1 << np.arange(_N_HYPERPLANES)))
            )


def _compare_tiles(k: int, radius: int, tiles: pa.Table) -> pa.Table:
    """Return each vector's top ``k`` matches within one tile or across a pair of tiles.

    Candidates are limited to those within ``radius`` positions of the vector's segment.
    """
    (batch,) = tiles.sort_by("place").combine_chunks().to_batches()
    ids, positions, tile_ids = (
        batch[name].to_numpy() for name in ("id", "place", "tile")
    )
    points, matches = _to_matrix(batch), []
    rows_by_tile = [
        np.flatnonzero(tile_ids == tile_id) for tile_id in np.unique(tile_ids)
    ]
    for query_rows, candidate_rows in zip(rows_by_tile, reversed(rows_by_tile)):
        candidate_positions = positions[candidate_rows]
        for segment in np.split(
            query_rows, range(_SEGMENT_SIZE, len(query_rows), _SEGMENT_SIZE)
        ):
            bounds = positions[segment[0]] - radius, positions[segment[-1]] + radius + 1
            window = candidate_rows[
                slice(*np.searchsorted(candidate_positions, bounds))
            ]
            matches.append(
                _select_most_similar(
                    ids[segment], ids[window], points[segment] @ points[window].T, k
                )
            )
    return pa.table(pa.concat_batches(matches))


def _brute_force_search(
    k: int, ids: np.ndarray, points: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``k`` most similar vectors in each batch for every query vector in ``points``."""
    for batch in batches:
        candidate_ids = batch["id"].to_numpy()
        candidate_vectors = _to_matrix(batch)
        for start in range(0, len(ids), _SEGMENT_SIZE):
            segment = slice(start, start + _SEGMENT_SIZE)
            yield _select_most_similar(
                ids[segment], candidate_ids, points[segment] @ candidate_vectors.T, k
            )


def _select_most_similar(
    ids: np.ndarray, candidate_ids: np.ndarray, similarity: np.ndarray, k: int
) -> pa.RecordBatch:
    is_self = ids[:, None] == candidate_ids
    similarity[is_self] = -np.inf
    k = min(k, len(candidate_ids))
    top_indices = np.argpartition(-similarity, k - 1, axis=1)[:, :k]
    return pa.record_batch(
        {
            "id": np.repeat(ids, k),
            "neighbour": candidate_ids[top_indices].ravel(),
            "similarity": np.take_along_axis(similarity, top_indices, axis=1).ravel(),
            "n_compared": np.repeat(len(candidate_ids) - is_self.any(axis=1), k),
        }
    ).filter(~np.take_along_axis(is_self, top_indices, axis=1).ravel())


def generate_candidates(
    vectors: DataFrame,
    k: int,
    orders: int = N_ORDERINGS,
    radius: int = SEARCH_RADIUS,
    seed: int = 42,
) -> DataFrame:
    """Return ``(id, neighbour, similarity)`` for the top ``k`` of ``n_compared`` in each tile.

    In each ordering, a vector is compared with all vectors within ``radius`` positions of it,
    regardless of partitioning.
    """
    hashed = vectors.select("id", "vector").mapInArrow(
        partial(_hash_vectors, orders, seed),
        "id int, vector array<float>, order long, sides long",
    )
    n_vectors = vectors.count()
    position = F.col("place")
    bounds = F.greatest(position - radius, F.lit(0)), F.least(
        position + radius, F.lit(n_vectors - 1)
    )
    tile_pair = {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
    n_partitions = min(
        get_shuffle_partitions(vectors.sparkSession), orders * (n_vectors // _TILE + 1)
    )
    return (
        with_rank(hashed, ["order", "sides", "id"])
        .select(
            "id", "vector", "order", ((F.col("rank") - 1) % n_vectors).alias("place")
        )
        .withColumn("tile", int_div(position, _TILE))
        .withColumn(
            "other", F.explode(F.sequence(*(int_div(bound, _TILE) for bound in bounds)))
        )
        .withColumns(tile_pair)
        .repartition(n_partitions, "order", *tile_pair)
        .groupBy("order", *tile_pair)
        .applyInArrow(lambda tiles: _compare_tiles(k, radius, tiles), _CANDIDATE_SCHEMA)
    )


def _top_k_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    deduplicated = pairs.groupBy("id", "neighbour").agg(
        F.max("similarity").alias("similarity")
    )
    return top_k(deduplicated, ["id"], [F.desc("similarity"), "neighbour"], k)


def _probe(vectors: DataFrame, k: int, seed: int) -> DataFrame:
    """Compute the ground truth for a sample of vectors by brute force.

    Returns ``(id, n_true, least)``: the number of true neighbours and their minimum similarity.
    Vectors are deduplicated before sampling, as duplicates match trivially and inflate recall.
    """
    deduplicated = vectors.groupBy("vector").agg(F.min("id").alias("id"))
    sample = deduplicated.orderBy(F.xxhash64("id", F.lit(seed))).limit(
        _RECALL_SAMPLE_SIZE
    )
    (queries,) = sample.toArrow().combine_chunks().to_batches()
    search = partial(
        _brute_force_search, k, queries["id"].to_numpy(), _to_matrix(queries)
    )
    true_neighbours = _top_k_neighbours(
        vectors.select("id", "vector").mapInArrow(search, _CANDIDATE_SCHEMA), k
    ).groupBy("id")
    return stage(
        true_neighbours.agg(
            F.count("*").alias("n_true"), F.min("similarity").alias("least")
        )
    )


def _recall_lower_bound(neighbours: DataFrame, ground_truth: DataFrame) -> float:
    """Return the sample recall minus a margin for sampling error (Hoeffding's bound)."""
    is_true_neighbour = F.col("similarity") >= F.col("least") - _ROUNDING_TOLERANCE
    hits = neighbours.join(F.broadcast(ground_truth), "id").filter(is_true_neighbour)
    (recall_sum,) = hits.agg(F.zeroifnull(F.sum(1 / F.col("n_true")))).first()
    sample_size = ground_truth.count()
    return recall_sum / sample_size - math.sqrt(
        -math.log(_SIGNIFICANCE_LEVEL) / (2 * sample_size)
    )


def find_nearest_neighbours(
    vectors: DataFrame,
    k: int,
    orders: int = N_ORDERINGS,
    radius: int = SEARCH_RADIUS,
    seed: int = 42,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each vector by cosine similarity.

    Takes materialised unit vectors ``(id, vector)`` and returns
    ``(id, neighbour, similarity, rank)``. The search stops only when a sample confirms the target
    ``recall`` or all pairs have been compared, so a ``recall`` of 1 gives exact results.
    """
    if min(k, orders, radius) < 1:
        raise ValueError("k, orders and reach must be at least 1")
    neighbours = _top_k_neighbours(
        create_empty_df(vectors.sparkSession, _PAIR_SCHEMA), k
    )
    n_vectors = vectors.count()
    if n_vectors < 2:
        return neighbours
    ground_truth = _probe(vectors, k, seed)
    while radius < n_vectors:
        candidates = generate_candidates(vectors, k, orders, radius, seed).drop(
            "n_compared"
        )
        neighbours = stage(
            _top_k_neighbours(neighbours.drop("rank").unionByName(candidates), k)
        )
        if _recall_lower_bound(neighbours, ground_truth) >= recall:
            return neighbours
        radius = radius * _RADIUS_GROWTH_FACTOR
        seed = seed + 1
    # The radius now covers all vectors, so a single ordering compares every pair.
    return _top_k_neighbours(generate_candidates(vectors, k, 1, radius, seed), k)
