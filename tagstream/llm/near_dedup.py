"""Near-duplicate detection using SuperMinHash LSH, verified with exact Jaccard similarity.

LSH buckets are never truncated or expanded into all candidate pairs:

1. Collapse documents with identical shingle sets into one node.
2. Compare each node in a band's bucket with the bucket's first node (the pivot), and cluster the
   verified edges with union-find. This resolves a bucket of near-duplicates in linear time.
3. In buckets that still span several groups, prune nodes that share too few shingles with other
   groups to reach the threshold. This resolves buckets caused by a common passage.
4. Compare the remaining nodes across groups in tiles of bounded size, and cluster again.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.functions.columns import total
from tagstream.llm.arrays import sizes_to_bounds, list_array
from tagstream.llm.corpus import (
    DOC_KEY_TYPE,
    fields,
    document_key,
    map_texts,
    stage_lookup_table,
    stage,
    stage_with_metrics,
    join_document_results,
)
from tagstream.llm.superminhash import band_hashes, shingle_sets
from tagstream.llm.union_find import find_component_roots
from tagstream.operators.balance import skew_aware_join
from tagstream.operators.ordered import first_per_key

# Each set counts as at least this many shingles, which bounds the number of sets per tile.
_MIN_WEIGHT = 128
# Computing signatures uses about 20 times the input text size in memory.
_SLICE_BYTES = 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for candidate generation.

    With the default bands, the false negative rate at 80% similarity is below one in a million.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_bands: int = 48
    band_rows: int = 6
    # Target number of shingles on each side of a tile. Does not affect the result.
    tile_shingles: int = 2**17

    def holds(
        self, shared: Column | np.ndarray, sizes: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check the Jaccard threshold, given the intersection size and the sum of the set sizes."""
        return 100 * shared >= self.min_percent * (sizes - shared)


def _compute_signatures(
    rule: SimilarityConfig, batch: pa.RecordBatch, texts: list[bytes]
) -> dict:
    sets = shingle_sets(texts, rule.shingle_words)
    bands = band_hashes(sets, rule.n_bands, rule.band_rows)
    digests = [
        xxhash.xxh3_128_digest(shingles) if shingles.size else None for shingles in sets
    ]
    return {
        "doc": batch["doc"],
        "n_shingles": [len(shingles) for shingles in sets],
        "digest": pa.array(digests, pa.binary()),
        "buckets": list_array(np.arange(len(sets) + 1) * rule.n_bands, bands.ravel()),
    }


def _compute_shingles(
    rule: SimilarityConfig, batch: pa.RecordBatch, texts: list[bytes]
) -> dict:
    sets = shingle_sets(texts, rule.shingle_words)
    shingles = list_array(
        sizes_to_bounds(list(map(len, sets))), np.concatenate(sets).view(np.int64)
    )
    return {"node": batch["node"], "shingles": shingles}


def _shingle_sets_for_nodes(
    docs: DataFrame, nodes: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Recompute ``(node, shingles)`` for ``nodes (node, doc)``. Few documents need this pass."""
    texts = docs.select(document_key(), "text").join(
        stage_lookup_table(nodes.select("doc", "node")), "doc"
    )
    schema = "node long, shingles array<long>"
    sets = map_texts(texts, partial(_compute_shingles, rule), schema, _SLICE_BYTES)
    return stage(sets.dropDuplicates(["node"]))


def _link_to_pivots(
    members: DataFrame, sets: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    pairs = members.select("node", "pivot").distinct().join(sets, "node")
    joined = skew_aware_join(pairs, sets.toDF("pivot", "other"), "pivot")
    shared = F.size(F.array_intersect("shingles", "other")).cast("long")
    is_similar = rule.holds(shared, F.size("shingles").cast("long") + F.size("other"))
    return joined.filter(is_similar).select("node", F.col("pivot").alias("root"))


def _merge_buckets_by_largest_group(members: DataFrame) -> DataFrame:
    """Return the nodes of multi-group buckets, keyed by each bucket's largest group (``host``).

    This merges all buckets dominated by one group into a single candidate set. ``smallest`` is
    the minimum shingle set size across the multi-group buckets that contain the node.
    """
    mixed_buckets = (
        members.groupBy("bucket", "group")
        .agg(F.count("*").alias("n"), F.min("n_shingles").alias("smallest"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("n", "group"))["group"].alias("host"),
            F.min("smallest").alias("smallest"),
            F.count("*").alias("n_groups"),
        )
        .filter("n_groups > 1")
    )
    return (
        skew_aware_join(members, mixed_buckets, "bucket")
        .groupBy("host", "node", "group", "n_shingles")
        .agg(F.min("smallest").alias("smallest"))
    )


def _prune_candidates(
    candidates: DataFrame, sets: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Keep nodes whose upper bound on similarity to another group's nodes meets the threshold."""
    group_shingles = sets.select(
        "group", F.explode("shingles").alias("shingle")
    ).distinct()
    shingle_counts = group_shingles.groupBy("shingle").agg(
        F.min("group").alias("group"), F.count("*").alias("n")
    )
    deltas = group_shingles.select("group", F.lit(1).alias("n")).union(
        shingle_counts.filter("n = 1").select("group", F.lit(-1))
    )
    shared_counts = deltas.groupBy("group").agg(F.sum("n").alias("n_public"))
    max_shared = F.least("n_public", "n_shingles")
    sizes = F.col("n_shingles") + F.greatest("smallest", max_shared)
    return skew_aware_join(candidates, shared_counts, "group").filter(
        rule.holds(max_shared, sizes)
    )


def _link_tile(rule: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return a spanning forest of the groups that have similar sets across a tile's two sides."""
    sets = tile["shingles"].combine_chunks()
    groups = tile["group"].to_numpy().copy()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    codes = sets.flatten().dictionary_encode().indices.to_numpy()
    bounds = sizes_to_bounds(sizes)
    is_left, is_right = (
        tile["side"].to_numpy() == tile[col][0].as_py() for col in ("low", "high")
    )
    right = np.flatnonzero(is_right)
    right_codes = codes[np.repeat(is_right, sizes)]
    right_starts = sizes_to_bounds(sizes[right])[:-1]
    edges = []
    for row in np.flatnonzero(is_left):
        if (groups[right] == groups[row]).all():
            continue
        in_left_set = np.zeros(len(codes), bool)
        in_left_set[codes[bounds[row] : bounds[row + 1]]] = True
        shared = np.add.reduceat(in_left_set[right_codes], right_starts, dtype=np.int64)
        similar = right[rule.holds(shared, sizes[row] + sizes[right])]
        root, *merged_groups = sorted({groups[row], *groups[similar]})
        edges += [(group, root) for group in merged_groups]
        groups[np.isin(groups, merged_groups)] = root
    nodes, roots = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"node": nodes, "root": roots})


def _links_across_groups(
    members: DataFrame, sets: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Find cross-group edges in each candidate set, skipping pairs within its ``host`` group."""
    is_non_host = F.col("group") != F.col("host")
    weight = F.greatest("n_shingles", F.lit(_MIN_WEIGHT))
    layouts = members.groupBy("host").agg(
        F.ceil(total(F.when(is_non_host, weight)) / rule.tile_shingles).alias(
            "guest_sides"
        ),
        F.ceil(total(F.when(~is_non_host, weight)) / rule.tile_shingles).alias(
            "host_sides"
        ),
        (F.min("group") < F.max("group")).alias("is_mixed"),
    )
    non_host_sides = F.col("guest_sides")
    host_sides = F.col("host_sides")
    node_hash = F.xxhash64("node")
    side = F.when(is_non_host, F.pmod(node_hash, non_host_sides))
    n_paired_sides = non_host_sides + F.when(is_non_host, host_sides).otherwise(0)
    return (
        skew_aware_join(members, layouts.filter("is_mixed"), "host")
        .join(sets, ["node", "group"])
        .withColumn(
            "side", side.otherwise(non_host_sides + F.pmod(node_hash, host_sides))
        )
        .withColumn("facing", F.explode(F.sequence(F.lit(0), n_paired_sides - 1)))
        .withColumns(
            {"low": F.least("side", "facing"), "high": F.greatest("side", "facing")}
        )
        .select("host", "low", "high", "side", "group", "shingles")
        .groupBy("host", "low", "high")
        .applyInArrow(lambda tile: _link_tile(rule, tile), "node long, root long")
    )


def _group_nodes(
    docs: DataFrame, nodes: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return ``(node, root)`` for each node that is not the smallest in its connected component."""
    entries = nodes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    pivots = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("n")
    )
    members = stage(
        skew_aware_join(entries, pivots.filter("n > 1"), "bucket").filter(
            "node <> pivot"
        )
    )
    paired_nodes = members.select(
        F.explode(F.array("node", "pivot")).alias("node")
    ).distinct()
    sets = _shingle_sets_for_nodes(docs, nodes.join(paired_nodes, "node"), rule)
    roots = find_component_roots(_link_to_pivots(members, sets, rule))

    grouped = members.join(roots, "node", "left").withColumn(
        "group", F.coalesce("root", "node")
    )
    candidates, metrics = stage_with_metrics(_merge_buckets_by_largest_group(grouped))
    if metrics["n_rows"]:
        sets = stage(sets.join(candidates.select("node", "group").distinct(), "node"))
        candidates, metrics = stage_with_metrics(
            _prune_candidates(candidates, sets, rule)
        )
    if metrics["n_rows"]:
        cross_edges, metrics = stage_with_metrics(
            _links_across_groups(candidates, sets, rule)
        )
    return (
        find_component_roots(roots.union(cross_edges)) if metrics["n_rows"] else roots
    )


def _find_duplicate_groups(docs: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return ``(doc, n_rows, n_shingles, component_id, kept)`` for each document."""
    schema = f"doc {DOC_KEY_TYPE}, n_shingles long, digest binary, buckets array<long>"
    signatures = map_texts(
        docs.select(document_key(), "text"),
        partial(_compute_signatures, rule),
        schema,
        _SLICE_BYTES,
    )
    signatures = stage(signatures.withColumn("node", F.monotonically_increasing_id()))
    unique_nodes = stage(
        first_per_key(signatures.filter("n_shingles > 0"), ["digest"], ["node"])
    )
    roots = _group_nodes(docs, unique_nodes, rule)

    groups = unique_nodes.join(roots, "node", "left").select(
        "digest", F.coalesce("root", "node").alias("group")
    )
    documents = signatures.groupBy("doc", "n_shingles", "digest").agg(
        F.count("*").alias("n_rows"), F.min("node").alias("node")
    )
    assignments = skew_aware_join(documents, groups, "digest", "left")
    assignments = stage(
        assignments.withColumn("group", F.coalesce("group", "node")).drop(
            "digest", "node"
        )
    )
    min_doc = F.min(F.struct(F.isnull("doc.id"), "doc"))["doc"]
    representatives = assignments.groupBy("group").agg(min_doc.alias("leader"))
    return skew_aware_join(assignments, representatives, "group").select(
        "doc",
        "n_rows",
        "n_shingles",
        F.col("leader.id").alias("component_id"),
        (F.col("doc") == F.col("leader")).alias("kept"),
    )


def mark_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and add ``n_shingles``, ``component_id`` and ``kept`` columns.

    A document's shingles are its distinct n-grams of ``shingle_words`` words after ASCII
    lowercasing; a shorter text is a single shingle. Documents are linked if their Jaccard
    similarity is at least ``min_percent``. ``component_id`` is the smallest ``doc_id`` in the
    connected component, and that document is marked ``kept``.

    Null texts and texts without words never match. Null ids sort last. If different texts share
    the smallest id, a hash breaks the tie; duplicate rows get the same values.
    """
    results = _find_duplicate_groups(docs, rule)
    return join_document_results(
        docs, results, fields("n_shingles", "component_id", "kept")
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row for each document that :func:`mark_near_duplicates` marks as ``kept``."""
    duplicates = (
        _find_duplicate_groups(docs, rule)
        .filter("not kept or n_rows > 1")
        .select("doc", "kept")
    )
    rows = docs.select(document_key(), F.struct("*").alias("row"))
    rows = rows.join(stage_lookup_table(duplicates), "doc", "left")
    deduped = (
        rows.filter("kept")
        .groupBy("doc")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    return rows.filter("kept is null").select("row.*").union(deduped.select("row.*"))
