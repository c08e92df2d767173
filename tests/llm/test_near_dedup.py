import random
from itertools import combinations

import numpy as np
import pytest

from tagstream.llm import jobs, near_dedup
from tagstream.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from tagstream.llm.superminhash import band_hashes, compute_signatures
from tagstream.llm.union_find import find_component_roots
from tests.llm.corpora import collect_by_id, documents, generate_text, table
from tests.support import create_df, rows


def smallest_reachable(n_nodes, edges):
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return [min(component) for component in components]


def brute_force_near_dedup(texts, shingle_size):
    shingle_sets = []
    for words in ((text or "").encode().lower().split() for text in texts):
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {b" ".join(words[start : start + shingle_size]) for start in starts}
        )
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 4 * len(left) <= 5 * len(right) and 4 * len(right) <= 5 * len(left)
        if 9 * len(left & right) >= 4 * (len(left) + len(right))
    ]
    roots = smallest_reachable(len(texts), edges)
    return {
        doc_id: (len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in enumerate(shingle_sets)
    }


def edited(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = rng.choice(["", "changed"])
    return " ".join(words)


def generate_overlapping_sets(n_pairs, shared, own):
    elements = np.random.default_rng(0).integers(
        2**63, size=(n_pairs, shared + 2 * own)
    )
    return list(elements[:, own:].astype(np.uint64)), list(
        elements[:, :-own].astype(np.uint64)
    )


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    left, right = (
        compute_signatures(sets, 101)
        for sets in generate_overlapping_sets(2000, shared=20, own=10)
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 101


def test_early_termination_does_not_change_signature():
    (elements,), _ = generate_overlapping_sets(1, shared=500, own=1)
    reference_signature = compute_signatures(list(elements[:, None]), 31).min(axis=0)
    assert (compute_signatures([elements], 31)[0] == reference_signature).all()


@pytest.mark.parametrize("own", [1, 40])
def test_pairs_at_similarity_threshold_become_lsh_candidates(own):
    config = SimilarityConfig()
    pairs = generate_overlapping_sets(3000, shared=8 * own, own=own)
    left, right = (
        band_hashes(sets, config.n_bands, config.band_rows) for sets in pairs
    )
    assert (left == right).any(axis=1).all()


def test_connects_long_paths_across_small_arrow_batches(spark):
    rng = random.Random(0)
    path = rng.sample(range(150), 150)
    edges = [*zip(path, path[1:]), *(rng.sample(range(150, 300), 2) for _ in range(90))]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    edges_df = create_df(
        session, [sorted(edge)[::-1] for edge in edges], "node long, root long"
    )
    expected = enumerate(smallest_reachable(300, edges))
    assert rows(find_component_roots(edges_df)) == [
        (node, root) for node, root in expected if node != root
    ]


def test_report_matches_brute_force_pairwise_comparison(spark, corpus_dir, texts):
    report_df = jobs.near_duplicate_groups(spark, corpus_dir)
    assert collect_by_id(
        report_df, "n_shingles", "component_id", "kept"
    ) == brute_force_near_dedup(texts, 2)


def test_finds_all_near_duplicates_in_skewed_buckets(spark):
    base_text = generate_text("base", 60)
    distant_variants = [edited(base_text, seed, 4 + seed % 4) for seed in range(60)]
    texts = [
        *distant_variants,
        *(edited(text, "again", 3) for text in distant_variants[20:]),
    ]
    texts += [edited(base_text, -seed, 1 + seed % 3) for seed in range(40)]
    texts += ["a b c d e", "A b\tc d e f", "a b c d e f g h", "x", "X", "x y", "", ""]
    # Single-row LSH bands hash nearly all of these texts into the same few buckets.
    config = SimilarityConfig(
        shingle_words=2, n_bands=12, band_rows=1, tile_shingles=2000
    )
    result_df = mark_near_duplicates(documents(spark, texts), config)
    assert collect_by_id(
        result_df, "n_shingles", "component_id", "kept"
    ) == brute_force_near_dedup(texts, 2)


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.delattr(near_dedup, "_links_across_groups")
    texts = [
        f"{generate_text('passage', 70)} {generate_text(seed, 30)}"
        for seed in range(200)
    ]
    assert mark_near_duplicates(documents(spark, texts)).filter("kept").count() == 200


def test_keeps_one_row_per_duplicate_group(spark):
    text_a, text_b, text_c = (generate_text(seed, 100) for seed in range(3))
    input_rows = [
        (None, text_a),
        (5, f"{text_a} more"),
        (4, text_a),
        (4, text_a),
        (7, text_b),
        (7, f"{text_b} more"),
    ]
    input_rows += [(None, text_c), (8, None), (8, None), (9, None)]
    deduplicated_rows = drop_near_duplicates(
        table(spark, "documents", input_rows)
    ).collect()
    assert sorted((row.doc_id for row in deduplicated_rows), key=str) == [
        4,
        7,
        8,
        9,
        None,
    ]
