import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagstream.llm import bwt, corpus, jobs, substring_dedup
from tagstream.llm.anchors import SEGMENT_SIZE
from tagstream.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpora import collect_by_id, documents, generate_text, table

PASSAGES = st.lists(
    st.lists(st.sampled_from(b"\0a\xff"), max_size=40).map(bytes), min_size=1
)


def sliding_windows(data, length):
    return (data[start : start + length] for start in range(len(data) - length + 1))


def brute_force_substring_dedup(texts, length):
    """Yield each text's removed spans and remaining bytes by counting every sliding window."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(window) for data in encoded for window in sliding_windows(data, length)
    )
    for data in encoded:
        mask = bytearray(len(data))
        for start, window in enumerate(sliding_windows(data, length)):
            if counts[hash(window)] > 1:
                mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        yield spans, bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )


def assert_matches_brute_force(spark, texts, length, **options):
    result = remove_repeated_substrings(documents(spark, texts), length, **options)
    expected = dict(enumerate(brute_force_substring_dedup(texts, length)))
    assert collect_by_id(result, "removed_spans", "kept_bytes") == expected


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(shards=st.lists(PASSAGES, min_size=1, max_size=3), depth=st.integers(1, 45))
def test_bwt_merge_matches_full_suffix_sort(shards, depth):
    transforms, prefixes = [], []
    for passages in shards:
        symbols = bwt.to_symbols(passages)
        suffix_array = bwt.suffix_array(symbols)
        transforms.append(symbols[suffix_array - 1])
        suffixes = (symbols[start:].tolist() for start in suffix_array)
        prefixes += [
            (suffix[: suffix.index(bwt.END_SYMBOL)] + [0] * depth)[:depth]
            for suffix in suffixes
        ]
    merged = bwt.merge(transforms, depth)
    assert merged.interleave.tolist() == sorted(
        range(len(prefixes)), key=prefixes.__getitem__
    )
    sorted_prefixes = sorted(prefixes)
    for prev, curr, lcp in zip(
        sorted_prefixes, sorted_prefixes[1:], merged.common_prefix[1:]
    ):
        assert prev[:lcp] == curr[:lcp] and (lcp == depth) == (prev == curr)


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(passages=PASSAGES, length=st.integers(1, 12), n_shards=st.integers(1, 5))
def test_windows_share_interval_iff_equal(passages, length, n_shards):
    pairs = {
        pair
        for passage, intervals in zip(
            passages, bwt.compute_window_intervals(passages, length, n_shards)
        )
        for pair in zip(
            sliding_windows(passage, length), intervals.tolist(), strict=True
        )
    }
    assert len(pairs) == len(dict(pairs)) == len({interval for _, interval in pairs})


def test_report_matches_brute_force(spark, corpus_dir, texts):
    report = jobs.repeated_substring_report(spark, corpus_dir)
    expected = {}
    for doc_id, (spans, kept_bytes) in enumerate(
        brute_force_substring_dedup(texts, 400)
    ):
        n_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(kept_bytes)
        expected[doc_id] = (
            len(kept_bytes) + n_removed,
            n_removed,
            len(spans),
            digest.hexdigest(),
        )
    assert (
        collect_by_id(report, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def test_handles_length_threshold_overlaps_and_document_boundaries(spark):
    first, second, third = (generate_text(seed, 200)[:400] for seed in range(3))
    long_text = generate_text("long", SEGMENT_SIZE // 2)
    texts = [
        f"é{first}é",
        f"©{first}è",
        f"a{second[1:]}b",
        f"c{second[1:]}d",
        third[:200],
        third[200:],
    ]
    texts += [
        third,
        "x" * 400,
        "y" * 401,
        "ab" * 40_000,
        long_text,
        long_text[SEGMENT_SIZE - 250 :][:500],
    ]
    assert_matches_brute_force(spark, texts, 400)


@pytest.mark.parametrize("length", [1, 21])
def test_matches_hot_passage_across_partitions_without_broadcast(
    spark, monkeypatch, length
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(0)
    hot_passage = "a passage on every page"
    affixes = ["".join(rng.choices("abc", k=9)) for _ in range(300)]
    texts = [
        f"{prefix}{hot_passage}{suffix}"
        for prefix, suffix in zip(affixes[::2], affixes[1::2])
    ]
    assert_matches_brute_force(spark, [*texts, "Z"], length, part_bytes=150)


def test_matches_hot_fingerprint_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(substring_dedup, "_FINGERPRINTS_PER_BUCKET", 8)
    # The first passage matches only the last; the second has no match.
    low_bits = [1, 2, *[3] * 100, 1]
    fingerprints = np.array(
        [(0, low, n, 5) for n, low in enumerate(low_bits)],
        substring_dedup._FINGERPRINT_DTYPE,
    )
    bucket = (pa.record_batch({"prints": [entry.tobytes()]}) for entry in fingerprints)
    batches = list(substring_dedup._match_across_parts(400, bucket))
    assert max(map(len, batches)) <= 9
    assert pa.Table.from_batches(batches).sort_by("passage").to_pylist() == [
        {"passage": n, "spans": [{"start": 5, "end": 405}]}
        for n in range(len(low_bits))
        if n != 1
    ]


def test_treats_identical_rows_as_duplicates(spark):
    docs = table(
        spark, "documents", [(None, "twice"), (None, "twice"), (None, "alone")]
    )
    kept_bytes = [
        row.kept_bytes for row in remove_repeated_substrings(docs, 5).collect()
    ]
    assert sorted(kept_bytes) == [b"", b"", b"alone"]
