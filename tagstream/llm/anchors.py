"""Co-locate identical byte windows without shuffling text that cannot have a duplicate.

A window's anchor is its half-length substring with the lowest hash (Schleimer et al.,
"Winnowing", 2003). Identical windows share an anchor, as do long runs of adjacent windows. A window
whose anchor occurs once in the corpus has no duplicate. Every other anchor gets a bucket key,
``home``, derived from one of its locations, so a duplicated passage tends to fall in one bucket.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagstream.functions.columns import int_div
from tagstream.llm.arrays import sizes_to_bounds, slice_by_size, is_run_start
from tagstream.llm.corpus import (
    DOC_KEY_TYPE,
    document_key,
    map_texts,
    stage_lookup_table,
    stage,
)
from tagstream.operators.balance import skew_aware_join

# Texts are split into segments of this many windows, which bounds the length of a passage.
SEGMENT_SIZE = 2**15

_CHUNK_BYTES = 2**16
_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64(2**32 - 1)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        shift = min(span, width - span)
        values = np.minimum(values[:-shift], values[shift:])
        span = span + shift
    return values


def _find_anchor_runs(
    segments: list[bytes], length: int, powers: np.ndarray
) -> np.ndarray:
    """Return ``(segment, first window, end, anchor, anchor occurrences)`` per run of windows."""
    data = np.frombuffer(b"".join(segments), np.uint8)
    anchor_length = (length + 1) // 2
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[0, : len(data)], out=prefix_sums[1:])
    hashes = (prefix_sums[anchor_length:] - prefix_sums[:-anchor_length]) * powers[
        1, : len(prefix_sums) - anchor_length
    ]
    packed_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    min_keys = _sliding_minimum(packed_keys, length - anchor_length + 1)

    bounds = sizes_to_bounds([len(segment) for segment in segments])
    window_ends = bounds[1:] - length + 1
    is_boundary = np.append(is_run_start(min_keys), True)
    is_boundary[bounds[:-1]] = is_boundary[window_ends] = True
    run_offsets = np.flatnonzero(is_boundary)
    segment_ids = np.searchsorted(bounds, run_offsets[:-1], side="right") - 1
    in_segment = run_offsets[:-1] < window_ends[segment_ids]
    starts = run_offsets[:-1][in_segment]
    ends = run_offsets[1:][in_segment]
    segment_ids = segment_ids[in_segment]
    anchors = hashes[min_keys[starts] & _POSITION_MASK].view(np.int64)

    # Merge consecutive runs with the same anchor, which periodic text produces.
    group_starts = np.flatnonzero(is_run_start(anchors) | is_run_start(segment_ids))
    group_ends = np.append(group_starts[1:], len(anchors))
    segment_starts = bounds[segment_ids[group_starts]]
    starts = starts[group_starts] - segment_starts
    ends = ends[group_ends - 1] - segment_starts
    return np.column_stack(
        [
            segment_ids[group_starts],
            starts,
            ends,
            anchors[group_starts],
            group_ends - group_starts,
        ]
    )


def _find_anchors(length: int, batch: pa.RecordBatch, texts: list[bytes]) -> dict:
    segment_locations = [
        (row_index, start)
        for row_index, text in enumerate(texts)
        for start in range(0, len(text) - length + 1, SEGMENT_SIZE)
    ]
    segments = [
        texts[row_index][start : start + SEGMENT_SIZE + length - 1]
        for row_index, start in segment_locations
    ]
    bases = np.array([[_HASH_BASE], [pow(_HASH_BASE, -1, 2**64)]], np.uint64)
    powers = np.cumprod(
        np.repeat(bases, _CHUNK_BYTES + SEGMENT_SIZE + length, axis=1), axis=1
    )
    powers[1] *= np.uint64(_HASH_BASE)
    runs = [
        _find_anchor_runs(segments[chunk], length, powers) + [chunk.start, 0, 0, 0, 0]
        for chunk in slice_by_size(map(len, segments), _CHUNK_BYTES)
    ]
    segment_ids, run_starts, run_ends, anchors, n_occurrences = np.concatenate(runs).T
    row_indices, segment_starts = np.array(segment_locations)[segment_ids].T
    return {
        "doc": batch["doc"].take(row_indices),
        "first": (segment_starts + run_starts).astype(np.int32),
        "end": (segment_starts + run_ends).astype(np.int32),
        "anchor": anchors,
        "n_places": n_occurrences,
    }


def find_candidate_passages(docs: DataFrame, length: int) -> DataFrame:
    """Return ``(doc, home, first, content)`` passages covering every possibly duplicated window.

    Each window of ``length`` bytes belongs to at most one passage, which starts at byte offset
    ``first`` of the text. Identical windows are in passages with the same ``home`` bucket key.
    """
    texts = docs.filter(F.octet_length("text") >= length).select(document_key(), "text")
    schema = f"doc {DOC_KEY_TYPE}, first int, end int, anchor long, n_places long"
    runs = stage(map_texts(texts, partial(_find_anchors, length), schema))
    runs = runs.withColumn("stretch", int_div("first", SEGMENT_SIZE))
    anchor_buckets = (
        runs.groupBy("anchor")
        .agg(
            F.sum("n_places").alias("n"),
            F.min(F.xxhash64("doc", "stretch")).alias("home"),
        )
        .filter("n > 1")
    )
    partition_cols = ["doc", "stretch", "home"]
    window_spec = Window.partitionBy(*partition_cols).orderBy("first")
    is_after_gap = F.col("first") > F.lag("end").over(window_spec)
    passage_ranges = (
        skew_aware_join(runs, anchor_buckets, "anchor")
        .repartition("doc")
        .withColumn("n_gaps", F.count_if(is_after_gap).over(window_spec))
        .groupBy(*partition_cols, "n_gaps")
        .agg(F.min("first").alias("first"), F.max("end").alias("end"))
        .groupBy("doc")
        .agg(F.collect_list(F.struct("home", "first", "end")).alias("cuts"))
    )
    n_bytes = F.col("end") - F.col("first") + (length - 1)
    return (
        texts.join(stage_lookup_table(passage_ranges, 40 * F.size("cuts")), "doc")
        .select("doc", F.col("text").cast("binary"), F.inline("cuts"))
        .withColumn("content", F.col("text").substr(F.col("first") + 1, n_bytes))
        .select("doc", "home", "first", "content")
    )
