"""Exact substring deduplication: remove long byte sequences that repeat in the corpus.

1. :mod:`tagstream.llm.anchors` extracts candidate passages and assigns the same grouping key
   (``home``) to those that may match each other.
2. Each task processes whole groups, using :mod:`tagstream.llm.bwt` to find repeated windows.
3. A group that is too large for one merge is split into parts. Each part then emits one 128-bit
   fingerprint per interval, and a second shuffle matches intervals across parts.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.functions.columns import total
from tagstream.llm.anchors import find_candidate_passages
from tagstream.llm.arrays import (
    sizes_to_bounds,
    is_run_start,
    list_array,
    merge_ranges,
    run_bounds,
    struct_array,
    text_bytes,
)
from tagstream.llm.bwt import compute_window_intervals
from tagstream.llm.corpus import (
    stage_lookup_table,
    stage,
    stage_with_metrics,
    with_derived_columns,
    join_document_results,
)
from tagstream.session import get_shuffle_partitions

# Small groups are batched into one merge, up to about this size.
_MERGE_BYTES = 2**16
_FINGERPRINTS_PER_BUCKET = 2**19
# ``window`` is negative if the interval repeats within its part and is therefore already resolved.
_FINGERPRINT_DTYPE = np.dtype(
    [("high", "<u8"), ("low", "<u8"), ("passage", "<i8"), ("window", "<i4")]
)
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "passage": pa.int64(),
        "spans": _SPANS_ARROW_TYPE,
        "bucket": pa.int64(),
        "prints": pa.binary(),
    }
)


def _windows_to_spans(windows: np.ndarray, length: int) -> list[tuple[int, int]]:
    starts, ends = merge_ranges(windows, windows + length)
    return list(zip(starts.tolist(), ends.tolist()))


def _compute_fingerprints(
    row: dict, windows: np.ndarray, is_resolved: np.ndarray, length: int
) -> np.ndarray:
    content = row["content"]
    digests = b"".join(
        [xxhash.xxh3_128_digest(content[w : w + length]) for w in windows.tolist()]
    )
    fingerprints = np.empty(len(windows), _FINGERPRINT_DTYPE)
    fingerprints["high"], fingerprints["low"] = (
        np.frombuffer(digests, "<u8").reshape(-1, 2).T
    )
    fingerprints["passage"], fingerprints["window"] = row["passage"], np.where(
        is_resolved, -1, windows
    )
    return fingerprints


def _search_passages(rows: list[dict], length: int, n_buckets: int) -> Iterator[dict]:
    """Yield each passage's repeated spans, then fingerprints for passages from split groups."""
    rows_by_content: dict[bytes, list[dict]] = {}
    for row in rows:
        rows_by_content.setdefault(row["content"], []).append(row)
    intervals = compute_window_intervals(list(rows_by_content), length)
    weights = np.repeat(
        [len(copies) for copies in rows_by_content.values()], list(map(len, intervals))
    )
    is_repeated = np.bincount(np.concatenate(intervals), weights) > 1

    is_emitted = np.zeros(len(is_repeated), bool)
    fingerprints = [np.empty(0, _FINGERPRINT_DTYPE)]
    for copies, interval_ids in zip(rows_by_content.values(), intervals):
        if spans := _windows_to_spans(
            np.flatnonzero(is_repeated[interval_ids]), length
        ):
            yield from ({"passage": row["passage"], "spans": spans} for row in copies)
        if copies[0]["part"] is not None:
            windows = np.flatnonzero(~is_emitted[interval_ids])
            is_emitted[interval_ids] = True
            fingerprints.append(
                _compute_fingerprints(
                    copies[0], windows, is_repeated[interval_ids[windows]], length
                )
            )

    fingerprints = np.concatenate(fingerprints)
    fingerprints = fingerprints[np.argsort(fingerprints["low"] % n_buckets)]
    bounds = run_bounds(fingerprints["low"] % n_buckets)
    for start, end in zip(bounds, bounds[1:]):
        yield {
            "bucket": int(fingerprints["low"][start]) % n_buckets,
            "prints": fingerprints[start:end].tobytes(),
        }


def _search_passage_groups(
    length: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run :func:`_search_passages` on rows sorted by ``(home, part)``, keeping groups intact."""

    def search(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            list(_search_passages(rows, length, n_buckets)), _SEARCH_RESULT_SCHEMA
        )

    buffer, buffered_bytes = [], 0
    input_rows = (row for batch in batches for row in batch.to_pylist())
    for _, rows in groupby(input_rows, itemgetter("home", "part")):
        for row in rows:
            buffer.append(row)
            buffered_bytes += len(row["content"])
        if buffered_bytes >= _MERGE_BYTES:
            yield search(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield search(buffer)


def _iter_fingerprint_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield a bucket's fingerprints in chunks capped at roughly the size of an unskewed bucket."""
    buffer = bytearray()
    for packed in (
        packed for batch in batches for packed in text_bytes(batch["prints"])
    ):
        if len(buffer) >= _FINGERPRINTS_PER_BUCKET * _FINGERPRINT_DTYPE.itemsize:
            yield np.frombuffer(buffer, _FINGERPRINT_DTYPE)
            buffer = bytearray()
        buffer += packed
    yield np.frombuffer(buffer, _FINGERPRINT_DTYPE)


def _match_across_parts(
    length: int, bucket: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield windows that are unique within their part but match a fingerprint in another part.

    Only one entry per fingerprint is retained, regardless of how many parts emit it.
    """
    seen = np.empty(0, _FINGERPRINT_DTYPE)
    for chunk in _iter_fingerprint_chunks(bucket):
        fingerprints = np.concatenate([seen, chunk])
        fingerprints = fingerprints[
            np.lexsort((fingerprints["low"], fingerprints["high"]))
        ]
        is_first = is_run_start(fingerprints["high"]) | is_run_start(
            fingerprints["low"]
        )
        has_duplicate = ~(is_first & np.roll(is_first, -1))
        matched = fingerprints[has_duplicate & (fingerprints["window"] >= 0)]
        fingerprints["window"][has_duplicate] = -1
        seen = fingerprints[is_first]

        matched = matched[np.argsort(matched["passage"])]
        bounds = run_bounds(matched["passage"])
        starts = matched["window"].astype(np.int64)
        spans = list_array(bounds, struct_array(start=starts, end=starts + length))
        yield pa.record_batch(
            {"passage": matched["passage"][bounds[:-1]], "spans": spans}
        )


def _merge_spans(lists: pa.Array) -> pa.Array:
    """Merge each list of spans into sorted, maximal spans."""
    bounds = sizes_to_bounds(lists.value_lengths().to_numpy())
    starts, ends = (field.to_numpy() for field in lists.flatten().flatten())
    merged = (
        merge_ranges(starts[lo:hi], ends[lo:hi]) for lo, hi in zip(bounds, bounds[1:])
    )
    return pa.array(
        [list(zip(*map(np.ndarray.tolist, ranges))) for ranges in merged],
        _SPANS_ARROW_TYPE,
    )


def _find_repeated_spans(docs: DataFrame, length: int, part_bytes: int) -> DataFrame:
    """Return ``(doc, spans)`` for each document that contains a repeated window."""
    passage_id = F.monotonically_increasing_id()
    passages = stage(
        find_candidate_passages(docs, length).withColumn("passage", passage_id)
    )
    group_sizes = passages.groupBy("home").agg(
        F.sum(F.length("content")).alias("n_bytes")
    )
    oversized_groups, metrics = stage_with_metrics(
        group_sizes.filter(F.col("n_bytes") > part_bytes), n_bytes=total("n_bytes")
    )
    search = partial(
        _search_passage_groups,
        length,
        metrics["n_bytes"] // _FINGERPRINTS_PER_BUCKET + 1,
    )
    part = F.pmod(F.xxhash64("passage"), F.ceil(F.col("n_bytes") / part_bytes))
    search_results = stage(
        passages.join(stage_lookup_table(oversized_groups), "home", "left")
        .select("passage", "home", part.alias("part"), "content")
        .repartition(get_shuffle_partitions(docs.sparkSession), "home", "part")
        .sortWithinPartitions("home", "part")
        .mapInArrow(
            search, f"passage long, spans {_SPANS_TYPE}, bucket long, prints binary"
        )
    )

    def match_bucket(bucket: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _match_across_parts(length, bucket)

    within_parts = search_results.filter("passage is not null").select(
        "passage", "spans"
    )
    across_parts = (
        search_results.filter("bucket is not null")
        .select("bucket", "prints")
        .groupBy("bucket")
        .applyInArrow(match_bucket, within_parts.schema)
    )
    doc_spans = F.transform(
        "spans",
        lambda span: F.struct(
            *((F.col("first") + span[field]).alias(field) for field in ("start", "end"))
        ),
    )
    return (
        within_parts.union(across_parts)
        .join(passages.select("passage", "doc", "first"), "passage")
        .groupBy("doc")
        .agg(F.flatten(F.collect_list(doc_spans)).alias("spans"))
        .withColumn("spans", F.arrow_udf(_merge_spans, _SPANS_TYPE)("spans"))
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the given sorted spans from each text and return the remaining bytes."""
    cleaned_texts = []
    for text, text_spans in zip(text_bytes(texts), spans.to_pylist()):
        offsets = [
            0,
            *(offset for span in text_spans for offset in span.values()),
            len(text),
        ]
        cleaned_texts.append(
            b"".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
        )
    return pa.array(cleaned_texts, pa.binary())


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, part_bytes: int = 2**19
) -> DataFrame:
    """Add ``removed_spans`` (the repeated ranges of ``text``) and ``kept_bytes`` (the remainder).

    A byte of the UTF-8 text is removed if it lies in a window of ``min_bytes`` bytes that also
    occurs elsewhere, in the same text or another. All occurrences are removed, including
    overlapping ones. Spans are sorted, maximal, half-open byte ranges. They may split a multi-byte
    character, so ``kept_bytes`` is binary.

    ``part_bytes`` is the approximate size limit for one merge and does not affect the result.
    Null text is treated as empty, and duplicate rows count as repeated occurrences.
    """
    spans = stage_lookup_table(
        _find_repeated_spans(docs, min_bytes, part_bytes), 32 * F.size("spans")
    )
    docs_with_spans = join_document_results(
        docs,
        spans,
        lambda result: {"removed_spans": F.coalesce(result["spans"], F.array())},
    )
    original_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    has_repeats = F.size("removed_spans") > 0
    remaining_bytes = F.arrow_udf(_remove_spans, "binary")(
        F.when(has_repeats, original_bytes), "removed_spans"
    )
    return with_derived_columns(
        docs_with_spans,
        remaining_bytes,
        lambda result: {
            "kept_bytes": F.when(has_repeats, result).otherwise(original_bytes)
        },
    )
