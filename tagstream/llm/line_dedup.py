"""Line-level deduplication: keep each line shared by many documents in only one of them."""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.llm.corpus import (
    DOC_KEY_TYPE,
    document_key,
    map_texts,
    stage_lookup_table,
    stage,
    join_document_results,
    remove_lines,
)
from tagstream.llm.sorted_runs import SortedRuns
from tagstream.operators.balance import skew_aware_join
from tagstream.session import get_shuffle_partitions
from tagstream.sources.storage import new_scratch_path


def _hash_lines(min_chars: int, batch: pa.RecordBatch, texts: list[bytes]) -> dict:
    """Return the hash and line numbers per document and line key of at least ``min_chars``."""
    rows, hashes, line_numbers = [], [], []
    for row, text in enumerate(texts):
        line_numbers_by_hash: dict[bytes, list[int]] = {}
        for line_number, line in enumerate(text.lower().split(b"\n")):
            key = line.strip()
            if len(key.decode(errors="replace")) >= min_chars:
                line_numbers_by_hash.setdefault(xxhash.xxh3_128_digest(key), []).append(
                    line_number
                )
        rows += [row] * len(line_numbers_by_hash)
        hashes += line_numbers_by_hash.keys()
        line_numbers += line_numbers_by_hash.values()
    return {
        "doc": batch["doc"].take(np.array(rows, np.int64)),
        "hash": pa.array(hashes, pa.binary()),
        "line_numbers": pa.array(line_numbers, pa.list_(pa.int32())),
    }


def _descending_batch_filters(lines: DataFrame, n_batches: int) -> list[Column]:
    """Build filters for roughly equal-sized batches in descending id order, with nulls last."""
    doc_id = F.col("doc.id")
    quantiles = [i / n_batches for i in range(1, n_batches + 1)]
    bounds = lines.agg(F.approx_percentile(doc_id, quantiles)).first()[0] or []
    bounds = sorted(set(bounds[:-1]), reverse=True)
    if not bounds:
        return [F.lit(True)]
    range_filters = [
        (doc_id <= high) & (doc_id > low) for high, low in zip(bounds, bounds[1:])
    ]
    return [
        doc_id > bounds[0],
        *range_filters,
        (doc_id <= bounds[-1]) | doc_id.isNull(),
    ]


def remove_common_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_docs: int = 5,
    n_batches: int = 4,
    fan_in: int = 3,
) -> DataFrame:
    """Remove common lines from ``text``, and add ``n_lines`` (before removal) and ``n_dropped``.

    The deduplication key is the line with ASCII whitespace trimmed and ASCII letters lowercased.
    A key of at least ``min_chars`` code points that occurs in at least ``min_docs`` documents is
    kept only in its owner, the document with the largest ``doc_id``, which keeps every occurrence.

    Documents are added to :class:`SortedRuns` in ``n_batches`` by descending id, so the first batch
    containing a key determines its owner. ``n_batches`` and ``fan_in`` do not change the result.

    A null or empty text counts as one empty line and is left unchanged. Duplicate rows count as one
    document. Null ids sort lowest, and a hash breaks ties between different texts with the same id.
    """
    spark = docs.sparkSession
    schema = f"doc {DOC_KEY_TYPE}, hash binary, line_numbers array<int>"
    hashed = map_texts(
        docs.select(document_key(), "text"), partial(_hash_lines, min_chars), schema
    )
    lines = stage(hashed)
    runs = SortedRuns(
        spark,
        new_scratch_path(spark, "line-runs"),
        get_shuffle_partitions(spark),
        fan_in,
    )
    batch_filters = _descending_batch_filters(lines, n_batches)
    for batch_no, batch_filter in enumerate(batch_filters):
        runs.add(batch_no, lines.filter(batch_filter))

    owners = runs.entries(len(batch_filters)).withColumnRenamed("owner", "doc")
    duplicates = stage(lines.join(owners, ["hash", "doc"], "left_anti").distinct())
    common_hashes = (
        duplicates.groupBy("hash").count().filter(F.col("count") + 1 >= min_docs)
    )
    duplicates_by_doc = skew_aware_join(duplicates, common_hashes, "hash").groupBy(
        "doc"
    )
    lines_to_drop = duplicates_by_doc.agg(
        F.flatten(F.collect_list("line_numbers")).alias("line_numbers")
    )
    return join_document_results(
        docs,
        stage_lookup_table(lines_to_drop, 4 * F.size("line_numbers")),
        lambda result: {
            "text": remove_lines(F.col("text"), result["line_numbers"]),
            "n_lines": F.coalesce(F.array_size(F.split("text", "\n")), F.lit(1)).cast(
                "long"
            ),
            "n_dropped": F.zeroifnull(F.array_size(result["line_numbers"])).cast(
                "long"
            ),
        },
    )
