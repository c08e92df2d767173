"""Compute document lengths from flat token files that have no index.

Each file contains only fixed-width token ids, with an end-of-document id after each document.
Files are scanned in parallel blocks. A document may span many blocks, so a prefix scan over the
blocks then finds the start offset of each block's first document.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.functions.columns import int_div
from tagstream.llm.corpus import stage
from tagstream.operators.ordered import fixed_width_bucket, with_running_aggregate
from tagstream.session import get_shuffle_partitions
from tagstream.sources.raw_files import read_range


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List ``(path, length)`` for the files in a directory or glob, without reading them."""
    return spark.read.format("binaryFile").load(path).select("path", "length")


def _find_block_separators(
    files: DataFrame, separator: int, dtype: np.dtype, block_tokens: int
) -> DataFrame:
    """Return one row per block, with its ``separators`` as token offsets within the file."""

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, block in enumerate(batch.to_pylist()):
                start = block["block_no"] * block_tokens
                end = min(start + block_tokens, block["file_tokens"])
                data = read_range(
                    block["path"], start * dtype.itemsize, end * dtype.itemsize
                )
                offsets = start + np.flatnonzero(
                    np.frombuffer(data, dtype) == separator
                )
                yield batch.slice(row_idx, 1).append_column(
                    "separators", pa.array([offsets])
                )

    truncation_error = F.raise_error(
        F.concat("path", F.lit(" ends in the middle of a token"))
    )
    file_tokens = F.when(
        F.col("length") % dtype.itemsize == 0, int_div("length", dtype.itemsize)
    )
    last_block = int_div(F.col("file_tokens") - 1, block_tokens)
    return (
        files.filter("path is not null and length > 0")
        .select("path", file_tokens.otherwise(truncation_error).alias("file_tokens"))
        .distinct()
        .withColumn("block_no", F.explode(F.sequence(F.lit(0), last_block)))
        .repartition(get_shuffle_partitions(files.sparkSession), "path", "block_no")
        .mapInArrow(
            scan_blocks,
            "path string, file_tokens long, block_no long, separators array<long>",
        )
    )


def _accumulate_prior_separators(blocks: DataFrame) -> DataFrame:
    """Return the count and last offset of the separators that precede each block in its file."""
    window_kwargs = {
        "order": ["block_no"],
        "slices": fixed_width_bucket("block_no"),
        "within": ["path"],
        "include_current": False,
    }
    block_stats = blocks.select(
        "path",
        "block_no",
        F.size("separators").alias("n"),
        F.array_max("separators").alias("last"),
    )
    with_counts = with_running_aggregate(
        block_stats, "n_before", F.sum, "n", **window_kwargs
    )
    return with_running_aggregate(
        with_counts, "last_before", F.max, "last", **window_kwargs
    ).drop("n", "last")


def count_tokens(
    files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = 2**22
) -> DataFrame:
    """Return ``(path, doc_no, token_offset, n_tokens, is_terminated)`` per document in ``files``.

    ``files`` has ``path`` and ``length`` columns, as returned by :func:`list_token_files`, and
    ``dtype`` is the NumPy dtype of the token ids. Documents are numbered from 0 in each file.
    ``n_tokens`` excludes the separator, so consecutive separators produce an empty document.
    Tokens after a file's last separator form an unterminated document. Empty files and rows with
    nulls are skipped, duplicate files are read once, and a file that ends mid-token is an error.
    """
    blocks = stage(
        _find_block_separators(files, separator, np.dtype(dtype), block_tokens)
    )
    first_doc_start = F.coalesce(F.col("last_before") + 1, F.lit(0))
    tail_start = F.coalesce(F.array_max("separators") + 1, first_doc_start)
    is_last_block = (F.col("block_no") + 1) * block_tokens >= F.col("file_tokens")
    has_tail = is_last_block & (tail_start < F.col("file_tokens"))
    doc_ends = F.when(has_tail, F.array_append("separators", F.col("file_tokens")))
    documents = F.transform(
        doc_ends.otherwise(F.col("separators")),
        lambda end, idx: F.struct(
            (F.zeroifnull("n_before") + idx).alias("doc_no"),
            F.coalesce(F.get("separators", idx - 1) + 1, first_doc_start).alias(
                "token_offset"
            ),
            end.alias("end"),
        ),
    )
    return (
        blocks.join(_accumulate_prior_separators(blocks), ["path", "block_no"])
        .select("path", "file_tokens", F.inline(documents))
        .select(
            "path",
            "doc_no",
            "token_offset",
            (F.col("end") - F.col("token_offset")).alias("n_tokens"),
            (F.col("end") < F.col("file_tokens")).alias("is_terminated"),
        )
    )
