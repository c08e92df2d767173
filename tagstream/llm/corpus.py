"""Helpers for reading corpus tables, staging results and joining them back to their documents."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.functions.columns import evaluate_once, total
from tagstream.llm.arrays import BATCH_BYTES, slice_by_size, text_bytes
from tagstream.operators.balance import repartition_small_scan
from tagstream.session import default_settings
from tagstream.sources import storage

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
DOC_KEY_TYPE = "struct<id: long, digest: long>"
MAX_BROADCAST_BYTES = 16 * 2**20

_ROW_BYTES = 80
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table listed in ``TABLE_SCHEMAS``, repartitioning small scans for parallelism."""
    table = spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return repartition_small_scan(table, table.columns[0])


def document_key(id_column: str = "doc_id", *content: str) -> Column:
    """Build the ``doc`` column, a compact non-null join key of a row's ID and content hash."""
    columns = content or ("text",)
    digest = F.xxhash64(*columns, *map(F.isnull, columns))
    return F.struct(
        F.col(id_column).cast("long").alias("id"), digest.alias("digest")
    ).alias("doc")


def stage_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` in the shared scratch space and clean up its shuffle files.

    ``metrics`` are aggregates collected during the write; ``n_rows`` is always included.
    """
    with default_settings(df.sparkSession, _LOW_DISK_USAGE_CONF):
        return storage.stage_measured(df, n_rows=F.count("*"), **metrics)


def stage(df: DataFrame) -> DataFrame:
    """Stage ``df`` with :func:`stage_with_metrics`, discarding the metrics."""
    return stage_with_metrics(df)[0]


def stage_lookup_table(df: DataFrame, extra_bytes: Column | int = 0) -> DataFrame:
    """Stage the small side of a join with texts; ``extra_bytes`` is its row size beyond the key.

    The table is broadcast if its measured size allows, which avoids shuffling the texts. Otherwise
    it is the build side of a shuffle hash join, which avoids sorting them.
    """
    staged, metrics = stage_with_metrics(
        df, n_bytes=total(F.lit(_ROW_BYTES) + extra_bytes)
    )
    return staged.hint(
        "broadcast" if metrics["n_bytes"] <= MAX_BROADCAST_BYTES else "shuffle_hash"
    )


def with_derived_columns(
    rows: DataFrame, value: Column, build_columns: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Add columns derived from an expensive ``value``, which is evaluated once and then dropped."""
    temp_col = _unique_column_name(rows, "value")
    return (
        rows.withColumn(temp_col, value)
        .withColumns(build_columns(F.col(temp_col)))
        .drop(temp_col)
    )


def join_document_results(
    rows: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
    key: Column | None = None,
) -> DataFrame:
    """Left-join per-document ``results`` to ``rows`` and add the columns derived from them.

    ``results`` has at most one row per ``doc``, which is joined on ``key`` (by default
    :func:`document_key`). ``build_columns`` receives that row as a struct, or null if unmatched.
    """
    key_col, result_col = (_unique_column_name(rows, name) for name in ("doc", "found"))
    result_structs = results.select(
        F.col("doc").alias(key_col), F.struct(results.columns).alias(result_col)
    )
    joined = rows.withColumn(key_col, document_key() if key is None else key).join(
        result_structs, key_col, "left"
    )
    return joined.withColumns(build_columns(F.col(result_col))).drop(
        key_col, result_col
    )


def _unique_column_name(rows: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def fields(*names: str) -> Callable[[Column], dict[str, Column]]:
    """Return a callback that extracts the named struct fields unchanged.

    For use with :func:`join_document_results` and :func:`with_derived_columns`.
    """
    return lambda struct: {name: struct[name] for name in names}


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the 0-based ``line_numbers`` from ``text``; a null list removes none."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: F.get(lines, index)), "\n"
        )

    return F.when(line_numbers.isNull(), text).otherwise(
        evaluate_once(F.split(text, "\n"), join_remaining_lines)
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(BATCH_BYTES))


def map_texts(
    rows: DataFrame,
    convert: Callable[[pa.RecordBatch, list[bytes]], dict[str, Any]],
    schema: str,
    slice_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``convert`` to slices of ``rows`` that each hold about ``slice_bytes`` of text.

    ``convert`` receives a batch slice and its ``text`` column as UTF-8 bytes, with null treated as
    empty, and returns columns matching ``schema``.
    """
    limit_arrow_batches(rows.sparkSession)

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch["text"])
            for chunk in slice_by_size(map(len, texts), slice_bytes):
                yield pa.RecordBatch.from_pydict(convert(batch[chunk], texts[chunk]))

    return rows.mapInArrow(convert_batches, schema)
