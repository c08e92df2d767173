"""Byte-level file operations that Spark's readers and writers lack, run on the executors.

Spark cannot write an output file with a custom name, split one large JSON array across tasks,
or return a row for a zero-byte file.
"""

import re
import sys
from collections.abc import Iterator
from fnmatch import fnmatchcase

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstream.functions.columns import typed_literal
from tagstream.session import get_shuffle_partitions
from tagstream.sources import storage

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A chunk must fit in one Spark string; only a malformed file or a huge element exceeds this.
MAX_PIECE_BYTES = 2**30

_MAX_NAME_LENGTH = 200
_IS_STRUCTURAL_BYTE = bytes(code in b'",[]{}' for code in range(256))
_DEPTH_DELTAS = np.array([(code in b"[{") - (code in b"]}") for code in range(256)])
_PENDING_SCHEMA = "path string, rest array<string>"
_PENDING_ARROW_SCHEMA = pa.schema({"path": pa.string(), "rest": pa.list_(pa.string())})
_BLOCK_SCHEMA = (
    "path string, length long, start long, in_string boolean, "
    "quotes long, depth_change long, comma long, comma_depth long"
)


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and the path within it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


def read_range(path: str, start: int, end: int) -> bytes:
    """Read the byte range ``[start, end)`` from the file at a qualified Hadoop path."""
    file_system, fs_path = resolve_arrow_path(path)
    with file_system.open_input_file(fs_path) as source:
        return source.read_at(end - start, start)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        file_system, fs_path = resolve_arrow_path(row["path"])
        with file_system.open_output_stream(fs_path, compression=None) as target:
            target.write(row["content"])
    yield from ()


def unpack_files(files: DataFrame, output_dir: str) -> None:
    """Write each row ``(file_id, file_name, content)`` as the file ``<file_id>_<file_name>``."""
    spark = files.sparkSession
    storage.make_folder(spark, output_dir)
    stem = F.regexp_replace(
        F.regexp_replace("file_name", r"\.json\z", ""), r"[^\w.-]", "_"
    )
    path = F.concat(
        F.lit(f"{storage.qualify_path(spark, output_dir)}/"),
        F.concat_ws("_", "file_id", F.left(stem, F.lit(_MAX_NAME_LENGTH))),
        F.lit(".json"),
    )
    output_files = files.select(
        path.alias("path"), F.col("content").cast("binary").alias("content")
    )
    output_files.mapInArrow(_write_files, "path string").write.format("noop").mode(
        "append"
    ).save()


def _expand_braces(pattern: str) -> list[str]:
    """Expand the ``{a,b}`` groups in a glob pattern into separate patterns."""
    if not (group := re.search(r"\{([^{}]*)\}", pattern)):
        return [pattern]
    prefix = pattern[: group.start()]
    suffix = pattern[group.end() :]
    return [
        glob
        for alt in group[1].split(",")
        for glob in _expand_braces(prefix + alt + suffix)
    ]


def _expand_glob_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand each ``path`` to the entries that match the next glob segment in ``rest``."""
    for row in _iter_rows(batches):
        if not row["rest"]:
            expanded = [row]
        else:
            segment, *rest = row["rest"]
            names = (entry.base_name for entry in _list_directory(row["path"]))
            matches = (
                name for name in names if fnmatchcase(name, segment.replace("[^", "[!"))
            )
            expanded = [
                {"path": f"{row['path']}/{name}", "rest": rest} for name in matches
            ]
        yield pa.RecordBatch.from_pylist(expanded, _PENDING_ARROW_SCHEMA)


def _list_directory(path: str) -> list[fs.FileInfo]:
    """List a directory's entries, or return an empty list if ``path`` is not a directory."""
    file_system, fs_path = resolve_arrow_path(path)
    if file_system.get_file_info(fs_path).type != fs.FileType.Directory:
        return []
    return file_system.get_file_info(fs.FileSelector(fs_path))


def _scan_for_empty_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for path in (row["path"] for row in _iter_rows(batches)):
        file_system, fs_path = resolve_arrow_path(path)
        entries = {
            f"{path}/{entry.base_name}": entry for entry in _list_directory(path)
        }
        empty_paths = [
            entry_path
            for entry_path, entry in (
                entries or {path: file_system.get_file_info(fs_path)}
            ).items()
            if entry.is_file
            and not entry.size
            and not entry.base_name.startswith(("_", "."))
        ]
        yield pa.record_batch({"path": pa.array(empty_paths, pa.string())})


def find_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``path`` of each zero-byte file for a given file, directory or glob pattern.

    The listing runs on the executors, one level of the pattern at a time.
    """
    roots = []
    for pattern in _expand_braces(storage.qualify_path(spark, path)):
        parts = pattern.split("/")
        n_literal = next(
            (i for i, part in enumerate(parts) if re.search(r"[*?[]", part)), len(parts)
        )
        roots.append({"path": "/".join(parts[:n_literal]), "rest": parts[n_literal:]})
    roots_col = typed_literal(roots, f"array<struct<{_PENDING_SCHEMA}>>")
    pending = spark.range(1, numPartitions=1).select(F.inline(roots_col))
    for _ in range(max(len(root["rest"]) for root in roots)):
        resolved = pending.mapInArrow(_expand_glob_level, _PENDING_SCHEMA)
        pending = resolved.repartition(get_shuffle_partitions(spark), "path")
    return pending.mapInArrow(_scan_for_empty_files, "path string")


def _is_escaped(path: str, position: int) -> bool:
    """Return whether an odd number of backslashes immediately precedes ``position``."""
    end = position
    while end > 0:
        start = max(0, end - 4096)
        end = start + len(read_range(path, start, end).rstrip(b"\\"))
        if end > start:
            break
    return (position - end) % 2 == 1


def _scan_block_structure(data: bytes, start: int) -> Iterator[dict]:
    """Yield a block's quote count, change in nesting depth and outermost comma.

    The first result assumes the block starts outside a JSON string, and the second inside one.
    """
    data = data.replace(b"\\\\", b"__").replace(b'\\"', b"__")
    offsets = np.flatnonzero(np.frombuffer(data.translate(_IS_STRUCTURAL_BYTE), bool))
    tokens = np.frombuffer(data, np.uint8)[offsets]
    is_quote = tokens == ord('"')
    quote_parity = np.logical_xor.accumulate(is_quote)
    for in_string in (False, True):
        unquoted = np.flatnonzero((quote_parity == in_string) & ~is_quote)
        depth = np.cumsum(_DEPTH_DELTAS[tokens[unquoted]])
        commas = np.flatnonzero(tokens[unquoted] == ord(","))
        outermost = commas[depth[commas].argmin()] if commas.size else None
        yield {
            "in_string": in_string,
            "quotes": int(is_quote.sum()),
            "depth_change": int(depth[-1]) if depth.size else 0,
            "comma": (
                -1 if outermost is None else start + int(offsets[unquoted[outermost]])
            ),
            "comma_depth": 0 if outermost is None else int(depth[outermost]),
        }


def _scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _iter_rows(batches):
        path, start = block["path"], block["start"]
        data = read_range(path, start, block.pop("end"))
        if _is_escaped(path, start):
            data = b"_" + data[1:]
        yield pa.RecordBatch.from_pylist(
            [block | stats for stats in _scan_block_structure(data, start)]
        )


def _read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_rows(batches):
        path = chunk["path"]
        start = chunk["start"]
        end = chunk["end"]
        if end - start > MAX_PIECE_BYTES:
            raise ValueError(
                f"{path} cannot be cut between bytes {start} and {end}, "
                f"which is more than the {MAX_PIECE_BYTES} that can be parsed at once"
            )
        open_bracket = b"[" * (start > 0)
        close_bracket = b"]" * (end < chunk["length"])
        content = open_bracket + read_range(path, start, end) + close_bracket
        yield pa.RecordBatch.from_pylist(
            [{"path": path, "start": start, "content": content}]
        )


def split_json_arrays(files: DataFrame, block_bytes: int) -> DataFrame:
    """Split files ``(path, length)`` at top-level commas into chunks ``(path, start, content)``.

    A file is a single JSON array if and only if all its chunks are arrays and, when there are
    several, none is empty. Blocks are scanned in parallel without knowing whether they start inside
    a string; running sums over the results then determine that and each block's starting depth.
    """
    n_partitions = get_shuffle_partitions(files.sparkSession)
    block_starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(block_bytes))
    block_stats = (
        files.select("path", "length", F.explode(block_starts).alias("start"))
        .withColumn("end", F.least(F.col("start") + block_bytes, "length"))
        .repartition(n_partitions)
        .mapInArrow(_scan_blocks, _BLOCK_SCHEMA)
    )
    file_window = Window.partitionBy("path").orderBy("start")
    preceding_window = file_window.rangeBetween(Window.unboundedPreceding, -1)
    quotes_before = F.sum(F.when(F.col("in_string"), F.col("quotes"))).over(
        preceding_window
    )
    is_first_block = F.col("start") == 0
    return (
        block_stats.withColumn("quotes_before", F.zeroifnull(quotes_before))
        .filter(F.col("in_string") == (F.col("quotes_before") % 2 == 1))
        .withColumn(
            "depth", F.sum("depth_change").over(preceding_window) + F.col("comma_depth")
        )
        .filter(is_first_block | ((F.col("comma") >= 0) & (F.col("depth") == 1)))
        .select(
            "path",
            "length",
            F.coalesce(F.lead("comma").over(file_window), "length").alias("end"),
            F.when(is_first_block, 0)
            .otherwise(F.col("comma") + 1)
            .alias("after_comma"),
        )
        .withColumnRenamed("after_comma", "start")
        .repartition(n_partitions)
        .mapInArrow(_read_chunks, "path string, start long, content binary")
    )
