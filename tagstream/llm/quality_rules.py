"""Quality filters for within-document repetition and per-host boilerplate."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.llm.arrays import (
    sizes_to_bounds,
    list_array,
    bounds_to_segment_ids,
    struct_array,
    segment_sums,
)
from tagstream.llm.corpus import (
    DOC_KEY_TYPE,
    document_key,
    map_texts,
    stage,
    join_document_results,
    remove_lines,
)
from tagstream.llm.words import WHITESPACE_TABLE, Words
from tagstream.operators.balance import skew_aware_join

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 5
_NORMALISATION_TABLE = bytes.maketrans(b"123456789", b"000000000").lower()
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_PROFILE_SCHEMA = (
    f"doc {DOC_KEY_TYPE}, host long, {', '.join(f'{name} long' for name in METRIC_COLUMNS)}, "
    "lines array<struct<line_no: int, hash: long, n_words: int, word_chars: int>>"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for base quality checks, boilerplate detection and the text left after removal."""

    min_words: int = 10
    max_repeat_percent: int = 20
    # A line is boilerplate if it occurs in more documents of one host, regardless of host size.
    max_line_docs: int = 5
    # Short lines also recur by chance, so they must exceed this share of the host's documents too.
    max_line_share: float = 0.002
    max_removed_percent: int = 50
    # A line is short if it is within both limits. The character limit covers unspaced scripts.
    short_line_words: int = 4
    short_line_chars: int = 30


def _count_repeat_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    text_ids = bounds_to_segment_ids(words.bounds)
    ends = np.flatnonzero(
        np.arange(len(text_ids)) - words.bounds[text_ids] >= _WINDOW_WORDS - 1
    )
    window_hashes = (words.ngrams(_WINDOW_WORDS) + text_ids.view(np.uint64))[ends]
    order = np.argsort(window_hashes)
    duplicates = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    repeated_ends = ends[order[np.concatenate([duplicates, duplicates + 1])]]
    is_covered = np.zeros(len(text_ids), bool)
    for offset in range(_WINDOW_WORDS):
        is_covered[repeated_ends - offset] = True
    return segment_sums(is_covered, words.bounds)


def _profile_texts(batch: pa.RecordBatch, texts: list[bytes]) -> dict:
    """Compute each text's metrics and hash its non-blank lines, using the host as the seed."""
    hashes = []
    line_stats = []
    n_lines = []
    n_dup_lines = []
    for host, text in zip(batch["host"].to_pylist(), texts):
        non_blank = [
            (i, line) for i, line in enumerate(text.split(b"\n")) if line.strip()
        ]
        for i, line in non_blank:
            words = line.translate(_NORMALISATION_TABLE).split()
            n_chars = len(line.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES))
            hashes.append(xxhash.xxh3_64_intdigest(b" ".join(words), host % 2**64))
            line_stats.append((i, len(words), n_chars))
        n_lines.append(len(non_blank))
        n_dup_lines.append(len(non_blank) - len({line for _, line in non_blank}))
    line_no, line_words, line_chars = np.array(line_stats, np.int32).reshape(-1, 3).T
    hashes = np.array(hashes, np.uint64).view(np.int64)
    lines = struct_array(
        line_no=line_no, hash=hashes, n_words=line_words, word_chars=line_chars
    )
    bounds = sizes_to_bounds(n_lines)
    return {
        "doc": batch["doc"],
        "host": batch["host"],
        "n_words": segment_sums(line_words, bounds),
        "word_chars": segment_sums(line_chars, bounds),
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in texts
        ],
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_repeat_words(Words(texts, WHITESPACE_TABLE)),
        "lines": list_array(bounds, lines),
    }


def _find_boilerplate_lines(
    profiles: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return boilerplate line numbers and word and character totals per affected document."""

    def is_long(line: Column) -> Column:
        has_many_words = line["n_words"] > limits.short_line_words
        return has_many_words | (line["word_chars"] > limits.short_line_chars)

    def distinct_line_hashes(long: bool) -> Column:
        hashes = F.filter("lines", lambda line: is_long(line) == long)["hash"]
        return F.struct(
            F.lit(long).alias("is_long"), F.array_distinct(hashes).alias("hashes")
        )

    host_counts = profiles.groupBy("host").agg(F.count("*").alias("host_docs"))
    frequent_lines = (
        profiles.select(
            "host",
            F.inline(F.array(distinct_line_hashes(True), distinct_line_hashes(False))),
        )
        .select("host", "is_long", F.explode("hashes").alias("hash"))
        .groupBy("host", "hash", "is_long")
        .agg(F.count("*").alias("line_docs"))
        .filter(F.col("line_docs") > limits.max_line_docs)
    )
    exceeds_max_share = F.col("line_docs") > limits.max_line_share * F.col("host_docs")
    is_boilerplate = F.col("is_long") | exceeds_max_share
    boilerplate = stage(
        skew_aware_join(frequent_lines, host_counts, "host")
        .filter(is_boilerplate)
        .select("hash")
    )
    return (
        profiles.select("doc", F.inline("lines"))
        .join(boilerplate, "hash", "left_semi")
        .groupBy("doc")
        .agg(
            F.collect_list("line_no").alias("removed_lines"),
            F.sum("n_words").alias("removed_words"),
            F.sum("word_chars").alias("removed_chars"),
        )
    )


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove per-host boilerplate lines from ``text`` and add quality metrics and flags.

    Words are split on ASCII whitespace. All added columns are computed from the input text:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text.
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``n_removed_lines``: lines that occur in too many documents of the same ``host``, after
      normalising case, whitespace and digits.
    - ``depleted``: boilerplate removal dropped too much of the text or left too few words.
    - ``kept``: neither ``base_failed`` nor ``depleted``.

    Null or empty texts have no words, fail the checks and are left unchanged. Null hosts form
    their own group. Duplicate rows count as one document. A value exactly at a threshold passes.
    """
    key = document_key("doc_id", "text", host)
    rows = docs.select(key, F.xxhash64(host).alias("host"), "text")
    profiles = stage(
        map_texts(rows, _profile_texts, _PROFILE_SCHEMA).dropDuplicates(["doc"])
    )
    boilerplate = _find_boilerplate_lines(profiles, limits)
    results = profiles.drop("host", "lines").join(boilerplate, "doc", "left")

    def build_quality_columns(metrics: Column) -> dict[str, Column]:
        n_words = metrics["n_words"]
        is_repetitive = (
            100 * metrics["n_repeat_words"] > limits.max_repeat_percent * n_words
        )
        failed = (n_words < limits.min_words) | is_repetitive
        exceeds_max_removed = (
            100 * metrics["removed_chars"]
            > limits.max_removed_percent * metrics["word_chars"]
        )
        is_too_short = n_words - metrics["removed_words"] < limits.min_words
        depleted = F.coalesce(exceeds_max_removed | is_too_short, F.lit(False))
        return {name: metrics[name] for name in METRIC_COLUMNS} | {
            "text": remove_lines(F.col("text"), metrics["removed_lines"]),
            "base_failed": failed,
            "kept": ~failed & ~depleted,
            "n_removed_lines": F.zeroifnull(
                F.array_size(metrics["removed_lines"])
            ).cast("long"),
            "depleted": depleted,
        }

    return join_document_results(docs, results, build_quality_columns, key)
