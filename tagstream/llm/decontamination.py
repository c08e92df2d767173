"""Benchmark decontamination: detect benchmark passages in training documents.

All benchmark windows (word n-grams) are broadcast and compiled into an Aho-Corasick automaton in
each task. A task normalises its texts, scans them once, and maps the matches back to the original
character offsets. Documents are never shuffled. A benchmark that is too large for one automaton
is processed in multiple passes, and only the matches are staged between passes.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tagstream.functions.columns import total
from tagstream.llm.arrays import BATCH_BYTES, slice_by_size, merge_ranges, text_bytes
from tagstream.llm.corpus import (
    document_key,
    limit_arrow_batches,
    map_texts,
    stage_lookup_table,
    stage,
    stage_with_metrics,
    with_derived_columns,
    join_document_results,
)
from tagstream.llm.words import ALPHANUMERIC_LOWER_TABLE, Words

_MATCH_SCHEMA = (
    "n_words long, item_ids array<string>, "
    "spans array<struct<first_word: long, end_word: long, start: long, end: long>>"
)
# Estimated size in Spark of one span, or of one item id excluding its characters.
_ENTRY_BYTES = 48


def _to_space_delimited_text(words: Words) -> tuple[str, np.ndarray]:
    """Return the words delimited by spaces (one character per byte) and the space offsets."""
    data, space_offsets = words.normalised()
    return " " + data.tobytes().decode("latin-1"), space_offsets


def _build_benchmark_windows(
    benchmark: DataFrame, columns: Sequence[str], window_words: int
) -> DataFrame:
    """Return ``(window, item_ids)`` for each distinct window in the benchmark texts."""

    def extract_windows(batch: pa.RecordBatch, texts: list[bytes]) -> dict:
        words = Words(texts, ALPHANUMERIC_LOWER_TABLE)
        batch_text, space_offsets = _to_space_delimited_text(words)
        rows, windows = [], []
        for row, (start, end) in enumerate(zip(words.bounds, words.bounds[1:])):
            length = min(window_words, end - start)
            window_starts = range(start, end - length + 1) if length else ()
            windows += [
                batch_text[space_offsets[i] : space_offsets[i + length] + 1]
                for i in window_starts
            ]
            rows += [row] * len(window_starts)
        item_ids = batch["item_id"].take(np.array(rows, np.int64))
        return {"item_id": item_ids, "window": pa.array(windows, pa.string())}

    texts = benchmark.select(
        F.col("item_id").cast("string"), F.explode(F.array(*columns)).alias("text")
    )
    windows = map_texts(texts, extract_windows, "item_id string, window string")
    return windows.groupBy("window").agg(F.collect_set("item_id").alias("item_ids"))


def _build_automaton(windows: pa.Table) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for window, item_ids in zip(*windows.to_pydict().values()):
        automaton.add_word(window, (window.count(" ") - 1, item_ids))
    automaton.make_automaton()
    return automaton


def _build_spans(
    text: bytes, words: Words, row: int, word_starts: np.ndarray, word_ends: np.ndarray
) -> list:
    """Merge a text's word ranges and add their code point offsets in the original text."""
    word_starts, word_ends = merge_ranges(word_starts, word_ends)
    char_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    first_word = words.bounds[row]
    first_byte = words.text_starts[row]
    char_starts = np.searchsorted(
        char_offsets, words.starts[first_word + word_starts] - first_byte
    )
    char_ends = np.searchsorted(
        char_offsets, words.ends[first_word + word_ends - 1] - first_byte
    )
    return list(
        zip(
            word_starts.tolist(),
            word_ends.tolist(),
            char_starts.tolist(),
            char_ends.tolist(),
        )
    )


def _scan_texts(
    automaton: ahocorasick.Automaton, texts: list[bytes], prior_matches: list
) -> list[tuple]:
    """Scan each text with the automaton and merge the results with ``prior_matches``."""
    words = Words(texts, ALPHANUMERIC_LOWER_TABLE)
    batch_text, space_offsets = _to_space_delimited_text(words)
    text_offsets = space_offsets[words.bounds].tolist()
    results = []
    for row, (n_words, prior) in enumerate(
        zip(np.diff(words.bounds).tolist(), prior_matches)
    ):
        item_ids, spans = (
            (set(prior["item_ids"]), prior["spans"]) if prior else (set(), [])
        )
        ranges = [(span["first_word"], span["end_word"]) for span in spans]
        doc_text = batch_text[text_offsets[row] : text_offsets[row + 1] + 1]
        matches = list(automaton.iter(doc_text)) if len(automaton) else []
        if matches:
            ends = np.searchsorted(
                space_offsets, [text_offsets[row] + last for last, _ in matches]
            )
            for end, (_, (length, ids)) in zip(
                (ends - words.bounds[row]).tolist(), matches
            ):
                ranges.append((end - length, end))
                item_ids.update(ids)
        spans = (
            _build_spans(texts[row], words, row, *np.array(ranges).T) if ranges else []
        )
        results.append((n_words, sorted(item_ids), spans))
    return results


def _match_windows(windows: DataFrame, prior_matches: Column | None = None) -> Column:
    """Return a column of matches in ``text``. ``windows`` must be small enough to broadcast."""
    broadcast_windows = windows.sparkSession.sparkContext.broadcast(windows.toArrow())
    schema = StructType.fromDDL(_MATCH_SCHEMA)
    match_type = to_arrow_type(schema)

    @F.arrow_udf(_MATCH_SCHEMA)
    def find_windows(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        automaton = _build_automaton(broadcast_windows.value)
        for text_array, prior in batches:
            texts = text_bytes(text_array)
            for chunk in slice_by_size(map(len, texts), BATCH_BYTES):
                yield pa.array(
                    _scan_texts(automaton, texts[chunk], prior[chunk].to_pylist()),
                    match_type,
                )

    return find_windows.asNondeterministic()("text", F.lit(prior_matches).cast(schema))


def _find_document_matches(
    docs: DataFrame, window_shards: list[DataFrame]
) -> DataFrame:
    """Run one pass per window shard and aggregate the results for each ``doc`` with matches."""

    def scan_shard(windows: DataFrame) -> DataFrame:
        matches = docs.select(
            document_key(), _match_windows(windows).alias("found")
        ).select("doc", "found.*")
        return stage(matches.where(F.size("spans") > 0))

    array_aggs = (
        F.flatten(F.collect_set(name)).alias(name) for name in ("item_ids", "spans")
    )
    shard_matches = reduce(DataFrame.union, map(scan_shard, window_shards))
    doc_matches = shard_matches.groupBy("doc").agg(
        F.max("n_words").alias("n_words"), *array_aggs
    )
    n_entries = F.size("item_ids").cast("long") + F.size("spans")
    return stage_lookup_table(
        doc_matches,
        _ENTRY_BYTES * n_entries + F.octet_length(F.array_join("item_ids", "")),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    columns: Sequence[str] = ("text",),
    window_words: int = 13,
    min_hit_percent: int = 5,
    automaton_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Flag the passages of ``text`` that also occur in ``benchmark (item_id, *columns)``.

    ``columns`` are the benchmark's text columns, such as question and answer. Words are runs of
    letters, digits and non-ASCII characters, with ASCII letters lowercased. A window is
    ``window_words`` consecutive words of an item's text, or the whole text if it is shorter.
    Adds these columns:

    - ``n_words``, ``n_hit``: the total word count and the number covered by a matching window.
    - ``item_ids``: the ids of the matching items, as sorted strings.
    - ``spans``: the runs of matched words, as half-open ranges of words and of code points.
    - ``contaminated``: true if there is a match and at least ``min_hit_percent`` of words match.

    In each task, an automaton uses about 50 times the size of its windows. Windows that exceed
    ``automaton_bytes`` in total are sharded across several automata, with one pass per shard.
    Sharding does not change the result.

    A null text has no words. An item with a null id still matches but is omitted from
    ``item_ids``, and duplicate items are listed once.
    """
    limit_arrow_batches(docs.sparkSession)
    windows, metrics = stage_with_metrics(
        _build_benchmark_windows(benchmark, columns, window_words),
        n_bytes=total(F.length("window") + F.size("item_ids")),
    )
    n_passes = metrics["n_bytes"] // automaton_bytes + 1
    window_shards = [
        windows.where(F.pmod(F.xxhash64("window"), n_passes) == n)
        for n in range(n_passes)
    ]
    prior_matches = None
    if n_passes > 1:
        doc_matches = _find_document_matches(docs, window_shards[:-1])
        prior_matches = F.col("spans")
        docs = join_document_results(
            docs, doc_matches, lambda result: {"spans": result.dropFields("doc")}
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        n_hit = F.aggregate(
            result["spans"],
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end_word"] - span["first_word"],
        )
        return {
            "n_words": result["n_words"],
            "n_hit": n_hit,
            "item_ids": result["item_ids"],
            "spans": result["spans"],
            "contaminated": (n_hit > 0)
            & (100 * n_hit >= min_hit_percent * result["n_words"]),
        }

    return with_derived_columns(
        docs, _match_windows(window_shards[-1], prior_matches), build_output_columns
    )
