"""Look up the training-set frequency of the n-grams ending at each token of a corpus.

The counts are too large to broadcast, and one Spark row per n-gram would take ten times the space
of the text. Instead, documents are stored as blocks of token ids, and n-grams are shuffled as
packed, sorted hashes:

1. Each block sends its distinct n-grams and their local counts to the matching hash buckets.
   An n-gram is sent once per block, regardless of its frequency.
2. Each bucket sums the counts and responds to each block with only the totals, in request order.
3. Each block sorts its n-grams again and matches them to the totals by position.

The number of blocks and buckets grows with the corpus. In an all-to-all shuffle, requests would
shrink to single n-grams, and a hot n-gram's bucket would receive a request from every block. Above
a fixed fan-out, intermediate relays are therefore added: each pre-aggregates one hash range for a
few senders, forwards requests for finer ranges as a block would, and returns the totals.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tagstream.functions.columns import total
from tagstream.llm.arrays import (
    sizes_to_bounds,
    is_run_start,
    list_array,
    bounds_to_segment_ids,
    run_bounds,
    segment_sums,
    text_bytes,
)
from tagstream.llm.corpus import (
    DOC_KEY_TYPE,
    document_key,
    map_texts,
    stage,
    stage_with_metrics,
)
from tagstream.llm.words import (
    WHITESPACE_LOWER_TABLE,
    Words,
    iter_ngram_hashes,
    ngram_hashes,
)
from tagstream.session import get_shuffle_partitions

_END_OF_TEXT_HASH = np.uint64(xxhash.xxh3_64_intdigest(b" end of the text "))
_BLOCK_SCHEMA = (
    f"docs array<{DOC_KEY_TYPE}>, is_training array<boolean>, n_tokens array<long>, "
    "codes binary, vocabulary binary, all_tokens long, train_tokens long, train_docs long"
)
_REQUEST_SCHEMA = "bucket long, block long, hashes binary, counts binary"
_RESPONSE_SCHEMA = "block long, bucket long, counts binary"


def _pack_integers(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress non-negative integers so that unused high bits compress away."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def _unpack_integers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for i, plane in enumerate(planes):
        values[:, i] = plane
    return values.view("<i8").ravel()


def _make_block(batch: pa.RecordBatch, texts: list[bytes]) -> dict:
    words = Words(texts, WHITESPACE_LOWER_TABLE)
    codes, vocabulary = words.coded()
    n_tokens = np.diff(words.bounds) + 1
    is_training = batch["is_training"].to_numpy(zero_copy_only=False)
    batch_bounds = np.array([0, len(texts)])
    return {
        "docs": list_array(batch_bounds, batch["doc"]),
        "is_training": list_array(batch_bounds, batch["is_training"]),
        "n_tokens": list_array(batch_bounds, n_tokens),
        "codes": [_pack_integers(np.insert(codes + 1, words.bounds[1:], 0))],
        "vocabulary": [np.insert(vocabulary, 0, _END_OF_TEXT_HASH).tobytes()],
        "all_tokens": [n_tokens.sum()],
        "train_tokens": [n_tokens[is_training].sum()],
        "train_docs": [is_training.sum()],
    }


class TokenBlock:
    """A batch of documents, each stored as hashed lowercase words plus an end-of-text token."""

    def __init__(self, row: pa.RecordBatch | pa.Table) -> None:
        self.docs = row["docs"][0].values
        self.bounds = sizes_to_bounds(row["n_tokens"][0].values.to_numpy())
        self.owners = bounds_to_segment_ids(self.bounds)
        self.is_training = row["is_training"][0].values.to_numpy(zero_copy_only=False)[
            self.owners
        ]
        vocabulary = np.frombuffer(row["vocabulary"][0].as_py(), np.uint64)
        self.tokens = vocabulary[_unpack_integers(row["codes"][0].as_py())]


def _ranks(hashes: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each hash."""
    order = np.argsort(hashes)
    ranks = np.empty(len(hashes), np.int64)
    ranks[order] = np.cumsum(is_run_start(hashes[order])) - 1
    return ranks


def _build_requests(
    sender: pa.Scalar, hashes: np.ndarray, counts: np.ndarray, n_buckets: int
) -> dict:
    """Range-partition sorted, distinct hashes and their counts into one request per bucket."""
    buckets = (hashes >> 1) // (2**62 // n_buckets + 1)
    bounds = run_bounds(buckets)
    parts = list(map(slice, bounds, bounds[1:]))
    return {
        "bucket": buckets[bounds[:-1]],
        "block": pa.repeat(sender, len(parts)),
        "hashes": [_pack_integers(np.diff(hashes[part], prepend=0)) for part in parts],
        "counts": [_pack_integers(counts[part]) for part in parts],
    }


def _request_counts(
    size: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        block = TokenBlock(row)
        # Replace the lowest bit of each hash with the is_training flag.
        flagged = (
            ngram_hashes(block.tokens, block.bounds, size) & ~np.uint64(1)
            | block.is_training
        )
        flagged.sort()
        runs = run_bounds(flagged >> np.uint64(1))
        hashes = (flagged[runs[:-1]] >> np.uint64(1)).view(np.int64)
        counts = segment_sums(flagged.view(np.int64) & 1, runs)
        yield pa.RecordBatch.from_pydict(
            _build_requests(row["block"][0], hashes, counts, n_buckets)
        )


class _RequestAggregator:
    """Aggregates the requests of one bucket or relay into ``sums``, one per distinct hash."""

    def __init__(self, requests: pa.Table) -> None:
        hashes = [
            np.cumsum(_unpack_integers(packed))
            for packed in text_bytes(requests["hashes"])
        ]
        counts = np.concatenate(
            [_unpack_integers(packed) for packed in text_bytes(requests["counts"])]
        )
        self._senders = requests.select(["block", "bucket"])
        self._hashes = np.concatenate(hashes)
        self._bounds = sizes_to_bounds(list(map(len, hashes)))
        self._ranks = _ranks(self._hashes)
        self.sums = np.bincount(self._ranks, counts).astype(np.int64)

    def distinct_hashes(self) -> np.ndarray:
        distinct = np.empty_like(self.sums)
        distinct[self._ranks] = self._hashes
        return distinct

    def answers(self, totals: np.ndarray) -> pa.Table:
        """Build one response per request from the ``totals`` of the distinct hashes."""
        per_request = np.split(totals[self._ranks], self._bounds[1:-1])
        return self._senders.append_column(
            "counts", pa.array(map(_pack_integers, per_request), pa.binary())
        )


def _build_responses(requests: pa.Table) -> pa.Table:
    aggregator = _RequestAggregator(requests)
    n_types = [np.count_nonzero(aggregator.sums)] + [0] * (len(requests) - 1)
    return aggregator.answers(aggregator.sums).append_column(
        "n_types", pa.array(n_types, pa.int64())
    )


def _forward_requests(n_buckets: int, requests: pa.Table) -> pa.Table:
    aggregator = _RequestAggregator(requests)
    return pa.table(
        _build_requests(
            requests["relay"][0],
            aggregator.distinct_hashes(),
            aggregator.sums,
            n_buckets,
        )
    )


def _merge_response_counts(answers: pa.Table) -> np.ndarray:
    """Concatenate the totals returned to one sender, in hash order."""
    sorted_counts = text_bytes(answers.sort_by("bucket")["counts"])
    return np.concatenate([_unpack_integers(packed) for packed in sorted_counts])


def _relay_responses(requests: pa.Table, answers: pa.Table) -> pa.Table:
    return _RequestAggregator(requests).answers(_merge_response_counts(answers))


def _grouped(rows: DataFrame, key: str) -> GroupedData:
    """Group with a fixed partition count, since Spark underestimates the cost of packed rows."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), key).groupBy(key)


def ranges_per_hop(n_buckets: int, fan_out: int) -> list[int]:
    """Return each hop's range count, growing to ``n_buckets`` by a fixed factor <= ``fan_out``."""
    if fan_out < 2:
        raise ValueError("a sender must reach at least two buckets")
    n_hops = next(n for n in count(1) if fan_out**n >= n_buckets)
    factor = next(f for f in count(1) if f**n_hops >= n_buckets)
    return [
        math.ceil(n_buckets / factor**hops_left)
        for hops_left in reversed(range(n_hops))
    ]


def _resolve_requests(requests: DataFrame, hops: list[int]) -> tuple[DataFrame, int]:
    """Return the staged responses and the number of distinct training n-grams.

    ``requests`` must already be split into ``hops[0]`` hash ranges.
    """
    if len(hops) == 1:
        responses = _grouped(requests, "bucket").applyInArrow(
            _build_responses, f"{_RESPONSE_SCHEMA}, n_types long"
        )
        responses, metrics = stage_with_metrics(responses, n_types=total("n_types"))
        return responses.drop("n_types"), metrics["n_types"]
    relays_per_range = math.ceil(hops[-1] / hops[0])
    relay = F.col("bucket") * relays_per_range + F.pmod(
        F.xxhash64("block"), relays_per_range
    )
    relays = _grouped(requests.withColumn("relay", relay), "relay")
    merged = relays.applyInArrow(
        lambda group: _forward_requests(hops[1], group), _REQUEST_SCHEMA
    )
    responses, n_types = _resolve_requests(merged, hops[1:])
    relayed = relays.cogroup(_grouped(responses, "block")).applyInArrow(
        _relay_responses, _RESPONSE_SCHEMA
    )
    return stage(relayed), n_types


@dataclass(frozen=True)
class TrainingTotals:
    """Document, token and distinct token counts of the training set."""

    n_docs: int
    n_tokens: int
    n_types: int


@dataclass(frozen=True)
class NgramCounts:
    """Dense rank and training count of the n-gram ending at each token of a block, for one n."""

    ranks: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class CountedCorpus:
    """The staged token blocks of a corpus and their n-gram count responses."""

    blocks: DataFrame
    answers: DataFrame
    order: int
    totals: TrainingTotals

    def map_blocks(
        self, convert: Callable[[TokenBlock, Iterator[NgramCounts]], dict], schema: str
    ) -> DataFrame:
        """Convert each block and its counts for n = 1 to ``order`` into columns of ``schema``."""
        order = self.order

        def iter_counts(block: TokenBlock, answers: pa.Table) -> Iterator[NgramCounts]:
            for size, hashes in enumerate(
                iter_ngram_hashes(block.tokens, block.bounds, order), 1
            ):
                totals = _merge_response_counts(
                    answers.filter(answers["size"].to_numpy() == size)
                )
                ranks = _ranks(hashes >> np.uint64(1))
                yield NgramCounts(ranks, totals[ranks])

        def convert_block(row: pa.Table, answers: pa.Table) -> pa.Table:
            block = TokenBlock(row)
            return pa.table(convert(block, iter_counts(block, answers)))

        blocks = _grouped(self.blocks, "block")
        responses = _grouped(self.answers, "block")
        return blocks.cogroup(responses).applyInArrow(convert_block, schema)


def count_ngrams(
    docs: DataFrame,
    is_training: Column,
    order: int,
    bucket_tokens: int = 2**20,
    fan_out: int = 2**12,
) -> CountedCorpus:
    """Count all n-grams of up to ``order`` tokens in the training rows of ``docs``.

    No n-grams are pruned. One bucket is allocated per ``bucket_tokens`` tokens to bound bucket
    size, and each sender targets at most ``fan_out`` buckets or relays. Neither setting affects
    the result.
    """
    rows = docs.select(
        document_key(), is_training.eqNullSafe(True).alias("is_training"), "text"
    )
    blocks, metrics = stage_with_metrics(
        map_texts(rows, _make_block, _BLOCK_SCHEMA).withColumn(
            "block", F.monotonically_increasing_id()
        ),
        **{name: total(name) for name in ("all_tokens", "train_tokens", "train_docs")},
    )
    n_buckets = max(
        get_shuffle_partitions(docs.sparkSession),
        metrics["all_tokens"] // bucket_tokens,
    )
    hops = ranges_per_hop(n_buckets, fan_out)
    responses, n_types = [], []
    for size in range(1, order + 1):
        requests = blocks.mapInArrow(
            partial(_request_counts, size, hops[0]), _REQUEST_SCHEMA
        )
        resolved, n_distinct = _resolve_requests(requests, hops)
        responses.append(
            resolved.select("block", F.lit(size).alias("size"), "bucket", "counts")
        )
        n_types.append(n_distinct)
    totals = TrainingTotals(metrics["train_docs"], metrics["train_tokens"], n_types[0])
    return CountedCorpus(blocks, reduce(DataFrame.union, responses), order, totals)
