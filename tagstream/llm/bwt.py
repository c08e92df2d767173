"""Find duplicate substrings in passages by merging per-shard Burrows-Wheeler transforms (BWTs).

Suffixes are sorted only within a shard. The shards' transforms are then merged by refining their
interleave (Holt and McMillan, "Merging of multi-string BWTs with applications", 2014): rows that
share their first ``h`` symbols form a block, and each pass splits the blocks further, so the pass
that separates two adjacent rows indicates their common prefix length. The paper advances one symbol
per pass; this implementation uses prefix doubling, following the BWT links ``h`` steps at once.
"""

from typing import NamedTuple

import numpy as np

from tagstream.llm.arrays import sizes_to_bounds, is_run_start, bounds_to_segment_ids

# Each byte is encoded as its value plus one. END_SYMBOL terminates each passage and sorts first.
END_SYMBOL = 0
_N_SYMBOLS = 257


class MergedShards(NamedTuple):
    """Row indices into the concatenated shards, in suffix order."""

    interleave: np.ndarray
    # Prefix length at the last pass in which a row shared a block with the previous row.
    common_prefix: np.ndarray


def to_symbols(passages: list[bytes]) -> np.ndarray:
    """Encode and concatenate the passages, terminating each with ``END_SYMBOL``."""
    symbols = np.frombuffer(b"\0".join([*passages, b""]), np.uint8) + np.uint16(1)
    symbols[sizes_to_bounds([len(passage) + 1 for passage in passages])[1:] - 1] = (
        END_SYMBOL
    )
    return symbols


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build one shard's suffix array; the ``END_SYMBOL`` of an earlier passage sorts first."""
    size, is_end = len(symbols), symbols == END_SYMBOL
    end_counts = np.cumsum(is_end)
    codes = np.where(is_end, end_counts, symbols + end_counts[-1])
    bits = int(end_counts[-1] + _N_SYMBOLS).bit_length()
    depth = 63 // bits
    padded, keys = np.pad(codes, (0, depth)), codes
    for offset in range(1, depth):
        keys = keys << bits | padded[offset : offset + size]

    order = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    rows = tied = np.arange(size)
    while rows.size:
        key_order = np.argsort(keys)
        tied = tied[key_order]
        is_first = is_run_start(keys[key_order])
        order[rows], ranks[tied] = tied, np.maximum.accumulate(rows * is_first)
        still_tied = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
        rows, tied = rows[still_tied], tied[still_tied]
        keys = ranks[tied] * size + ranks[tied + depth]
        depth = 2 * depth
    return order


def merge(transforms: list[np.ndarray], depth: int) -> MergedShards:
    """Interleave the rows of several transforms by their first ``depth`` symbols.

    Suffixes are treated as padded indefinitely with ``END_SYMBOL``. Ties keep their shard order.
    """
    shard_starts = sizes_to_bounds([len(transform) for transform in transforms])
    # Inverse LF mapping: the nth row starting with a symbol links to its nth occurrence in the BWT.
    links = [np.argsort(transform, kind="stable") for transform in transforms]
    next_row = np.concatenate(
        [shard_links + start for shard_links, start in zip(links, shard_starts)]
    )
    first_symbols = np.concatenate(transforms)[next_row].astype(np.int64)
    next_row = np.where(first_symbols == END_SYMBOL, np.arange(len(next_row)), next_row)

    common_prefix = np.zeros(len(next_row), np.int32)
    blocks = first_symbols
    n_blocks = _N_SYMBOLS
    jump = next_row
    prefix_length = 1
    for remaining_bits in reversed(range(depth.bit_length())):
        if prefix_length == depth or n_blocks**2 * _N_SYMBOLS >= 2**63:
            # Each shard's blocks are already sorted, so the stable sort only merges runs.
            interleave = np.argsort(blocks, kind="stable")
            is_first = is_run_start(blocks[interleave])
            np.maximum(
                common_prefix, ~is_first * np.int32(prefix_length), out=common_prefix
            )
            if prefix_length == depth:
                break
            blocks, n_blocks = np.empty_like(blocks), len(blocks) + 1
            blocks[interleave] = np.cumsum(is_first)
        blocks = blocks * n_blocks + blocks[jump]
        n_blocks = n_blocks**2
        jump = jump[jump]
        prefix_length = 2 * prefix_length
        if prefix_length < depth >> (remaining_bits - 1):
            blocks = blocks * _N_SYMBOLS + first_symbols[jump]
            n_blocks = n_blocks * _N_SYMBOLS
            jump = next_row[jump]
            prefix_length = prefix_length + 1
    return MergedShards(interleave, common_prefix)


def compute_window_intervals(
    passages: list[bytes], length: int, n_shards: int = 4
) -> list[np.ndarray]:
    """Return the BWT interval ID of each window in each passage; identical windows share an ID.

    Passages are assigned to shards round-robin. When adjacent passages are similar, as duplicates
    are, their long common prefixes are then handled only by the merge and never by a suffix sort.
    """
    indices_by_shard = [
        range(shard_id, len(passages), n_shards) for shard_id in range(n_shards)
    ]
    shards = [
        to_symbols([passages[index] for index in indices])
        for indices in indices_by_shard
        if indices
    ]
    suffix_arrays = [suffix_array(symbols) for symbols in shards]
    merged = merge(
        [symbols[order - 1] for symbols, order in zip(shards, suffix_arrays)], length
    )

    shard_bounds = sizes_to_bounds([len(symbols) for symbols in shards])
    positions = (
        np.concatenate(suffix_arrays)
        + shard_bounds[bounds_to_segment_ids(shard_bounds)]
    )
    intervals = np.empty(len(positions), np.int64)
    intervals[positions[merged.interleave]] = np.cumsum(merged.common_prefix < length)
    passage_order = [index for indices in indices_by_shard for index in indices]
    starts = dict(
        zip(
            passage_order,
            sizes_to_bounds([len(passages[index]) + 1 for index in passage_order]),
        )
    )
    return [
        intervals[starts[index] :][: max(0, len(passage) - length + 1)]
        for index, passage in enumerate(passages)
    ]
