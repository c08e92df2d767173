"""NumPy and Arrow helpers for processing batches of texts on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BATCH_BYTES = 4 * 2**20

# The multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert a string or binary array to a list of ``bytes``, treating null as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def slice_by_size(sizes: Iterable[int], target_size: int) -> Iterator[slice]:
    """Yield consecutive slices, ending each once its total reaches or exceeds ``target_size``."""
    start = end = total_size = 0
    for end, size in enumerate(sizes, 1):
        total_size += size
        if total_size >= target_size:
            yield slice(start, end)
            start, total_size = end, 0
    if start < end:
        yield slice(start, end)


def sizes_to_bounds(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment, returning 0 for an empty segment."""
    return np.diff(sizes_to_bounds(values)[bounds])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first value and every value that differs from its predecessor."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal values."""
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def mix_hash64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash unsigned 64-bit values with a bijective function that differs for each ``seed``."""
    mixed = values + np.uint64((seed + 1) * _GOLDEN_GAMMA % 2**64)
    for multiplier in _MIX_MULTIPLIERS:
        mixed ^= mixed >> np.uint64(30)
        mixed *= multiplier
    return mixed


def list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array from ``values``, using ``bounds`` as the offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def struct_array(**columns: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.RecordBatch.from_pydict(columns).to_struct_array()


def factorize_slices(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, list[bytes]]:
    """Dictionary-encode slices of ``data``, returning each slice's code and each code's bytes."""
    buffers = [None, pa.py_buffer(bounds * data.itemsize), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, buffers
    ).dictionary_encode()
    return encoded.indices.to_numpy(), text_bytes(encoded.dictionary)
