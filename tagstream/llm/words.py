"""Vectorised word tokenisation and n-gram hashing for a batch of texts."""

from collections.abc import Iterator

import numpy as np
import xxhash

from tagstream.llm.arrays import sizes_to_bounds, factorize_slices, mix_hash64

# Byte translation tables for :class:`Words`. Any byte mapped to a space is a word delimiter.
WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
WHITESPACE_LOWER_TABLE = WHITESPACE_TABLE.lower()
ALPHANUMERIC_LOWER_TABLE = bytes(
    code if code >= 0x80 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()

_START_OF_TEXT_HASH = np.uint64(xxhash.xxh3_64_intdigest(b" before the text "))


class Words:
    """A batch of UTF-8 ``texts`` split into words using a byte ``translation`` table.

    Words are indexed across the batch, and ``bounds`` delimits each text's words. ``starts`` and
    ``ends`` are the words' byte offsets in the batch; ``text_starts`` holds those of the texts.
    """

    def __init__(self, texts: list[bytes], translation: bytes) -> None:
        self._data = np.frombuffer(
            b" ".join([b"", *texts, b""]).translate(translation), np.uint8
        )
        self._in_word = self._data != ord(" ")
        boundaries = np.flatnonzero(self._in_word[1:] != self._in_word[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.text_starts = sizes_to_bounds([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def normalised(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of all words, each followed by one space, and the word bounds in them."""
        keep_mask = self._in_word.copy()
        keep_mask[self.ends] = True
        return self._data[keep_mask], sizes_to_bounds(self.ends - self.starts + 1)

    def coded(self) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the words, returning each word's code and each code's 64-bit hash."""
        codes, vocab = factorize_slices(*self.normalised())
        return codes, np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )

    def ngrams(self, size: int) -> np.ndarray:
        """Return the hash of the ``size``-word n-gram ending at each word, within its text."""
        codes, hashes = self.coded()
        return ngram_hashes(hashes[codes], self.bounds, size)


def lag_within_text(
    values: np.ndarray, bounds: np.ndarray, fill_value: np.uint64 | int
) -> np.ndarray:
    """Lag ``values`` by one position, using ``fill_value`` at the start of each text."""
    lagged = np.roll(values, 1)
    lagged[bounds[bounds < len(values)]] = fill_value
    return lagged


def iter_ngram_hashes(
    tokens: np.ndarray, bounds: np.ndarray, size: int
) -> Iterator[np.ndarray]:
    """Yield :func:`ngram_hashes` for each n-gram length from 1 to ``size``."""
    hashes = tokens
    yield hashes
    for _ in range(1, size):
        hashes = (
            mix_hash64(lag_within_text(hashes, bounds, _START_OF_TEXT_HASH)) + tokens
        )
        yield hashes


def ngram_hashes(tokens: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Return the hash of the n-gram ending at each hashed token, left-padding each text."""
    *_, hashes = iter_ngram_hashes(tokens, bounds, size)
    return hashes
