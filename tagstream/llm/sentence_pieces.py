"""SentencePiece encoding and decoding of DataFrame columns, without a shuffle.

The SentencePiece library is used only for text normalisation. Segmentation is done by
:mod:`tagstream.llm.viterbi`, once per distinct word in a batch.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.llm.arrays import (
    sizes_to_bounds,
    slice_by_size,
    factorize_slices,
    list_array,
    text_bytes,
)
from tagstream.llm.corpus import fields, limit_arrow_batches, with_derived_columns
from tagstream.llm.piece_model import NORMAL, PieceModel
from tagstream.llm.viterbi import NO_PIECE, Lattice, MergeLattice
from tagstream.llm.words import lag_within_text

DEFAULT_MODEL = "piece_bpe_32k.model"

_PAIR_BITS = 22
# Encoding uses about 30 times the input text size in memory.
_SLICE_BYTES = 2 * 2**20


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _hash_adjacent_pairs(code_points: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent code points to ``_PAIR_BITS`` bits."""
    pairs = code_points[:-1] * np.uint32(0x110001) + code_points[1:]
    return pairs * np.uint32(0x9E3779B1) >> np.uint32(32 - _PAIR_BITS)


class _Encoder:
    """Encodes batches of texts as lists of token ids."""

    def __init__(self, model: PieceModel) -> None:
        self._normaliser = sentencepiece.SentencePieceProcessor(
            model_proto=model.serialized
        )
        self._lattice = MergeLattice(model) if model.is_bpe else Lattice(model)
        self._byte_ids = model.byte_ids()
        pieces = [model.pieces[piece_id] for piece_id in model.ids_of(NORMAL)]
        piece_boundaries = sizes_to_bounds([len(piece) for piece in pieces])[1:-1] - 1
        self._inner_pairs = np.delete(
            _hash_adjacent_pairs(_to_code_points("".join(pieces))), piece_boundaries
        )

    def _word_bounds(
        self, code_points: np.ndarray, text_bounds: np.ndarray
    ) -> np.ndarray:
        """Return word offsets, splitting between characters that are not adjacent in any piece."""
        is_split_pair = np.ones(2**_PAIR_BITS, bool)
        is_split_pair[self._inner_pairs] = False
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = is_split_pair[_hash_adjacent_pairs(code_points)]
        is_boundary[text_bounds] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(self, words: list[bytes]) -> pa.ListArray:
        """Encode UTF-32 words, using byte fallback for unknown characters if the model has it."""
        code_points = np.frombuffer(b"".join(words), np.uint32)
        bounds = sizes_to_bounds(list(map(len, words))) // code_points.itemsize
        ids_by_end = self._lattice.segment(code_points, bounds)
        n_ids = (ids_by_end != NO_PIECE).astype(np.int64)
        is_fallback = (ids_by_end == self._lattice.unknown) & (self._byte_ids.size > 0)
        unknown = code_points[is_fallback]
        n_ids[is_fallback] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], unknown, side="right"
        )
        utf8_bytes = np.frombuffer(
            unknown.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids = np.repeat(ids_by_end, n_ids)
        ids[np.repeat(is_fallback, n_ids)] = self._byte_ids[utf8_bytes]
        return list_array(sizes_to_bounds(n_ids)[bounds], ids)

    def encode_all(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        for texts in map(text_bytes, batches):
            for part in slice_by_size(map(len, texts), _SLICE_BYTES):
                yield self._encode(texts[part])

    def _encode(self, texts: list[bytes]) -> pa.ListArray:
        normalised = [
            self._normaliser.normalize(text.decode(errors="replace")) for text in texts
        ]
        code_points = _to_code_points("".join(normalised))
        text_bounds = sizes_to_bounds(list(map(len, normalised)))
        word_bounds = self._word_bounds(code_points, text_bounds)
        codes, words = factorize_slices(code_points, word_bounds)
        ids_per_word = self._encode_words(words).take(codes)
        ids = ids_per_word.flatten().to_numpy()
        bounds = ids_per_word.offsets.to_numpy()[
            np.searchsorted(word_bounds, text_bounds)
        ]
        if self._byte_ids.size:
            return list_array(bounds, ids)
        is_unknown = ids == self._lattice.unknown
        keep_mask = ~(is_unknown & lag_within_text(is_unknown, bounds, False))
        return list_array(sizes_to_bounds(keep_mask)[bounds], ids[keep_mask])


class _Decoder:
    """Decodes batches of token id lists into texts."""

    def __init__(self, model: PieceModel) -> None:
        self._surfaces = pa.array(model.surfaces(), pa.large_binary())
        self._unknown = model.unknown_surface
        self._added = b" " * model.adds_leading_space

    def _finish(self, text: bytes) -> str:
        stripped = (
            text if text.startswith(self._unknown) else text.removeprefix(self._added)
        )
        return stripped.decode(errors="replace")

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        bounds = sizes_to_bounds(token_ids.value_lengths().fill_null(0).to_numpy())
        pieces = list_array(
            bounds, self._surfaces.take(token_ids.flatten()).fill_null(b"")
        )
        joined = pc.binary_join(pieces, pa.scalar(b"", pa.large_binary()))
        return pa.array(map(self._finish, text_bytes(joined)), pa.string())


class PieceTokenizer:
    """Tokenizer for a unigram or BPE model, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    The model is loaded on the driver and shipped to executors in the UDF closure.
    """

    def __init__(self, model_path: str | Path | None = None) -> None:
        path = Path(model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
        model = PieceModel.parse(path.read_bytes())
        self._encoder = _Encoder(model)
        self._decoder = _Decoder(model)

    def encode(
        self, docs: DataFrame, text: str = "text", name: str = "token_ids"
    ) -> DataFrame:
        """Add a column of token ids for the full ``text``, without BOS or EOS tokens.

        Null or empty text produces an empty list. Consecutive unknown characters use byte
        fallback, or collapse to a single unknown id if the model does not support it.
        """
        limit_arrow_batches(docs.sparkSession)
        encoder = self._encoder

        @F.arrow_udf("array<int>")
        def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return encoder.encode_all(batches)

        return docs.withColumn(name, encode_pieces.asNondeterministic()(text))

    def decode(
        self, docs: DataFrame, ids: str = "token_ids", name: str = "decoded"
    ) -> DataFrame:
        """Add a column with the normalised text decoded from the ``ids`` column.

        A null or empty list decodes to an empty string. Null and control ids are skipped, invalid
        UTF-8 is replaced with U+FFFD, and an out-of-range id raises an error. The model's
        whitespace marker, U+2581, decodes to a space.
        """
        limit_arrow_batches(docs.sparkSession)
        decoder = self._decoder

        @F.arrow_udf("string")
        def decode_pieces(token_ids: pa.Array) -> pa.Array:
            return decoder.decode(token_ids)

        return docs.withColumn(name, decode_pieces(ids))

    def encode_and_decode(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``token_ids`` and ``decoded``, using one Python worker per task instead of two."""
        limit_arrow_batches(docs.sparkSession)
        encoder = self._encoder
        decoder = self._decoder
        names = ["token_ids", "decoded"]

        @F.arrow_udf("token_ids array<int>, decoded string")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for token_ids in encoder.encode_all(batches):
                yield pa.StructArray.from_arrays(
                    [token_ids, decoder.decode(token_ids)], names
                )

        return with_derived_columns(
            docs, round_trip.asNondeterministic()(text), fields(*names)
        )
