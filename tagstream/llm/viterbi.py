"""Vectorised Viterbi segmentation of words into subword pieces.

Words of equal length are processed together, one character at a time. At each position, the hashes
of the substrings ending there are looked up in the sorted piece hashes, and the last piece of the
best path is stored as a backpointer.

In a unigram model, a transition's score is its piece's score. A BPE model is defined by greedy
merges, but its result is the unique path on which every adjacent pair is compatible: the two pieces
stay separate when tokenised on their own (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). A BPE transition therefore scores 0 if its piece is compatible with the
previous backpointer, and negative infinity otherwise.
"""

import numpy as np

from tagstream.llm.arrays import run_bounds, mix_hash64
from tagstream.llm.piece_model import NORMAL, UNKNOWN, PieceModel

NO_PIECE = -1

_HASH_BASE = 0x9E3779B97F4A7C15
_UNKNOWN_PENALTY = 10
_MEMO_BITS = 20


def _hash_piece(piece: str) -> int:
    value = 0
    for character in piece:
        value = (value * _HASH_BASE + ord(character) + 1) % 2**64
    return value


class Lattice:
    """Viterbi search for the highest-scoring segmentation under a unigram model."""

    def __init__(self, model: PieceModel, usable_ids: np.ndarray | None = None) -> None:
        usable_ids = model.ids_of(NORMAL) if usable_ids is None else usable_ids
        self.unknown = int(model.ids_of(UNKNOWN)[0])
        self._hashes = np.array(
            [_hash_piece(piece) for piece in model.pieces], np.uint64
        )
        self._ids = usable_ids[np.argsort(self._hashes[usable_ids])].astype(np.int32)
        self._keys = self._hashes[self._ids]
        self._lengths = np.array([len(piece) for piece in model.pieces])
        self._lengths[self.unknown] = 1
        self._longest = int(self._lengths[usable_ids].max())
        # Append a sentinel score for NO_PIECE (index -1).
        self._scores = np.append(model.scores, -np.inf)
        self._scores[self.unknown] = model.scores[usable_ids].min() - _UNKNOWN_PENALTY

    def _probe(self, hashes: np.ndarray) -> np.ndarray:
        slots = np.searchsorted(self._keys[:-1], hashes)
        return np.where(self._keys[slots] == hashes, self._ids[slots], NO_PIECE)

    def _step_scores(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return self._scores[pieces]

    def _backpointers(self, words: np.ndarray) -> np.ndarray:
        """Return the last piece of each prefix's best path. ``words`` has one word per column."""
        length, n_words = words.shape
        columns = np.arange(n_words)
        best_scores = np.zeros((length + 1, n_words))
        backpointers = np.full((length + 1, n_words), self.unknown, np.int32)
        hashes = np.zeros((length, n_words), np.uint64)
        for end in range(1, length + 1):
            starts = slice(max(0, end - self._longest), end)
            hashes[starts] = hashes[starts] * np.uint64(_HASH_BASE) + (
                words[end - 1] + np.uint64(1)
            )
            pieces = self._probe(hashes[starts])
            pieces[-1, pieces[-1] == NO_PIECE] = self.unknown
            path_scores = best_scores[starts] + self._step_scores(
                backpointers[starts], pieces
            )
            best_idx = path_scores.argmax(axis=0)
            best_scores[end], backpointers[end] = (
                path_scores[best_idx, columns],
                pieces[best_idx, columns],
            )
        return backpointers

    def segment(self, code_points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the piece ending at each code point, or ``NO_PIECE``. ``bounds`` delimits words."""
        piece_ids = np.full(len(code_points), NO_PIECE, np.int32)
        lengths = np.diff(bounds)
        by_length = np.argsort(lengths)
        group_bounds = run_bounds(lengths[by_length])
        for lo, hi in zip(group_bounds, group_bounds[1:]):
            starts = bounds[by_length[lo:hi]]
            length = lengths[by_length[lo]]
            backpointers = self._backpointers(
                code_points[starts + np.arange(length)[:, None]]
            )
            word_idx = np.arange(hi - lo)
            ends = np.full(hi - lo, length)
            while word_idx.size:
                pieces = backpointers[ends, word_idx]
                piece_ids[starts[word_idx] + ends - 1] = pieces
                ends = ends - self._lengths[pieces]
                word_idx = word_idx[ends > 0]
                ends = ends[ends > 0]
        return piece_ids


def _trace_merges(
    piece: str, vocab: dict[str, int], scores: list[float]
) -> list[tuple] | None:
    """Return the greedy merge states that build ``piece``, or None if it is unreachable.

    Each state is ``(first symbol, last symbol, score of the next merge)``.
    """
    symbols, states = list(piece), []
    if not all(symbol in vocab for symbol in symbols):
        raise ValueError(f"the piece {piece!r} has a character that is not a piece")
    while len(symbols) > 1:
        pairs = map(str.__add__, symbols, symbols[1:])
        merges = [
            (scores[vocab[pair]], -pos)
            for pos, pair in enumerate(pairs)
            if pair in vocab
        ]
        if not merges:
            return None
        score, neg_pos = max(merges)
        states.append((vocab[symbols[0]], vocab[symbols[-1]], score))
        symbols[-neg_pos : 2 - neg_pos] = ["".join(symbols[-neg_pos : 2 - neg_pos])]
    return [*states, (vocab[piece], vocab[piece], -np.inf)]


class MergeLattice(Lattice):
    """Viterbi search for the segmentation produced by a BPE model's greedy merges."""

    def __init__(self, model: PieceModel) -> None:
        vocab = {
            model.pieces[piece_id]: piece_id
            for piece_id in model.ids_of(NORMAL).tolist()
        }
        scores = model.scores.tolist()
        traces = {
            piece_id: _trace_merges(piece, vocab, scores)
            for piece, piece_id in vocab.items()
        }
        traces = {piece_id: states for piece_id, states in traces.items() if states}
        super().__init__(model, np.array(list(traces)))
        states = [(self.unknown, self.unknown, -np.inf)]
        self._first_state = np.zeros(len(model.pieces), np.int32)
        for piece_id, trace in traces.items():
            self._first_state[piece_id] = len(states)
            states += trace
        self._heads, self._tails, self._next_scores = map(np.array, zip(*states))
        self._shifts = np.array(
            [pow(_HASH_BASE, n, 2**64) for n in self._lengths.tolist()], np.uint64
        )
        self._memo: np.ndarray | None = None

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's merges and check that no merge across its boundary takes priority."""
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        left = self._first_state[left]
        right = self._first_state[right]
        while pair_idx.size:
            tail, head = self._tails[left], self._heads[right]
            merged_ids = self._probe(
                self._hashes[tail] * self._shifts[head] + self._hashes[head]
            )
            left_scores = self._next_scores[left]
            right_scores = self._next_scores[right]
            crosses_boundary = (self._scores[merged_ids] > left_scores) & (
                self._scores[merged_ids] >= right_scores
            )
            is_compatible[pair_idx[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_scores, right_scores) > -np.inf
            )
            left = left + (left_scores >= right_scores)
            right = right + (left_scores < right_scores)
            pair_idx = pair_idx[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_compatible

    def _step_scores(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if self._memo is None:
            self._memo = np.full(2**_MEMO_BITS, -1)
        has_piece = pieces != NO_PIECE
        left = prev_pieces[has_piece]
        right = pieces[has_piece]
        pair_keys = left.astype(np.int64) * len(self._scores) + right
        slots = (
            mix_hash64(pair_keys.view(np.uint64)) >> np.uint64(64 - _MEMO_BITS)
        ).view(np.int64)
        # Each cache entry packs a pair key with its compatibility flag in the lowest bit.
        entries = self._memo[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        entries[misses] = pair_keys[misses] << 1 | self._stay_apart(
            left[misses], right[misses]
        )
        self._memo[slots[misses]] = entries[misses]
        scores = np.full(pieces.shape, -np.inf)
        scores[has_piece] = np.where(entries & 1, 0, -np.inf)
        return scores
