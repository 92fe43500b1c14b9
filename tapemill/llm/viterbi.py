"""Segment words into pieces with a Viterbi search vectorised over words of equal length.

For a unigram model, a path's score is the sum of its piece scores. For a BPE model, the same search
exactly reproduces the merge algorithm: a sequence of pieces is the BPE output if and only if
running BPE on each adjacent pair in isolation returns that pair. A transition therefore scores 0 if
its piece can follow the previous one and negative infinity otherwise, leaving one valid path.
"""

from functools import cache

import numpy as np

from tapemill.llm.arrays import HASH_BASE, probe
from tapemill.llm.pieces import PieceModel, iter_bpe_merge_stages

# Longer words are too rare to fill a batch and are faster to process in a plain loop.
MAX_BATCHED_LENGTH = 48

_MEMO_BITS = 20


class ViterbiSegmenter:
    """Per-task Viterbi segmenter with a fixed-size cache of which pieces can be adjacent."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._memo = np.full(2**_MEMO_BITS, -1, np.int64)

    def split(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return flat piece ids and per-word counts for a code point matrix with one word per row.

        Every character must be a piece in the vocabulary.
        """
        model, (num_words, length) = self._model, words.shape
        lattice = self._lattice(words)
        if length > MAX_BATCHED_LENGTH:
            paths = [self._walk(lattice[:, :, word]) for word in range(num_words)]
            return np.concatenate(paths), np.array([len(path) for path in paths])

        word_indices = np.arange(num_words)
        best_scores = np.zeros((length + 1, num_words), np.float32)
        last_pieces = np.full((length + 1, num_words), model.none, np.int32)
        for end in range(1, length + 1):
            pieces = lattice[end - 1, -end:]
            starts = slice(end - len(pieces), end)
            scores = best_scores[starts] + self._gains(last_pieces[starts], pieces)
            best = scores.argmax(axis=0)
            best_scores[end], last_pieces[end] = (
                scores[best, word_indices],
                pieces[best, word_indices],
            )

        # The last piece acts as the backpointer: subtract its length to find the previous end.
        on_path = np.zeros((num_words, length + 1), bool)
        ends = np.full(num_words, length)
        while ends.any():
            on_path[word_indices, ends] = True
            ends = ends - model.lengths[last_pieces[ends, word_indices]]
        return last_pieces[1:].T[on_path[:, 1:]], on_path[:, 1:].sum(axis=1)

    def _lattice(self, words: np.ndarray) -> np.ndarray:
        """Build the piece lattice, indexed by (last character, piece length descending, word).

        All substrings are extended one character at a time while they are a prefix of some piece.
        """
        model, (num_words, length) = self._model, words.shape
        max_piece_length = min(length, model.max_length)
        lattice = np.full((max_piece_length, length * num_words), model.none, np.int32)
        code_points = words.T.ravel()
        ends = np.arange(len(code_points))
        hashes = np.ones(len(code_points), np.uint64)
        for pieces in lattice[::-1]:
            hashes = hashes * HASH_BASE + code_points[ends]
            matches, key_indices = probe(model.keys, hashes)
            pieces[ends[matches]] = model.key_pieces[key_indices]
            matches = matches[ends[matches] + num_words < len(code_points)]
            ends = ends[matches] + num_words
            hashes = hashes[matches]
        return lattice.reshape(max_piece_length, length, num_words).transpose(1, 0, 2)

    def _gains(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        model = self._model
        if not model.is_bpe:
            return model.scores[pieces]
        allowed = pieces != model.none
        is_pair = allowed & (previous != model.none)
        allowed[is_pair] = self._may_follow(previous[is_pair], pieces[is_pair])
        return np.where(allowed, np.float32(0), np.float32(-np.inf))

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) * self._model.none + right
        slots = (pairs.view(np.uint64) * HASH_BASE >> np.uint64(64 - _MEMO_BITS)).view(
            np.int64
        )
        entries = self._memo[slots]
        misses = np.flatnonzero(entries >> 1 != pairs)
        uncached_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
        is_valid = self._stay_apart(*np.divmod(uncached_pairs, self._model.none))
        self._memo[slots[misses]] = entries[misses] = (2 * uncached_pairs + is_valid)[
            inverse
        ]
        return entries & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges and check that no merge across their boundary takes priority.

        The highest-scoring merge is applied first, with ties going to the leftmost.
        """
        model = self._model
        is_valid, active = np.ones(len(left), bool), np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.intp)
        while len(active):
            boundary_parts = (
                model.last_parts[left, left_step],
                model.first_parts[right, right_step],
            )
            boundary_score = model.scores[model.joined(*boundary_parts)]
            left_score = model.merge_scores[left, left_step]
            right_score = model.merge_scores[right, right_step]
            is_merged = (boundary_score > left_score) & (boundary_score >= right_score)
            is_valid[active[is_merged]] = False
            left_step += left_score >= right_score
            right_step += left_score < right_score
            still_active = ~is_merged & (np.maximum(left_score, right_score) > -np.inf)
            active, left, right, left_step, right_step = (
                values[still_active]
                for values in (active, left, right, left_step, right_step)
            )
        return is_valid

    def _walk(self, lattice: np.ndarray) -> np.ndarray:
        """Run the Viterbi search sequentially for a single long word."""
        model = self._model

        @cache
        def score_transition(previous: int, piece: int) -> float:
            if not model.is_bpe:
                return float(model.scores[piece])
            texts = [
                model.texts[piece_id]
                for piece_id in (previous, piece)
                if piece_id != model.none
            ]
            *_, (_, parts) = iter_bpe_merge_stages("".join(texts), model.score_of)
            return 0.0 if parts == texts else -np.inf

        best_scores = [0.0] + [-np.inf] * len(lattice)
        last_pieces = [model.none] * (len(lattice) + 1)
        positions, length_indices = np.nonzero(lattice != model.none)
        pieces = lattice[positions, length_indices]
        starts = positions + 1 - model.lengths[pieces]
        for start, end, piece in zip(*map(memoryview, (starts, positions + 1, pieces))):
            if (
                score := best_scores[start]
                + score_transition(last_pieces[start], piece)
            ) > best_scores[end]:
                best_scores[end], last_pieces[end] = score, piece
        path, end = [], len(lattice)
        while end:
            path.append(last_pieces[end])
            end -= len(model.texts[last_pieces[end]])
        return np.array(path[::-1], np.int32)
