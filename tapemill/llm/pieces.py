"""Parse a SentencePiece model file into lookup tables for encoding and decoding."""

import struct
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa

from tapemill.llm.arrays import HASH_BASE, to_code_points, probe, hash_texts

# The whitespace marker used in pieces, and the text that the unknown piece decodes to.
SPACE_SYMBOL = "▁"
UNKNOWN_TEXT = " ⁇ "

# Protobuf field numbers and enum values of the model file.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _BLANK_AS_SUFFIX = 3, 24
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_BLANKS, _ESCAPE_BLANKS = 2, 3, 4, 5
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6

_PAIR_BITS = 20


class PieceModel:
    """A unigram or BPE vocabulary. The sentinel id `none`, one past the last id, means no piece.

    keys, key_pieces: the sorted hashes of all piece prefixes, and each one's piece id or `none`.
    scores, lengths, hashes: values for each piece available to the encoder, indexed by id.
    surfaces: the bytes that each id decodes to.
    merge_scores, first_parts, last_parts: for BPE, the merge sequence that builds each piece from
        its characters: the score of every merge, and the first and last symbols before it.
    """

    def __init__(self, model_bytes: bytes):
        model = _fields(model_bytes)
        trainer, normalizer = (
            _settings(b"".join(model[field_number]))
            for field_number in (_TRAINER, _NORMALIZER)
        )
        entries = [_settings(piece) for piece in model[_PIECES]]
        kinds = [entry.get(_KIND, _NORMAL) for entry in entries]
        if trainer.get(_MODEL_TYPE, _UNIGRAM) not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models are supported")
        if trainer.get(_BLANK_AS_SUFFIX) or not normalizer.get(_ESCAPE_BLANKS, True):
            raise ValueError(
                "only models that mark blanks at the start of pieces are supported"
            )
        if set(kinds) - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}:
            raise ValueError("user-defined and unused pieces are not supported")

        self.is_bpe = trainer.get(_MODEL_TYPE) == _BPE
        self.dummy_prefix = bool(normalizer.get(_DUMMY_PREFIX, True))
        needs_normalization = normalizer.get(_CHARACTER_MAP) or normalizer.get(
            _SQUEEZE_BLANKS, True
        )
        self.rewriting_file = model_bytes if needs_normalization else None
        self.texts = [entry[_TEXT].decode() for entry in entries]
        self.none = len(entries)
        self.unknown = kinds.index(_UNKNOWN)
        surfaces = list(map(_get_surface_bytes, self.texts, kinds))
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.byte_ids = {
            surfaces[piece_id][0]: piece_id
            for piece_id, kind in enumerate(kinds)
            if kind == _BYTE
        }

        scores = [
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ]
        vocab = {
            self.texts[piece_id]: piece_id
            for piece_id, kind in enumerate(kinds)
            if kind == _NORMAL
        }
        self.score_of = {text: scores[piece_id] for text, piece_id in vocab.items()}
        self.scores = np.array([*scores, -np.inf], np.float32)
        self.lengths = np.array([*map(len, self.texts), 0])
        self.hashes = hash_texts([*self.texts, ""])
        if not set("".join(vocab)) <= vocab.keys():
            raise ValueError("every character of a piece must be a piece too")
        self.max_length = max(map(len, vocab))
        self._index(self._formed_by_merging(vocab) if self.is_bpe else vocab)

    def may_join(self, codes: np.ndarray) -> np.ndarray:
        """Return whether each pair of adjacent characters may occur within a single piece."""
        in_alphabet = self._alphabet.take(codes, mode="clip")
        return (
            self._neighbours.take(_hash_char_pairs(codes))
            & in_alphabet[:-1]
            & in_alphabet[1:]
        )

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the id of the piece formed by concatenating each pair of pieces, or `none`."""
        shifted = (self.hashes[left] - np.uint64(1)) * self._powers[self.lengths[right]]
        matched, key_indices = probe(self.keys, shifted + self.hashes[right])
        piece_ids = np.full(len(left), self.none)
        piece_ids[matched] = self.key_pieces[key_indices]
        return piece_ids

    def character_ids(self, character: str) -> list[int]:
        """Encode one character as its piece, falling back to byte pieces, then to the unknown piece."""
        if character in self._characters:
            return [self._characters[character]]
        if not self.byte_ids:
            return [self.unknown]
        return [self.byte_ids[byte] for byte in character.encode()]

    def _formed_by_merging(self, vocab: dict[str, int]) -> dict[str, int]:
        shape = self.none, self.max_length
        self.merge_scores = np.full(shape, -np.inf, np.float32)
        self.first_parts, self.last_parts = np.zeros((2, *shape), np.int32)
        reachable = {}
        for text, piece_id in vocab.items():
            scores, stages = zip(*iter_bpe_merge_stages(text, self.score_of))
            if len(stages[-1]) == 1:
                reachable[text] = piece_id
                self.merge_scores[piece_id, : len(text)] = scores
                self.first_parts[piece_id, : len(text)] = [
                    vocab[symbols[0]] for symbols in stages
                ]
                self.last_parts[piece_id, : len(text)] = [
                    vocab[symbols[-1]] for symbols in stages
                ]
        return reachable

    def _index(self, vocab: dict[str, int]) -> None:
        prefixes = list(
            {text[:end] for text in vocab for end in range(1, len(text) + 1)}
        )
        keys = hash_texts(prefixes)
        piece_ids = np.array(
            [vocab.get(text, self.none) for text in prefixes], np.int32
        )
        self.keys, self.key_pieces = np.sort(keys), piece_ids[np.argsort(keys)]
        self._powers = HASH_BASE ** np.arange(self.max_length + 1, dtype=np.uint64)

        self._characters = {
            text: piece_id for text, piece_id in vocab.items() if len(text) == 1
        }
        codes, offsets = to_code_points(list(vocab))
        self._alphabet = np.zeros(codes.max() + 2, bool)
        self._alphabet[codes] = True
        self._neighbours = np.zeros(2**_PAIR_BITS, bool)
        self._neighbours[np.delete(_hash_char_pairs(codes), offsets[1:-1] - 1)] = True


@cache
def load_pieces(path: str) -> PieceModel:
    """Load a `.model` file. Its tables are serialized with the tasks, so executors don't need the file."""
    return PieceModel(Path(path).read_bytes())


def iter_bpe_merge_stages(
    text: str, piece_scores: Mapping[str, float]
) -> Iterator[tuple[float, Sequence[str]]]:
    """Run BPE on a short text, yielding the next merge's score and the current symbols at each stage."""
    symbols = list(text)
    while True:
        scores = [
            piece_scores.get(left + right, -np.inf) for left, right in pairwise(symbols)
        ]
        best_score = max(scores, default=-np.inf)
        yield best_score, symbols
        if best_score == -np.inf:
            return
        index = scores.index(best_score)
        symbols = [
            *symbols[:index],
            symbols[index] + symbols[index + 1],
            *symbols[index + 2 :],
        ]


def _hash_char_pairs(codes: np.ndarray) -> np.ndarray:
    return (codes[:-1] * np.uint32(1031) + codes[1:]) & np.uint32(2**_PAIR_BITS - 1)


def _get_surface_bytes(text: str, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes.fromhex(text[3:5])
    return (
        {_UNKNOWN: UNKNOWN_TEXT, _CONTROL: ""}
        .get(kind, text.replace(SPACE_SYMBOL, " "))
        .encode()
    )


def _settings(message: bytes) -> dict[int, int | bytes]:
    return {
        field_number: values[-1] for field_number, values in _fields(message).items()
    }


def _fields(message: bytes) -> dict[int, list[int | bytes]]:
    """Parse a protobuf message into lists of values keyed by field number."""
    fields, offset = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while message[offset] & 0x80:
            value, shift, offset = (
                value | (message[offset] & 0x7F) << shift,
                shift + 7,
                offset + 1,
            )
        offset += 1
        return value | message[offset - 1] << shift

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            fields[field_number].append(message[offset : offset + size])
            offset += size
    return fields
