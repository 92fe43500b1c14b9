"""Hashing, MinHash banding and pairwise overlaps of shingles (word n-grams) for batches of texts."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tapemill.llm.arrays import (
    HASH_BASE,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    mix_hash_bits,
)

# Number of shared n-grams processed per matrix multiplication.
_PRODUCT_WIDTH = 2048


@dataclass(frozen=True)
class Banding:
    """MinHash LSH with `bands` bands; two sets are candidates if all `rows` of any band match."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding within `max_hashes` reaching `recall` at `threshold`."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        required_hashes = math.ceil(math.log1p(-recall) / math.log1p(-threshold))
        raise ValueError(
            f"a recall of {recall} at {threshold} takes at least {required_hashes} hashes"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become candidates."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(
        self, shingles: np.ndarray, offsets: np.ndarray, seed: int
    ) -> np.ndarray:
        """Compute each text's bucket hash for every band from the output of `hash_shingles`."""
        coefficients = np.random.default_rng(seed).integers(
            2**32, size=(self.bands, self.rows)
        )
        values = shingles.astype(np.uint32) | np.uint32(1)
        permuted = np.empty_like(values)
        buckets = np.empty((len(offsets) - 1, self.bands), np.uint64)
        for band, multipliers in enumerate(
            coefficients.astype(np.uint32) | np.uint32(1)
        ):
            bucket = np.full(len(buckets), band + 1, np.uint64)
            for multiplier in multipliers:
                np.multiply(values, multiplier, out=permuted)
                bucket = bucket * HASH_BASE + np.minimum.reduceat(
                    permuted, offsets[:-1]
                )
            buckets[:, band] = bucket
        return buckets.view(np.int64)


def hash_shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word n-gram hashes and each text's offset into it.

    Words are split on ASCII whitespace. A text with fewer than `n` words yields a single n-gram
    containing all of them.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_ids = words.indices.to_numpy()
    is_word = (pc.binary_length(words.dictionary).to_numpy() > 0)[word_ids]
    word_counts = np.diff(lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()])

    padded_lengths = np.maximum(word_counts, n)
    starts = lengths_to_offsets(padded_lengths)[:-1]
    padded = np.zeros(padded_lengths.sum(), np.uint64)
    padded[concat_ranges(starts, word_counts)] = hashes[word_ids[is_word]]
    rolling = np.ones(len(padded) - n + 1, np.uint64)
    for position in range(n):
        rolling *= HASH_BASE
        rolling += padded[position : position + len(rolling)]
    return mix_hash_bits(
        rolling[concat_ranges(starts, padded_lengths - n + 1)]
    ), lengths_to_offsets(padded_lengths - n + 1)


def build_shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return the distinct n-gram hashes of each text."""
    shingles, offsets = hash_shingles(texts, n)
    sorted_hashes = map(np.sort, np.split(shingles, offsets[1:-1]))
    return [
        hashes[np.append(True, hashes[1:] != hashes[:-1])] for hashes in sorted_hashes
    ]


def overlaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes; the diagonal is not meaningful.

    Only n-grams that occur in multiple sets are used. They are indexed by first occurrence, so each
    block of n-grams involves few sets unless it is widely shared. This keeps the matrices small.
    """
    set_ids = offsets_to_parent_indices(
        lengths_to_offsets([len(hashes) for hashes in sets])
    )
    _, first_indices, shingle_ids, frequencies = np.unique(
        np.concatenate(sets), return_index=True, return_inverse=True, return_counts=True
    )
    is_first_shared = np.zeros(len(set_ids), bool)
    is_first_shared[first_indices[frequencies > 1]] = True
    is_shared = frequencies[shingle_ids] > 1
    block_ids, columns = np.divmod(
        lengths_to_offsets(is_first_shared)[first_indices[shingle_ids[is_shared]]],
        _PRODUCT_WIDTH,
    )
    set_ids = set_ids[is_shared]

    counts = np.zeros((len(sets), len(sets)), np.int32)
    block_order = np.argsort(block_ids, kind="stable")
    for entries in np.split(
        block_order, lengths_to_offsets(np.bincount(block_ids))[1:-1]
    ):
        block_sets, rows = np.unique(set_ids[entries], return_inverse=True)
        incidence = np.zeros((len(block_sets), _PRODUCT_WIDTH), np.float32)
        incidence[rows, columns[entries]] = 1
        counts[np.ix_(block_sets, block_sets)] += (incidence @ incidence.T).astype(
            np.int32
        )
    return counts
