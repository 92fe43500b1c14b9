"""NumPy and Arrow helpers for vectorized processing within a partition."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def text_bytes(batch: pa.RecordBatch) -> np.ndarray:
    return pc.binary_length(batch["text"]).to_numpy()


def bounded(
    batches: Iterable[pa.RecordBatch],
    limit: int = 2**20,
    sizes: Callable[[pa.RecordBatch], np.ndarray] = text_bytes,
    max_rows: int = 2**14,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose row `sizes` sum to about `limit`.

    Intermediate arrays are many times larger than the input text, so this limit bounds a task's
    memory usage. A row is never split: a slice may exceed the limit by its last row.
    """
    for batch in batches:
        row_sizes = np.maximum(sizes(batch), limit // max_rows)
        starts = np.flatnonzero(
            np.diff(lengths_to_offsets(row_sizes)[:-1] // limit, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)

    # Workers are reused, and their allocators would otherwise retain earlier tasks' peak memory.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges [start, start + length)."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and its value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data or b"", np.uint8), offsets


def build_binary_array(offsets: np.ndarray, data: np.ndarray | pa.Buffer) -> pa.Array:
    """Build a binary array from offsets and bytes; the inverse of `get_binary_buffers`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_code_points(
    texts: Sequence[str], ending: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, each followed by `ending`, and the text offsets."""
    codes = np.frombuffer(ending.join([*texts, ""]).encode("utf-32-le"), np.uint32)
    return codes, lengths_to_offsets([len(text) + len(ending) for text in texts])


def to_letter_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Like `to_code_points`, but lowercase letters, keep combining marks and map the rest to 0.

    Every text is zero-terminated, and character positions are preserved.
    """
    codes, offsets = to_code_points(texts, ending=" ")
    alphabet = np.union1d(np.arange(128), codes[codes > 127])
    lookup = np.zeros(alphabet[-1] + 1, np.uint32)
    lookup[alphabet] = [
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
        for character in map(chr, alphabet)
    ]
    return lookup.take(codes), offsets


def mix_hash_bits(hashes: np.ndarray) -> np.ndarray:
    """Apply avalanche mixing to 64-bit values. The mapping is bijective, so adds no collisions."""
    for _ in range(2):
        hashes = (hashes ^ (hashes >> np.uint64(32))) * HASH_BASE
    return hashes ^ (hashes >> np.uint64(32))


def probe(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the matches in `queries` and in the sorted, non-empty `keys`."""
    key_indices = np.searchsorted(keys, queries)
    match_indices = np.flatnonzero(keys.take(key_indices, mode="clip") == queries)
    return match_indices, key_indices[match_indices]


def hash_texts(texts: Sequence[str]) -> np.ndarray:
    """Compute polynomial hashes of short texts: `hash * HASH_BASE + code point`, seeded with 1."""
    codes, offsets = to_code_points(texts)
    hashes = np.ones(len(texts), np.uint64)
    lengths = np.diff(offsets)
    for position in range(lengths.max(initial=0)):
        active = np.flatnonzero(lengths > position)
        hashes[active] = hashes[active] * HASH_BASE + codes[offsets[active] + position]
    return hashes
