"""Find all maximal scoring segments in a batch of sequences (Ruzzo and Tompa, 1999)."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from tapemill.llm.arrays import lengths_to_offsets, offsets_to_parent_indices


class Segments(NamedTuple):
    """Ordered, disjoint segments: sequence index, first and last position, and total score."""

    sequence: np.ndarray
    first: np.ndarray
    last: np.ndarray
    score: np.ndarray


def find_maximal_segments(
    scores: np.ndarray, offsets: np.ndarray, min_score: int
) -> Segments:
    """Find maximal segments scoring at least `min_score` in the sequences delimited by `offsets`.

    A segment is maximal if all its proper subsegments score less and no enclosing segment has the
    same property. Scores are integers, so a sequence's result does not depend on its neighbours.

    A maximal segment never spans a new minimum of its sequence's prefix sum. The regions between
    minima are measured in one vectorised pass, and only those that gain at least `min_score` are
    scanned sequentially.
    """
    prefix_sums = lengths_to_offsets(scores)
    positive_indices = np.flatnonzero(scores > 0)
    sequence_ids = np.searchsorted(offsets, positive_indices, side="right") - 1

    # Shift each sequence below all earlier ones so that it starts at a new minimum.
    sums_before = prefix_sums[positive_indices] - sequence_ids * (
        np.ptp(prefix_sums) + 1
    )
    sums_after = sums_before + scores[positive_indices]
    running_min = np.minimum.accumulate(sums_before)
    region_offsets = np.append(
        np.flatnonzero(sums_before == running_min), len(positive_indices)
    )
    max_gains = np.maximum.reduceat(sums_after - running_min, region_offsets[:-1])
    candidates = np.flatnonzero(
        (max_gains >= min_score)[offsets_to_parent_indices(region_offsets)]
    )

    segments = _scan(
        zip(
            candidates.tolist(),
            sums_before[candidates].tolist(),
            sums_after[candidates].tolist(),
        )
    )
    first, last, low, high, _ = np.array(segments, np.int64).reshape(-1, 5).T
    first, last, score = (
        values[high - low >= min_score] for values in (first, last, high - low)
    )
    return Segments(
        sequence_ids[first], positive_indices[first], positive_indices[last], score
    )


def _scan(
    candidates: Iterable[tuple[int, int, int]],
) -> list[tuple[int, int, int, int, int]]:
    """Merge (index, sum before, sum after) into segments (first, last, low, high, backpointer).

    `backpointer` is the index of the nearest earlier segment that starts at a lower prefix sum.
    Following it skips segments that were already searched, which keeps the scan linear.
    """
    segments = []
    for last, low, high in candidates:
        first, backpointer = last, len(segments) - 1
        while True:
            while backpointer >= 0 and segments[backpointer][2] >= low:
                backpointer = segments[backpointer][4]
            if backpointer < 0 or segments[backpointer][3] >= high:
                break
            merge_index = backpointer
            first, _, low, _, backpointer = segments[merge_index]
            del segments[merge_index:]
        segments.append((first, last, low, high, backpointer))
    return segments
