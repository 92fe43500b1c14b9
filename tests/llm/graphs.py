"""Brute-force reference implementation of duplicate clustering."""

from collections.abc import Callable, Mapping
from itertools import combinations


def reference_connected_components(
    items: Mapping[int, object], has_edge: Callable
) -> dict[int, tuple[int, int]]:
    """Map each ID to its degree and the smallest ID in its connected component."""
    neighbours = {node: set() for node in items}
    for left, right in combinations(items, 2):
        if has_edge(items[left], items[right]):
            neighbours[left].add(right)
            neighbours[right].add(left)
    component_ids = {}
    for root in sorted(items):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack.extend(neighbours[node])
    return {node: (len(neighbours[node]), component_ids[node]) for node in items}
