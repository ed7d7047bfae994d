"""Hamming-distance self-join of 64-bit values, using in-memory binary tries within a single task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tierline.llm.arrays import get_run_extents

PAIRS_PER_STEP = 1 << 17
ALL_BITS_MASK = np.uint64(2**64 - 1)


class Tries(NamedTuple):
    """Path-compressed binary tries over sorted values, with the root nodes stored first.

    `known` masks the prefix bits shared by all values under a node, and `first` is the index of the smallest value.
    An internal node's children are `child` and `child + 1`; a leaf has every bit of `known` set.
    """

    roots: int
    first: np.ndarray
    known: np.ndarray
    child: np.ndarray

    @classmethod
    def over(cls, values: np.ndarray, run_starts: np.ndarray) -> "Tries":
        """Build one trie for each run of distinct, ascending values marked by `run_starts`."""
        starts, sizes = get_run_extents(run_starts)
        num_roots = len(starts)
        ends = starts + sizes
        num_nodes = len(starts)
        levels = []
        while len(starts):
            suffix_mask = _smear_bits_right(values[starts] ^ values[ends - 1])
            is_internal = suffix_mask > 0
            levels.append(
                (starts, ~suffix_mask, num_nodes + 2 * (np.cumsum(is_internal) - 1))
            )
            starts = starts[is_internal]
            ends = ends[is_internal]
            splits = _bisect_right(
                values,
                starts,
                ends - 1,
                values[starts] | (suffix_mask[is_internal] >> 1),
            )
            starts = np.column_stack([starts, splits]).ravel()
            ends = np.column_stack([splits, ends]).ravel()
            num_nodes += len(starts)
        return cls(num_roots, *(np.concatenate(column) for column in zip(*levels)))


def find_close_pairs(
    values: np.ndarray, run_starts: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for values in the same run with a Hamming distance of at most `max_distance`.

    Any two values diverge at exactly one node, so the traversal starts from the two children of every
    internal node. It descends both subtrees together, counts the differing bits in the prefixes fixed by both
    nodes, and prunes the pair once that count exceeds `max_distance`. Depth-first order keeps memory usage low.
    """
    if not len(values):
        return
    tries = Tries.over(values, run_starts)
    prefixes = values[tries.first]
    left_children = tries.child[tries.known != ALL_BITS_MASK]
    stack = [(left_children, left_children + 1)]
    while stack:
        left, right = stack.pop()
        if len(left) > PAIRS_PER_STEP:
            half = len(left) // 2
            stack += [(left[:half], right[:half]), (left[half:], right[half:])]
            continue
        common_mask = tries.known[left] & tries.known[right]
        is_candidate = (
            np.bitwise_count((prefixes[left] ^ prefixes[right]) & common_mask)
            <= max_distance
        )
        is_match = is_candidate & (common_mask == ALL_BITS_MASK)
        if is_match.any():
            yield tries.first[left[is_match]], tries.first[right[is_match]]
        left = left[is_candidate & ~is_match]
        right = right[is_candidate & ~is_match]
        if len(left):
            expand_left = tries.known[left] <= tries.known[right]
            children = tries.child[np.where(expand_left, left, right)]
            other = np.where(expand_left, right, left)
            stack.append(
                (
                    np.concatenate([children, children + 1]),
                    np.concatenate([other, other]),
                )
            )


def label_connected_components(
    values: np.ndarray, run_starts: np.ndarray, max_distance: int
) -> np.ndarray:
    """Label each value with the smallest index in its component, using union-find over the close pairs in its run."""
    parents = np.arange(len(values))
    for left, right in find_close_pairs(values, run_starts, max_distance):
        while len(left):
            left = _find_roots(parents, left)
            right = _find_roots(parents, right)
            left, right = left[left != right], right[left != right]
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
    return _find_roots(parents, np.arange(len(values)))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(ancestors := parents[nodes], parents[ancestors]):
        parents[nodes] = parents[ancestors]
    return ancestors


def _smear_bits_right(bits: np.ndarray) -> np.ndarray:
    """Set every bit below the highest set bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits | (bits >> shift)
    return bits


def _bisect_right(
    values: np.ndarray, low: np.ndarray, high: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Binary search many sorted ranges at once. Requires `values[low] <= targets < values[high]`."""
    while (high - low > 1).any():
        mid = (low + high) // 2
        is_greater = values[mid] > targets
        low = np.where(is_greater, low, mid)
        high = np.where(is_greater, mid, high)
    return high
