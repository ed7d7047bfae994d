"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) of the suffixes that one task holds.

Multikey quicksort orders suffixes to a shallow depth. Groups that still tie there have long common
prefixes, on which quicksort would read every symbol again, so blind tries finish them. Both phases
advance all groups together, one level at a time, which keeps the work inside NumPy.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tierline.llm.arrays import (
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    mark_run_starts,
    get_run_extents,
)

SYMBOL_BYTES = 8
SHALLOW_BYTES = 24


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    bucket_heads: np.ndarray,
    depth: int,
    shallow: int = SHALLOW_BYTES,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes `data[start:]` of each bucket by their first `depth` bytes, which all must have.

    `bucket_heads` marks where each bucket begins in `starts`. Returns the order, as indexes into
    `starts`, and marks where in that order a new string begins. Equal strings keep their order.
    """
    order = np.arange(len(starts))
    heads = bucket_heads.copy()
    shallow = min(shallow, depth) // SYMBOL_BYTES * SYMBOL_BYTES
    if shallow and len(starts):
        symbols = sliding_window_view(data, SYMBOL_BYTES).view(">u8")[:, 0]
        _multikey_quicksort(symbols, starts, order, heads, shallow)
    if shallow < depth and len(starts):
        _blind_trie_sort(
            sliding_window_view(data, depth - shallow), starts + shallow, order, heads
        )
    return order, heads


def _find_unsorted_groups(heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lows, sizes = get_run_extents(heads)
    return lows[sizes > 1], sizes[sizes > 1]


def _multikey_quicksort(
    symbols: np.ndarray,
    starts: np.ndarray,
    order: np.ndarray,
    heads: np.ndarray,
    shallow: int,
) -> None:
    """Split each group three ways around a pivot symbol. Only the equal part moves on to the next symbol."""
    lows, sizes = _find_unsorted_groups(heads)
    depths = np.zeros(len(lows), np.int64)
    pivots = np.random.default_rng(0)
    while len(lows):
        slots = concat_ranges(lows, sizes)
        group = sizes_to_group_ids(sizes)
        members = order[slots]
        symbol = symbols[starts[members] + depths[group]].astype(np.uint64)
        pivot = symbol[
            sizes_to_offsets(sizes)[:-1]
            + (pivots.random(len(sizes)) * sizes).astype(np.int64)
        ][group]
        part = 3 * group + (symbol >= pivot) + (symbol > pivot)
        moved = np.argsort(part, kind="stable")
        order[slots], part = members[moved], part[moved]

        firsts, sizes = get_run_extents(mark_run_starts(part))
        lows, part = slots[firsts], part[firsts]
        heads[lows] = True
        depths = depths[part // 3] + SYMBOL_BYTES * (part % 3 == 1)
        undecided = (sizes > 1) & (depths < shallow)
        lows = lows[undecided]
        sizes = sizes[undecided]
        depths = depths[undecided]


def _blind_trie_sort(
    tails: np.ndarray, starts: np.ndarray, order: np.ndarray, heads: np.ndarray
) -> None:
    """Grow a blind trie over each tied group, and leave its members in the order of the leaves.

    A node knows only how many bytes all strings below it share. It skips those and branches on
    the next byte. A node whose strings share everything is a leaf.
    """
    width = tails.shape[1]
    lows, sizes = _find_unsorted_groups(heads)
    while len(lows):
        slots = concat_ranges(lows, sizes)
        node = sizes_to_group_ids(sizes)
        firsts = sizes_to_offsets(sizes)[:-1]
        members = order[slots]
        strings = tails[starts[members]]
        differs = strings != strings[firsts[node]]
        rows = np.arange(len(slots))
        mismatch = differs.argmax(axis=1)
        skip = np.minimum.reduceat(
            np.where(differs[rows, mismatch], mismatch, width), firsts
        )[node]

        inner = skip < width
        slots, members = slots[inner], members[inner]
        child = 256 * node[inner] + strings[rows[inner], skip[inner]]
        moved = np.argsort(child, kind="stable")
        order[slots] = members[moved]
        firsts, sizes = get_run_extents(mark_run_starts(child[moved]))
        heads[slots[firsts]] = True
        lows = slots[firsts][sizes > 1]
        sizes = sizes[sizes > 1]
