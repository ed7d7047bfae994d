"""NumPy utilities for processing text batches inside tasks: byte views, word splitting and span hashing.

Tasks process slices of a few megabytes. A text is never split across slices, so a task's memory
usage is proportional to the slice size or its longest text, whichever is larger.
"""

import ctypes
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
POSITION_BITS = 40
SPACE_BYTE = 0x20

IS_WHITESPACE = np.zeros(256, bool)
IS_WHITESPACE[list(b" \t\n\x0b\x0c\r")] = True

# Maps A-Z to a-z and all ASCII whitespace to a space.
CASE_FOLD_TABLE = np.where(
    IS_WHITESPACE, SPACE_BYTE, np.frombuffer(bytes(range(256)).lower(), np.uint8)
).astype(np.uint8)

# An odd multiplier with evenly distributed multiples: 2^64 divided by the golden ratio.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15


class Texts(NamedTuple):
    """Texts stored in one contiguous buffer: text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of a binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @property
    def size(self) -> int:
        return len(self.bounds) - 1

    def slices(self, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[slice, "Texts"]]:
        """Yield (row slice, texts) chunks of about `max_bytes` each, without splitting any text."""
        for rows in slice_by_weight(self.bounds, max_bytes):
            bounds = self.bounds[rows.start : rows.stop + 1]
            yield rows, Texts(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def terminated(self) -> "Texts":
        """Return a copy with a space appended to each text, so that words cannot span text boundaries."""
        return Texts(
            np.insert(self.data, self.bounds[1:], SPACE_BYTE),
            self.bounds + np.arange(len(self.bounds)),
        )

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int64)),
            pa.py_buffer(np.ascontiguousarray(self.data)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), self.size, buffers).cast(
            pa.binary()
        )


class Words(NamedTuple):
    """The words in a batch of texts, split on ASCII whitespace.

    Text `i` contains words `bounds[i]` up to `bounds[i + 1]`. `starts` and `ends` are byte offsets
    within each word's source text. `joined` concatenates all words, ASCII-lowercased and each followed
    by one space, and `marks[w]` is the offset of word `w` in `joined`.
    """

    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    joined: np.ndarray
    marks: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Words":
        data, text_bounds = texts.terminated()
        normalized = CASE_FOLD_TABLE.take(data)
        in_word = normalized != SPACE_BYTE
        prev_in_word = np.concatenate([[False], in_word])[:-1]
        edges = np.flatnonzero(in_word != prev_in_word)
        starts, ends = edges[0::2], edges[1::2]
        bounds = np.searchsorted(starts, text_bounds)
        offsets = np.repeat(text_bounds[:-1], np.diff(bounds))
        return cls(
            bounds,
            starts - offsets,
            ends - offsets,
            normalized[in_word | prev_in_word],
            sizes_to_offsets(ends - starts + 1),
        )


class SpanHasher:
    """Polynomial rolling hash for arbitrary spans of a byte array, in O(1) per span. Not cryptographically secure."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.empty(0, np.uint64)

    def _prefixes(self, data: np.ndarray) -> np.ndarray:
        if len(self._powers) <= len(data):
            size = len(data) + SLICE_BYTES
            self._powers = np.cumprod(np.full(size, GOLDEN_GAMMA, np.uint64))
            self._inverses = np.cumprod(
                np.full(size, pow(GOLDEN_GAMMA, -1, 1 << 64), np.uint64)
            ) * np.uint64(GOLDEN_GAMMA)
        prefixes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._powers[: len(data)] * data, out=prefixes[1:])
        return prefixes

    def spans(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        prefixes = self._prefixes(data)
        return mix64((prefixes[ends] - prefixes[starts]) * self._inverses[starts])

    def grams(self, data: np.ndarray, length: int) -> np.ndarray:
        """Hash every byte n-gram of the given length. Only the high bits are well mixed."""
        prefixes = self._prefixes(data)
        count = max(len(data) - length + 1, 0)
        return (prefixes[length:] - prefixes[:count]) * self._inverses[:count]


def release_memory() -> None:
    """Return freed memory to the OS. Python workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values, so that each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous row in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def get_run_extents(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def slice_by_weight(offsets: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Yield slices of consecutive groups totaling at most `max_elements`. An oversized group gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals. The input must be sorted by start."""
    running_max_end = np.maximum.accumulate(ends)
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] > running_max_end[:-1]
    return starts[is_new_interval], running_max_end[np.roll(is_new_interval, -1)]


def find_covered_ranges(
    starts: np.ndarray, ends: np.ndarray, weights: np.ndarray, min_weight: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal ranges where the total weight of the covering half-open intervals is at least `min_weight`."""
    edges = np.concatenate([starts, ends])
    order = np.argsort(edges)
    edges = edges[order]
    coverage = np.cumsum(np.concatenate([weights, -weights])[order])
    is_covered = (coverage[:-1] >= min_weight) & (edges[:-1] < edges[1:])
    return merge_intervals(edges[:-1][is_covered], edges[1:][is_covered])


def compute_row_offsets(list_column: pa.Array) -> np.ndarray:
    """Return a row-based offset for each list element, so that positions from different rows never overlap."""
    return (
        sizes_to_group_ids(list_column.value_lengths().fill_null(0).to_numpy())
        << POSITION_BITS
    )


def to_document_ranges(
    doc_ids: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Convert ranges shifted by `compute_row_offsets` back to `doc_id`, `start` and `end` columns."""
    row_ids = starts >> POSITION_BITS
    row_offsets = row_ids << POSITION_BITS
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_ids),
            "start": starts - row_offsets,
            "end": ends - row_offsets,
        }
    )


def flatten_struct_lists(column: pa.Array) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Flatten a list-of-structs column into list offsets and one array per field. Null lists are treated as empty."""
    sizes = column.value_lengths().fill_null(0).to_numpy()
    structs = column.flatten()
    return sizes_to_offsets(sizes), dict(
        zip((field.name for field in structs.type), structs.flatten())
    )


def to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert a column of integer lists to a matrix, truncating or zero-padding each row to `width`."""
    sizes = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    row = sizes_to_group_ids(sizes)
    column = concat_ranges(np.zeros_like(sizes), sizes)
    matrix = np.zeros((len(sizes), width), np.int64)
    matrix[row[column < width], column[column < width]] = values[column < width]
    return matrix
