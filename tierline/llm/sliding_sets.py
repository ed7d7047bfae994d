"""The sets of distinct tokens under a sliding window, and their Jaccard similarities, for use inside tasks."""

from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tierline.llm.arrays import mark_run_starts

SETS_PER_BATCH = 10_000
SKETCH_WORDS = 3


class SlidingSets:
    """The set at `start` holds the distinct hashes in `tokens[start:start + width]`."""

    def __init__(self, tokens: np.ndarray, width: int) -> None:
        self.tokens, self.width = tokens, width
        # A quick sort and a second one of packed integers are faster than one stable sort.
        order = np.argsort(tokens)
        is_new = mark_run_starts(tokens[order])
        order = np.sort(np.cumsum(is_new) << 32 | order) & 0xFFFFFFFF
        self.previous = np.empty(len(tokens), np.int64)
        self.previous[order] = np.where(is_new, -width, np.roll(order, 1))

    @cached_property
    def sizes(self) -> np.ndarray:
        return self.count(np.ones(len(self.tokens), bool))

    @cached_property
    def keys(self) -> np.ndarray:
        """A hash of each set, whatever the order and the repeats of its tokens."""
        return self._folded(self.tokens ^ (self.tokens >> 29), np.add, np.subtract)

    @cached_property
    def _sketches(self) -> list[np.ndarray]:
        """A sketch of one word, then the words of a wider one.

        Each token flips one bit, so two sketches never differ in more bits than their sets do in tokens.
        """
        word = (self.tokens >> 6) % SKETCH_WORDS
        bit = np.uint64(1) << (self.tokens & 63)
        fine = [
            self._folded(bit * (word == each), np.bitwise_xor, np.bitwise_xor)
            for each in range(SKETCH_WORDS)
        ]
        return [np.bitwise_xor.reduce(fine), *fine]

    def count(self, marked: np.ndarray) -> np.ndarray:
        """How many tokens of each set are marked. Equal tokens must be marked alike."""
        return self._folded(marked.astype(np.int64), np.add, np.subtract)

    def least(self, starts: np.ndarray, ranks: np.ndarray, count: int) -> np.ndarray:
        """The `count` lowest of the tokens' `ranks` in each set. A smaller set is filled up with the greatest value."""
        distinct = (
            sliding_window_view(self.previous, self.width)[starts] < starts[:, None]
        )
        members = np.where(
            distinct,
            sliding_window_view(ranks, self.width)[starts],
            np.iinfo(ranks.dtype).max,
        )
        return np.sort(members, axis=1)[:, :count]

    def similar(
        self, left: np.ndarray, right: np.ndarray, similarity: float
    ) -> np.ndarray:
        """Index the pairs of starts whose sets reach a Jaccard similarity. Sketches spare most the exact test."""
        most_differing = int(
            2 * self.width * (1 - similarity) / (1 + similarity) + 1e-9
        )
        coarse, *fine = self._sketches
        pairs = np.flatnonzero(
            np.bitwise_count(coarse[left] ^ coarse[right]) <= most_differing
        )
        pairs = pairs[
            sum(
                np.bitwise_count(word[left[pairs]] ^ word[right[pairs]])
                for word in fine
            )
            <= most_differing
        ]
        members = sliding_window_view(self.tokens, self.width)
        holds = np.zeros(len(pairs), bool)
        for step in batch_slices(len(pairs)):
            own = left[pairs[step]]
            theirs = right[pairs[step]]
            union = _count_distinct_per_row(np.hstack([members[own], members[theirs]]))
            holds[step] = (
                self.sizes[own] + self.sizes[theirs] - union
            ) / union >= similarity
        return pairs[holds]

    def shared_reach(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The places of the first and the last token of each left set that the right one has too. One must exist."""
        members = sliding_window_view(self.tokens, self.width)
        ends = (left.copy(), left + self.width - 1)
        for end, inwards in zip(ends, (1, -1)):
            for step in batch_slices(len(left)):
                moving = np.arange(step.start, step.stop)
                while len(
                    moving := moving[
                        ~(members[right[moving]] == self.tokens[end[moving], None]).any(
                            axis=1
                        )
                    ]
                ):
                    end[moving] += inwards
        return ends

    def _folded(
        self, values: np.ndarray, enter: np.ufunc, leave: np.ufunc
    ) -> np.ndarray:
        """Combine the values of each set's tokens. A repeated token enters only when its previous copy leaves."""
        repeats = np.arange(len(values)) - self.previous < self.width
        changes = np.append(values * ~repeats, np.zeros(self.width, values.dtype))
        enter.at(changes, self.previous[repeats] + self.width, values[repeats])
        changes[self.width :] = leave(changes[self.width :], values)
        return enter.accumulate(changes)[self.width - 1 : -1]


def batch_slices(count: int) -> list[slice]:
    """Cut a number of sets into steps whose tokens fit in memory side by side."""
    return [
        slice(first, min(first + SETS_PER_BATCH, count))
        for first in range(0, count, SETS_PER_BATCH)
    ]


def _count_distinct_per_row(rows: np.ndarray) -> np.ndarray:
    ordered = np.sort(rows, axis=1)
    return 1 + np.count_nonzero(ordered[:, 1:] != ordered[:, :-1], axis=1)
