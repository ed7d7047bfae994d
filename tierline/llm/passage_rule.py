"""Matching criteria for near-duplicate passages, and the shingle tokens used to compare them."""

from dataclasses import dataclass

import numpy as np

from tierline.llm.arrays import SpanHasher, Words, sizes_to_offsets, concat_ranges


@dataclass(frozen=True)
class PassageRule:
    """Thresholds and candidate search parameters for near-duplicate passage detection.

    A subsequence with similarity `s` becomes a candidate if at least `min_collisions` of `hashes` independent
    hashes collide, each with probability `s`. The defaults give 99.8% recall at a similarity of 0.8.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 6
    min_collisions: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words < 4096:
            raise ValueError("Expected 1 <= shingle_words <= min_words < 4096")
        if not 1 <= self.min_collisions <= self.hashes or not 0 < self.similarity <= 1:
            raise ValueError(
                "Expected 1 <= min_collisions <= hashes and 0 < similarity <= 1"
            )

    @property
    def tokens(self) -> int:
        return self.min_words - self.shingle_words + 1

    def prefix_lengths(
        self, set_sizes: np.ndarray, other_has_duplicates: bool
    ) -> np.ndarray:
        """Return the prefix-filter length for each set size: enough tokens to share one with any similar set.

        If the other subsequence has no duplicate tokens, its set has the maximum size and so needs a larger overlap.
        """
        min_overlap_any_size = self.similarity * set_sizes
        min_overlap_full_size = (
            self.similarity / (1 + self.similarity) * (set_sizes + self.tokens)
        )
        return (
            set_sizes
            - np.ceil(
                (
                    min_overlap_any_size
                    if other_has_duplicates
                    else min_overlap_full_size
                )
                - 1e-9
            ).astype(np.int64)
            + 1
        )

    def tokens_of(
        self, words: Words, hasher: SpanHasher
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every shingle, and each text's offsets into that array."""
        shingle_counts = np.maximum(np.diff(words.bounds) - self.shingle_words + 1, 0)
        shingle_starts = concat_ranges(words.bounds[:-1], shingle_counts)
        return hasher.spans(
            words.joined,
            words.marks[shingle_starts],
            words.marks[shingle_starts + self.shingle_words],
        ), sizes_to_offsets(shingle_counts)
