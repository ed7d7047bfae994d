"""Text segments whose compact windows collide. They are hashed once, so later stages don't need to read the text."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructType

from tierline.llm.arrays import (
    SpanHasher,
    Texts,
    Words,
    sizes_to_offsets,
    slice_by_weight,
    sizes_to_group_ids,
    concat_ranges,
    release_memory,
    mark_run_starts,
    get_run_extents,
    flatten_struct_lists,
)
from tierline.llm.corpus import join_with_prefilter
from tierline.llm.passage_rule import PassageRule

# Hashing allocates several arrays with eight bytes per byte of text. At this batch size they fit in the CPU cache.
HASH_BATCH_BYTES = 1 << 18

POSITIONS_PER_BATCH = 500_000
STARTS_PER_SEGMENT = 1_000
TOKENS_PER_BLOCK = 200_000

SEGMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("position", "<i8"), ("length", "<i8")])
BLOCK_SCHEMA = pa.schema(
    [
        ("size", pa.int64()),
        *((name, pa.binary()) for name in ("stretches", "tokens", "is_open")),
    ]
)


class Spread(NamedTuple):
    """Concatenated documents as a dense array, with colliding tokens at their positions and zeros elsewhere.

    Document `i` begins at `bounds[i]`. `held` lists the positions that have a token, and `starts` lists those
    where a complete subsequence begins.
    """

    doc_id: np.ndarray
    bounds: np.ndarray
    tokens: np.ndarray
    held: np.ndarray
    starts: np.ndarray

    @classmethod
    def each(
        cls, batches: Iterable[pa.RecordBatch], rule: PassageRule
    ) -> Iterator[tuple[pa.RecordBatch, "Spread"]]:
        """Expand the rows of `with_colliding_tokens`, in chunks of a bounded number of positions or a single document."""
        for batch in batches:
            run_offsets, runs = flatten_struct_lists(batch["runs"])
            lows = runs["start"].to_numpy()
            highs = runs["end"].to_numpy()
            # Reserve positions for the words of a document's last shingle, so no passage touches the next document.
            doc_lengths = highs[run_offsets[1:] - 1] + rule.shingle_words
            for rows in slice_by_weight(
                sizes_to_offsets(doc_lengths), POSITIONS_PER_BATCH
            ):
                docs = batch[rows]
                bounds = sizes_to_offsets(doc_lengths[rows])
                run_slice = slice(run_offsets[rows.start], run_offsets[rows.stop])
                run_starts = (
                    np.repeat(bounds[:-1], np.diff(run_offsets)[rows]) + lows[run_slice]
                )
                lengths = highs[run_slice] - lows[run_slice]
                tokens = np.zeros(bounds[-1], np.uint64)
                token_positions = concat_ranges(run_starts, lengths)
                tokens[token_positions] = Texts.of(docs["tokens"]).data.view(np.uint64)
                starts = concat_ranges(run_starts, lengths - rule.tokens + 1)
                yield docs, cls(
                    docs["doc_id"].to_numpy(), bounds, tokens, token_positions, starts
                )
        release_memory()

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map positions in the concatenated array to document ids and positions within those documents."""
        row = np.searchsorted(self.bounds, positions, "right") - 1
        return self.doc_id[row], positions - self.bounds[row]

    def blocks(
        self, starts: np.ndarray, is_open: np.ndarray, rule: PassageRule
    ) -> Iterator[dict]:
        """Pack the subsequences at the ascending `starts` into `BLOCK_SCHEMA` rows, in segments of bounded length."""
        run_starts, counts = get_run_extents(
            mark_run_starts(starts - np.arange(len(starts)))
        )
        segment_counts = -(-counts // STARTS_PER_SEGMENT)
        run_idx = sizes_to_group_ids(segment_counts)
        offset_in_run = (
            concat_ranges(np.zeros_like(segment_counts), segment_counts)
            * STARTS_PER_SEGMENT
        )
        segment_starts = starts[run_starts[run_idx]] + offset_in_run
        lengths = (
            np.minimum(counts[run_idx] - offset_in_run, STARTS_PER_SEGMENT)
            + rule.tokens
            - 1
        )
        segments = np.rec.fromarrays(
            [*self.locate(segment_starts), lengths], SEGMENT_DTYPE
        )
        for chunk in slice_by_weight(sizes_to_offsets(lengths), TOKENS_PER_BLOCK):
            positions = concat_ranges(segment_starts[chunk], lengths[chunk])
            packed = (
                array.tobytes()
                for array in (
                    segments[chunk],
                    self.tokens[positions],
                    is_open[positions],
                )
            )
            yield dict(zip(BLOCK_SCHEMA.names, (len(positions), *packed)))


class Block(NamedTuple):
    """Concatenated segments. Each array except `starts` has one entry per token.

    `is_open` marks uncovered shingles, which contain a word that hasn't been removed. `starts` indexes the
    tokens where a complete subsequence begins.
    """

    tokens: np.ndarray
    doc_id: np.ndarray
    position: np.ndarray
    is_open: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, row: dict, rule: PassageRule) -> "Block":
        segments = np.frombuffer(row["stretches"], SEGMENT_DTYPE)
        lengths = segments["length"]
        return cls(
            np.frombuffer(row["tokens"], np.uint64),
            np.repeat(segments["doc_id"], lengths),
            concat_ranges(segments["position"], lengths),
            np.frombuffer(row["is_open"], bool),
            concat_ranges(sizes_to_offsets(lengths)[:-1], lengths - rule.tokens + 1),
        )


def with_colliding_tokens(
    candidates: DataFrame, texts: DataFrame, rule: PassageRule
) -> DataFrame:
    """Given materialized rows of `doc_id` and `runs` (ascending shingle ranges), add the `tokens` in those ranges."""

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in filter(len, batches):
            run_offsets, runs = flatten_struct_lists(batch["runs"])
            row = sizes_to_group_ids(np.diff(run_offsets))
            starts = runs["start"].to_numpy()
            token_chunks = []
            lengths = runs["end"].to_numpy() - starts
            for rows, chunk in Texts.of(batch["text"]).slices(HASH_BATCH_BYTES):
                tokens, bounds = rule.tokens_of(Words.of(chunk), hasher)
                run_slice = slice(run_offsets[rows.start], run_offsets[rows.stop])
                token_chunks.append(
                    tokens[
                        concat_ranges(
                            bounds[row[run_slice] - rows.start] + starts[run_slice],
                            lengths[run_slice],
                        )
                    ]
                )
            packed = Texts(
                np.concatenate(token_chunks).view(np.uint8),
                sizes_to_offsets(lengths)[run_offsets] * 8,
            )
            yield batch.select(["doc_id", "runs"]).append_column(
                "tokens", packed.to_arrow()
            )
        release_memory()

    schema = StructType(list(candidates.schema)).add("tokens", BinaryType())
    return join_with_prefilter(texts, candidates, "inner").mapInArrow(
        hash_batches, schema
    )
