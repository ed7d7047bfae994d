"""Detection of hashed text spans that occur more than once in a corpus.

This is the first stage of both substring deduplication methods. A corpus has roughly one span per few
dozen bytes and most are unique, so occurrences are shuffled as packed binary blocks instead of rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from tierline.llm.arrays import (
    SLICE_BYTES,
    SpanHasher,
    Texts,
    release_memory,
    mark_run_starts,
    get_run_extents,
)
from tierline.llm.corpus import compute_bucket_count, materialize
from tierline.operators.frames import join_totals

# Row index, hash key and location (`place`) of each occurrence in a batch. Locations order occurrences within a text.
OccurrenceArrays = tuple[np.ndarray, np.ndarray, np.ndarray]
OccurrenceFinder = Callable[[pa.RecordBatch, SpanHasher], OccurrenceArrays]

OCCURRENCE_DTYPE = np.dtype(
    [("key", "<i8"), ("doc_id", "<i8"), ("place", "<i8"), ("role", "u1")]
)
OCCURRENCES_PER_BUCKET = 1_000_000
BLOCK_BYTES = 8 * SLICE_BYTES

# When a key repeats within a block of text, its first occurrence is the leader and the rest are followers.
ALONE, LEADER, FOLLOWER = range(3)

DUPLICATE_SCHEMA = (
    "key long, doc_id long, place long, role byte, first_doc_id long, first_place long"
)


def pack_location(
    position: np.ndarray, before: np.ndarray, after: np.ndarray
) -> np.ndarray:
    """Bit-pack a text position and two 12-bit values (each below 4096) into one integer."""
    return (position << 24) | (before << 12) | after


def unpack_location(location: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return location >> 24, location >> 12 & 4095, location & 4095


def total_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def find_duplicate_occurrences(
    texts: DataFrame,
    find_occurrences: OccurrenceFinder,
    expected_occurrences: float,
    output_dir: str,
) -> DataFrame:
    """Materialize the `key`, `doc_id` and `place` of every occurrence whose key appears more than once.

    Hot keys do not cause skew: each block of text sends only its first occurrence of a key to that key's
    bucket. Followers are already known duplicates and are distributed across all buckets. A retried task
    must produce the same blocks, so `texts` should have a deterministic row order, as stored tables do.
    """
    num_buckets = compute_bucket_count(
        texts.sparkSession, expected_occurrences, OCCURRENCES_PER_BUCKET
    )

    def pack_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            for rows, block in Texts.of(batch["text"]).slices(BLOCK_BYTES):
                sub_batches = (
                    batch[rows][row_slice] for row_slice, _ in block.slices()
                )
                occurrences = [
                    _build_occurrences(
                        sub_batch["doc_id"].to_numpy(),
                        *find_occurrences(sub_batch, hasher),
                    )
                    for sub_batch in sub_batches
                ]
                yield _partition_by_bucket(
                    _assign_roles(np.concatenate(occurrences)), num_buckets
                )
        release_memory()

    blocks = texts.mapInArrow(pack_occurrences, "bucket int, pieces binary")
    return materialize(
        blocks.groupBy("bucket").applyInArrow(_filter_duplicates, DUPLICATE_SCHEMA),
        output_dir,
    )


def with_first_occurrence(duplicates: DataFrame) -> DataFrame:
    """Fill in `first_doc_id` and `first_place` with the first occurrence of each duplicate's key in the corpus."""
    first_occurrences = (
        duplicates.filter(col("role") == LEADER)
        .select("key", "first_doc_id", "first_place")
        .distinct()
    )
    followers = duplicates.filter(col("role") == FOLLOWER).drop(
        "first_doc_id", "first_place"
    )
    return duplicates.filter(col("role") != FOLLOWER).unionByName(
        join_totals(followers, first_occurrences, "key")
    )


def _build_occurrences(
    doc_ids: np.ndarray, rows: np.ndarray, keys: np.ndarray, locations: np.ndarray
) -> np.ndarray:
    occurrences = np.zeros(len(rows), OCCURRENCE_DTYPE)
    occurrences["key"], occurrences["doc_id"], occurrences["place"] = (
        keys.view(np.int64),
        doc_ids[rows],
        locations,
    )
    return occurrences


def _find_repeats(
    occurrences: np.ndarray, is_known_duplicate: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of occurrences with a repeated key, and a mask of each key's first occurrence.

    Occurrences flagged in `is_known_duplicate` are always included. Indices are sorted by key, then corpus order.
    """
    order = np.argsort(occurrences["key"])
    is_run_start = mark_run_starts(occurrences["key"][order])
    is_duplicate = ~(is_run_start & np.roll(is_run_start, -1))
    indices = order[
        (
            is_duplicate
            if is_known_duplicate is None
            else is_duplicate | is_known_duplicate[order]
        )
    ]
    indices = indices[
        np.lexsort(
            [occurrences[field][indices] for field in ("place", "doc_id", "key")]
        )
    ]
    return indices, mark_run_starts(occurrences["key"][indices])


def _assign_roles(occurrences: np.ndarray) -> np.ndarray:
    indices, is_first = _find_repeats(occurrences)
    occurrences["role"][indices] = np.where(is_first, LEADER, FOLLOWER)
    return occurrences


def _partition_by_bucket(occurrences: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    salt = occurrences["doc_id"] + (occurrences["place"] >> 32)
    bucket = (
        np.where(occurrences["role"] == FOLLOWER, salt, occurrences["key"])
        % num_buckets
    ).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    starts, _ = get_run_extents(mark_run_starts(bucket[order]))
    blocks = Texts(
        occurrences[order].view(np.uint8),
        np.append(starts, len(occurrences)) * OCCURRENCE_DTYPE.itemsize,
    )
    return pa.record_batch(
        {"bucket": bucket[order[starts]], "pieces": blocks.to_arrow()}
    )


def _filter_duplicates(blocks: pa.Table) -> pa.Table:
    occurrences = Texts.of(blocks["pieces"]).data.view(OCCURRENCE_DTYPE)
    is_follower = occurrences["role"] == FOLLOWER
    followers = occurrences[is_follower]
    occurrences = occurrences[~is_follower]
    indices, is_first = _find_repeats(occurrences, occurrences["role"] == LEADER)
    starts, sizes = get_run_extents(is_first)
    first_occurrences = np.concatenate(
        [occurrences[np.repeat(indices[starts], sizes)], np.zeros_like(followers)]
    )
    duplicates = np.concatenate([occurrences[indices], followers])
    columns = {
        field: duplicates[field].astype(np.int64)
        for field in ("key", "doc_id", "place")
    }
    first_columns = {
        f"first_{field}": first_occurrences[field].astype(np.int64)
        for field in ("doc_id", "place")
    }
    return pa.table(
        {**columns, "role": duplicates["role"].astype(np.int8), **first_columns}
    )
