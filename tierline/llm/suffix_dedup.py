"""Exact substring deduplication with a suffix array that is built in independent buckets.

A *window* is the substring of `length` bytes at a given position. Its *anchor* (minimizer) is the
n-gram inside it with the smallest hash, so equal windows have equal anchors at equal offsets.
Adjacent windows usually share an anchor, and a run of such windows forms a *segment*.

1. Count anchors across the corpus. A window with a unique anchor can't be a duplicate, so most of
   the text is filtered out before sorting.
2. Partition the remaining segments into buckets by anchor, and run a deep-shallow suffix sort on
   each bucket. Equal windows end up adjacent, with the earliest first.
3. Remove from each document the bytes covered by windows that aren't first occurrences.

Hashes only select the candidates to compare. Window equality is always checked on the actual bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_list, lit, sort_array, struct

from tierline.llm.arrays import (
    SpanHasher,
    Texts,
    sizes_to_offsets,
    find_covered_ranges,
    slice_by_weight,
    merge_intervals,
    sizes_to_group_ids,
    concat_ranges,
    to_document_ranges,
    compute_row_offsets,
    mark_run_starts,
    get_run_extents,
    mix64,
    flatten_struct_lists,
)
from tierline.llm.corpus import (
    compute_bucket_count,
    select_id_and_bytes,
    join_with_prefilter,
    prevent_reevaluation,
    deduplicate_by_id,
    get_shuffle_partitions,
    materialize,
    text_to_bytes,
    unique_column_name,
    expand_struct,
)
from tierline.llm.occurrences import (
    OccurrenceArrays,
    pack_location,
    unpack_location,
    find_duplicate_occurrences,
    total_bytes,
)
from tierline.llm.suffix_sort import sort_suffixes
from tierline.runtime import staging_folder

SEGMENTS_PER_BUCKET = 30_000
SUFFIXES_PER_SORT = 200_000

# An anchor is hot (skewed) if it has more segments than the average shuffle partition, floored at this count.
MIN_HOT_ANCHOR_COUNT = 500

# Segments overlap, so they are several times larger than the source text. They are shuffled in compressed
# blocks, each holding one header per segment followed by the segment bytes.
HEADER_DTYPE = np.dtype(
    [
        ("anchor", "<i8"),
        ("doc_id", "<i8"),
        ("start", "<i8"),
        ("offset", "<i2"),
        ("size", "<i2"),
    ]
)
SEGMENT_BLOCK_SCHEMA = "bucket int, segments long, size long, block binary"
PACK_BUFFER_BYTES = 16 << 20

REMOVAL_SCHEMA = "kept binary, n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>"


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 100, hot_anchor_threshold: int = SEGMENTS_PER_BUCKET
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by start offset. Matches may overlap, never cross document
    boundaries, and are evaluated against the original input rather than the remaining text.

    Adds `kept` (the remaining bytes; a removal can split a multi-byte character), `n_bytes`, `n_removed`
    and `removed_spans` (maximal half-open byte ranges), replacing existing columns with those names. Null
    text is treated as empty, text shorter than `length` is unchanged, and ids are deduplicated with
    `deduplicate_by_id`. To mitigate skew, an anchor with more than `hot_anchor_threshold` segments has its
    windows distributed across all tasks. Memory use is linear in text length, and empty input returns no rows.
    """
    if not 1 <= length < 4096:
        raise ValueError("length must be between 1 and 4095")
    docs = deduplicate_by_id(docs)
    texts = select_id_and_bytes(docs)
    spark = docs.sparkSession
    grams_per_window = length * 3 // 5 + 1

    def find_segments(batch: pa.RecordBatch, hasher: SpanHasher) -> OccurrenceArrays:
        return _split_anchored_segments(
            Texts.of(batch["text"]), hasher, length, grams_per_window
        )

    with staging_folder(spark, "suffixes") as staging_dir:
        candidates = find_duplicate_occurrences(
            texts,
            find_segments,
            2 * total_bytes(texts) / (grams_per_window + 1),
            f"{staging_dir}/shared",
        )
        num_segments = candidates.count()
        effective_threshold = min(
            max(num_segments // get_shuffle_partitions(spark), MIN_HOT_ANCHOR_COUNT),
            hot_anchor_threshold,
        )
        locations = _group_segments_by_document(
            candidates, effective_threshold, staging_dir
        )

        num_buckets = compute_bucket_count(spark, num_segments, SEGMENTS_PER_BUCKET)
        blocks = join_with_prefilter(texts, locations, "inner").mapInArrow(
            lambda batches: _pack_segments(
                _extract_segments(batches, length, grams_per_window), num_buckets
            ),
            SEGMENT_BLOCK_SCHEMA,
        )
        first_occurrences = blocks.groupBy("bucket").applyInArrow(
            lambda table: _find_first_occurrences(_deserialize_blocks(table), length),
            "doc_id long, place long",
        )
        spans = materialize(_find_duplicate_spans(locations, first_occurrences, length))

    spans_col = unique_column_name(docs, "spans")
    docs_with_spans = join_with_prefilter(
        docs, spans.withColumnRenamed("spans", spans_col), "left"
    )
    remove_spans_udf = prevent_reevaluation(
        arrow_udf(_remove_spans, f"struct<{REMOVAL_SCHEMA}>")
    )
    return expand_struct(
        docs_with_spans, remove_spans_udf(text_to_bytes(), spans_col)
    ).drop(spans_col)


def _group_segments_by_document(
    candidates: DataFrame, hot_anchor_threshold: int, staging_dir: str
) -> DataFrame:
    """Materialize each document's candidate segment locations, flagging hot anchors in the `crowded` field."""
    hot_anchors = (
        candidates.groupBy("key").count().filter(col("count") > hot_anchor_threshold)
    )
    hot_anchors = materialize(
        hot_anchors.select("key", lit(True).alias("crowded")), f"{staging_dir}/crowded"
    )
    locations = collect_list(struct("place", "crowded")).alias("places")
    return materialize(
        candidates.join(hot_anchors, "key", "left").groupBy("doc_id").agg(locations),
        f"{staging_dir}/places",
    )


def _find_duplicate_spans(
    locations: DataFrame, first_occurrences: DataFrame, length: int
) -> DataFrame:
    first_occurrences = first_occurrences.groupBy("doc_id").agg(
        collect_list("place").alias("firsts")
    )
    windows = locations.select("doc_id", col("places.place").alias("shared")).join(
        first_occurrences, "doc_id", "left"
    )
    spans = windows.mapInArrow(
        lambda batches: _compute_covered_spans(batches, length),
        "doc_id long, start long, end long",
    )
    return spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _split_anchored_segments(
    texts: Texts, hasher: SpanHasher, length: int, grams_per_window: int
) -> OccurrenceArrays:
    """Split texts into segments. Each location packs the first window's start, the anchor offset and the window count."""
    gram_hashes = hasher.grams(texts.data, length - grams_per_window + 1)
    minimizers = (gram_hashes >> 32 << 32) | np.arange(
        len(gram_hashes), dtype=np.uint64
    )
    grams_covered = 1
    while grams_covered < grams_per_window:
        step = min(grams_covered, grams_per_window - grams_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        grams_covered = grams_covered + step

    is_segment_start = mark_run_starts(minimizers)
    start_limits = np.maximum(texts.bounds[1:] - length + 1, texts.bounds[:-1])
    boundaries = np.concatenate([texts.bounds, start_limits])
    is_segment_start[boundaries[boundaries < len(is_segment_start)]] = True
    starts, window_counts = get_run_extents(is_segment_start)
    rows = np.searchsorted(texts.bounds, starts, "right") - 1
    in_bounds = starts < start_limits[rows]
    starts = starts[in_bounds]
    window_counts = window_counts[in_bounds]
    rows = rows[in_bounds]
    anchor_starts = (minimizers[starts] & 0xFFFFFFFF).astype(np.int64)
    return (
        rows,
        mix64(gram_hashes[anchor_starts]),
        pack_location(
            starts - texts.bounds[rows], anchor_starts - starts, window_counts
        ),
    )


def _extract_segments(
    batches: Iterator[pa.RecordBatch], length: int, grams_per_window: int
) -> Iterator[pa.Table]:
    """Extract candidate segments from their documents, exploding those with hot anchors into individual windows."""
    hasher = SpanHasher()
    for batch in batches:
        for row_slice, texts in Texts.of(batch["text"]).slices():
            bounds, fields = flatten_struct_lists(batch["places"][row_slice])
            rows = sizes_to_group_ids(np.diff(bounds))
            locations = fields["place"].to_numpy()
            has_hot_anchor = fields["crowded"].is_valid().to_numpy(zero_copy_only=False)
            starts, anchor_offsets, window_counts = unpack_location(locations)
            anchor_starts = texts.bounds[rows] + starts + anchor_offsets
            segments = _deduplicate_segments(
                {
                    "anchor": hasher.spans(
                        texts.data,
                        anchor_starts,
                        anchor_starts + length - grams_per_window + 1,
                    ).view(np.int64),
                    "offset": np.where(has_hot_anchor, -1, anchor_offsets).astype(
                        np.int32
                    ),
                    "segment": _gather_spans(
                        texts.data,
                        texts.bounds[rows] + starts,
                        window_counts + length - 1,
                    ),
                    "doc_id": batch["doc_id"].to_numpy()[row_slice][rows],
                    "start": starts,
                }
            )
            is_hot = pc.less(segments["offset"], 0)
            yield segments.filter(pc.invert(is_hot))
            for hot_batch in segments.filter(is_hot).to_batches(
                SUFFIXES_PER_SORT // (4 * grams_per_window) + 1
            ):
                yield _explode_windows(hot_batch, hasher, length)


def _gather_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    max_size = int(sizes.max(initial=1))
    rows = sliding_window_view(np.append(data, np.zeros(max_size, np.uint8)), max_size)[
        starts
    ]
    return Texts(
        rows[np.arange(max_size) < sizes[:, None]], sizes_to_offsets(sizes)
    ).to_arrow()


def _explode_windows(
    segments: pa.RecordBatch, hasher: SpanHasher, length: int
) -> pa.Table:
    data, bounds = Texts.of(segments["segment"])
    window_counts = np.diff(bounds) - length + 1
    window_starts = concat_ranges(bounds[:-1], window_counts)
    return _deduplicate_segments(
        {
            "anchor": hasher.spans(data, window_starts, window_starts + length).view(
                np.int64
            ),
            "offset": np.zeros(len(window_starts), np.int32),
            "segment": _gather_spans(
                data, window_starts, np.full(len(window_starts), length)
            ),
            "doc_id": np.repeat(segments["doc_id"].to_numpy(), window_counts),
            "start": concat_ranges(segments["start"].to_numpy(), window_counts),
        }
    )


def _deduplicate_segments(segments: pa.Table | dict) -> pa.Table:
    """Sort segments in corpus order and keep the first of each. Later duplicates can't contain a first occurrence."""
    sorted_segments = pa.table(segments).sort_by(
        [("doc_id", "ascending"), ("start", "ascending")]
    )
    codes = pc.dictionary_encode(
        sorted_segments["segment"].combine_chunks()
    ).indices.to_numpy()
    return sorted_segments.take(np.sort(np.unique(codes, return_index=True)[1]))


def _pack_segments(
    tables: Iterator[pa.Table], num_buckets: int
) -> Iterator[pa.RecordBatch]:
    pending = []
    for table in tables:
        pending.append(table)
        if sum(buffered.nbytes for buffered in pending) >= PACK_BUFFER_BYTES:
            yield _serialize_blocks(
                _deduplicate_segments(pa.concat_tables(pending)), num_buckets
            )
            pending = []
    if pending:
        yield _serialize_blocks(
            _deduplicate_segments(pa.concat_tables(pending)), num_buckets
        )


def _serialize_blocks(segments: pa.Table, num_buckets: int) -> pa.RecordBatch:
    anchors = segments["anchor"].to_numpy()
    order = np.lexsort((anchors, anchors % num_buckets))
    segments = segments.take(order)
    bucket_ids = anchors[order] % num_buckets
    data, bounds = Texts.of(segments["segment"])
    headers = np.empty(len(segments), HEADER_DTYPE)
    for name in HEADER_DTYPE.names:
        headers[name] = np.diff(bounds) if name == "size" else segments[name].to_numpy()
    starts, counts = get_run_extents(mark_run_starts(bucket_ids))
    payloads = [
        headers[lo:hi].tobytes() + data[bounds[lo] : bounds[hi]].tobytes()
        for lo, hi in zip(starts, starts + counts)
    ]
    return pa.record_batch(
        {
            "bucket": bucket_ids[starts].astype(np.int32),
            "segments": counts,
            "size": pa.array(map(len, payloads), pa.int64()),
            "block": pa.array(
                (pa.compress(payload, "zstd", asbytes=True) for payload in payloads),
                pa.binary(),
            ),
        }
    )


def _deserialize_blocks(blocks: pa.Table) -> pa.Table:
    header_chunks, data_chunks = [], []
    for block in blocks.to_pylist():
        payload = np.frombuffer(
            pa.decompress(block["block"], block["size"], "zstd"), np.uint8
        )
        header_chunks.append(payload[: block["segments"] * HEADER_DTYPE.itemsize])
        data_chunks.append(payload[block["segments"] * HEADER_DTYPE.itemsize :])
    headers = np.concatenate(header_chunks).view(HEADER_DTYPE)
    segments = Texts(
        np.concatenate(data_chunks), sizes_to_offsets(headers["size"])
    ).to_arrow()
    return pa.table(
        {
            "segment": segments,
            **{name: headers[name].astype(np.int64) for name in HEADER_DTYPE.names},
        }
    )


def _find_first_occurrences(segments: pa.Table, length: int) -> pa.Table:
    """Sort a bucket's suffixes and return the runs of windows that are first occurrences."""
    segments = _deduplicate_segments(segments).sort_by("anchor")
    data, bounds = Texts.of(segments["segment"])
    window_counts = np.diff(bounds) - length + 1
    segment_ids = sizes_to_group_ids(window_counts)
    window_offsets = concat_ranges(np.zeros_like(window_counts), window_counts)

    anchor_ids = np.cumsum(mark_run_starts(segments["anchor"].to_numpy()))
    group_keys = (4096 * anchor_ids + segments["offset"].to_numpy())[
        segment_ids
    ] - window_offsets
    group_order = np.argsort(group_keys, kind="stable")
    is_group_start = mark_run_starts(group_keys[group_order])
    group_bounds = np.append(np.flatnonzero(is_group_start), len(is_group_start))
    is_first = np.zeros(len(segment_ids), bool)
    for group_slice in slice_by_weight(group_bounds, SUFFIXES_PER_SORT):
        chunk = slice(group_bounds[group_slice.start], group_bounds[group_slice.stop])
        suffixes = group_order[chunk]
        order, is_new_string = sort_suffixes(
            data,
            bounds[segment_ids[suffixes]] + window_offsets[suffixes],
            is_group_start[chunk],
            length,
        )
        is_first[suffixes[order[is_new_string]]] = True

    starts, sizes = get_run_extents(mark_run_starts(segment_ids, is_first))
    starts, sizes = starts[is_first[starts]], sizes[is_first[starts]]
    positions = (
        segments["start"].to_numpy()[segment_ids[starts]] + window_offsets[starts]
    )
    return pa.table(
        {
            "doc_id": segments["doc_id"].take(segment_ids[starts]),
            "place": pack_location(positions, 0, sizes),
        }
    )


def _compute_covered_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's byte ranges that are covered by candidate windows other than first occurrences."""
    for batch in batches:
        list_columns = batch["shared"], batch["firsts"]
        locations = [column.flatten().to_numpy() for column in list_columns]
        run_starts, _, window_counts = unpack_location(np.concatenate(locations))
        run_starts += np.concatenate(
            [compute_row_offsets(column) for column in list_columns]
        )
        starts, ends = find_covered_ranges(
            run_starts,
            run_starts + window_counts,
            np.repeat([1, -1], list(map(len, locations))),
            1,
        )
        yield to_document_ranges(
            batch["doc_id"], *merge_intervals(starts, ends + length - 1)
        )


def _remove_spans(text: pa.Array, spans: pa.Array) -> pa.Array:
    data, bounds = Texts.of(text)
    span_bounds, fields = flatten_struct_lists(spans)
    doc_offsets = np.repeat(bounds[:-1], np.diff(span_bounds))
    starts = doc_offsets + fields["start"].to_numpy()
    ends = doc_offsets + fields["end"].to_numpy()
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    cumulative_removed = sizes_to_offsets(ends - starts)[span_bounds]
    remaining = Texts(
        data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)],
        bounds - cumulative_removed,
    )
    removed_spans = pa.ListArray.from_arrays(
        pa.array(span_bounds, pa.int32()), spans.flatten()
    )
    return pa.StructArray.from_arrays(
        [
            remaining.to_arrow(),
            np.diff(bounds),
            np.diff(cumulative_removed),
            removed_spans,
        ],
        ["kept", "n_bytes", "n_removed", "removed_spans"],
    )
