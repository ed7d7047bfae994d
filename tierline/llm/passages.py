"""Near-duplicate passage removal using compact windows (Peng, Wang and Deng, 2023).

Tokens are five-word shingles, and a *subsequence* is the shingles of `min_words` consecutive words.
For a given hash function, the Cartesian tree of a document's token hashes groups its subsequences by
min-hash: all subsequences that lie within a node's subtree and contain the node share one. Such a group
is a compact window. Only nodes wide enough to contain a subsequence are built.

1. Windows with the same min-hash collide. Each is paired with the first occurrence in the corpus, so
   the number of pairs is linear rather than quadratic in the number of copies of a passage.
2. An interval join finds the subsequences that collide with one source under enough hash functions.
3. Each candidate is verified against the source's text.
4. The first document with a min-hash may contain too little of a passage to match. So `passage_search` compares
   colliding subsequences that haven't been removed against all earlier subsequences they collide with.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    isnotnull,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tierline.llm.arrays import (
    GOLDEN_GAMMA,
    POSITION_BITS,
    SpanHasher,
    Texts,
    Words,
    find_covered_ranges,
    merge_intervals,
    sizes_to_group_ids,
    release_memory,
    compute_row_offsets,
    mark_run_starts,
    mix64,
    flatten_struct_lists,
)
from tierline.llm.corpus import (
    select_id_and_bytes,
    join_with_prefilter,
    prevent_reevaluation,
    deduplicate_by_id,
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
    with_first_occurrence,
)
from tierline.llm.passage_check import verify_candidates
from tierline.llm.passage_rule import PassageRule
from tierline.llm.passage_search import find_remaining_matches
from tierline.llm.passage_stretches import HASH_BATCH_BYTES, with_colliding_tokens
from tierline.runtime import staging_folder

TYPICAL_WORD_BYTES = 5

# Multiplying positions by an odd number permutes them, which keeps the trees of repetitive text shallow.
PERMUTATION_MULTIPLIER = GOLDEN_GAMMA >> 32 | 1
INVERSE_PERMUTATION_MULTIPLIER = pow(PERMUTATION_MULTIPLIER, -1, 1 << 32)

RUN_TYPE = pa.struct([(name, pa.int64()) for name in ("start", "end")])
ALIGNMENT_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("source_id", "shift", "first", "last")]
)
CANDIDATE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("runs", pa.list_(RUN_TYPE)),
        ("alignments", pa.list_(ALIGNMENT_TYPE)),
    ]
)

# A passage as half-open byte and word ranges.
PASSAGE_TYPE = pa.struct(
    [
        *((name, pa.int64()) for name in ("start", "end", "first_word", "end_word")),
        ("source_ids", pa.list_(pa.int64())),
    ]
)
REMOVAL_TYPE = pa.struct(
    [
        ("text", pa.binary()),
        ("n_removed_words", pa.int64()),
        ("removed_passages", pa.list_(PASSAGE_TYPE)),
    ]
)


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove passages that are near-duplicates of text in a document with a smaller `doc_id`, keeping the first copy.

    Replaces `text`, and adds `n_removed_words` and `removed_passages` (byte and word ranges in the input,
    with their `source_ids`). Existing columns with those names are overwritten. A passage has at least
    `rule.min_words` words, and begins and ends with a shingle from a source. Word comparison is
    case-insensitive for A-Z. Duplicates within one document, null texts and short texts are left unchanged.
    Ids are deduplicated as in `deduplicate_by_id`. Each text is read in full by a single task, regardless
    of its length. Empty input gives an empty result.

    Every removal is verified against its shingle hashes, and no sequence of `min_words` consecutive words
    remains in two documents. Detection of inexact duplicates is probabilistic; see `PassageRule`.
    """
    docs = deduplicate_by_id(docs)
    texts = select_id_and_bytes(docs)
    expected_windows = (
        2 * rule.hashes / (rule.tokens + 1) * total_bytes(texts) / TYPICAL_WORD_BYTES
    )
    with staging_folder(docs.sparkSession, "passages") as staging_dir:
        windows = find_duplicate_occurrences(
            texts,
            lambda batch, hasher: _hash_windows(batch, hasher, rule),
            expected_windows,
            f"{staging_dir}/windows",
        )
        candidates = materialize(
            _interval_join(windows, rule), f"{staging_dir}/suspects"
        )
        colliding_tokens = materialize(
            with_colliding_tokens(candidates.drop("alignments"), texts, rule),
            f"{staging_dir}/colliding",
        )
        verified_matches, blocks = verify_candidates(
            candidates, colliding_tokens, rule, f"{staging_dir}/verified"
        )
        matches = verified_matches.union(
            find_remaining_matches(blocks, rule, f"{staging_dir}/search")
        )
        temp_col = unique_column_name(docs, "passages")
        match_struct = struct("first_word", "end_word", "source_id")
        matches_by_doc = materialize(
            matches.groupBy("doc_id").agg(collect_set(match_struct).alias(temp_col))
        )

    removal_udf = prevent_reevaluation(
        arrow_udf(
            lambda text, doc_matches: _remove_matched_passages(text, doc_matches, rule),
            from_arrow_type(REMOVAL_TYPE),
        )
    )
    matched_text = when(isnotnull(temp_col), text_to_bytes()).otherwise(b"")
    docs_with_removals = join_with_prefilter(docs, matches_by_doc, "left").withColumn(
        temp_col, removal_udf(matched_text, temp_col)
    )
    cleaned_text = coalesce(col(temp_col)["text"].cast("string"), "text")
    return expand_struct(
        docs_with_removals, col(temp_col).withField("text", cleaned_text)
    ).drop(temp_col)


def build_compact_windows(
    values: np.ndarray, bounds: np.ndarray, min_width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build each sequence's Cartesian tree over 32-bit values, pruning subtrees narrower than `min_width`.

    Returns each node's position and the half-open range of its subtree. The tree is built level by level:
    each level's nodes are the minima of the ranges on either side of the previous level's nodes.
    """
    sequence_starts = np.repeat(bounds[:-1], np.diff(bounds))
    tiebreakers = (np.arange(len(values)) - sequence_starts).astype(
        np.uint32
    ) * np.uint32(PERMUTATION_MULTIPLIER)
    sort_keys = np.append(values.astype(np.uint64) << 32 | tiebreakers, np.uint64(0))
    lows = bounds[:-1]
    highs = bounds[1:]
    levels = [(np.empty(0, np.int64),) * 3]
    while (is_wide_enough := highs - lows >= min_width).any():
        lows = lows[is_wide_enough]
        highs = highs[is_wide_enough]
        minima = np.minimum.reduceat(
            sort_keys[: highs[-1] + 1], np.column_stack([lows, highs]).ravel()
        )[::2]
        nodes = sequence_starts[lows] + minima.astype(np.uint32) * np.uint32(
            INVERSE_PERMUTATION_MULTIPLIER
        )
        levels.append((nodes, lows, highs))
        lows = np.column_stack([lows, nodes + 1]).ravel()
        highs = np.column_stack([nodes, highs]).ravel()
    return tuple(np.concatenate(column) for column in zip(*levels))


def _hash_windows(
    batch: pa.RecordBatch, hasher: SpanHasher, rule: PassageRule
) -> OccurrenceArrays:
    """Return the row, hash and packed location of each compact window.

    A location holds the node's position and its distances from the starts of the window's first and last subsequence.
    """
    tokens, bounds = rule.tokens_of(Words.of(Texts.of(batch["text"])), hasher)
    token_rows = sizes_to_group_ids(np.diff(bounds))
    occurrences = []
    for multiplier in mix64(np.arange(1, rule.hashes + 1, dtype=np.uint64)) | 1:
        hashes = tokens * multiplier
        nodes, lows, highs = build_compact_windows(hashes >> 32, bounds, rule.tokens)
        first = np.maximum(lows, nodes - rule.tokens + 1)
        last = np.minimum(nodes, highs - rule.tokens)
        row = token_rows[nodes]
        occurrences.append(
            (
                row,
                mix64(hashes[nodes]),
                pack_location(nodes - bounds[row], nodes - first, nodes - last),
            )
        )
    return tuple(np.concatenate(column) for column in zip(*occurrences))


def _interval_join(windows: DataFrame, rule: PassageRule) -> DataFrame:
    """Return each document's `runs` of shingles that collide under enough hash functions, and its candidate `alignments`.

    A subsequence lies in exactly one window per hash function, so the number of colliding windows that cover
    it equals the number of hash functions that agree. A sweep line over the window endpoints computes this count.
    """

    def sweep_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            location, source_id, source_location = (
                field.to_numpy()
                for field in flatten_struct_lists(batch["windows"])[1].values()
            )
            (node, dist_to_first, dist_to_last), row_offsets = unpack_location(
                location
            ), compute_row_offsets(batch["windows"])
            starts = row_offsets + node - dist_to_first
            ends = row_offsets + node - dist_to_last + 1
            lows, highs = find_covered_ranges(
                starts, ends, np.ones_like(starts), rule.min_collisions
            )
            lows, highs = merge_intervals(lows, highs + rule.tokens - 1)
            row, start = np.divmod(lows, 1 << POSITION_BITS)
            runs = _build_struct_list_array(
                len(batch), RUN_TYPE, row, start, start + highs - lows
            )

            row = row_offsets >> POSITION_BITS
            collisions = (
                row,
                source_id,
                unpack_location(source_location)[0] - node,
                node - dist_to_first,
                node - dist_to_last,
            )
            has_earlier_source = source_id < batch["doc_id"].to_numpy()[row]
            alignments = _build_struct_list_array(
                len(batch),
                ALIGNMENT_TYPE,
                *_select_alignments(np.stack(collisions)[:, has_earlier_source], rule),
            )
            yield pa.record_batch([batch["doc_id"], runs, alignments], CANDIDATE_SCHEMA)
        release_memory()

    window_list = collect_list(struct("place", "first_doc_id", "first_place")).alias(
        "windows"
    )
    windows_by_doc = (
        with_first_occurrence(windows)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(window_list)
    )
    return windows_by_doc.mapInArrow(
        sweep_windows, from_arrow_schema(CANDIDATE_SCHEMA)
    ).where(size("runs") > 0)


def _select_alignments(
    collisions: np.ndarray, rule: PassageRule
) -> tuple[np.ndarray, ...]:
    """Keep collisions where enough hash functions agree on the source, and merge them into one alignment per shift."""
    collisions = collisions[:, np.lexsort(collisions[2::-1])]
    row, source_id, _, first, last = collisions
    pair_offsets = np.cumsum(mark_run_starts(row, source_id)) << POSITION_BITS
    lows, highs = find_covered_ranges(
        pair_offsets + first,
        pair_offsets + last + 1,
        np.ones_like(pair_offsets),
        rule.min_collisions,
    )
    is_supported = np.searchsorted(lows, pair_offsets + last + 1) > np.searchsorted(
        highs, pair_offsets + first, "right"
    )

    row, source_id, shift, first, last = collisions[:, is_supported]
    group_starts = np.flatnonzero(mark_run_starts(row, source_id, shift))
    # Pad the range: a passage may extend past its collisions where the min-hashes first occurred in other documents.
    first = np.maximum(
        np.minimum.reduceat(first, group_starts) - rule.tokens,
        np.maximum(-shift[group_starts], 0),
    )
    return (
        row[group_starts],
        source_id[group_starts],
        shift[group_starts],
        first,
        np.maximum.reduceat(last, group_starts) + rule.tokens,
    )


def _build_struct_list_array(
    num_rows: int,
    struct_type: pa.StructType,
    row_indices: np.ndarray,
    *fields: np.ndarray,
) -> pa.Array:
    offsets = np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, struct_type.names)
    )


def _remove_matched_passages(
    texts: pa.Array, matches: pa.Array, rule: PassageRule
) -> pa.Array:
    removals = [(None, 0, [])] * len(texts)
    for rows, chunk in Texts.of(texts).slices(HASH_BATCH_BYTES):
        for row, passages in _merge_matches(
            Words.of(chunk), matches[rows], rule
        ).items():
            removals[rows.start + row] = _strip_passages(
                texts[rows.start + row].as_py(), passages
            )
    release_memory()
    return pa.array(removals, REMOVAL_TYPE)


def _merge_matches(
    words: Words, matches: pa.Array, rule: PassageRule
) -> dict[int, list[tuple]]:
    """Merge each row's overlapping or adjacent matches, and keep passages of at least `rule.min_words` words."""
    fields = flatten_struct_lists(matches)[1]
    row_offsets = compute_row_offsets(matches)
    lows, highs = (
        row_offsets + fields[name].to_numpy() for name in ("first_word", "end_word")
    )
    order, passages = np.argsort(lows), {}
    starts, ends = merge_intervals(lows[order], highs[order])
    sources = np.split(
        fields["source_id"].to_numpy()[order], np.searchsorted(lows[order], starts[1:])
    )
    for start, length, source_ids in zip(
        starts.tolist(), (ends - starts).tolist(), sources
    ):
        if length >= rule.min_words:
            row, first_word = divmod(start, 1 << POSITION_BITS)
            word_idx = words.bounds[row] + first_word
            span = (
                words.starts[word_idx],
                words.ends[word_idx + length - 1],
                first_word,
                first_word + length,
            )
            passages.setdefault(row, []).append(
                (*span, sorted(set(source_ids.tolist())))
            )
    return passages


def _strip_passages(
    text: bytes, passages: list[tuple]
) -> tuple[bytes, int, list[tuple]]:
    """Remove each passage and its trailing whitespace."""
    starts, ends, first_words, end_words, _ = zip(*passages)
    remaining_parts = (
        text[end:next_start].lstrip()
        for end, next_start in zip(ends, [*starts[1:], len(text)])
    )
    return (
        b"".join([text[: starts[0]], *remaining_parts]),
        sum(end_words) - sum(first_words),
        passages,
    )
