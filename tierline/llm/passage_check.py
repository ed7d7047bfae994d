"""Verification of candidate passages by comparing each with its aligned source, shingle by shingle.

A subsequence with `n` distinct shingles that differs from the aligned source in `d` positions has a Jaccard
similarity of at least (n - d) / (n + d). This bound cheaply verifies exact copies and substitutions. Candidates
it cannot verify, such as a subsequence spanning an inserted word, fall back to `passage_search`.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tierline.llm.arrays import (
    Texts,
    sizes_to_offsets,
    slice_by_weight,
    merge_intervals,
    sizes_to_group_ids,
    concat_ranges,
    flatten_struct_lists,
)
from tierline.llm.corpus import join_with_prefilter, materialize
from tierline.llm.passage_rule import PassageRule
from tierline.llm.passage_stretches import BLOCK_SCHEMA, Spread
from tierline.llm.sliding_sets import SlidingSets

# Sources are fetched in chunks of this many tokens, so each is read once however many documents reference it.
CHUNK_TOKENS = 64
TOKENS_PER_STEP = 100_000

# A match is a half-open range of a document's words that is similar to part of an earlier document.
MATCH_FIELDS = ("doc_id", "first_word", "end_word", "source_id")
MATCH_SCHEMA = ", ".join(f"{name} long" for name in MATCH_FIELDS)

VERIFIED_SCHEMA = BLOCK_SCHEMA.append(
    pa.field(
        "matches", pa.list_(pa.struct([(name, pa.int64()) for name in MATCH_FIELDS]))
    )
)


def verify_candidates(
    candidates: DataFrame,
    colliding_docs: DataFrame,
    rule: PassageRule,
    staging_dir: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the verified matches (`MATCH_SCHEMA`), and blocks of colliding subsequences that are not exact copies.

    Each of a candidate's `alignments` pairs its subsequences from `first` to `last` with those of `source_id`
    that start `shift` tokens later. Only the source chunks covered by an alignment are shuffled.
    """
    chunk_range_sql = f"sequence((first + shift) div {CHUNK_TOKENS}, (last + shift + {rule.tokens - 1}) div {CHUNK_TOKENS})"
    chunk_refs = candidates.select("doc_id", inline("alignments"))
    chunk_refs = chunk_refs.selectExpr(
        "doc_id", "source_id", f"explode({chunk_range_sql}) AS chunk"
    )
    chunks_by_source = chunk_refs.groupBy(col("source_id").alias("doc_id")).agg(
        collect_set("chunk").alias("chunks")
    )
    sources = join_with_prefilter(
        colliding_docs, materialize(chunks_by_source, f"{staging_dir}/wanted"), "inner"
    )
    source_chunks = sources.mapInArrow(
        lambda batches: _extract_chunks(batches, rule),
        "source_id long, chunk long, tokens binary",
    )

    # A source whose own windows never overlap has no tokens, so its chunks default to empty.
    doc_chunks = chunk_refs.distinct().join(
        source_chunks, ["source_id", "chunk"], "left"
    )
    doc_chunks = doc_chunks.withColumn("tokens", coalesce("tokens", lit(b"")))
    doc_chunks = doc_chunks.groupBy("doc_id").agg(
        collect_list(struct(*source_chunks.columns)).alias("chunks")
    )
    docs = colliding_docs.join(
        candidates.select("doc_id", "alignments"), "doc_id"
    ).join(doc_chunks, "doc_id", "left")
    results = docs.mapInArrow(
        lambda batches: _verify_batches(batches, rule),
        from_arrow_schema(VERIFIED_SCHEMA),
    )
    results = materialize(
        results.withColumn("block", monotonically_increasing_id()),
        f"{staging_dir}/found",
    )
    return results.select(inline("matches")), results.where(isnotnull("size")).drop(
        "matches"
    )


def _extract_chunks(
    batches: Iterable[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    for docs, token_layout in Spread.each(batches, rule):
        rows = sizes_to_group_ids(docs["chunks"].value_lengths().to_numpy())
        chunk_ids = docs["chunks"].flatten().to_numpy()
        starts = token_layout.bounds[rows] + chunk_ids * CHUNK_TOKENS
        sizes = np.clip(token_layout.bounds[rows + 1] - starts, 0, CHUNK_TOKENS)
        packed_tokens = Texts(
            token_layout.tokens[concat_ranges(starts, sizes)].view(np.uint8),
            sizes_to_offsets(sizes) * 8,
        )
        yield pa.record_batch(
            {
                "source_id": token_layout.doc_id[rows],
                "chunk": chunk_ids,
                "tokens": packed_tokens.to_arrow(),
            }
        )


def _verify_batches(
    batches: Iterable[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    """Yield a batch per slice of documents, with one row holding its matches followed by one row per block."""
    for docs, token_layout in Spread.each(batches, rule):
        (match_starts, match_ends, source_ids), is_copy = _find_matches(
            docs, token_layout, rule
        )
        order = np.argsort(match_starts)
        is_unresolved = np.ones(len(token_layout.tokens), bool)
        starts, ends = merge_intervals(match_starts[order], match_ends[order])
        is_removed = ends - starts >= rule.min_words
        is_unresolved[
            concat_ranges(
                starts[is_removed], (ends - starts)[is_removed] - rule.shingle_words + 1
            )
        ] = False

        doc_ids, first_words = token_layout.locate(match_starts)
        matches = zip(
            *(
                column.tolist()
                for column in (
                    doc_ids,
                    first_words,
                    first_words + match_ends - match_starts,
                    source_ids,
                )
            )
        )
        blocks = token_layout.blocks(
            token_layout.starts[~is_copy[token_layout.starts]], is_unresolved, rule
        )
        yield pa.RecordBatch.from_pylist(
            [{"matches": list(matches)}, *blocks], VERIFIED_SCHEMA
        )


def _find_matches(
    docs: pa.RecordBatch, token_layout: Spread, rule: PassageRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return each match's start, end and source id, and a mask of the subsequences identical to their source."""
    list_offsets, fields = flatten_struct_lists(docs["alignments"])
    rows = sizes_to_group_ids(np.diff(list_offsets))
    bounds = token_layout.bounds
    source_id, shift, first, last = (
        fields[name].to_numpy() for name in ("source_id", "shift", "first", "last")
    )
    source_tokens, source_starts, source_ends = _locate_token_ranges(
        docs["chunks"], source_id, first + shift, last + shift + rule.tokens - 1
    )
    candidate_starts = bounds[rows] + first
    lengths = np.minimum.reduce(
        [
            last - first + rule.tokens,
            bounds[rows + 1] - candidate_starts,
            source_ends - source_starts,
        ]
    ).clip(0)

    set_sizes = np.zeros(len(token_layout.tokens), np.int16)
    max_mismatches = np.full(len(token_layout.tokens), -1, np.int16)
    set_sizes[token_layout.held] = SlidingSets(
        token_layout.tokens[token_layout.held], rule.tokens
    ).sizes
    max_mismatches[token_layout.starts] = (
        set_sizes[token_layout.starts]
        * np.float64((1 - rule.similarity) / (1 + rule.similarity))
        + 1e-9
    )
    matches = [np.empty((3, 0), np.int64)]
    is_copy = np.zeros(len(token_layout.tokens), bool)
    for batch_slice in slice_by_weight(sizes_to_offsets(lengths), TOKENS_PER_STEP):
        positions = concat_ranges(candidate_starts[batch_slice], lengths[batch_slice])
        is_equal = (
            token_layout.tokens[positions]
            == source_tokens[
                concat_ranges(source_starts[batch_slice], lengths[batch_slice])
            ]
        )
        run_first, run_last, copy_starts = _find_verified_runs(
            is_equal, max_mismatches[positions], lengths[batch_slice], rule.tokens
        )
        alignment_index = (
            np.searchsorted(sizes_to_offsets(lengths[batch_slice]), run_first, "right")
            - 1
        )
        matches.append(
            np.stack(
                [
                    positions[run_first],
                    positions[run_last] + rule.shingle_words,
                    source_id[batch_slice][alignment_index],
                ]
            )
        )
        is_copy[positions[copy_starts]] = True
    return np.hstack(matches), is_copy


def _locate_token_ranges(
    chunks: pa.Array, source_id: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated source tokens, each range's start offset, and the end offset of its last chunk."""
    fields = flatten_struct_lists(chunks)[1]
    source_ids, source_index = np.unique(
        fields["source_id"].to_numpy(), return_inverse=True
    )
    keys, unique_indices = np.unique(
        source_index << 32 | fields["chunk"].to_numpy(), return_index=True
    )
    packed_tokens = Texts.of(fields["tokens"].take(unique_indices))
    key_prefix = np.searchsorted(source_ids, source_id) << 32
    first_chunk, last_chunk = (
        np.searchsorted(keys, key_prefix | position // CHUNK_TOKENS)
        for position in (first, last)
    )
    return (
        packed_tokens.data.view(np.uint64),
        packed_tokens.bounds[first_chunk] // 8 + first % CHUNK_TOKENS,
        packed_tokens.bounds[last_chunk + 1] // 8,
    )


def _find_verified_runs(
    is_equal: np.ndarray,
    max_mismatches: np.ndarray,
    lengths: np.ndarray,
    window_size: int,
) -> tuple[np.ndarray, ...]:
    """Return the first and last matching token of each run of similar subsequences, and the starts of exact copies."""
    cumulative_matches = sizes_to_offsets(is_equal)
    window_counts = np.maximum(lengths - window_size + 1, 0)
    starts = concat_ranges(sizes_to_offsets(lengths)[:-1], window_counts)
    mismatches = window_size - (
        cumulative_matches[starts + window_size] - cumulative_matches[starts]
    )
    is_similar = mismatches <= max_mismatches[starts]
    verified_starts = starts[is_similar]
    match_positions = np.flatnonzero(is_equal)
    is_run_start = (
        np.diff(
            verified_starts + sizes_to_group_ids(window_counts)[is_similar], prepend=-2
        )
        > 1
    )
    first_windows = verified_starts[is_run_start]
    last_windows = verified_starts[np.roll(is_run_start, -1)]
    return (
        match_positions[cumulative_matches[first_windows]],
        match_positions[cumulative_matches[last_windows + window_size] - 1],
        starts[mismatches == 0],
    )
