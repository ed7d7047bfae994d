"""Fallback search over all earlier occurrences of a min-hash, for subsequences that didn't match its first occurrence.

Comparing all pairs would be quadratic for every common line. Four steps prune the pairs without losing matches:

1. Jaccard similarity depends only on a subsequence's set of shingles, so equal sets form an equivalence class.
   Members outside the class's first document match that document and skip the remaining steps.
2. Prefix filtering: shingles are ordered from rare to frequent, and two similar sets must share one of their first
   few (the prefix). A *run* is a range of consecutive subsequences whose prefixes contain the same shingle.
3. Query runs (`ASKS`) are joined to source runs (`OFFERS`) on that shingle, in tiles of bounded size. A subsequence
   needs only one source, so its search stops at the first verified match.
4. The tiles of a frequent shingle are processed in rounds of increasing size. Fully matched runs skip later rounds.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tierline.llm.arrays import (
    Texts,
    sizes_to_offsets,
    slice_by_weight,
    sizes_to_group_ids,
    concat_ranges,
    release_memory,
    mark_run_starts,
    get_run_extents,
)
from tierline.llm.corpus import compute_bucket_count, materialize
from tierline.llm.passage_check import MATCH_FIELDS, MATCH_SCHEMA
from tierline.llm.passage_rule import PassageRule
from tierline.llm.passage_stretches import Block
from tierline.llm.sliding_sets import SlidingSets, batch_slices
from tierline.operators.frames import join_totals

KEYS_PER_BUCKET = 500_000
RUNS_PER_TILE = 500
RUNS_PER_BUCKET = 5_000
ROUND_GROWTH_FACTOR = 16
INITIAL_SOURCES = 64
PAIRS_PER_STEP = 500_000

# The first document and occurrence count (`holders`) of a shingle or class. The count is 1 if only one document has it.
KEY_COUNT_DTYPE = np.dtype(
    [("key", "<u8"), ("first_doc_id", "<i8"), ("holders", "<i8")]
)

# A run of consecutive subsequences starts at `position` in its document and `offset` in its block. For runs
# that duplicate an earlier class (`REPEATS`), `key` is the id of that class's first document.
REPEATS, ASKS, OFFERS = range(3)
RUN_FIELDS = ("block", "role", "key", "doc_id", "position", "offset", "count")
RUN_SCHEMA = ", ".join(f"{name} long" for name in RUN_FIELDS)
RUN_KEY_COLUMNS = ["key", "doc_id", "position"]


def find_remaining_matches(
    blocks: DataFrame, rule: PassageRule, staging_dir: str
) -> DataFrame:
    """Match the uncovered subsequences of materialized blocks against all their subsequences, as `MATCH_SCHEMA` rows."""
    runs = materialize(classify_runs(blocks, rule), f"{staging_dir}/runs")
    end_word = col("position") + col("count") + rule.min_words - 1
    match_dfs = [
        runs.filter(col("role") == REPEATS)
        .select("doc_id", "position", end_word, "key")
        .toDF(*MATCH_FIELDS)
    ]

    pairable_runs = materialize(
        _attach_tokens(_filter_pairable_runs(runs), blocks, rule),
        f"{staging_dir}/paired",
    )
    query_runs, source_runs = (
        pairable_runs.filter(col("role") == role) for role in (ASKS, OFFERS)
    )
    tiles = range(1)
    while not query_runs.isEmpty():
        round_matches = materialize(
            _search_buckets(tiled_runs(query_runs, source_runs, tiles), rule),
            f"{staging_dir}/{tiles.start}/found",
        )
        match_dfs.append(round_matches.select(*MATCH_FIELDS))
        pending_runs = query_runs.filter(col("source_tiles") > tiles.stop)
        if pending_runs.isEmpty():
            break
        query_runs = materialize(
            pending_runs.join(
                round_matches.filter("settled"), RUN_KEY_COLUMNS, "left_anti"
            ),
            f"{staging_dir}/{tiles.start}/open",
        )
        tiles = range(tiles.stop, tiles.stop * ROUND_GROWTH_FACTOR)
    return reduce(DataFrame.union, match_dfs)


def classify_runs(blocks: DataFrame, rule: PassageRule) -> DataFrame:
    """Count shingles and classes across all blocks, and derive each block's `RUN_SCHEMA` rows from the totals.

    Counts are pre-aggregated to one record per key and block, so a frequent key doesn't cause task skew.
    """
    num_tokens = blocks.agg(F.sum("size")).first()[0] or 0
    num_buckets = compute_bucket_count(
        blocks.sparkSession, 2 * num_tokens, KEYS_PER_BUCKET
    )
    partial_counts = blocks.mapInArrow(
        lambda batches: _count_key_occurrences(batches, num_buckets, rule),
        "block long, bucket long, tallies binary",
    )
    totals = partial_counts.groupBy("bucket").applyInArrow(
        _sum_counts, partial_counts.schema
    )
    return (
        blocks.groupBy("block")
        .cogroup(totals.groupBy("block"))
        .applyInArrow(
            lambda left, right: _build_candidate_runs(left, right, rule), RUN_SCHEMA
        )
    )


def _get_block_keys(block: Block, sets: SlidingSets) -> np.ndarray:
    return np.append(block.tokens, sets.keys[block.starts])


def _count_key_occurrences(
    batches: Iterable[pa.RecordBatch], num_buckets: int, rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    """Count each block's keys. Buckets are key ranges, so the totals a block gets back align with its sorted keys."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        block = Block.of(row, rule)
        keys = _get_block_keys(block, SlidingSets(block.tokens, rule.tokens))
        order = np.argsort(keys)
        keys = keys[order]
        doc_ids = np.append(block.doc_id, block.doc_id[block.starts])[order]
        key_starts, counts = get_run_extents(mark_run_starts(keys))
        first_doc_ids = np.minimum.reduceat(doc_ids, key_starts)
        frequencies = np.where(
            np.maximum.reduceat(doc_ids, key_starts) > first_doc_ids, counts, 1
        )
        key_counts = np.rec.fromarrays(
            [keys[key_starts], first_doc_ids, frequencies], KEY_COUNT_DTYPE
        )
        bucket = ((key_counts["key"] >> 32) * np.uint64(num_buckets) >> 32).astype(
            np.int64
        )
        bucket_starts, bucket_sizes = get_run_extents(mark_run_starts(bucket))
        packed = Texts(
            key_counts.view(np.uint8),
            sizes_to_offsets(bucket_sizes) * KEY_COUNT_DTYPE.itemsize,
        ).to_arrow()
        yield pa.record_batch(
            {
                "block": [row["block"]] * len(bucket_starts),
                "bucket": bucket[bucket_starts],
                "tallies": packed,
            }
        )
    release_memory()


def _sum_counts(partial_counts: pa.Table) -> pa.Table:
    packed = Texts.of(partial_counts["tallies"])
    key_counts = packed.data.view(KEY_COUNT_DTYPE)
    order = np.argsort(key_counts["key"])
    totals = np.zeros_like(key_counts)
    key_starts, sizes = get_run_extents(mark_run_starts(key_counts["key"][order]))
    for field, reducer in (("first_doc_id", np.minimum), ("holders", np.add)):
        totals[field][order] = np.repeat(
            reducer.reduceat(key_counts[field][order], key_starts), sizes
        )
    return partial_counts.set_column(
        2, "tallies", Texts(totals.view(np.uint8), packed.bounds).to_arrow()
    )


def _build_candidate_runs(
    block_table: pa.Table, totals_table: pa.Table, rule: PassageRule
) -> pa.Table:
    (row,) = block_table.to_pylist()
    block = Block.of(row, rule)
    sets = SlidingSets(block.tokens, rule.tokens)
    keys, inverse = np.unique(_get_block_keys(block, sets), return_inverse=True)
    totals = Texts.of(totals_table.sort_by("bucket")["tallies"]).data.view(
        KEY_COUNT_DTYPE
    )
    shingle_idx, class_idx = np.split(inverse, [len(block.tokens)])

    class_first_doc_id = totals["first_doc_id"][class_idx]
    is_duplicate = class_first_doc_id < block.doc_id[block.starts]
    runs = [
        _group_consecutive_starts(
            REPEATS, class_first_doc_id[is_duplicate], block.starts[is_duplicate]
        )
    ]

    frequency_order = np.argsort(totals["holders"], kind="stable")
    key_ranks = np.empty(len(keys), np.int32)
    key_ranks[frequency_order] = np.arange(len(keys))
    seen_earlier = totals["first_doc_id"][shingle_idx] < block.doc_id
    can_extend = _can_extend_coverage(seen_earlier, block.is_open, rule)
    num_singletons = np.count_nonzero(totals["holders"] == 1)
    prefixes = _prefixes(
        sets, block.starts[~is_duplicate], key_ranks[shingle_idx], num_singletons, rule
    )
    for other_has_repeats, (ranks, starts) in enumerate(prefixes):
        # The join key encodes which sides of a pair contain a repeated token, since that determines their prefixes.
        token_idx = frequency_order[ranks]
        has_repeats = sets.sizes[starts] < rule.tokens
        key = keys[token_idx].view(np.int64)
        is_query = can_extend[starts] & (
            totals["first_doc_id"][token_idx] < block.doc_id[starts]
        )
        runs.append(
            _group_consecutive_starts(
                ASKS,
                (key ^ (2 * has_repeats + other_has_repeats))[is_query],
                starts[is_query],
            )
        )
        runs.append(
            _group_consecutive_starts(
                OFFERS, key ^ (2 * other_has_repeats + has_repeats), starts
            )
        )
    role, key, offset, count = np.hstack(runs)
    columns = (
        np.full(len(role), row["block"]),
        role,
        key,
        block.doc_id[offset],
        block.position[offset],
        offset,
        count,
    )
    return pa.table(list(columns), RUN_FIELDS)


def _can_extend_coverage(
    seen_earlier: np.ndarray, is_uncovered: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Return whether a match could remove more of each subsequence.

    A match must begin and end with a shingle that occurs in an earlier document.
    """
    positions = np.arange(len(seen_earlier))
    uncovered_cumsum = sizes_to_offsets(is_uncovered)
    first_seen = np.minimum.accumulate(
        np.where(seen_earlier, positions, len(positions))[::-1]
    )[::-1]
    last_seen = np.maximum.accumulate(np.where(seen_earlier, positions, -1)).take(
        positions + rule.tokens - 1, mode="clip"
    )
    return uncovered_cumsum[last_seen + 1] > uncovered_cumsum[first_seen]


def _prefixes(
    sets: SlidingSets,
    starts: np.ndarray,
    ranks: np.ndarray,
    num_singletons: int,
    rule: PassageRule,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the ranks and subsequence starts of all prefix shingles, sorted by rank and then start.

    The first result is for comparing against sets without repeated tokens, and the second for sets with them.
    The lowest `num_singletons` ranks occur in only one document. They count toward the prefix length but can't match.
    """
    starts = starts[
        sets.count(ranks < num_singletons)[starts]
        < rule.prefix_lengths(sets.sizes[starts], True)
    ]
    prefix_positions = np.arange(rule.prefix_lengths(np.array(rule.tokens), True))
    entries = [[np.empty(0, np.int64)], [np.empty(0, np.int64)]]
    for batch_starts in (
        starts[batch_slice] for batch_slice in batch_slices(len(starts))
    ):
        lowest_ranks = sets.least(batch_starts, ranks, len(prefix_positions)).astype(
            np.int64
        )
        for other_has_repeats, chunks in enumerate(entries):
            in_prefix = (
                prefix_positions
                < rule.prefix_lengths(sets.sizes[batch_starts], other_has_repeats)[
                    :, None
                ]
            )
            chunks.append(
                (lowest_ranks << 32 | batch_starts[:, None])[
                    in_prefix & (lowest_ranks >= num_singletons)
                ]
            )
    return [np.divmod(np.sort(np.concatenate(chunks)), 1 << 32) for chunks in entries]


def _group_consecutive_starts(
    role: int, keys: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    run_starts, counts = get_run_extents(
        mark_run_starts(keys, starts - np.arange(len(starts)))
    )
    return np.stack(
        [np.full(len(run_starts), role), keys[run_starts], starts[run_starts], counts]
    )


def _filter_pairable_runs(runs: DataFrame) -> DataFrame:
    """Keep query runs with an earlier source and source runs with a later query, and add each key's `source_tiles` count."""
    runs = runs.filter(col("role") != REPEATS)
    is_source = col("role") == OFFERS
    key_stats = runs.groupBy("key").agg(
        F.min(when(is_source, col("doc_id"))).alias("first_offer"),
        F.max(when(~is_source, col("doc_id"))).alias("last_ask"),
        ceil(count_if(is_source) / RUNS_PER_TILE).alias("source_tiles"),
    )
    runs = join_totals(runs, key_stats.filter("first_offer < last_ask"), "key")
    runs = runs.filter(
        when(is_source, expr("doc_id < last_ask")).otherwise(
            expr("doc_id > first_offer")
        )
    )
    return runs.select(*RUN_FIELDS, "source_tiles")


def _attach_tokens(runs: DataFrame, blocks: DataFrame, rule: PassageRule) -> DataFrame:
    def append_tokens(block_runs: pa.Table, block: pa.Table) -> pa.Table:
        tokens = Texts.of(block["tokens"]).data.view(np.uint64)
        lengths = block_runs["count"].to_numpy() + rule.tokens - 1
        run_tokens = tokens[concat_ranges(block_runs["offset"].to_numpy(), lengths)]
        return block_runs.append_column(
            "tokens",
            Texts(run_tokens.view(np.uint8), sizes_to_offsets(lengths) * 8).to_arrow(),
        )

    cogrouped = runs.groupBy("block").cogroup(
        blocks.select(col("block").alias("id"), "tokens").groupBy("id")
    )
    return cogrouped.applyInArrow(
        append_tokens, f"{RUN_SCHEMA}, source_tiles long, tokens binary"
    ).drop("block", "offset")


def tiled_runs(
    query_runs: DataFrame, source_runs: DataFrame, tiles: range
) -> DataFrame:
    """Salt and replicate runs so that each query run is grouped with the given `tiles` of its key's source runs.

    A key's query runs are also split into tiles.
    """
    salt = xxhash64("doc_id", "position")
    query_tile_counts = query_runs.groupBy("key").agg(
        ceil(F.count("*") / RUNS_PER_TILE).alias("asking_tiles")
    )
    left = join_totals(query_runs, query_tile_counts, "key").withColumns(
        {
            "asking_tile": pmod(salt, "asking_tiles"),
            "source_tile": explode(
                sequence(lit(tiles.start), least(lit(tiles.stop), "source_tiles") - 1)
            ),
        }
    )
    right = source_runs.withColumn("source_tile", pmod(salt, "source_tiles"))
    right = join_totals(
        right.filter(col("source_tile").between(tiles.start, tiles.stop - 1)),
        query_tile_counts,
        "key",
    )
    right = right.withColumn(
        "asking_tile", explode(sequence(lit(0), col("asking_tiles") - 1))
    )
    return left.unionByName(right).withColumn(
        "tile", xxhash64("key", "asking_tile", "source_tile")
    )


def _search_buckets(runs: DataFrame, rule: PassageRule) -> DataFrame:
    bucket = pmod(
        "tile",
        lit(compute_bucket_count(runs.sparkSession, runs.count(), RUNS_PER_BUCKET)),
    )
    runs = runs.select(
        bucket.alias("bucket"), "tile", "role", *RUN_KEY_COLUMNS, "count", "tokens"
    )
    output_schema = f"{MATCH_SCHEMA}, key long, position long, settled boolean"
    return runs.groupBy("bucket").applyInArrow(
        lambda bucket_runs: _match_runs(bucket_runs, rule), output_schema
    )


def _match_runs(runs: pa.Table, rule: PassageRule) -> pa.Table:
    """Match query runs to source runs within each tile. A run is `settled` if all its subsequences have a source."""
    runs = runs.sort_by(
        [(name, "ascending") for name in ("tile", "doc_id", "role", "position")]
    )
    tile, role, key, doc_id, position, count = (
        runs[name].to_numpy() for name in ("tile", "role", *RUN_KEY_COLUMNS, "count")
    )
    packed = Texts.of(runs["tokens"])
    sets = SlidingSets(packed.data.view(np.uint64), rule.tokens)
    offset = packed.bounds[:-1] // 8
    run_idx = sizes_to_group_ids(count)
    starts = concat_ranges(offset, count)

    # Deduplicate candidate sources by class within each tile. A query can only match candidates that sort before it.
    queries = np.flatnonzero(role[run_idx] == ASKS)
    candidates = np.flatnonzero(role[run_idx] == OFFERS)
    class_keys = sets.keys[starts[candidates]] + tile[run_idx[candidates]].view(
        np.uint64
    )
    candidates = np.sort(candidates[np.unique(class_keys, return_index=True)[1]])
    lows = np.searchsorted(tile[run_idx[candidates]], tile[run_idx[queries]])
    highs = np.searchsorted(candidates, queries)
    sources = find_first_similar_sources(
        sets, starts[queries], starts[candidates], lows, highs, rule.similarity
    )

    queries = queries[sources >= 0]
    sources = candidates[sources[sources >= 0]]
    first, last = sets.shared_reach(starts[queries], starts[sources])
    group_starts = mark_run_starts(run_idx[queries], doc_id[run_idx[sources]])
    group_starts[1:] |= (first[1:] > last[:-1]) | (last[1:] < first[:-1])
    group_starts = np.flatnonzero(group_starts)
    query_run_idx = run_idx[queries[group_starts]]
    word_shift = position[query_run_idx] - offset[query_run_idx]
    return pa.table(
        {
            "doc_id": doc_id[query_run_idx],
            "first_word": np.minimum.reduceat(first, group_starts) + word_shift,
            "end_word": np.maximum.reduceat(last, group_starts)
            + word_shift
            + rule.shingle_words,
            "source_id": doc_id[run_idx[sources[group_starts]]],
            "key": key[query_run_idx],
            "position": position[query_run_idx],
            "settled": (np.bincount(run_idx[queries], minlength=len(count)) == count)[
                query_run_idx
            ],
        }
    )


def find_first_similar_sources(
    sets: SlidingSets,
    query_starts: np.ndarray,
    source_starts: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """For each query set, return the index of the first similar set in `source_starts[low:high]`, or -1 if there is none."""
    matches = np.full(len(query_starts), -1)
    lows = lows.copy()
    scan_size = INITIAL_SOURCES
    while len(pending := np.flatnonzero((matches < 0) & (lows < highs))):
        sizes = np.minimum(highs[pending] - lows[pending], scan_size)
        for chunk in slice_by_weight(sizes_to_offsets(sizes), PAIRS_PER_STEP):
            query_idx = np.repeat(pending[chunk], sizes[chunk])
            source_idx = concat_ranges(lows[pending[chunk]], sizes[chunk])
            similar_pairs = sets.similar(
                query_starts[query_idx], source_starts[source_idx], threshold
            )
            first_pairs = similar_pairs[mark_run_starts(query_idx[similar_pairs])]
            matches[query_idx[first_pairs]] = source_idx[first_pairs]
        lows[pending] += sizes
        scan_size *= 2
    return matches
