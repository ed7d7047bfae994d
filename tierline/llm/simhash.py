"""Near-duplicate detection using SimHash fingerprints, a trie self-join and connected components."""

import math
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    xxhash64,
)

from tierline.llm.arrays import (
    Texts,
    Words,
    sizes_to_group_ids,
    concat_ranges,
    mark_run_starts,
)
from tierline.llm.corpus import (
    compute_bucket_count,
    select_id_and_bytes,
    join_with_prefilter,
    deduplicate_by_id,
    materialize,
)
from tierline.llm.hamming_trie import label_connected_components
from tierline.operators.frames import join_totals
from tierline.operators.graphs import connected_components
from tierline.runtime import staging_folder

SEED = 42
BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)

# The target size determines the block count. More blocks give smaller tries but replicate each fingerprint more.
TARGET_TRIE_SIZE = 512
MAX_TRIE_SIZE = 50_000
FINGERPRINTS_PER_BUCKET = 500_000


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a non-null binary text column as a signed integer.

    The text is split on ASCII whitespace and A-Z is lowercased. Every shingle of `shingle_words`
    words, including duplicates, is joined with spaces and hashed with XXH64. A bit is set if more than
    half the hashes have it set. A shorter text forms a single shingle; a text with no words hashes to zero.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprints(Words.of(chunk), shingle_words)
            for _, chunk in Texts.of(texts).slices()
        ]
        return pa.array(np.concatenate([np.empty(0, np.int64), *fingerprints]))

    return arrow_udf(hash_batch, "long")(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_trie_size: int = MAX_TRIE_SIZE,
) -> DataFrame:
    """Return the `fingerprint` (16 hex digits) and near-duplicate `component_id` of each `doc_id`.

    Two documents are connected if the Hamming distance between their fingerprints is at most
    `max_distance`. Each connected component is identified by its minimum id, and documents with the
    same fingerprint share a single graph node. Null and blank texts have fingerprint zero and are
    matched like any other. Ids are deduplicated with `deduplicate_by_id`, and other columns are ignored.
    Texts are never truncated, and empty input returns no rows.
    """
    if shingle_words < 1 or not 0 <= max_distance < 32:
        raise ValueError(
            "A shingle needs a word, and max_distance must be between 0 and 31"
        )
    texts = select_id_and_bytes(deduplicate_by_id(docs))
    fingerprints = materialize(
        texts.select("doc_id", simhash(col("text"), shingle_words).alias("bits"))
    )
    nodes = materialize(fingerprints.groupBy("bits").agg(F.min("doc_id").alias("node")))
    with staging_folder(docs.sparkSession, "simhash") as staging_dir:
        components = connected_components(
            find_spanning_edges(nodes, max_distance, max_trie_size, staging_dir)
        )
    groups = nodes.join(components, "node", "left").select(
        "bits", coalesce("component", "node").alias("component_id")
    )
    fingerprint_hex = lower(lpad(F.hex("bits"), 16, "0"))
    return join_totals(fingerprints, groups, "bits").select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, preserving all columns."""
    docs = deduplicate_by_id(docs)
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_ids = materialize(
        groups.filter(col("doc_id") != col("component_id")).select("doc_id")
    )
    return join_with_prefilter(docs, duplicate_ids, "left_anti")


def find_spanning_edges(
    nodes: DataFrame, max_distance: int, max_trie_size: int, staging_dir: str
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connectivity as all node pairs whose `bits` are within `max_distance`.

    Two such fingerprints differ in at most `max_distance` bit blocks. For each combination of
    matching blocks, the fingerprints that agree on them form a trie that one task can self-join.
    Each task returns a spanning forest because the number of pairs can be quadratic.
    A trie with more than `max_trie_size` leaves is split into shards, and each pair of shards is joined once.
    """
    num_nodes = nodes.count()
    masks = build_blocking_masks(num_nodes, max_distance)
    signed_masks = array(
        *(lit(mask - (mask >> 63 << 64)).cast("long") for mask in masks)
    )
    replicas = nodes.select("node", "bits", explode(signed_masks).alias("mask"))
    replicas = replicas.select(
        "node",
        "bits",
        xxhash64("mask", col("bits").bitwiseAND(col("mask"))).alias("trie"),
    )

    oversized = replicas.groupBy("trie").count().filter(col("count") > max_trie_size)
    shard_counts = materialize(
        oversized.select("trie", ceil(2 * col("count") / max_trie_size).alias("parts")),
        f"{staging_dir}/large",
    )
    num_shards = coalesce("parts", lit(1))
    sharded = replicas.join(shard_counts, "trie", "left").select(
        "*",
        pmod(xxhash64("bits"), num_shards).alias("own"),
        explode(sequence(lit(0), num_shards - 1)).alias("other"),
    )
    sharded = sharded.filter((num_shards == 1) | (col("own") != col("other")))
    trie_key = xxhash64("trie", least("own", "other"), greatest("own", "other"))
    bucket = pmod(
        trie_key,
        lit(
            compute_bucket_count(
                nodes.sparkSession, num_nodes * len(masks), FINGERPRINTS_PER_BUCKET
            )
        ),
    )
    buckets = sharded.select(
        "node", "bits", trie_key.alias("trie"), bucket.alias("bucket")
    ).groupBy("bucket")
    return buckets.applyInArrow(
        lambda table: _build_spanning_forest(table, max_distance), "a long, b long"
    )


def build_blocking_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that any two values within Hamming distance `max_distance` match under at least one."""
    min_key_bits = math.log2(max(num_fingerprints / TARGET_TRIE_SIZE, 1))
    num_blocks = max_distance + 1
    while (
        64 * (num_blocks - max_distance) / num_blocks < min_key_bits and num_blocks < 64
    ):
        num_blocks += 1
    block_bounds = [64 * block // num_blocks for block in range(num_blocks + 1)]
    block_masks = [
        (1 << high) - (1 << low) for low, high in zip(block_bounds, block_bounds[1:])
    ]
    return [
        sum(combination)
        for combination in combinations(block_masks, num_blocks - max_distance)
    ]


def _build_spanning_forest(table: pa.Table, max_distance: int) -> pa.Table:
    trie_keys, bits, node_ids = (
        table[name].to_numpy() for name in ("trie", "bits", "node")
    )
    bits = bits.view(np.uint64)
    order = np.lexsort((bits, trie_keys))
    order = order[mark_run_starts(trie_keys[order], bits[order])]
    labels = label_connected_components(
        bits[order], mark_run_starts(trie_keys[order]), max_distance
    )
    node_ids = node_ids[order]
    min_node_ids = node_ids.copy()
    np.minimum.at(min_node_ids, labels, node_ids)
    is_non_root = min_node_ids[labels] != node_ids
    return pa.table(
        {"a": node_ids[is_non_root], "b": min_node_ids[labels][is_non_root]}
    )


def _compute_fingerprints(words: Words, shingle_words: int) -> np.ndarray:
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    rows = sizes_to_group_ids(shingle_counts)
    shingle_starts = concat_ranges(words.bounds[:-1], shingle_counts)
    shingle_ends = np.minimum(shingle_starts + shingle_words, words.bounds[1:][rows])
    spans = map(
        slice,
        words.marks[shingle_starts].tolist(),
        (words.marks[shingle_ends] - 1).tolist(),
    )
    digests = map(
        xxhash.xxh64_intdigest,
        map(words.joined.tobytes().__getitem__, spans),
        repeat(SEED),
    )
    hash_bytes = (
        np.fromiter(digests, "<u8", len(shingle_starts)).view(np.uint8).reshape(-1, 8)
    )

    bit_counts = [
        np.bincount(
            256 * rows + hash_bytes[:, byte], minlength=256 * len(word_counts)
        ).reshape(-1, 256)
        @ BITS_OF_BYTE
        for byte in range(8)
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
