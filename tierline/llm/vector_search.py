"""Exact top-k inner product search with a vector-approximation file (VA-file; Weber, Schek and Blott, 1998).

Each dimension is quantized into cells, and a vector is approximated by the cells it falls in. A cell's
corners bound the score of any vector inside it. A search scans the approximations, then reads exact
vectors in descending order of upper bound, and stops once no bound can beat the kth score. With
distance defined as the negative score, this is ascending order of the lower bounds on distance.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    forall,
    format_string,
    isnotnull,
    lit,
    pmod,
    raise_error,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tierline.llm.arrays import Texts, to_padded_matrix, concat_ranges
from tierline.llm.corpus import deduplicate_by_id, get_shuffle_partitions, materialize
from tierline.operators.ranks import top_k_per_group

COMPONENTS_PER_BLOCK = 1 << 20
BOUNDS_PER_BATCH = 1 << 21
MIN_BLOCK_ROWS = 1_000

VA_FILE_SCHEMA = "block long, width int, vec_ids array<long>, marks binary, cells binary, copies binary, exact binary"

# Scores outside the int64 range are clipped, and `overflow` holds the sign of the excess.
MATCH_FIELDS = ("query_id", "vec_id", "score", "overflow", "vectors_read")
MATCH_SCHEMA = ", ".join(f"{name} long" for name in MATCH_FIELDS)
INT64_INFO = np.iinfo(np.int64)


def is_finite(embedding: str | Column) -> Column:
    """Check whether every component is finite. Null if the vector is null or contains a null."""
    return forall(embedding, lambda x: F.abs(x.cast("double")) < math.inf)


def to_fixed_point(embedding: str | Column, scale: int = 256) -> Column:
    """Convert each component `x` to `floor(scale * x)`. Null if the vector or a component is null or not finite.

    Raises an error if a finite component overflows int64, since dropping its vector would give incorrect results.
    """

    def scale_component(x: Column) -> Column:
        value = x.cast("double") * scale
        overflow_error = raise_error(
            concat(lit("Too large for 64-bit fixed point: "), x.cast("string"))
        )
        return when(
            (value >= -(2.0**63)) & (value < 2.0**63), floor(value)
        ).otherwise(overflow_error)

    return when(is_finite(embedding), transform(embedding, scale_component))


def build_va_file(
    vectors: DataFrame, bits: int = 5, block_rows: int | None = None
) -> DataFrame:
    """Index `vectors` (`vec_id`, integer `vector`) in blocks, each with its own grid of `2^bits` cells per dimension.

    Vectors that are null or contain a null are dropped, and shorter vectors are zero-padded. Rows are
    deduplicated with `deduplicate_by_id`, other columns are ignored, and empty input gives an empty index.
    """
    if not 1 <= bits <= 8:
        raise ValueError("bits must be between 1 and 8")
    valid_vectors = _filter_valid_vectors(vectors)
    num_vectors, width = valid_vectors.agg(count("*"), F.max(size("vector"))).first()
    rows_per_partition = max(
        num_vectors // get_shuffle_partitions(vectors.sparkSession), MIN_BLOCK_ROWS
    )
    num_blocks = (
        num_vectors // (block_rows or min(rows_per_partition, _rows_per_block(width)))
        + 1
    )
    bucketed = valid_vectors.withColumn(
        "block", pmod(xxhash64("vec_id"), lit(num_blocks))
    )
    return materialize(
        bucketed.groupBy("block").applyInArrow(
            lambda rows: _quantize_block(rows, bits), VA_FILE_SCHEMA
        )
    )


def search_top_k(
    index: DataFrame, queries: DataFrame, k: int = 5, block_rows: int | None = None
) -> DataFrame:
    """Find each query's `k` highest inner products in an index from `build_va_file`, or all if there are fewer.

    `queries` has `vec_id` and `vector`, under the same rules as the indexed vectors, and a query never
    matches its own id. Returns `query_id`, `rank` (1-based), `vec_id` and `score`, with ties broken by
    the smaller id. Each pair of query block and index block is searched independently and emits at most
    `k` rows per query, regardless of ties. Scores are exact at any vector magnitude; an error is raised
    only if a returned score overflows int64. The result is empty if there are no queries or no vectors.
    """
    if k < 1:
        raise ValueError("k must be positive")
    valid_score = when(col("overflow") == 0, col("score"))
    overflow_error = raise_error(
        format_string(
            "The score of %d and %d doesn't fit 64 bits", "query_id", "vec_id"
        )
    )
    order = [desc("overflow"), desc("score"), asc("vec_id")]
    return top_k_per_group(
        search_blocks(index, queries, k, block_rows), ["query_id"], order, k
    ).select(
        "query_id",
        col("place").alias("rank"),
        "vec_id",
        coalesce(valid_score, overflow_error).alias("score"),
    )


def search_blocks(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int | None = None
) -> DataFrame:
    """Return each query's top `k` matches per index block. `vectors_read` counts the exact vectors scored."""
    valid_queries = _filter_valid_vectors(queries)
    num_queries, width = valid_queries.agg(count("*"), F.max(size("vector"))).first()
    num_query_blocks = num_queries // (block_rows or _rows_per_block(width)) + 1
    last_block = index.agg(F.max("block")).first()[0] or 0
    replicated_queries = valid_queries.withColumns(
        {
            "query_block": pmod(xxhash64("vec_id"), lit(num_query_blocks)),
            "block": explode(sequence(lit(0), lit(last_block).cast("long"))),
        }
    )
    replicated_index = index.withColumn(
        "query_block", explode(sequence(lit(0), lit(num_query_blocks - 1).cast("long")))
    )
    block_pairs = replicated_queries.groupBy("query_block", "block").cogroup(
        replicated_index.groupBy("query_block", "block")
    )
    return block_pairs.applyInArrow(
        lambda query_block, index_block: _search_block(query_block, index_block, k),
        MATCH_SCHEMA,
    )


def _rows_per_block(width: int | None) -> int:
    return COMPONENTS_PER_BLOCK // (width or 1) + 1


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    deduplicated = deduplicate_by_id(
        vectors.select(col("vec_id").cast("long"), col("vector").cast("array<long>")),
        "vec_id",
        "vector",
    )
    return deduplicated.filter(forall("vector", isnotnull))


def _quantize_block(rows: pa.Table, bits: int) -> pa.Table:
    """Quantize each dimension into cells split at its quantiles.

    `marks` holds each cell's minimum and maximum value, and `copies` holds the number of identical vectors
    preceding each one. Ties are broken by the smaller id, so a search never needs more than `k + 1` duplicates.
    """
    rows = rows.sort_by("vec_id")
    width = max(
        int(rows["vector"].combine_chunks().value_lengths().to_numpy().max()), 1
    )
    vectors = to_padded_matrix(rows["vector"].combine_chunks(), width)
    num_cells = 1 << bits
    cells = np.empty(vectors.shape, np.uint8)
    cell_bounds = np.zeros((2, width, num_cells), np.int64)
    for dimension, values in enumerate(vectors.T):
        sorted_values = np.sort(values)
        quantiles = sorted_values[np.arange(num_cells) * len(values) // num_cells]
        cells[:, dimension] = np.searchsorted(quantiles, values, "right") - 1
        cell_bounds[:, dimension] = (
            quantiles,
            sorted_values[
                np.append(np.searchsorted(sorted_values, quantiles[1:]), len(values))
                - 1
            ],
        )
    _, group_ids, group_sizes = np.unique(
        vectors, axis=0, return_inverse=True, return_counts=True
    )
    duplicate_ranks = np.empty(len(vectors), np.int32)
    duplicate_ranks[np.argsort(group_ids.ravel(), kind="stable")] = concat_ranges(
        np.zeros_like(group_sizes), group_sizes
    )
    blobs = {
        name: [array.tobytes()]
        for name, array in dict(
            marks=cell_bounds, cells=cells, copies=duplicate_ranks, exact=vectors
        ).items()
    }
    ids = pa.array([rows["vec_id"].to_numpy()], pa.list_(pa.int64()))
    return pa.table(
        {
            "block": rows["block"][:1],
            "width": pa.array([width], pa.int32()),
            "vec_ids": ids,
            **blobs,
        }
    )


def _search_block(queries: pa.Table, block: pa.Table, k: int) -> pa.Table:
    matches = [np.empty((len(MATCH_FIELDS), 0), np.int64)]
    if len(queries) and len(block):
        width = block["width"][0].as_py()
        ids = block["vec_ids"].combine_chunks().flatten().to_numpy()
        cell_bounds = Texts.of(block["marks"]).data.view(np.int64).reshape(2, width, -1)
        cells = Texts.of(block["cells"]).data.reshape(-1, width)
        vectors = Texts.of(block["exact"]).data.view(np.int64).reshape(-1, width)
        is_excess_duplicate = Texts.of(block["copies"]).data.view(np.int32) > k
        corners = np.hstack(cell_bounds[:, np.arange(width), cells]).astype(np.float64)
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = to_padded_matrix(queries["vector"].combine_chunks(), width)
        may_overflow = (
            np.abs(query_vectors.astype(np.float64))
            @ np.abs(cell_bounds.astype(np.float64)).max(axis=(0, 2))
            > 2.0**62
        )
        for batch in np.array_split(
            np.arange(len(query_vectors)),
            math.ceil(len(query_vectors) * len(ids) / BOUNDS_PER_BATCH),
        ):
            for query_idx, upper_bounds in zip(
                batch, _score_upper_bounds(query_vectors[batch], corners)
            ):
                upper_bounds[is_excess_duplicate | (ids == query_ids[query_idx])] = (
                    -np.inf
                )
                query_vector = query_vectors[query_idx].astype(
                    object if may_overflow[query_idx] else np.int64
                )
                top_rows, scores, vectors_read = _refine_candidates(
                    query_vector, upper_bounds, vectors, k
                )
                clipped = np.clip(scores, INT64_INFO.min, INT64_INFO.max)
                columns = (
                    query_ids[query_idx],
                    ids[top_rows],
                    clipped,
                    np.sign(scores - clipped),
                    vectors_read,
                )
                matches.append(np.stack(np.broadcast_arrays(*columns)).astype(np.int64))
    return pa.table(list(np.hstack(matches)), MATCH_FIELDS)


def _score_upper_bounds(queries: np.ndarray, corners: np.ndarray) -> np.ndarray:
    """Compute an upper bound on each query's score in each vector's cell, allowing for rounding of very large values."""
    split_by_sign = np.hstack([np.minimum(queries, 0), np.maximum(queries, 0)]).astype(
        np.float64
    )
    rounding_error = (
        np.abs(split_by_sign)
        @ np.abs(corners).max(axis=0)
        * corners.shape[1]
        * np.finfo(np.float64).eps
    )
    return (
        split_by_sign @ corners.T
        + np.where(rounding_error < 1, 0, rounding_error)[:, None]
    )


def _refine_candidates(
    query: np.ndarray, upper_bounds: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Score exact vectors by descending upper bound, doubling the batch size each round. Rows must be sorted by id."""
    candidates = np.flatnonzero(upper_bounds > -np.inf)
    batch_size = 2 * k
    vectors_read = 0
    top_rows = scores = np.empty(0, np.int64)
    while len(candidates):
        order = np.argpartition(
            -upper_bounds[candidates], min(batch_size, len(candidates)) - 1
        )
        batch = candidates[order[:batch_size]]
        candidates = candidates[order[batch_size:]]
        top_rows = np.append(top_rows, batch)
        scores = np.append(scores, vectors[batch] @ query)
        top_k = np.lexsort((top_rows, -scores))[:k]
        top_rows = top_rows[top_k]
        scores = scores[top_k]
        vectors_read = vectors_read + len(batch)
        batch_size = 2 * batch_size
        candidate_bounds = upper_bounds[candidates]
        candidates = candidates[
            (candidate_bounds > scores[-1])
            | ((candidate_bounds == scores[-1]) & (candidates < top_rows[-1]))
        ]
    return top_rows, scores, vectors_read
