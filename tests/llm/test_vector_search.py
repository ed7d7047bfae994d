import numpy as np
import pytest
from pyspark.sql.functions import array, avg, col, lit

from tierline.llm import vector_search


def make_vectors_df(spark, vectors):
    return spark.createDataFrame(
        list(vectors.items()) if isinstance(vectors, dict) else vectors,
        "vec_id long, vector array<long>",
    )


def brute_force_knn(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), neighbor_id)
            for neighbor_id, vector in vectors.items()
            if neighbor_id != query_id
        ]
        rows += [
            (query_id, rank, neighbor_id, -score)
            for rank, (score, neighbor_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(rows)


@pytest.mark.parametrize(
    "bits, spread, block_rows",
    [(5, 200, None), (1, 200, 17), (3, 2, 40), (4, 10**8, None)],
)
def test_results_match_brute_force(spark, bits, spread, block_rows):
    matrix = np.random.default_rng(bits).integers(-spread, spread, (300, 8))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist())) | {
        300: [],
        310: [5],
        320: [1] * 12,
        330: [0] * 8,
    }
    index = vector_search.build_va_file(
        make_vectors_df(spark, vectors), bits, block_rows
    )
    result_df = vector_search.search_top_k(
        index, make_vectors_df(spark, vectors).filter("vec_id % 10 = 0"), 5, block_rows
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_knn(
        vectors, range(0, 340, 10), 5
    )


def test_bounds_prune_most_exact_vector_reads_despite_duplicates(spark):
    matrix = np.random.default_rng(0).normal(0, 30, (1_500, 16)).astype(int)
    matrix[::3] = matrix[0]
    vectors_df = make_vectors_df(spark, dict(enumerate(matrix.tolist())))
    index = vector_search.build_va_file(vectors_df, block_rows=2_000)
    assert (
        vector_search.search_blocks(index, vectors_df.filter("vec_id % 50 = 0"), 5)
        .agg(avg("vectors_read"))
        .first()[0]
        < 150
    )


def test_skips_invalid_vectors_and_returns_fewer_than_k_when_candidates_run_out(spark):
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (None, [9.0, 9.0]),
        (2, None),
        (3, [None, 1.0]),
    ]
    rows += [(4, [float("nan"), 1.0]), (5, [float("-inf"), 1.0])]
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors_df = embeddings_df.withColumns(
        {"vector": vector_search.to_fixed_point("embedding"), "block": lit("mine")}
    )
    result_df = vector_search.search_top_k(
        vector_search.build_va_file(vectors_df), vectors_df
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 1, 128 * 256 - 256),
        (1, 1, 0, 128 * 256 - 256),
    ]


def test_large_magnitude_vectors_are_scored_exactly(spark):
    vectors = {
        0: [256, 0],
        1: [2_560_000_000, 0],
        2: [3, 1],
        3: [-(2**62), 2**62],
        4: [2**40, 2**40 + 1],
        5: [1, 1],
    }
    result_df = vector_search.search_top_k(
        vector_search.build_va_file(make_vectors_df(spark, vectors)),
        make_vectors_df(spark, vectors).filter("vec_id IN (0, 3, 5)"),
        2,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_knn(
        vectors, [0, 3, 5], 2
    )


def test_int64_overflow_raises_instead_of_dropping_rows(spark):
    overflow_df = make_vectors_df(spark, {0: [2**40], 1: [2**40], 2: [1]})
    with pytest.raises(Exception, match="score of 0 and 1"):
        vector_search.search_top_k(
            vector_search.build_va_file(overflow_df), overflow_df.filter("vec_id = 0")
        ).collect()
    with pytest.raises(Exception, match="Too large for 64-bit"):
        spark.range(1).select(
            vector_search.to_fixed_point(array(col("id") + 3e38))
        ).collect()


def test_empty_index_or_queries_return_no_rows(spark):
    vectors_df = make_vectors_df(spark, {1: [1], 2: [2]})
    empty_df = make_vectors_df(spark, {})
    assert (
        vector_search.search_top_k(
            vector_search.build_va_file(empty_df), vectors_df
        ).count()
        == 0
    )
    assert (
        vector_search.search_top_k(
            vector_search.build_va_file(vectors_df), empty_df
        ).count()
        == 0
    )
