import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, lit

from tierline.llm import queries, whitening


def make_vectors_df(spark, vectors):
    return spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, vector array<long>"
    )


def assert_matches_reference_whitening(spark, data_dir, num_components: int) -> None:
    rows = pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    rows = [
        row
        for row in rows
        if all(c is not None and math.isfinite(c) for c in row["embedding"] or [None])
    ]
    x = np.array(
        [[math.floor(1024 * c) + 100_000 for c in row["embedding"]] for row in rows]
    )
    centred = x - x.mean(axis=0)
    eigenvalues, eigenvectors = (
        part[..., ::-1] for part in np.linalg.eigh(centred.T @ centred / len(x))
    )
    deviations = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)

    actual = queries.whitened_embeddings(spark, str(data_dir))
    assert [dtype for _, dtype in actual.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    actual, index_by_id = actual.collect(), {
        row["vec_id"]: index for index, row in enumerate(rows)
    }
    assert len(actual) == num_components * len(rows)
    assert all(
        (row.n, row.deviation) == (len(x), deviations[index_by_id[row.vec_id]])
        for row in actual
    )
    assert max(row.identity_error for row in actual) < 1e-9
    for component in range(num_components):
        component_rows = [row for row in actual if row.component == component + 1]
        values = np.array([row.whitened for row in component_rows])
        expected = (
            centred[[index_by_id[row.vec_id] for row in component_rows]]
            @ eigenvectors[:, component]
            / eigenvalues[component] ** 0.5
        )
        assert values == pytest.approx(expected * np.sign(values @ expected), abs=1e-8)
        assert [row.explained for row in component_rows] == pytest.approx(
            [eigenvalues[component] / eigenvalues.sum()] * len(component_rows)
        )


@pytest.mark.parametrize("rows, bits", [(1, 1), (63, 3), (64, 11), (130, 64), (5, 0)])
def test_bit_sliced_gram_matrix_is_exact(rows, bits):
    values = np.random.default_rng(rows).integers(0, 2**bits, (rows, 7), np.uint64)
    assert (
        whitening.bit_sliced_gram_matrix(values)
        == values.astype(object).T @ values.astype(object)
    ).all()


def test_moments_are_exact_beyond_64_bits_regardless_of_partitioning(spark):
    rng = np.random.default_rng(0)
    vectors = [
        *rng.integers(-(2**63), 2**63, (150, 4)).tolist(),
        [2**63 - 1] * 4,
        [-(2**63)] * 4,
        [7],
        [],
    ]
    padded = np.array(
        [[1, *vector, *[0] * (4 - len(vector))] for vector in vectors], object
    )
    for num_partitions in (1, 9):
        moments = whitening.compute_exact_moments(
            make_vectors_df(spark, [*vectors, None, [1, None]]).repartition(
                num_partitions
            )
        )
        assert (moments == padded.T @ padded).all()


def test_large_offset_causes_no_precision_loss(spark):
    base_vectors = np.random.default_rng(1).integers(-9, 9, (200, 5)) * [1, 2, 3, 4, 5]
    results = []
    for offset in (0, 2**62):
        vectors_df = make_vectors_df(spark, (base_vectors + offset).tolist())
        model = whitening.fit(vectors_df)
        vector_col = col("vector")
        results.append(
            vectors_df.select(
                model.whitened(vector_col), model.deviation(vector_col)
            ).collect()
        )
    assert results[0] == results[1]
    assert np.cov(
        [row[0] for row in results[1]], rowvar=False, bias=True
    ) == pytest.approx(np.eye(5), abs=1e-12)


def test_sample_matches_reference_whitening(spark, sample_root):
    assert_matches_reference_whitening(spark, sample_root / "sf0.01", 8)


def test_skips_invalid_embeddings_and_drops_zero_variance_components(spark, tmp_path):
    rows = [
        (n, [a, b, a, 0.25])
        for n, (a, b) in enumerate(
            np.random.default_rng(2).normal(size=(30, 2)).tolist()
        )
    ]
    rows += [
        rows[0],
        (None, [1.0, 1.0, 1.0, 0.25]),
        (50, None),
        (51, [None] * 4),
        (52, [math.nan] * 4),
    ]
    embeddings_df = spark.createDataFrame(
        [*rows, (53, [0.0, math.inf, 0.0, 0.0])], "vec_id long, embedding array<float>"
    )
    conflicting_columns = {
        name: lit("mine") for name in ("vector", "whitened", "index", "n")
    }
    embeddings_df.withColumns(conflicting_columns).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert_matches_reference_whitening(spark, tmp_path, 2)


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 1.0])] * 3, [(1, [])]])
def test_zero_variance_input_yields_no_components(spark, tmp_path, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_handles_tied_variances_null_vectors_and_deviation_overflow(spark):
    vectors_df = make_vectors_df(
        spark, [[2**40, 0], [-(2**40), 0], [0, 2**40], [0, -(2**40)], None, [None, 1]]
    )
    model = whitening.fit(vectors_df)
    vector_col = col("vector")
    result_df = vectors_df.select(
        model.whitened(vector_col).alias("whitened"),
        model.deviation(vector_col).alias("deviation"),
    )
    assert model.explained == [0.5, 0.5] and whitening.identity_error(result_df) < 1e-12
    assert [(row.whitened is None, row.deviation) for row in result_df.collect()] == [
        (n > 3, None) for n in range(6)
    ]
    assert (
        whitening.identity_error(
            spark.range(2).select(array(col("id") * 4.0).alias("whitened"))
        )
        == 3
    )
