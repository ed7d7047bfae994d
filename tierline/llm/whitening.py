"""PCA whitening of integer embeddings using an exact, bit-sliced scatter matrix.

Within a block of rows, each dimension is shifted to a minimum of zero and split into bit planes, which are
packed 64 rows per word. The cross-product of two dimensions is the sum of 2^(a + b) times the number of
rows in which plane `a` of one and plane `b` of the other are both set, computed with an AND and a popcount.
Sums are accumulated and centred as integers, so large offsets cause no catastrophic cancellation and the
result is independent of partitioning. Only the eigendecomposition uses floating point.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    forall,
    isnotnull,
    lit,
    size,
    try_add,
    try_multiply,
    when,
    zip_with,
)

from tierline.llm.arrays import to_padded_matrix
from tierline.llm.corpus import prevent_reevaluation

# Bounds memory per block: the bit planes use at most 64 bits per entry.
ENTRIES_PER_BLOCK = 1 << 20
WORDS_PER_BATCH = 1 << 16

# Sums can overflow every Spark numeric type, so they are shuffled as digits of this many bits.
DIGIT_BITS = 60


@dataclass(frozen=True)
class WhiteningModel:
    """Result of `fit` on `n` vectors: exact `sums` and unit-norm `components`, sorted by descending `variances`."""

    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [variance / self.total_variance for variance in self.variances.tolist()]

    def whitened(self, vector: Column) -> Column:
        """Centre a vector and project it onto the components, scaled to unit variance.

        Returns null if the vector is null or contains a null.
        """
        # Subtract the integer part of the mean in integer arithmetic, so large offsets lose no precision.
        mean_floor = np.array([total // self.n for total in self.sums], np.int64)
        mean_fraction = np.array([total % self.n / self.n for total in self.sums])
        projection = self.components.T / np.sqrt(self.variances)

        def project(vectors: pa.Array) -> pa.Array:
            rows = to_padded_matrix(vectors, len(mean_floor))
            abs_diff = (
                (np.maximum(rows, mean_floor) - np.minimum(rows, mean_floor))
                .view(np.uint64)
                .astype(np.float64)
            )
            values = (
                np.where(rows < mean_floor, -abs_diff, abs_diff) - mean_fraction
            ) @ projection
            return pa.ListArray.from_arrays(
                np.arange(len(rows) + 1, dtype=np.int32) * values.shape[1],
                values.ravel(),
            )

        return when(
            is_complete(vector),
            prevent_reevaluation(arrow_udf(project, "array<double>"))(
                _vector_or_empty(vector)
            ),
        )

    def deviation(self, vector: Column) -> Column:
        """Return the exact squared distance from the mean, multiplied by n squared.

        Returns null if the vector is null or contains a null, or on 64-bit overflow.
        """

        def compute_scaled_diff(element: Column, total: Column) -> Column:
            scaled = coalesce(element, lit(0)).cast("decimal(19,0)") * lit(self.n).cast(
                "decimal(17,0)"
            )
            return (scaled - coalesce(total, lit(0))).try_cast("long")

        sums = lit([str(total) for total in self.sums]).cast("array<decimal(37,0)>")
        diffs = zip_with(when(is_complete(vector), vector), sums, compute_scaled_diff)
        return aggregate(
            diffs,
            lit(0).cast("long"),
            lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
        )


def is_complete(vector: Column) -> Column:
    return coalesce(forall(vector, isnotnull), lit(False))


def fit(
    df: DataFrame, n_components: int | None = None, column: str = "vector"
) -> WhiteningModel:
    """Fit the top `n_components` principal components (all by default) of an integer vector column.

    Uses the population covariance (divisor n). Vectors that are null or contain a null are skipped, duplicates
    are counted, and shorter vectors are zero-padded. Zero-variance directions can't be scaled to unit variance
    and are dropped, so empty input or identical vectors yield no components. Each component's largest-magnitude
    entry is positive; for equal variances, the orthogonal basis is arbitrary. Other columns are ignored.

    Only the scatter matrix is collected to the driver, and its size depends only on the vector dimension.
    """
    moments = compute_exact_moments(df, column)
    n, sums = moments[0, 0], moments[0, 1:]
    centred = n * moments[1:, 1:] - np.outer(sums, sums)
    variances, eigenvectors = np.linalg.eigh(
        (centred / max(n * n, 1)).astype(np.float64)
    )
    tolerance = len(variances) * np.finfo(np.float64).eps * variances.max(initial=0)
    indices = np.flatnonzero(variances > tolerance)[::-1][:n_components]
    components = np.array(
        [
            axis * np.sign(axis[np.abs(axis).argmax()])
            for axis in eigenvectors.T[indices]
        ]
    )
    total_variance = centred.trace() / max(n * n, 1)
    return WhiteningModel(
        n,
        tuple(sums),
        components.reshape(len(indices), len(sums)),
        variances[indices],
        total_variance,
    )


def compute_exact_moments(df: DataFrame, column: str = "vector") -> np.ndarray:
    """Sum the outer products of the vectors, each with a 1 prepended, as Python integers.

    The first row therefore holds the vector count and the per-dimension sums.
    """
    vector = F.col(column).cast("array<long>")
    valid_vectors = df.select(vector.alias("vector")).filter(
        is_complete(F.col("vector"))
    )
    digits = valid_vectors.mapInArrow(
        _accumulate_moments, "i int, j int, place int, digit long"
    )
    totals = (
        digits.groupBy("i", "j", "place")
        .agg(F.sum(F.col("digit").cast("decimal(28,0)")).cast("string"))
        .toArrow()
    )
    i, j, positions, digit_sums = (values.to_pylist() for values in totals.columns)
    moments = np.zeros((max(j, default=0) + 1,) * 2, object)
    for row, col, position, digit_sum in zip(i, j, positions, digit_sums):
        moments[row, col] += int(digit_sum) << DIGIT_BITS * position
    return moments + np.triu(moments, 1).T


def identity_error(df: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute difference between a column's covariance matrix and the identity.

    Returns 0 if there are no rows or no components.
    """

    def compute_partial_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values = np.insert(
                batch[0].flatten().to_numpy().reshape(len(batch), -1), 0, 1.0, axis=1
            )
            yield pa.record_batch(
                {
                    "entry": np.arange(values.shape[1] ** 2),
                    "total": (values.T @ values).ravel(),
                }
            )

    partial = (
        df.select(column)
        .filter(size(column) > 0)
        .mapInArrow(compute_partial_moments, "entry long, total double")
    )
    totals = (
        partial.groupBy("entry")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("entry")["total"]
        .to_numpy()
    )
    if not len(totals):
        return 0.0
    means = totals.reshape(round(len(totals) ** 0.5), -1) / totals[0]
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def bit_sliced_gram_matrix(values: np.ndarray) -> np.ndarray:
    """Compute `values.T @ values` exactly for a uint64 matrix, using AND and popcount on its bit planes."""
    n_rows, width = values.shape
    columns = np.pad(values.T, ((0, 0), (0, -n_rows % 64)))
    planes = [
        np.ascontiguousarray(
            np.packbits((columns >> np.uint64(bit) & 1).astype(bool), axis=1)
        ).view(np.uint64)
        for bit in range(int(values.max(initial=0)).bit_length())
    ]
    gram = np.zeros((width, width), object)
    for power in range(2 * len(planes) - 1):
        total_counts = np.zeros((width, width), np.int64)
        for low_bit in range(max(power - len(planes) + 1, 0), power // 2 + 1):
            counts = _and_popcount(planes[low_bit], planes[power - low_bit])
            total_counts += counts if 2 * low_bit == power else counts + counts.T
        gram += total_counts.astype(object) << power
    return gram


def _and_popcount(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the rows set in both bit planes, for each pair of a `left` and a `right` dimension."""
    parts = np.array_split(
        left, min(left.size * len(right) // WORDS_PER_BATCH + 1, len(left))
    )
    return np.vstack(
        [
            np.bitwise_count(part[:, None] & right).sum(axis=2, dtype=np.int64)
            for part in parts
        ]
    )


def _compute_block_moments(rows: np.ndarray) -> np.ndarray:
    """Compute the moments of rows with a leading 1. The shift to unsigned values is undone in integer arithmetic."""
    offsets = np.append(0, rows[:, 1:].min(axis=0))
    shifted_gram = bit_sliced_gram_matrix((rows - offsets).view(np.uint64))
    offsets = offsets.astype(object)
    cross_terms = np.outer(offsets, shifted_gram[0])
    return (
        shifted_gram
        + cross_terms
        + cross_terms.T
        + len(rows) * np.outer(offsets, offsets)
    )


def _accumulate_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Accumulate the moments of all blocks in a partition, then emit the upper triangle once."""
    moments = np.zeros((1, 1), object)
    for batch in filter(len, batches):
        width = max(int(batch[0].value_lengths().to_numpy().max()) + 1, len(moments))
        moments, previous = np.zeros((width, width), object), moments
        moments[: len(previous), : len(previous)] = previous
        block_rows = max(ENTRIES_PER_BLOCK // width, 64)
        for start in range(0, len(batch), block_rows):
            block = to_padded_matrix(batch[0][start : start + block_rows], width - 1)
            moments += _compute_block_moments(np.insert(block, 0, 1, axis=1))
    i, j = (index.astype(np.int32) for index in np.triu_indices(len(moments)))
    signs = np.sign(moments[i, j])
    remaining = np.abs(moments[i, j])
    position = np.int32(0)
    while not position or remaining.any():
        digit = (signs * (remaining % (1 << DIGIT_BITS))).astype(np.int64)
        yield pa.record_batch(
            {"i": i, "j": j, "place": np.full(len(i), position), "digit": digit}
        )
        remaining = remaining >> DIGIT_BITS
        position = position + 1


def _vector_or_empty(vector: Column) -> Column:
    return when(is_complete(vector), vector).otherwise(array()).cast("array<long>")
