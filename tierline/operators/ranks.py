"""Compute exact ranks and quantiles without sorting a whole group in one task."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, isnotnull, when

from tierline.operators.frames import join_null_safe
from tierline.runtime import checkpoint_to_shared_dir

NUM_RANGES = 512


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top `k` rows per group, with the row number in `place`.

    Spark also applies the limit before the shuffle, so a group's task reads at most `k` rows per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def compute_distribution(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the cumulative frequency distribution of each group's non-null values.

    Each distinct value has its frequency (`copies`), the number of rows with a smaller value
    (`below`) and the group's row count (`total`). Distinct values are split into range buckets of
    roughly equal size, ranked within each bucket, then offset by the totals of preceding buckets.
    """
    non_null_df = df.filter(isnotnull(column)).select(*keys, col(column).cast("double"))
    counts_df = checkpoint_to_shared_dir(
        non_null_df.groupBy(*keys, column).agg(count("*").alias("copies"))
    )
    boundaries = counts_df.approxQuantile(
        column, [i / NUM_RANGES for i in range(1, NUM_RANGES)], 0.25 / NUM_RANGES
    )
    splits = sorted(
        {-math.inf, 0.0, math.inf, *(boundary + 0.0 for boundary in boundaries)}
    )
    bucketed_df = Bucketizer(
        splits=splits, inputCol=column, outputCol="_range", handleInvalid="keep"
    ).transform(counts_df)

    group_window = Window.partitionBy(*keys)
    offsets_df = (
        bucketed_df.groupBy(*keys, "_range")
        .agg(F.sum("copies").alias("_size"))
        .select(
            *keys,
            "_range",
            (F.sum("_size").over(group_window.orderBy("_range")) - col("_size")).alias(
                "_offset"
            ),
            F.sum("_size").over(group_window).alias("total"),
        )
    )
    bucket_window = Window.partitionBy(*keys, "_range").orderBy(column)
    rows_below = col("_offset") + F.sum("copies").over(bucket_window) - col("copies")
    return join_null_safe(bucketed_df, offsets_df, [*keys, "_range"]).select(
        *keys, column, "copies", rows_below.alias("below"), "total"
    )


def quantile(column: str, probability: float) -> Column:
    """Aggregate `compute_distribution` output to a quantile, interpolating between the two nearest values."""
    position = (col("total") - 1) * probability

    def get_value_at(index: Column) -> Column:
        contains_index = (col("below") <= index) & (
            index < col("below") + col("copies")
        )
        return F.max(when(contains_index, col(column)))

    low = get_value_at(floor(position))
    high = get_value_at(ceil(position))
    return low + (high - low) * F.max(position - floor(position))


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute one named quantile column per entry in `probabilities`, for each group with a non-null value."""
    quantile_columns = [
        quantile(column, probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return compute_distribution(df, keys, column).groupBy(*keys).agg(*quantile_columns)
