"""Split skewed keys into ordered chunks, so that no window partition holds all rows of a skewed key.

Chunk boundaries are sampled from the data, so they work for any distribution, even a user whose
events all share one timestamp. Unlike `repartitionByRange` boundaries, they are literals in the
query plan, so they are consistent across plan branches and task retries.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    from_json,
    get,
    inline,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from tierline.functions.json_text import JSON_TIMESTAMP_OPTIONS
from tierline.functions.reuse import bind_once
from tierline.runtime import new_scratch_path, staged

CHUNKS_PER_PARTITION = 4
ROWS_PER_CHUNK = 20_000_000

# Sampling several rows per chunk balances chunk sizes and keeps overlaps small.
SAMPLES_PER_CHUNK = 16


def with_chunks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], overlap: int = 0
) -> DataFrame:
    """Add `chunk`, which is non-decreasing in `order_by` within a key, and `split`, which flags skewed keys.

    Only rows that tie on both `keys` and `order_by` can't be split. With `overlap`, each chunk also
    gets copies of at least that many following rows, with `own` set to false. The input is
    materialised first so that its source is read once; pass only the required columns.
    """
    if overlap > SAMPLES_PER_CHUNK:
        raise ValueError(f"Chunks can overlap by {SAMPLES_PER_CHUNK} rows at most")
    df = staged(df, new_scratch_path(df.sparkSession, "chunks"))
    key = struct(*keys)
    sort_key = struct(*keys, *order_by)
    sort_keys_df = df.select(sort_key.alias("place"), key.alias("key"))
    samples = _sample_skewed_keys(sort_keys_df)
    if not samples:
        return df.withColumns({"chunk": lit(0), "own": lit(True), "split": lit(False)})

    sorted_samples = _sorted_array_literal(
        samples, sort_keys_df.schema["place"].dataType
    )
    is_skewed = xxhash64(key).isin(sorted(set(samples.values())))
    assignments = bind_once(
        sort_key,
        lambda value: _assign_chunks(value, sorted_samples, len(samples), overlap),
    )
    single_chunk = array(_chunk_struct(lit(0), own=True, split=False))
    return df.select("*", inline(when(is_skewed, assignments).otherwise(single_chunk)))


def _sample_skewed_keys(df: DataFrame) -> dict[str, int]:
    """Sample several sort keys per chunk and keep those whose key spans more than one chunk.

    Returns a mapping from each JSON-encoded sort key to the hash of its grouping key.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_rows = df.count()
    sample_size = (
        max(n_partitions * CHUNKS_PER_PARTITION, n_rows // ROWS_PER_CHUNK)
        * SAMPLES_PER_CHUNK
    )
    sampled_df = df.sample(sample_size / max(n_rows, sample_size), seed=0)
    samples = sampled_df.select(
        to_json("place", JSON_TIMESTAMP_OPTIONS).alias("place"),
        xxhash64("key").alias("key"),
    )
    samples = (
        samples.repartition("key")
        .distinct()
        .withColumn("marks", count("*").over(Window.partitionBy("key")))
    )
    return dict(
        samples.filter(col("marks") > SAMPLES_PER_CHUNK).drop("marks").collect()
    )


def _sorted_array_literal(json_values: Iterable[str], dtype: DataType) -> Column:
    return sort_array(
        from_json(
            lit(f"[{','.join(json_values)}]"), ArrayType(dtype), JSON_TIMESTAMP_OPTIONS
        )
    )


def _assign_chunks(
    sort_key: Column, sorted_samples: Column, n_samples: int, overlap: int
) -> Column:
    """Find a row's chunk by binary search over the sampled chunk boundaries."""

    def is_at_or_after(chunk: Column, sample_offset: int = 0) -> Column:
        return (
            get(sorted_samples, (chunk - 1) * SAMPLES_PER_CHUNK + sample_offset)
            <= sort_key
        )

    def build_assignments(chunk: Column) -> Column:
        # Samples are actual rows, so a chunk has at least n rows before its sample at offset n.
        primary = _chunk_struct(chunk, own=True)
        with_overlap = array(primary, _chunk_struct(chunk - 1, own=False))
        return (
            when(is_at_or_after(chunk, overlap), array(primary)).otherwise(with_overlap)
            if overlap
            else array(primary)
        )

    steps = [
        1 << bit
        for bit in reversed(
            range(math.ceil(n_samples / SAMPLES_PER_CHUNK).bit_length())
        )
    ]
    return aggregate(
        lit(steps),
        lit(0),
        lambda chunk, step: when(is_at_or_after(chunk + step), chunk + step).otherwise(
            chunk
        ),
        build_assignments,
    )


def _chunk_struct(chunk: Column, own: bool, split: bool = True) -> Column:
    return struct(
        chunk.alias("chunk"), lit(own).alias("own"), lit(split).alias("split")
    )
