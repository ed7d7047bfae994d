"""Shared helpers for the corpus operators: deduplication by id, materialization and partition sizing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    isnotnull,
    lit,
    max_by,
    pmod,
    shiftright,
    to_json,
    xxhash64,
)
from pyspark.sql.udf import UserDefinedFunction

from tierline.runtime import new_scratch_path, settings, staged

MATERIALIZE_CONF = {
    # Once a result is written to shared storage, its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch is buffered in both the JVM and the Python worker, outside the executor's heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": 8 << 20,
    "spark.sql.parquet.compression.codec": "zstd",
}
ROW_GROUP_MB = 16

# Maximum size of the bitmap that `join_with_prefilter` broadcasts, in 64-bit words.
MAX_BITMAP_WORDS = 1 << 21


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage, by default a new scratch path, and clean up its shuffle files."""
    spark = df.sparkSession
    with settings(spark, MATERIALIZE_CONF):
        return staged(df, path or new_scratch_path(spark, "corpus"), ROW_GROUP_MB)


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per `key`.

    Rows with a null key are dropped, as no result could reference them. Among rows that share a key, the
    one whose `content_col` sorts last is kept. If there are no duplicates, only the key column is scanned.
    """
    non_null_df = df.filter(isnotnull(key))
    if non_null_df.groupBy(key).count().filter(col("count") > 1).isEmpty():
        return non_null_df
    row = F.struct("*")
    return materialize(
        non_null_df.groupBy(key)
        .agg(max_by(row, F.struct(content_col, to_json(row))).alias("row"))
        .select("row.*")
    )


def join_with_prefilter(
    docs_df: DataFrame, results_df: DataFrame, how: str, ids_df: DataFrame | None = None
) -> DataFrame:
    """Join documents to materialized results for a subset of them, shuffling only the candidate matches.

    The join key is `doc_id`, and `how` is `inner`, `left` or `left_anti`. A broadcast bitmap of the results'
    hashed ids selects the candidates. Falls back to a plain join if there are more ids than the bitmap has bits.
    If `results_df` is not materialized, pass a materialized `ids_df` that contains all of its ids.
    """
    ids_df = results_df if ids_df is None else ids_df
    num_ids = ids_df.count()
    if num_ids > 64 * MAX_BITMAP_WORDS:
        return docs_df.join(results_df, "doc_id", how)
    word_col = unique_column_name(docs_df, "word")
    bits_col = unique_column_name(docs_df, "bits")
    id_hash = xxhash64(col("doc_id").cast("long"))
    word_index = pmod(
        shiftright(id_hash, 6), lit(min(num_ids // 2 + 1, MAX_BITMAP_WORDS))
    )
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), id_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = ids_df.groupBy(word_index.alias(word_col)).agg(
        bit_or(bit_mask).alias(bits_col)
    )
    probed_df = docs_df.withColumn(word_col, word_index).join(
        broadcast(bitmap_df), word_col, "left"
    )
    may_match = coalesce(col(bits_col).bitwiseAND(bit_mask) != 0, lit(False))
    candidates_df, unmatched_df = (
        probed_df.filter(cond).drop(word_col, bits_col)
        for cond in (may_match, ~may_match)
    )
    if how == "inner":
        return candidates_df.join(results_df, "doc_id")
    # Use a shuffle hash join: the document rows are wide and go straight to the caller, so sorting them is wasteful.
    return candidates_df.join(
        results_df.hint("shuffle_hash"), "doc_id", how
    ).unionByName(unmatched_df, allowMissingColumns=True)


def text_to_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("binary"), lit(b""))


def select_id_and_bytes(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(col("doc_id").cast("long"), text_to_bytes().alias("text"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_bucket_count(
    spark: SparkSession, num_rows: float, rows_per_bucket: int
) -> int:
    """Return a hash bucket count that respects `rows_per_bucket` and gives each shuffle partition several buckets."""
    return max(4 * get_shuffle_partitions(spark), int(num_rows // rows_per_bucket) + 1)


def prevent_reevaluation(udf: UserDefinedFunction) -> UserDefinedFunction:
    """Mark an expensive UDF nondeterministic so Spark does not inline it into later filters and evaluate it twice."""
    return udf.asNondeterministic()


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, replacing any existing column with the same name."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
