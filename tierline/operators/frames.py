"""General-purpose DataFrame helpers."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    from_json,
    inline,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tierline.functions.times import date_literal
from tierline.schema import Fields, to_ddl


def create_single_row_df(spark: SparkSession, **columns: Column) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        *(column.alias(name) for name, column in columns.items())
    )


def create_empty_df(spark: SparkSession, schema: Fields | StructType) -> DataFrame:
    return create_records_df(spark, [], schema).limit(0)


def create_records_df(
    spark: SparkSession, records: Sequence[dict], schema: Fields | StructType
) -> DataFrame:
    """Create a DataFrame from a few records, such as one per date, without starting Python workers."""
    array_type = (
        ArrayType(schema)
        if isinstance(schema, StructType)
        else f"array<struct<{to_ddl(schema)}>>"
    )
    rows = inline(from_json(lit(json.dumps(records)), array_type))
    return spark.range(1, numPartitions=1).select(rows)


def create_dates_df(
    spark: SparkSession, column: str, dates: Iterable[str]
) -> DataFrame:
    return create_records_df(spark, [{column: day} for day in dates], {column: "date"})


def date_filter(column: str, dates: Iterable[str]) -> Column:
    """Build a date predicate that supports partition pruning and row group skipping."""
    literals = ", ".join(f"DATE'{day}'" for day in dates)
    return expr(f"{column} IN ({literals})") if literals else lit(False)


def collect_distinct_dates(df: DataFrame, column: Column | str) -> list[str]:
    """Collect a column's distinct non-null dates, sorted. The date range bounds the result size at any row count."""
    days = df.select(column).toDF("day").distinct().dropna()
    return sorted(row[0] for row in days.select(col("day").cast("string")).collect())


def get_date_bounds(df: DataFrame, column: str) -> tuple[Column, Column]:
    """Return a column's minimum and maximum dates as literals; both are null for empty input."""
    bounds = df.agg(F.min(column).cast("string"), F.max(column).cast("string")).first()
    min_date, max_date = (
        date_literal(day) if day else lit(None).cast("date") for day in bounds
    )
    return min_date, max_date


def explode_date_range(start_date: Column, end_date: Column) -> Column:
    """Generate one row per date from `start_date` to `end_date`, inclusive."""
    return explode(when(start_date <= end_date, sequence(start_date, end_date)))


def join_totals(
    df: DataFrame, totals: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to a per-key aggregate on a potentially skewed join key.

    Spark broadcasts the aggregate if it is small at runtime. Otherwise, AQE skew join handling applies
    only when both sides are shuffled for the join, so the aggregate is rebalanced to drop its partitioning.
    """
    return df.join(totals.hint("rebalance"), key, how)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the left side's key columns."""
    renames = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in renames.items()
    ]
    return left.join(right.withColumnsRenamed(renames), conditions, how).drop(
        *renames.values()
    )
