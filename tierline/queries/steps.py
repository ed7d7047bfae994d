"""Individual transformations from the layer jobs, each demonstrated on a full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierline.functions import events as measures
from tierline.functions.times import utc_date, utc_date_string
from tierline.operators import layers, quality
from tierline.queries import sql_parts
from tierline.schema import (
    CORE_FIELDS,
    COUNTRIES,
    EVENT_TYPES,
    GOLD_KEYS,
    STORED_FIELDS,
)
from tierline.sources.tables import read_input

KEY_COLUMNS = ("dt", "event_id")


def _read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_events")


def _build_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.to_bronze(_read_raw_events(spark, data_dir))


def _build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.to_silver(_build_bronze(spark, data_dir))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw event's `event_ts` and `ingest_ts`; invalid timestamps become null."""
    return layers.parse_times(_read_raw_events(spark, data_dir)).select(
        *KEY_COLUMNS, "event_ts", "ingest_ts"
    )


PARSED_TIMES_SQL = (
    f"SELECT dt, event_id, event_ts, ingest_ts FROM {sql_parts.TYPED_RAW}"
)


def format_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each raw event's UTC date as its partition value."""
    return _build_bronze(spark, data_dir).select(
        *KEY_COLUMNS, utc_date_string("event_ts").alias("event_date")
    )


DATE_TEXT_SQL = f"SELECT dt, event_id, strftime(event_ts, '%Y-%m-%d') AS event_date FROM {sql_parts.TYPED_RAW}"


def to_event_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver event's UTC date alongside its stored partition date."""
    silver_df = read_input(spark, data_dir, "silver_history")
    return silver_df.select(
        *KEY_COLUMNS, "event_date", utc_date("event_ts").alias("event_day")
    )


EVENT_DAY_SQL = f"SELECT dt, event_id, event_date, event_ts::DATE AS event_day FROM {sql_parts.SILVER_HISTORY}"


def rename_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the derived UTC date to `event_date`, replacing the stored column."""
    event_days_df = to_event_day(spark, data_dir).drop("event_date")
    return event_days_df.withColumnRenamed("event_day", "event_date")


RENAMED_DAY_SQL = (
    f"SELECT dt, event_id, event_ts::DATE AS event_date FROM {sql_parts.SILVER_HISTORY}"
)


def lower_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase event types and platforms without trimming whitespace."""
    return _build_silver(spark, data_dir).select(*KEY_COLUMNS, "event_type", "platform")


LOWER_CASE_SQL = (
    f"SELECT dt, event_id, event_type, platform FROM {sql_parts.STANDARDISED_RAW}"
)


def upper_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uppercase country codes, leaving blank and invalid values for the quality gate to detect."""
    return _build_silver(spark, data_dir).select(*KEY_COLUMNS, "country")


UPPER_CASE_SQL = f"SELECT dt, event_id, country FROM {sql_parts.STANDARDISED_RAW}"


def mask_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set `value` to null for non-purchase events."""
    return layers.mask_non_purchase_value(_read_raw_events(spark, data_dir)).select(
        *KEY_COLUMNS, "event_type", "value"
    )


MASKED_VALUE_SQL = """
SELECT dt, event_id, event_type, CASE WHEN lower(event_type) = 'purchase' THEN value END AS value
FROM raw_events"""


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all derived bronze and silver columns, passing the other raw columns through."""
    return _build_silver(spark, data_dir).select(*STORED_FIELDS)


DERIVED_COLUMNS_SQL = f"SELECT * FROM {sql_parts.STANDARDISED_RAW}"


def purchase_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag purchases as 1 and other event types as 0; a null event type gives a null flag."""
    return _build_silver(spark, data_dir).select(
        *KEY_COLUMNS, measures.purchase_flag().alias("is_purchase")
    )


PURCHASE_FLAG_SQL = f"""
SELECT dt, event_id, (event_type = 'purchase')::INT AS is_purchase FROM {sql_parts.STANDARDISED_RAW}"""


def project_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the two key columns used by the uniqueness check."""
    return _read_raw_events(spark, data_dir).select(*KEY_COLUMNS)


KEY_COLUMNS_SQL = "SELECT dt, event_id FROM raw_events"


def filter_any_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a null core field after timestamp parsing."""
    return (
        _build_bronze(spark, data_dir)
        .filter(measures.any_null(CORE_FIELDS))
        .select("dt", *CORE_FIELDS)
    )


INCOMPLETE_ROWS_SQL = f"""
SELECT dt, event_id, user_id, event_type, event_ts FROM {sql_parts.TYPED_RAW} WHERE {sql_parts.MISSING_CORE_FIELD}"""


def filter_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with an event type or country outside the allowed lists. Nulls do not count as invalid."""
    is_invalid = measures.outside(col("event_type"), EVENT_TYPES) | measures.outside(
        col("country"), COUNTRIES
    )
    return (
        _build_silver(spark, data_dir)
        .filter(is_invalid)
        .select(*KEY_COLUMNS, "event_type", "country")
    )


UNKNOWN_VALUE_ROWS_SQL = f"""
SELECT dt, event_id, event_type, country FROM {sql_parts.STANDARDISED_RAW}
WHERE {sql_parts.INVALID_EVENT_TYPE} OR {sql_parts.INVALID_COUNTRY}"""


def group_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all daily metrics from unvalidated raw events, including groups with null keys."""
    return layers.compute_daily_metrics(_build_silver(spark, data_dir))


DAILY_GROUPS_SQL = f"SELECT * FROM {sql_parts.gold(sql_parts.STANDARDISED_RAW)}"


def count_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each daily group."""
    return group_daily(spark, data_dir).select(*GOLD_KEYS, "events")


DAILY_EVENTS_SQL = (
    f"SELECT event_date, country, platform, events FROM ({DAILY_GROUPS_SQL})"
)


def count_user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a non-null user ID in each daily group. This is not a distinct user count."""
    return group_daily(spark, data_dir).select(*GOLD_KEYS, "rows_with_user_id")


DAILY_USER_ROWS_SQL = (
    f"SELECT event_date, country, platform, rows_with_user_id FROM ({DAILY_GROUPS_SQL})"
)


def count_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases in each daily group, including those with a null `value`."""
    return group_daily(spark, data_dir).select(*GOLD_KEYS, "purchases")


DAILY_PURCHASES_SQL = (
    f"SELECT event_date, country, platform, purchases FROM ({DAILY_GROUPS_SQL})"
)


def sum_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue for each daily group; the result is null, not 0, if all values are null."""
    return group_daily(spark, data_dir).select(*GOLD_KEYS, "revenue")


DAILY_REVENUE_SQL = (
    f"SELECT event_date, country, platform, revenue FROM ({DAILY_GROUPS_SQL})"
)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per batch using the same aggregation as the quality checks."""
    return quality.evaluate_checks(
        _read_raw_events(spark, data_dir), [], by=["dt"]
    ).select("dt", "row_count")


BATCH_ROW_COUNTS_SQL = "SELECT dt, count(*) AS row_count FROM raw_events GROUP BY dt"


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct event IDs per batch, treating null as one distinct value."""
    return (
        _read_raw_events(spark, data_dir)
        .groupBy("dt")
        .agg(measures.count_distinct_keys(["event_id"]).alias("event_ids"))
    )


DISTINCT_KEYS_SQL = """
SELECT dt, count(*) AS event_ids FROM (SELECT DISTINCT dt, event_id FROM raw_events) GROUP BY dt"""
