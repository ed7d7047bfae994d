"""Queries that run the layer jobs and the pipelines that chain them. Each returns the data its job wrote."""

from contextlib import suppress
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, split_part

from tierline.functions.money import sum_money
from tierline.functions.times import shift_date
from tierline.operators.layers import with_event_date
from tierline.operators.leaves import flatten_json
from tierline.operators.quality import DataQualityError
from tierline.plans import layers, maintenance, quarantine, refresh
from tierline.plans.releases import Release, VersionedLake
from tierline.queries import inputs, sql_parts
from tierline.runtime import checkpoint_to_shared_dir, new_scratch_path
from tierline.schema import (
    ENDPOINT_COLUMN,
    EVENT_FIELDS,
    GOLD_KEYS,
    OPTIONAL_FIELDS,
    STORED_FIELDS,
)
from tierline.sources.raw import (
    HAS_ENDPOINT_COLUMN,
    EXTRA_COLUMN,
    DataFrameRawSource,
    non_core_fields_to_json,
)
from tierline.sources.tables import read_input

RETENTION_DAYS = 7

GATED_RAW = sql_parts.with_gate_flags(sql_parts.STANDARDISED_RAW)
GATED_LATEST = sql_parts.with_gate_flags(
    sql_parts.standardise_events(
        sql_parts.with_parsed_timestamps(sql_parts.LATEST_DELIVERIES)
    ),
    "",
)


def _read_raw_batches(
    spark: SparkSession, data_dir: str, table_name: str = "raw_events"
) -> DataFrameRawSource:
    return DataFrameRawSource(read_input(spark, data_dir, table_name))


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load each raw batch independently, and return the bronze table."""
    raw_source = _read_raw_batches(spark, data_dir)
    lake = inputs.create_temp_lake(spark)
    layers.bronze_job(raw_source, lake, raw_source.dates())
    return lake.bronze.read(STORED_FIELDS)


BRONZE_BY_BATCH_SQL = (
    f"SELECT * FROM {sql_parts.filter_passing_bronze(sql_parts.TYPED_RAW)}"
)


def bronze_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest deliveries into bronze as a single batch; the result is empty if validation fails."""
    lake = inputs.create_temp_lake(spark)
    with suppress(DataQualityError):
        layers.bronze_job(
            DataFrameRawSource(inputs.read_latest_deliveries(spark, data_dir)), lake
        )
    return lake.bronze.read(STORED_FIELDS)


BRONZE_SINGLE_BATCH_SQL = f"SELECT * FROM {sql_parts.filter_passing_bronze(sql_parts.with_parsed_timestamps(sql_parts.LATEST_DELIVERIES), '')}"


def bronze_ingest_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze from JSON Lines files containing corrupt records, type drift and new fields."""
    extra_fields = {"campaign": "string"}
    raw_zone = inputs.land_raw_lines(
        spark, data_dir, {**OPTIONAL_FIELDS, **extra_fields}
    )
    lake = inputs.create_temp_lake(spark)
    layers.bronze_job(raw_zone, lake, raw_zone.dates())
    return lake.bronze.read(
        {"dt": "date", **EVENT_FIELDS, **extra_fields, "event_date": "date"}
    )


BRONZE_FROM_LINES_SQL = f"SELECT * EXCLUDE (corrupt) FROM {sql_parts.filter_passing_bronze(sql_parts.TYPED_LINES)}"


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load each bronze date partition independently, and return the silver table."""
    lake = inputs.create_date_partitioned_lake(spark)
    lake.bronze.overwrite(read_input(spark, data_dir, "bronze_backlog"))
    layers.silver_job(lake, lake.bronze.dates())
    return lake.silver.read(STORED_FIELDS)


SILVER_BY_DATE_SQL = f"""
SELECT * FROM {sql_parts.standardise_events(sql_parts.BRONZE_BACKLOG)}
QUALIFY NOT bool_or({sql_parts.MISSING_CORE_FIELD} OR {sql_parts.INVALID_EVENT_TYPE} OR {sql_parts.INVALID_COUNTRY})
    OVER (PARTITION BY event_date)"""


def silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest deliveries through bronze into silver as one batch; the result is empty if validation fails."""
    lake = inputs.create_temp_lake(spark)
    with suppress(DataQualityError):
        layers.bronze_job(
            DataFrameRawSource(inputs.read_latest_deliveries(spark, data_dir)), lake
        )
        layers.silver_job(lake)
    return lake.silver.read(STORED_FIELDS)


SILVER_SINGLE_BATCH_SQL = f"SELECT * EXCLUDE (in_bronze, in_silver, in_gold) FROM {GATED_LATEST} WHERE in_silver"


def gold_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily events, purchases and revenue by country and platform, for days that pass validation."""
    lake = inputs.create_date_partitioned_lake(spark)
    lake.silver.overwrite(read_input(spark, data_dir, "silver_history"))
    layers.gold_job(lake, day_by_day=True)
    return lake.gold.read()


GOLD_BY_DAY_SQL = f"""
SELECT * FROM {sql_parts.gold(sql_parts.SILVER_HISTORY)}
QUALIFY NOT bool_or({sql_parts.MISSING_DIMENSION}) OVER (PARTITION BY event_date)"""


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold from a JSON Lines raw zone in a single run; the result is empty if validation fails."""
    raw_zone = inputs.land_events(inputs.read_latest_deliveries(spark, data_dir))
    lake = inputs.create_temp_lake(spark)
    with suppress(DataQualityError):
        refresh.full_refresh(raw_zone, lake)
    return lake.gold.read()


GOLD_SINGLE_BATCH_SQL = f"SELECT * FROM {sql_parts.gold(GATED_LATEST, 'in_gold')}"


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier batches, then the latest batch in a separate run, and return the gold table."""
    raw_source = _read_raw_batches(spark, data_dir)
    lake = inputs.create_temp_lake(spark)
    dates = raw_source.dates()
    refresh.incremental_refresh(raw_source, lake, dates[:-1])
    refresh.incremental_refresh(raw_source, lake, dates[-1:])
    return lake.gold.read()


GOLD_BY_BATCH_SQL = f"SELECT * FROM {sql_parts.gold(GATED_RAW, 'in_gold')}"


def daily_run_api_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process every recorded API run through all layers and return the gold table."""
    api = inputs.load_recorded_api(spark, data_dir)
    lake = inputs.create_temp_lake(spark)
    refresh.run_from_api(
        api, inputs.create_raw_zone(spark), lake, api.runs(), inputs.REPLAY_KEY
    )
    return lake.gold.read()


GATED_RUNS = sql_parts.with_gate_flags(
    sql_parts.standardise_events(sql_parts.with_parsed_timestamps("landed")),
    "PARTITION BY base_url, dt",
)
GOLD_BY_RUN_SQL = (
    f"{sql_parts.API_RUNS} SELECT * FROM {sql_parts.gold(GATED_RUNS, 'in_gold')}"
)


def reload_redelivered_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gold metrics per group before and after redeliveries replace the original batches."""
    raw_source = _read_raw_batches(spark, data_dir)
    lake = inputs.create_temp_lake(spark)

    def read_gold_metrics(suffix: str) -> DataFrame:
        measures = [
            col(name).alias(f"{name}_{suffix}") for name in ("events", "revenue")
        ]
        return lake.gold.read().select(*GOLD_KEYS, *measures)

    refresh.incremental_refresh(raw_source, lake, raw_source.dates())
    before_df = checkpoint_to_shared_dir(read_gold_metrics("before"))
    refresh.reload_batches(
        _read_raw_batches(spark, data_dir, "redelivered_events"), lake
    )
    return (
        before_df.join(read_gold_metrics("after"), list(GOLD_KEYS), "full")
        .fillna({"events_before": 0, "events_after": 0})
        .select(
            *GOLD_KEYS,
            "events_before",
            "events_after",
            "revenue_before",
            "revenue_after",
        )
    )


GOLD_BEFORE_AND_AFTER_SQL = f"""
WITH before AS (SELECT * FROM {GATED_RAW} WHERE in_gold),
again AS (
    SELECT * FROM {sql_parts.with_gate_flags(sql_parts.standardise_events(sql_parts.with_parsed_timestamps("redelivered_events")))}
    WHERE in_gold
), after AS (SELECT * FROM before WHERE dt NOT IN (SELECT dt FROM again) UNION ALL SELECT * FROM again)
SELECT event_date, country, platform, coalesce(b.events, 0) AS events_before,
       coalesce(a.events, 0) AS events_after, b.revenue AS revenue_before, a.revenue AS revenue_after
FROM {sql_parts.gold("before")} b FULL JOIN {sql_parts.gold("after")} a USING (event_date, country, platform)"""


def resume_stopped_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop after bronze, resume from the run log, and report each batch's outcome and counts per layer."""
    raw_source = _read_raw_batches(spark, data_dir)
    lake = inputs.create_temp_lake(spark)
    refresh.incremental_refresh(
        raw_source, lake, raw_source.dates(), stop_after="bronze"
    )
    refresh.resume(raw_source, lake)
    key_fields = {"event_id": "string", "dt": "date", "event_date": "date"}
    layer_counts = [
        raw_source.read().groupBy("dt").agg(count("*").alias("raw_rows")),
        lake.bronze.read(key_fields).groupBy("dt").agg(count("*").alias("bronze_rows")),
        lake.silver.read(key_fields).groupBy("dt").agg(count("*").alias("silver_rows")),
        lake.batch_metrics.read()
        .groupBy("dt")
        .agg(F.sum("events").alias("gold_events")),
    ]
    outcomes_df = lake.log.status().select("dt", "outcome")
    return reduce(
        lambda acc, counts_df: acc.join(counts_df, "dt", "left"),
        layer_counts,
        outcomes_df,
    ).fillna(0)


BATCH_PROGRESS_SQL = f"""
SELECT dt, CASE WHEN in_gold THEN 'published' WHEN in_silver THEN 'failed_gold'
                WHEN in_bronze THEN 'failed_silver' ELSE 'failed_bronze' END AS outcome,
       count(*) AS raw_rows, count(*) FILTER (in_bronze) AS bronze_rows,
       count(*) FILTER (in_silver) AS silver_rows, count(*) FILTER (in_gold) AS gold_events
FROM {GATED_RAW} GROUP BY ALL"""


def quarantine_invalid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined raw rows with all their rejection reasons."""
    output_dir = new_scratch_path(spark, "screened")
    quarantine_table, _ = quarantine.split_batches(
        _read_raw_batches(spark, data_dir),
        f"{output_dir}/quarantine",
        f"{output_dir}/accepted",
    )
    return quarantine_table.read(quarantine_table.fields).select(
        "dt",
        "event_id",
        "user_id",
        "event_type",
        "event_ts",
        "country",
        "platform",
        "value",
        "reasons",
    )


QUARANTINED_ROWS_SQL = f"""
SELECT dt, event_id, user_id, event_type, event_ts, country, platform, value, concat_ws(',',
    CASE WHEN event_id IS NULL THEN 'event_id' END,
    CASE WHEN user_id IS NULL THEN 'user_id' END,
    CASE WHEN coalesce(lower(event_type), '') NOT IN {sql_parts.ALLOWED_EVENT_TYPES} THEN 'event_type' END,
    CASE WHEN ({sql_parts.parse_iso_timestamp("event_ts")}) IS NULL THEN 'event_ts' END,
    CASE WHEN coalesce(upper(country), '') NOT IN {sql_parts.ALLOWED_COUNTRIES} THEN 'country' END,
    CASE WHEN platform IS NULL THEN 'platform' END) AS reasons
FROM raw_events WHERE reasons <> ''"""


def refresh_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from dirty data after quarantining invalid rows and deduplicating events."""
    lake = inputs.create_temp_lake(spark)
    quarantine.refresh_with_quarantine(
        _read_raw_batches(spark, data_dir), lake, new_scratch_path(spark, "quarantine")
    )
    return lake.gold.read()


GOLD_FROM_VALID_EVENTS_SQL = f"""
WITH kept AS (
    SELECT * FROM {sql_parts.STANDARDISED_RAW} WHERE {sql_parts.IS_VALID}
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY dt, ingest_ts, event_ts, event_type, country, platform, value) = 1
)
SELECT * FROM {sql_parts.gold("kept")}"""


def atomic_layer_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily totals visible to readers in each layer after each publish and rollback.

    Publishes the first half of the batches, then the rest, and then rolls back to the first release.
    """
    raw_source = _read_raw_batches(spark, data_dir)
    lake = VersionedLake(spark, new_scratch_path(spark, "released"))
    initial_dates, remaining_dates = inputs.split_dates_for_restart(raw_source.dates())
    first_release, _ = lake.publish(raw_source, initial_dates)
    second_release, _ = lake.publish(raw_source, remaining_dates)
    releases = {
        "first": first_release,
        "second": second_release,
        "rolled_back": lake.roll_back(first_release.number),
    }

    def read_release_metrics(step: str, release: Release) -> DataFrame:
        bronze_df, silver_df, gold_df = (
            lake.read(layer, release) for layer in refresh.LAYERS
        )
        layer_dfs = [
            bronze_df.select("event_date", lit(1).alias("bronze_rows")),
            silver_df.select("event_date", lit(1).alias("silver_rows")),
            gold_df.select("event_date", col("events").alias("gold_events"), "revenue"),
        ]
        combined_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            layer_dfs,
        )
        return combined_df.withColumn("step", lit(step))

    count_aggs = [
        F.sum(name).alias(name)
        for name in ("bronze_rows", "silver_rows", "gold_events")
    ]
    metrics_df = reduce(
        DataFrame.unionByName,
        (read_release_metrics(step, release) for step, release in releases.items()),
    )
    return metrics_df.groupBy("step", "event_date").agg(
        *count_aggs, sum_money("revenue").alias("revenue")
    )


RELEASED_DAYS_SQL = f"""
SELECT step, event_date, count(*) AS bronze_rows, count(*) AS silver_rows, count(*) AS gold_events,
       sum(value) AS revenue
FROM (SELECT *, unnest(if(dt IN {sql_parts.select_first_half_dates("raw_events")},
                          ['first', 'second', 'rolled_back'], ['second'])) AS step
      FROM {GATED_RAW} WHERE in_gold)
GROUP BY ALL"""


def carry_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read non-core fields back from bronze and flatten them at any depth, preserving their source types."""
    raw_zone = inputs.land_raw_lines(spark, data_dir)
    lake = inputs.create_temp_lake(spark)
    layers.bronze_job(raw_zone, lake, raw_zone.dates())
    bronze_df = lake.bronze.read(
        {
            **STORED_FIELDS,
            ENDPOINT_COLUMN: "string",
            HAS_ENDPOINT_COLUMN: "boolean",
            EXTRA_COLUMN: "variant",
        }
    )
    flattened_df = flatten_json(
        bronze_df.select("dt", "event_id", non_core_fields_to_json().alias("members")),
        "members",
    )
    return flattened_df.filter(
        ~split_part("path", lit("/"), lit(2)).isin(*EVENT_FIELDS)
    )


def adopt_existing_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incrementally into existing date-partitioned layers, with fresh state for each run, and return gold."""
    lake = inputs.create_date_partitioned_lake(spark)
    lake.bronze.overwrite(
        with_event_date(read_input(spark, data_dir, "bronze_backlog"))
    )
    layers.silver_job(lake, lake.bronze.dates())
    layers.gold_job(lake, day_by_day=True)
    raw_source = _read_raw_batches(spark, data_dir)
    for dates in filter(None, (raw_source.dates()[:-1], raw_source.dates()[-1:])):
        refresh.incremental_refresh(
            raw_source,
            replace(lake, state_path=new_scratch_path(spark, "state")),
            dates,
        )
    return lake.gold.read()


ADOPTED_GOLD_SQL = f"""
WITH passing AS (
    SELECT * FROM {sql_parts.STANDARDISED_RAW}
    QUALIFY bool_and({sql_parts.IS_VALID}) OVER (PARTITION BY dt)
        AND count(DISTINCT event_id) OVER (PARTITION BY dt) = count(*) OVER (PARTITION BY dt)
), remaining AS (
    FROM passing UNION ALL BY NAME
    FROM {sql_parts.standardise_events(sql_parts.BRONZE_BACKLOG)} WHERE dt NOT IN (SELECT dt FROM passing)
), valid_days AS (
    FROM remaining QUALIFY bool_and({sql_parts.IS_VALID}) OVER (PARTITION BY event_ts::DATE)
)
FROM {sql_parts.gold("valid_days")}"""


def load_after_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire old events, load the last week's batches, and return gold with silver row counts per group."""
    raw_source = _read_raw_batches(spark, data_dir)
    lake = inputs.create_date_partitioned_lake(spark)
    if dates := raw_source.dates():
        cutoff = shift_date(dates[-1], -RETENTION_DAYS)
        older_dates = [day for day in dates if day < cutoff]
        recent_dates = [day for day in dates if day >= cutoff]
        refresh.incremental_refresh(raw_source, lake, older_dates)
        maintenance.expire_events(
            lake, RETENTION_DAYS, ("bronze", "silver"), as_of=dates[-1]
        )
        refresh.incremental_refresh(
            DataFrameRawSource(raw_source.read(recent_dates), recent_dates),
            lake,
            recent_dates,
        )
    silver_counts_df = (
        lake.silver.read(STORED_FIELDS)
        .groupBy(*GOLD_KEYS)
        .agg(count("*").alias("silver_rows"))
    )
    gold_df = lake.gold.read().drop("rows_with_user_id")
    return gold_df.join(silver_counts_df, list(GOLD_KEYS), "left").fillna(
        {"silver_rows": 0}
    )


GOLD_WITH_RETENTION_SQL = f"""
SELECT event_date, country, platform, count(*) AS events, {sql_parts.PURCHASE_COUNT} AS purchases, sum(value) AS revenue,
       count(*) FILTER (greatest(dt, event_date) >= (SELECT max(dt) FROM raw_events) - {RETENTION_DAYS}) AS silver_rows
FROM {GATED_RAW} WHERE in_gold GROUP BY event_date, country, platform"""
