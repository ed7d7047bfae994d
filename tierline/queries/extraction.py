"""Queries that extract API pages to raw files and read those files back."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    json_object_keys,
    lit,
)

from tierline.analytics import profiles
from tierline.functions import json_text
from tierline.operators.frames import collect_distinct_dates, date_filter
from tierline.operators.pages import (
    Lineage,
    explode_page_items,
    explode_items_with_lineage,
)
from tierline.plans import extract
from tierline.plans.runlog import RunLog
from tierline.queries import inputs, sql_parts
from tierline.runtime import new_scratch_path
from tierline.schema import (
    ENDPOINT_COLUMN,
    EVENT_FIELDS,
    LINEAGE_FIELDS,
    OPTIONAL_FIELDS,
)
from tierline.sources.api import (
    RUN_KEYS,
    RateLimit,
    fetch_and_persist,
    get_run_outcomes,
    get_fetched_pages,
)
from tierline.sources.raw import to_json_lines, parse_lines
from tierline.sources.tables import read_input

RAW_COLUMNS = (*EVENT_FIELDS, *OPTIONAL_FIELDS, *LINEAGE_FIELDS, "dt")
ITEM_COLUMNS = (
    "dt",
    "_source",
    *(name for name in EVENT_FIELDS if name != "ingest_ts"),
)


def _parse_page_events(pages_df: DataFrame) -> DataFrame:
    return parse_lines(
        explode_items_with_lineage(pages_df, Lineage()),
        OPTIONAL_FIELDS,
        epoch_times=False,
    )


def _read_successful_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "api_responses").filter(col("status") == 200)


def api_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read events from all successful runs directly from the API, without landing them in the raw zone."""
    api = inputs.load_recorded_api(spark, data_dir)
    fetched_df = fetch_and_persist(
        api, api.runs(), inputs.REPLAY_KEY, new_scratch_path(spark, "fetched")
    )
    successful_runs_df = get_run_outcomes(fetched_df).filter(col("outcome") == "ok")
    pages_df = get_fetched_pages(fetched_df).join(
        successful_runs_df, list(RUN_KEYS), "left_semi"
    )
    return _parse_page_events(pages_df.hint("rebalance")).select(*ITEM_COLUMNS)


def extract_api_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every recorded run to JSON Lines and read back the landed items."""
    api = inputs.load_recorded_api(spark, data_dir)
    raw_zone = inputs.create_raw_zone(spark)
    extract.extract_runs(api, raw_zone, api.runs(), inputs.REPLAY_KEY)
    return raw_zone.inspect().select(*ITEM_COLUMNS)


EXTRACTED_EVENTS_SQL = (
    f"{sql_parts.API_RUNS} SELECT {', '.join(ITEM_COLUMNS)} FROM landed"
)


def extract_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each run, to identify the dates that need to be refetched."""
    api = inputs.load_recorded_api(spark, data_dir)
    return get_run_outcomes(api.walk(api.runs(), inputs.REPLAY_KEY)).drop(
        "waited_seconds"
    )


RUN_OUTCOMES_SQL = f"{sql_parts.API_RUNS} SELECT * FROM runs"


def live_api_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a rate-limited backfill, stop it halfway and restart it for all dates.

    The `tries` column shows that the restart fetches only runs that haven't landed. Long runs checkpoint
    their cursor every 25 pages. Recorded responses replace the live API but go through the same client.
    """
    api = replace(
        inputs.load_recorded_api(spark, data_dir),
        limit=RateLimit(requests_per_second=50),
        pages_per_leg=25,
    )
    raw_zone = inputs.create_raw_zone(spark)
    run_log = RunLog(spark, new_scratch_path(spark, "log"))
    runs_df = api.runs()
    initial_dates, _ = inputs.split_dates_for_restart(
        collect_distinct_dates(runs_df, "dt")
    )
    steps = [
        *extract.backfill(
            api,
            raw_zone,
            runs_df.filter(date_filter("dt", initial_dates)),
            inputs.REPLAY_KEY,
            run_log,
        ),
        *extract.backfill(api, raw_zone, runs_df, inputs.REPLAY_KEY, run_log),
    ]
    empty_outcomes_df = get_run_outcomes(api.walk(runs_df, inputs.REPLAY_KEY)).limit(0)
    attempts_df = reduce(
        DataFrame.unionByName, (step.outcomes for step in steps), empty_outcomes_df
    )
    landed_counts_df = (
        raw_zone.read().groupBy(col(ENDPOINT_COLUMN).alias("base_url"), "dt").count()
    )
    return (
        attempts_df.groupBy(*RUN_KEYS, "outcome")
        .agg(count("*").alias("tries"), F.sum("requests").alias("requests"))
        .join(
            landed_counts_df.withColumnRenamed("count", "landed_items"),
            list(RUN_KEYS),
            "left",
        )
        .fillna({"landed_items": 0})
    )


BACKFILL_SQL = f"""{sql_parts.API_RUNS}
SELECT base_url, dt, outcome, if(outcome <> 'ok' AND early, 2, 1)::BIGINT AS tries,
       requests * tries AS requests, if(outcome = 'ok', items, 0) AS landed_items
FROM (SELECT *, dt IN {sql_parts.select_first_half_dates("api_responses")} AS early FROM runs)"""


def flatten_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per page item, with its event ID and field count."""
    item = col("item")
    return explode_page_items(_read_successful_responses(spark, data_dir)).select(
        "response_id",
        "item_no",
        json_text.parse_json_struct(item, {"event_id": "string"})["event_id"].alias(
            "event_id"
        ),
        coalesce(array_size(json_object_keys(item)), lit(0)).alias("fields"),
    )


PAGE_ITEMS_SQL = f"""
SELECT response_id, item_no, {sql_parts.extract_json_fields("item", "event_id")},
       coalesce(len(json_keys(item)), 0)::INT AS fields
FROM {sql_parts.PAGE_ITEMS}"""


def flatten_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items with lineage from every archived HTTP 200 response, including those from failed runs."""
    return _parse_page_events(_read_successful_responses(spark, data_dir)).select(
        "response_id",
        "item_no",
        "dt",
        "_source",
        "event_id",
        "user_id",
        "event_type",
        "event_ts",
        "value",
        col("device.id").alias("device_id"),
    )


ARCHIVED_EVENTS_SQL = f"""
SELECT response_id, item_no, dt, rtrim(base_url, '/') || '/events' AS _source,
       {sql_parts.extract_json_fields("item", "event_id", "user_id", "event_type", "event_ts")},
       {sql_parts.extract_json_number("item", "value")}, json_extract_string(item, '$.device.id') AS device_id
FROM {sql_parts.PAGE_ITEMS}"""


def stamp_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise lineage per run; a run's items share one source, request ID and extraction timestamp."""
    return (
        _parse_page_events(_read_successful_responses(spark, data_dir))
        .groupBy(*RUN_KEYS, "_source")
        .agg(
            count("*").alias("items"),
            count_distinct("_request_id", "_extract_ts").alias("stamps"),
        )
    )


RUN_LINEAGE_SQL = f"""
SELECT base_url, dt, rtrim(base_url, '/') || '/events' AS _source, count(*) AS items,
       1::BIGINT AS stamps
FROM {sql_parts.PAGE_ITEMS} GROUP BY ALL"""


def land_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the original deliveries, then the redeliveries, and count the lines per batch."""
    raw_zone = inputs.land_events(read_input(spark, data_dir, "raw_events"))
    raw_zone.land(to_json_lines(read_input(spark, data_dir, "redelivered_events")))
    return raw_zone.lines().groupBy("dt").agg(count("*").alias("line_count"))


LANDED_LINE_COUNTS_SQL = (
    f"SELECT dt, count(*) AS line_count FROM {sql_parts.LATEST_DELIVERIES} GROUP BY dt"
)


def scan_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the entire raw zone, deriving `dt` from the partition directories."""
    raw_zone = inputs.land_events(read_input(spark, data_dir, "raw_events"))
    return raw_zone.inspect().select(*RAW_COLUMNS)


RAW_EVENTS_SQL = "SELECT * FROM raw_events"


def scan_jsonl_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all redelivered batches by date, scanning only the requested partitions."""
    raw_zone = inputs.land_events(read_input(spark, data_dir, "redelivered_events"))
    return raw_zone.inspect(raw_zone.dates()).select(*RAW_COLUMNS)


REDELIVERED_EVENTS_SQL = "SELECT * FROM redelivered_events"


def read_raw_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read landed lines with a fixed schema and no quality gate, keeping corrupt records."""
    events_df = inputs.land_raw_lines(spark, data_dir).inspect()
    return events_df.select(
        "dt", *EVENT_FIELDS, col("device.id").alias("device_id"), "corrupt_line"
    )


PARSED_LINES_SQL = f"""
SELECT dt, {sql_parts.extract_json_fields("doc", "event_id", "user_id", "event_type", "event_ts")},
       {sql_parts.extract_json_fields("doc", "ingest_ts", "country", "platform")},
       {sql_parts.extract_json_number("doc", "value")}, json_extract_string(doc, '$.device.id') AS device_id,
       CASE WHEN doc IS NULL THEN line END AS corrupt_line
FROM {sql_parts.RAW_LINES}"""


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types in each batch, flagging those that are new or mixed."""
    return profiles.schema_drift(read_input(spark, data_dir, "raw_lines"))


SCHEMA_DRIFT_SQL = f"""
WITH objects AS (SELECT * FROM {sql_parts.RAW_LINES} WHERE doc IS NOT NULL),
members AS (
    SELECT dt, m.key AS field,
           CASE m.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number'
                       WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
                       ELSE lower(m.type) END AS json_type
    FROM objects, json_each(doc) m
    QUALIFY row_number() OVER (PARTITION BY line_id, m.key ORDER BY m.id DESC) = 1
)
SELECT dt, field, json_type, count(*) AS line_count, line_count / any_value(total) AS share,
       dt = min(dt) OVER (PARTITION BY field, json_type) AS is_new,
       count(*) FILTER (json_type <> 'null') OVER (PARTITION BY dt, field) > 1 AS is_mixed
FROM members JOIN (SELECT dt, count(*) AS total FROM objects GROUP BY dt) USING (dt)
GROUP BY dt, field, json_type"""
