"""Data quality checks and audit queries for raw events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tierline.analytics import audits, profiles
from tierline.operators import quality, rules
from tierline.operators.frames import create_single_row_df
from tierline.operators.layers import to_bronze, to_silver
from tierline.plans.gates import validate_and_overwrite
from tierline.queries import inputs, sql_parts
from tierline.sources.tables import read_input


def _read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_events")


def _build_check_report(
    check_type: type, spark: SparkSession, data_dir: str
) -> DataFrame:
    checks = [check for check in quality.ALL_CHECKS if isinstance(check, check_type)]
    return quality.build_check_report(
        to_silver(to_bronze(_read_raw_events(spark, data_dir))), checks
    ).drop("row_count")


def _build_failed_rows_sql(group_columns: str) -> str:
    """Build SQL that counts failed rows per check. Pass "dt," to group by batch, or "" for overall totals."""
    return f"""(
    UNPIVOT (
        SELECT {group_columns} count(*) AS batch_rows,
            count(*) FILTER ({sql_parts.MISSING_CORE_FIELD}) AS bronze_not_null_core_fields,
            count(*) - count(DISTINCT [event_id]) AS bronze_event_id_unique,
            count(*) FILTER ({sql_parts.MISSING_CORE_FIELD}) AS silver_not_null,
            count(*) FILTER ({sql_parts.INVALID_EVENT_TYPE}) AS silver_event_type_allowed,
            count(*) FILTER ({sql_parts.INVALID_COUNTRY}) AS silver_country_allowed,
            count(DISTINCT (event_date, country, platform))
                FILTER (event_date IS NULL OR {sql_parts.MISSING_DIMENSION}) AS gold_not_null
        FROM {sql_parts.STANDARDISED_RAW} GROUP BY ALL)
    ON COLUMNS('^(bronze|silver|gold)_') INTO NAME check_name VALUE failed_rows)"""


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six checks on the entire raw zone without enforcing the quality gates."""
    return audits.check_report(_read_raw_events(spark, data_dir))


CHECK_REPORT_SQL = f"""
SELECT check_name, failed_rows = 0 AS passed, failed_rows, NULL::VARCHAR AS details
FROM {_build_failed_rows_sql("")}"""


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the not-null checks, which count rows with a missing required field."""
    return _build_check_report(quality.NotNull, spark, data_dir)


NOT_NULL_REPORT_SQL = f"{CHECK_REPORT_SQL} WHERE check_name IN ('bronze_not_null_core_fields', 'silver_not_null')"


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the uniqueness check, which counts duplicate rows beyond the first for each event ID."""
    return _build_check_report(quality.Unique, spark, data_dir)


UNIQUE_REPORT_SQL = f"{CHECK_REPORT_SQL} WHERE check_name = 'bronze_event_id_unique'"


def dq_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the allowed-values checks, which count rows with an invalid event type or country."""
    return _build_check_report(quality.AllowedValues, spark, data_dir)


ALLOWED_VALUES_REPORT_SQL = f"{CHECK_REPORT_SQL} WHERE suffix(check_name, '_allowed')"


def dq_report_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six checks per batch to show when each failure started and stopped."""
    return audits.check_history(_read_raw_events(spark, data_dir))


CHECK_HISTORY_SQL = f"""
SELECT dt, check_name, failed_rows = 0 AS passed, failed_rows, batch_rows,
       max(dt) FILTER (failed_rows > 0) OVER (PARTITION BY check_name ORDER BY dt) AS last_failed_dt
FROM {_build_failed_rows_sql("dt,")}"""


def dq_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt to load all raw events into a copy of the bronze table and return the quality gate result."""
    target = inputs.write_temp_table(read_input(spark, data_dir, "bronze_backlog"))
    rows_before, message = target.read().count(), None
    try:
        validate_and_overwrite(
            target, to_bronze(_read_raw_events(spark, data_dir)), quality.BRONZE_CHECKS
        )
    except quality.DataQualityError as error:
        message = str(error)
    return create_single_row_df(
        spark,
        passed=lit(message is None),
        message=lit(message).cast("string"),
        rows_before=lit(rows_before).cast("long"),
        rows_after=lit(target.read().count()).cast("long"),
    )


GATE_RESULT_SQL = f"""
SELECT count(*) = 0 AS passed,
       'Data Quality Failed:' || string_agg(
           chr(10) || '- ' || check_name || ': failed_rows=' || failed_rows || ' details=None',
           '' ORDER BY check_name DESC) AS message,
       (SELECT count(*) FROM bronze_backlog) AS rows_before,
       CASE WHEN count(*) > 0 THEN (SELECT count(*) FROM bronze_backlog)
            ELSE (SELECT count(*) FROM raw_events)
               + (SELECT count(*) FROM bronze_backlog ANTI JOIN {sql_parts.TYPED_RAW} r USING (event_date))
       END AS rows_after
FROM {_build_failed_rows_sql("")} WHERE prefix(check_name, 'bronze') AND failed_rows > 0"""


def dq_rule_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the checks defined in the rules table to the untransformed raw events."""
    return rules.apply_rules(
        _read_raw_events(spark, data_dir), read_input(spark, data_dir, "quality_rules")
    )


RULE_RESULTS_SQL = """
WITH kinds AS (SELECT map(list(column_name), list(column_type)) AS kind_of FROM (DESCRIBE raw_events)),
rules AS (
    SELECT check_name, kind, coalesce(column_names, []) AS names, coalesce(allowed, []) AS listed,
           list_transform(names, lambda name: kind_of[name]) AS types,
           list_count(types) = len(names)
               AND (kind = 'not_null' OR kind = 'unique' AND len(names) > 0
                    OR kind = 'allowed_values' AND types = ['VARCHAR']) AS valid
    FROM quality_rules, kinds
), cells AS (
    SELECT check_name, list_transform(names, lambda name: json_extract_string(doc, '/' || name)) AS found,
           listed
    FROM rules, (SELECT to_json(r) AS doc FROM raw_events r) WHERE valid
), counts AS (
    SELECT check_name, count(*) FILTER (list_count(found) < len(found)) AS with_null,
           count(*) - count(DISTINCT found) AS surplus,
           count(*) FILTER (NOT list_contains(listed, found[1])) AS unlisted
    FROM cells GROUP BY check_name
)
SELECT check_name, CASE WHEN NOT valid THEN 'invalid' WHEN failed > 0 THEN 'failed' ELSE 'passed' END AS status,
       CASE WHEN valid THEN coalesce(failed, 0) END AS failed_rows
FROM (SELECT *, CASE kind WHEN 'not_null' THEN with_null WHEN 'unique' THEN surplus ELSE unlisted END AS failed
      FROM rules LEFT JOIN counts USING (check_name))"""


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event IDs, distinguishing identical records from conflicting ones."""
    return audits.duplicate_ids(_read_raw_events(spark, data_dir))


DUPLICATE_IDS_SQL = """
SELECT event_id, count(*) AS copies, count(DISTINCT dt) AS batches, min(dt) AS first_dt, max(dt) AS last_dt,
       count(DISTINCT (user_id, event_type, event_ts, country, platform, value)) AS variants,
       max(in_batch) > 1 AS fails_daily_gate
FROM (SELECT *, count(*) OVER (PARTITION BY dt, event_id) AS in_batch FROM raw_events)
WHERE event_id IS NOT NULL GROUP BY event_id HAVING copies > 1"""


def unexpected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event types and countries outside the allowed lists, and whether trimming would fix them."""
    return audits.unexpected_values(_read_raw_events(spark, data_dir))


UNEXPECTED_VALUES_SQL = f"""
SELECT column_name, bad_value, count(*) AS row_count, count(DISTINCT user_id) AS users,
       min(dt) AS first_dt, max(dt) AS last_dt,
       CASE WHEN if(column_name = 'country', trim(bad_value, ' ') IN {sql_parts.ALLOWED_COUNTRIES},
                    trim(bad_value, ' ') IN {sql_parts.ALLOWED_EVENT_TYPES}) THEN trim(bad_value, ' ') END AS trimmed_value
FROM (SELECT 'event_type' AS column_name, event_type AS bad_value, user_id, dt
      FROM {sql_parts.STANDARDISED_RAW} WHERE {sql_parts.INVALID_EVENT_TYPE}
      UNION ALL SELECT 'country', country, user_id, dt FROM {sql_parts.STANDARDISED_RAW} WHERE {sql_parts.INVALID_COUNTRY})
GROUP BY column_name, bad_value"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile string columns per batch: null, blank and distinct counts, maximum length and most frequent value."""
    return profiles.column_profile(_read_raw_events(spark, data_dir))


COLUMN_PROFILE_SQL = """
SELECT dt, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
       count(*) FILTER (trim(text, ' ') = '') AS blank_count, count(DISTINCT text) AS distinct_count,
       max(length(text))::INT AS max_length,
       first(text ORDER BY copies DESC, text) FILTER (text IS NOT NULL) AS top_value,
       max(copies) FILTER (text IS NOT NULL) AS top_count
FROM (SELECT dt, column_name, text, count(*) OVER (PARTITION BY dt, column_name, text) AS copies
      FROM raw_events UNPIVOT INCLUDE NULLS (text FOR column_name IN (
          event_id, user_id, event_type, event_ts, ingest_ts, country, platform, page, search_text)))
GROUP BY dt, column_name"""


def batch_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag batches that are missing or have unusually low or high row counts."""
    return audits.batch_completeness(_read_raw_events(spark, data_dir))


BATCH_COMPLETENESS_SQL = """
SELECT dt, coalesce(n, 0) AS row_count,
       median(n) OVER (ORDER BY dt ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline,
       CASE WHEN n IS NULL THEN 'missing' WHEN n < baseline / 2 THEN 'low'
            WHEN n > baseline * 2 THEN 'high' ELSE 'ok' END AS status
FROM (SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt FROM raw_events)
LEFT JOIN (SELECT dt, count(*) AS n FROM raw_events GROUP BY dt) USING (dt)"""


def dimension_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift (PSI) in each batch's event type, country and platform distributions against silver history."""
    return profiles.dimension_drift(
        _read_raw_events(spark, data_dir), read_input(spark, data_dir, "silver_history")
    )


DIMENSION_DRIFT_SQL = f"""
WITH sides AS (
    SELECT dt, true AS new, event_type, country, platform FROM {sql_parts.STANDARDISED_RAW}
    UNION ALL
    SELECT b.dt, false, event_type, country, platform
    FROM {sql_parts.standardise_events("silver_history")}, (SELECT DISTINCT dt FROM raw_events) b
), counts AS (
    SELECT dt, dimension, count(*) FILTER (new) AS in_batch, count(*) FILTER (NOT new) AS in_history
    FROM sides UNPIVOT INCLUDE NULLS (label FOR dimension IN (event_type, country, platform))
    GROUP BY dt, dimension, label
), shares AS (
    SELECT *, greatest(in_batch / sum(in_batch) OVER w, 0.0001) AS a,
           greatest(in_history / sum(in_history) OVER w, 0.0001) AS b
    FROM counts WINDOW w AS (PARTITION BY dt, dimension) QUALIFY sum(in_history) OVER w > 0
)
SELECT dt, dimension, sum((a - b) * ln(a / b)) AS psi, count(*) FILTER (in_history = 0) AS new_values,
       psi > 0.1 AS drifted
FROM shares GROUP BY dt, dimension"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts across layers per event date and report revenue blocked by failed quality gates."""
    return audits.layer_reconciliation(_read_raw_events(spark, data_dir))


LAYER_RECONCILIATION_SQL = f"""
SELECT event_date, count(*) AS raw_rows, count(*) FILTER (in_bronze) AS bronze_rows,
       count(*) FILTER (in_silver) AS silver_rows, count(*) FILTER (in_gold) AS gold_events,
       count(DISTINCT dt) FILTER (NOT in_gold) AS held_batches, sum(value) FILTER (NOT in_gold) AS held_revenue
FROM {sql_parts.with_gate_flags(sql_parts.STANDARDISED_RAW)} GROUP BY event_date"""


def lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each extraction run's output and flag runs superseded by a redelivery."""
    return audits.lineage_audit(
        _read_raw_events(spark, data_dir),
        read_input(spark, data_dir, "redelivered_events"),
    )


LINEAGE_AUDIT_SQL = f"""
SELECT origin, dt, _request_id, _source, count(*) AS row_count, count(DISTINCT event_id) AS event_ids,
       min({sql_parts.parse_iso_timestamp("_extract_ts")}) AS first_extract,
       max({sql_parts.parse_iso_timestamp("_extract_ts")}) AS last_extract,
       min(event_date) AS first_event_date, max(event_date) AS last_event_date,
       count(DISTINCT event_date) AS event_dates,
       origin = 'first' AND dt IN (SELECT dt FROM redelivered_events) AS superseded
FROM (SELECT 'first' AS origin, * FROM {sql_parts.TYPED_RAW}
      UNION ALL SELECT 'redelivery', * FROM {sql_parts.with_parsed_timestamps("redelivered_events")})
GROUP BY origin, dt, _request_id, _source"""


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that differ between a redelivered batch and its original delivery."""
    return audits.redelivery_changes(
        _read_raw_events(spark, data_dir),
        read_input(spark, data_dir, "redelivered_events"),
    )


REDELIVERY_CHANGES_SQL = """
WITH versions AS (
    SELECT dt, event_id, again, to_json((user_id, event_type, event_ts, country, platform, value))::VARCHAR AS content
    FROM (SELECT *, false AS again FROM raw_events UNION ALL SELECT *, true FROM redelivered_events)
    WHERE event_id IS NOT NULL AND dt IN (SELECT dt FROM redelivered_events)
), events AS (
    SELECT dt, event_id, count(*) FILTER (NOT again) AS rows_before, count(*) FILTER (again) AS rows_after,
           list_sort(list(DISTINCT content) FILTER (again)) <> list_sort(list(DISTINCT content) FILTER (NOT again))
               AS differs
    FROM versions GROUP BY dt, event_id
)
SELECT dt, event_id,
       CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'removed' WHEN differs THEN 'changed'
            WHEN rows_before <> rows_after THEN 'recounted' END AS change, rows_before, rows_after
FROM events WHERE change IS NOT NULL"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of event arrival delays, in days, per platform."""
    return audits.late_arrivals(_read_raw_events(spark, data_dir))


LATE_ARRIVALS_SQL = f"""
SELECT platform, (dt - event_date)::INT AS days_late, count(*) AS events, count(DISTINCT dt) AS batches,
       sum(value) AS revenue,
       sum(events) OVER (PARTITION BY platform ORDER BY days_late) / sum(events) OVER (PARTITION BY platform)
           AS cumulative_share
FROM {sql_parts.STANDARDISED_RAW} WHERE event_ts IS NOT NULL GROUP BY platform, days_late"""
