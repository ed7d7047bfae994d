"""Detect days that are fully or partly missing from silver or gold, and restore them from the upstream layer.

Data loss is detected by comparing row counts, so only a few columns are scanned, and only days with restored
rows are written. Rows are never removed: if the upstream layer has fewer for a day, that is only reported.
"""

import logging
from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tierline.functions.events import any_null
from tierline.functions.money import sum_money
from tierline.functions.times import is_on_utc_days, utc_date
from tierline.operators.frames import (
    collect_distinct_dates,
    join_null_safe,
    date_filter,
)
from tierline.operators.layers import to_silver, with_event_date
from tierline.operators.quality import SILVER_CHECKS
from tierline.operators.shares import BATCH_KEYS, PARTIAL_METRIC_KEYS
from tierline.plans import publishing
from tierline.plans.event_layer import EventLayer
from tierline.plans.gates import GateResult, run_quality_gate, reconcile_row_count
from tierline.plans.lake import Lake
from tierline.plans.scope import Scope
from tierline.runtime import checkpoint_to_shared_dir, staged, staging_folder
from tierline.schema import ENDPOINT_COLUMN, GOLD_KEYS, quoted
from tierline.sources.tables import MissingTableError

logger = logging.getLogger(__name__)


def require_no_missing_files(lake: Lake, days: Collection[str] | None = None) -> None:
    """Raise `MissingTableError` if bronze or silver is missing files for the given days (all days by default).

    The error lists the affected days per layer. Files are listed but never opened, so this can run far more often
    than `restore_lost_days`. It covers the files previously seen by any job, including this check.
    """
    errors = []
    for layer in (lake.bronze, lake.silver):
        layer.note_losses(days)
        affected_days = layer.incomplete_days() | layer.manifest.dates().difference(
            layer.stored_dates(days)
        )
        if affected_days := (
            affected_days if days is None else affected_days.intersection(days)
        ):
            errors.append(
                f"{layer.name} has lost files of {', '.join(sorted(affected_days))}"
            )
    if errors:
        raise MissingTableError("; ".join(errors))


def restore_lost_days(lake: Lake) -> DataFrame:
    """Restore silver from bronze, then gold from silver. A day that fails its quality gate doesn't block others.

    Returns one row per UTC `event_date` in any layer, with `bronze_rows`, `silver_rows`, `gold_events` and
    `gold_revenue` after the restore. `action` is no_source if bronze lacks the day, restored if a layer regained rows,
    and otherwise unchanged. `refused_by` names the layer whose quality gate rejected the missing rows, if any.

    The job is idempotent. Existing rows are left unchanged and expired rows are not restored.
    """
    lake.recover()
    lake.bronze.require()
    lake.create()
    bronze_counts = checkpoint_to_shared_dir(_count_rows_by_day_and_batch(lake.bronze))
    silver_result, incomplete_silver_days = _restore_silver(lake, bronze_counts)
    gold_result, incomplete_gold_days = _restore_gold(lake)

    def is_on_days(days: set[str]) -> Column:
        return date_filter("event_date", days)

    restored_days = {*silver_result.accepted.dates, *gold_result.accepted.dates}
    action = (
        when(col("bronze_rows") == 0, "no_source")
        .when(is_on_days(restored_days), "restored")
        .otherwise("unchanged")
    )
    refused_by = when(
        is_on_days(incomplete_silver_days - {*silver_result.accepted.dates}), "silver"
    )
    refused_by = refused_by.when(
        is_on_days(incomplete_gold_days - {*gold_result.accepted.dates}), "gold"
    )
    logger.info(
        "restored %d days of silver and %d of gold",
        silver_result.accepted.size,
        gold_result.accepted.size,
    )
    totals = _aggregate_daily_totals(lake, bronze_counts)
    return checkpoint_to_shared_dir(
        totals.select(
            "event_date",
            action.alias("action"),
            *totals.columns[1:],
            refused_by.alias("refused_by"),
        )
    )


def _count_rows_by_day_and_batch(layer: EventLayer) -> DataFrame:
    return (
        with_event_date(layer.read(publishing.METRIC_INPUT_FIELDS))
        .groupBy(*PARTIAL_METRIC_KEYS)
        .agg(count("*").alias("events"))
    )


def _restore_silver(
    lake: Lake, bronze_counts: DataFrame
) -> tuple[GateResult, set[str]]:
    """Append bronze rows that are missing from silver. Returns the gate result and all days that had missing rows."""
    bronze, silver = lake.bronze, lake.silver
    signed_counts = silver.without_expired(bronze_counts).union(
        _count_rows_by_day_and_batch(silver).withColumn("events", -col("events"))
    )
    count_diffs = checkpoint_to_shared_dir(
        signed_counts.groupBy(*PARTIAL_METRIC_KEYS).agg(F.sum("events").alias("more"))
    )
    bronze.mark_incomplete(
        collect_distinct_dates(
            bronze.without_expired(count_diffs.filter("more < 0")), "event_date"
        )
    )

    incomplete_keys = count_diffs.filter("more > 0").select(*PARTIAL_METRIC_KEYS)
    incomplete_days = set(collect_distinct_dates(incomplete_keys, "event_date"))
    source_events = to_silver(bronze.on_days(incomplete_days))
    events_to_validate = source_events
    if not lake.is_kept_by_day:
        # These layers reject batches rather than days, and a rejected batch must not be restored or block its days.
        violation = reduce(or_, (check.violation() for check in SILVER_CHECKS))
        incomplete_keys = checkpoint_to_shared_dir(
            publishing.exclude_rejected_batches(
                lake, incomplete_keys, bronze, violation
            )
        )
        events_to_validate = _filter_by_batch_day(
            source_events, incomplete_keys, [], "left_semi"
        )
    scope = Scope.of_dates(
        lake.spark, "event_date", collect_distinct_dates(incomplete_keys, "event_date")
    )
    result = run_quality_gate(
        "silver", with_event_date(events_to_validate), SILVER_CHECKS, scope
    )

    if accepted_days := result.accepted.dates:
        existing_events = with_event_date(
            silver.on_days(accepted_days, publishing.METRIC_INPUT_FIELDS)
        )
        candidates = _filter_by_batch_day(
            source_events.filter(is_on_utc_days("event_ts", accepted_days)),
            incomplete_keys,
            [],
            "left_semi",
        )
        with staging_folder(lake.spark, "restored") as staging_dir:
            missing_events = staged(
                _filter_by_batch_day(
                    candidates, existing_events, ["event_id"], "left_anti"
                ),
                f"{staging_dir}/rows",
            )
            parts = silver.parts_of(missing_events)
            with silver.adding(parts):
                reconcile_row_count(
                    "silver",
                    sum(part.rows for part in parts),
                    silver.expecting(parts).append(missing_events),
                )
        # A lost duplicate is indistinguishable from the remaining copy, so a day can have fewer rows but no missing events.
        restored_days = {part.day for part in parts}
        incomplete_days -= set(accepted_days) - restored_days
        result = GateResult(
            "silver",
            result.verdicts,
            Scope.of_dates(lake.spark, "event_date", restored_days),
            result.rows,
        )
    return result, incomplete_days


def _filter_by_batch_day(
    events: DataFrame, reference: DataFrame, extra_keys: list[str], how: str
) -> DataFrame:
    """Semi- or anti-join events to `reference` on UTC day (its `event_date`), batch keys and `extra_keys`."""
    join_keys = [
        *extra_keys,
        *(
            key
            for key in BATCH_KEYS
            if key != ENDPOINT_COLUMN or ENDPOINT_COLUMN in events.columns
        ),
    ]
    reference = reference.select(col("event_date").alias("_day"), *join_keys)
    filtered = join_null_safe(
        events.withColumn("_day", utc_date("event_ts")),
        reference,
        ["_day", *join_keys],
        how,
    )
    return filtered.select(*map(quoted, events.columns))


def _restore_gold(lake: Lake) -> tuple[GateResult, set[str]]:
    """Publish the days on which silver has more events than gold. Returns the gate result and all such days."""
    silver, gold = lake.silver, lake.gold.read()
    partials = publishing.compute_partials_from_silver(silver, None)
    incomplete_gold_days = days_to_publish = publishing.find_days_with_more_events(
        partials, gold
    )
    silver.mark_incomplete(publishing.find_days_with_more_events(gold, partials))
    if incomplete_gold_days and not lake.is_kept_by_day:
        is_incomplete = date_filter("event_date", incomplete_gold_days)
        accepted_partials = publishing.exclude_rejected_batches(
            lake, partials.filter(is_incomplete), silver, any_null(GOLD_KEYS)
        )
        partials = checkpoint_to_shared_dir(
            partials.filter(~is_incomplete).unionByName(accepted_partials)
        )
        days_to_publish = publishing.find_days_with_more_events(partials, gold)

    # Drop the unattributed partials of days that are complete in silver again. This doesn't require rewriting gold.
    incomplete_silver_days = silver.incomplete_days()
    if incomplete_silver_days and (
        recovered_days := incomplete_silver_days.difference(
            publishing.find_days_with_more_events(gold, partials), days_to_publish
        )
    ):
        lake.batch_metrics.replace_days(
            recovered_days, partials.filter(date_filter("event_date", recovered_days))
        )
        silver.mark_incomplete(complete=recovered_days)
    return publishing.publish_days(
        lake,
        partials.filter(date_filter("event_date", days_to_publish)),
        days_to_publish,
    ), set(incomplete_gold_days)


def _aggregate_daily_totals(lake: Lake, bronze_counts: DataFrame) -> DataFrame:
    layer_metrics = [
        bronze_counts.select("event_date", col("events").alias("bronze_rows")),
        _count_rows_by_day_and_batch(lake.silver).select(
            "event_date", col("events").alias("silver_rows")
        ),
        lake.gold.read().select(
            "event_date", col("events").alias("gold_events"), "revenue"
        ),
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        layer_metrics,
    )
    counts = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("bronze_rows", "silver_rows", "gold_events")
    ]
    return combined.groupBy("event_date").agg(
        *counts, sum_money("revenue").alias("gold_revenue")
    )
