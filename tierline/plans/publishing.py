"""Incremental publishing that keeps gold equal to the sum of its per-batch partial metrics (partials).

Partials are stored alongside gold, so a late batch can be added to its day without rescanning that day's other
events, which may have expired. Stored partials that don't reconcile with gold are recomputed. Anything gold still
counts in excess of silver is kept as an unattributed partial, so missing input never removes events from gold.
"""

import logging
from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull

from tierline.functions.events import any_null
from tierline.operators.frames import (
    collect_distinct_dates,
    join_null_safe,
    date_filter,
)
from tierline.operators.layers import merge_metrics, to_silver
from tierline.operators.quality import GOLD_CHECKS
from tierline.operators.shares import (
    BATCH_KEYS,
    find_gold_mismatches,
    compute_excess_metrics,
    compute_partial_metrics,
    to_unattributed_partials,
)
from tierline.plans.event_layer import EventLayer
from tierline.plans.gates import GateResult, run_quality_gate, reconcile_row_count
from tierline.plans.lake import Lake
from tierline.plans.scope import Scope
from tierline.runtime import checkpoint_to_shared_dir
from tierline.schema import ENDPOINT_COLUMN, EVENT_FIELDS, GOLD_KEYS
from tierline.sources.indexed import NULL_DATE
from tierline.sources.tables import get_top_level_partition_values

logger = logging.getLogger(__name__)

METRIC_INPUT_FIELDS = {
    **EVENT_FIELDS,
    ENDPOINT_COLUMN: "string",
    "dt": "date",
    "event_date": "date",
}


def compute_partials_from_silver(
    silver: EventLayer, days: Collection[str] | None, among: Column | None = None
) -> DataFrame:
    """Compute partials for the given UTC days (all if None) from silver's events and its expired-event metrics."""
    partials = compute_partial_metrics(silver.on_days(days, METRIC_INPUT_FIELDS))
    expired_days = (
        silver.expired.days()
        if days is None
        else silver.expired.days().intersection(days)
    )
    if expired_days:
        partials = silver.without_expired(partials).unionByName(
            silver.expired.on_days(expired_days).filter("events > 0")
        )
    return checkpoint_to_shared_dir(
        partials if among is None else partials.filter(among)
    )


def publish_batches(
    lake: Lake,
    batches: Scope,
    silver_result: GateResult | None = None,
    excluded_days: Collection[str] = (),
) -> GateResult:
    """Run the quality gate on silver batches and publish them to gold, replacing their previous contributions.

    Pass the result of their silver load as `silver_result` if that load has just refreshed their days' partials.
    If it wrote every row, the count read back from silver must match. `excluded_days` are left unchanged.
    """
    silver = lake.silver
    partials_table = lake.batch_metrics
    new_partials = compute_partial_metrics(
        silver.of_batches(batches, METRIC_INPUT_FIELDS)
    )
    if silver.expired.folders_of(batches.dates):
        new_partials = silver.without_expired(new_partials).unionByName(
            silver.expired.of_batches(batches).filter("events > 0")
        )
    new_partials = checkpoint_to_shared_dir(new_partials)
    if silver_result and silver_result.written == silver_result.rows:
        reconcile_row_count(
            "Reading silver back", silver_result.rows, count_total_events(new_partials)
        )
    result = run_quality_gate(
        "gold", merge_metrics(new_partials, by=batches.keys), GOLD_CHECKS, batches
    )

    # The batches may have replaced rows with no batch date or endpoint, making those rows' partials stale.
    accepted = result.accepted
    lacks_batch_key = isnull("dt")
    new_partials = accepted.inside(new_partials)
    old_partials = partials_table.of_batches(accepted)
    if not batches.whole_dates:
        lacks_batch_key |= date_filter("dt", accepted.dates) & isnull(ENDPOINT_COLUMN)
        old_partials = old_partials.union(
            partials_table.of_batches(
                Scope.of_dates(lake.spark, "dt", accepted.dates)
            ).filter(lacks_batch_key)
        )
    days = sorted(
        set(
            collect_distinct_dates(new_partials.unionByName(old_partials), "event_date")
        ).difference(excluded_days)
    )
    if not silver_result:
        refresh_stale_partials(lake, days, batches.keys)
    new_partials = new_partials.filter(date_filter("event_date", days))
    other_partials = accepted.outside(partials_table.on_days(days))
    candidate_batch_dates = partials_table.batches().intersection(
        [NULL_DATE, *(() if batches.whole_dates else accepted.dates)]
    )
    if candidate_batch_dates and (
        days_to_recompute := collect_distinct_dates(
            other_partials.filter(lacks_batch_key), "event_date"
        )
    ):
        new_partials = new_partials.unionByName(
            compute_partials_from_silver(
                silver, days_to_recompute, among=lacks_batch_key & ~any_null(GOLD_KEYS)
            )
        )
        unattributed = _remaining_unattributed_partials(
            lake, new_partials, silver.incomplete_days().intersection(days_to_recompute)
        )
        other_partials = other_partials.filter(~lacks_batch_key).unionByName(
            unattributed
        )
    return replace(
        result, written=write_days(lake, days, other_partials.unionByName(new_partials))
    )


def publish_days(
    lake: Lake, new_partials: DataFrame, days: Collection[str], as_one: bool = False
) -> GateResult:
    """Run the quality gate on the partials of whole days and publish those days to gold.

    Counts never decrease for a day that is incomplete in silver: gold keeps any excess over the new partials.
    """
    result = run_quality_gate(
        "gold",
        merge_metrics(new_partials),
        GOLD_CHECKS,
        Scope.of_dates(lake.spark, "event_date", days),
        as_one,
    )
    silver = lake.silver
    days = result.accepted.dates
    new_partials = result.accepted.inside(new_partials)
    incomplete_days = silver.incomplete_days().intersection(days)
    recovered_days = set()
    if incomplete_days:
        refresh_stale_partials(lake, incomplete_days)
        attributed = lake.batch_metrics.on_days(incomplete_days).filter(isnotnull("dt"))
        excess = checkpoint_to_shared_dir(
            compute_excess_metrics(attributed, new_partials).unionByName(
                _remaining_unattributed_partials(lake, new_partials, incomplete_days)
            )
        )
        new_partials = new_partials.unionByName(excess)
        recovered_days = incomplete_days.difference(
            collect_distinct_dates(excess, "event_date")
        )
        for day in sorted(incomplete_days - recovered_days):
            logger.warning("gold: %s keeps events that silver no longer has", day)
    written = write_days(lake, days, new_partials)
    silver.mark_incomplete(complete=recovered_days)
    return replace(result, written=written)


def write_days(lake: Lake, days: Collection[str], partials: DataFrame) -> int:
    """Overwrite the partials and gold aggregates for the given days. Returns the number of gold rows written."""
    lake.gold.create()
    if not days:
        return 0
    # Write gold first: until the partials change, a retry can still find the days a batch previously covered.
    written = lake.gold.replace(merge_metrics(partials), event_date=days)
    lake.batch_metrics.replace_days(days, partials)
    logger.info("gold: %d groups written for %d days", written, len(days))
    return written


def refresh_stale_partials(
    lake: Lake,
    days: Collection[str],
    batch_keys: Sequence[str] = BATCH_KEYS,
    expected_days: Collection[str] = (),
) -> None:
    """Recompute missing or stale partials for the given days.

    Loads call this before modifying silver, while gold and silver still reflect the same batches. Days that
    should be in gold (`expected_days`) are recomputed even if both their gold rows and partials are missing.
    """
    partials_table = lake.batch_metrics
    silver = lake.silver
    gold_days = get_top_level_partition_values(lake.gold.partitions(event_date=days))
    stale_days = (
        partials_table.days()
        .union(expected_days)
        .intersection(days)
        .difference(gold_days)
    )
    if not gold_days and not stale_days:
        return
    lake.gold.create()
    gold = lake.gold.read(event_date=gold_days)
    stale_days.update(
        collect_distinct_dates(
            find_gold_mismatches(partials_table.on_days(gold_days), gold), "event_date"
        )
    )
    if not stale_days:
        return
    logger.warning(
        "gold: the shares of %d days are missing or stale, and are measured from silver",
        len(stale_days),
    )
    gold = gold.filter(date_filter("event_date", stale_days))
    partials = compute_partials_from_silver(
        silver, stale_days, among=~any_null(GOLD_KEYS)
    )
    if mismatched_days := collect_distinct_dates(
        find_gold_mismatches(partials, gold, [*GOLD_KEYS, "events"]), "event_date"
    ):
        if not lake.is_kept_by_day:
            is_mismatched = date_filter("event_date", mismatched_days)
            published = exclude_rejected_batches(
                lake,
                partials.filter(is_mismatched),
                silver,
                any_null(GOLD_KEYS),
                batch_keys,
            )
            partials = checkpoint_to_shared_dir(
                partials.filter(~is_mismatched).unionByName(published)
            )
        excess = checkpoint_to_shared_dir(
            compute_excess_metrics(
                to_unattributed_partials(gold), to_unattributed_partials(partials)
            )
        )
        incomplete_days = find_days_with_more_events(gold, partials)
        silver.mark_incomplete(incomplete_days)
        partials = partials.unionByName(
            excess.filter(date_filter("event_date", incomplete_days))
        )
    partials_table.replace_days(stale_days, partials)


def count_total_events(metrics: DataFrame) -> int:
    return metrics.agg(F.sum("events")).first()[0] or 0


def find_days_with_more_events(metrics: DataFrame, baseline: DataFrame) -> list[str]:
    signed_counts = metrics.select("event_date", "events").union(
        baseline.select("event_date", -col("events"))
    )
    count_diffs = signed_counts.groupBy("event_date").agg(F.sum("events").alias("more"))
    return collect_distinct_dates(count_diffs.filter("more > 0"), "event_date")


def exclude_rejected_batches(
    lake: Lake,
    df: DataFrame,
    layer: EventLayer,
    violation: Column,
    batch_keys: Sequence[str] = BATCH_KEYS,
) -> DataFrame:
    """Drop batches rejected by the next quality gate: those with a `violation` in any row of the layer, on any day.

    If the run log shows that a rejected date was loaded as a single batch, all of its endpoints are dropped.
    """
    batches = Scope.of_dates(layer.spark, "dt", collect_distinct_dates(df, "dt"))
    invalid_events = to_silver(layer.of_batches(batches, METRIC_INPUT_FIELDS)).filter(
        violation
    )
    rejected_batches = checkpoint_to_shared_dir(
        invalid_events.select(*batch_keys).distinct()
    )
    rejected_dates = rejected_batches.join(
        lake.log.table.read().filter(isnull(ENDPOINT_COLUMN)), "dt", "left_semi"
    ).select("dt")
    return join_null_safe(
        join_null_safe(df, rejected_batches, batch_keys, "left_anti"),
        rejected_dates,
        ["dt"],
        "left_anti",
    )


def _remaining_unattributed_partials(
    lake: Lake, new_partials: DataFrame, days: Collection[str]
) -> DataFrame:
    """Return the unattributed partials of incomplete days, minus what the new partials now account for.

    A batch with no stored partial for such a day is either new or restoring lost rows. It is treated as
    restoring if gold already counts it on another day, or if it arrives together with that day's own batch.
    """
    stored_partials = lake.batch_metrics.on_days(days)
    if not days:
        return stored_partials
    new_partials = new_partials.filter(date_filter("event_date", days))
    unmatched = new_partials.join(
        stored_partials.select("event_date", "dt"), ["event_date", "dt"], "left_anti"
    )
    reloaded_days = collect_distinct_dates(
        unmatched.filter(col("dt") == col("event_date")), "event_date"
    )
    is_known_batch = date_filter("dt", lake.batch_metrics.batches() - {NULL_DATE})
    restored = unmatched.filter(
        isnull("dt") | is_known_batch | date_filter("event_date", reloaded_days)
    )
    return compute_excess_metrics(
        to_unattributed_partials(stored_partials.filter(isnull("dt"))),
        to_unattributed_partials(restored),
    )
