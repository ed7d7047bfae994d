"""The bronze, silver and gold jobs.

Bronze and silver read all input columns only when writing. The quality gate and per-date counts read just a few
columns regardless of the number of dates, and JSON is parsed only once. Each requested date is validated
independently: a failing date is left unchanged and doesn't block the others. If no dates are given, all input is
validated together.

A missing input layer or requested date raises `MissingTableError` before anything is written. A date that has
lost only some of its files is marked incomplete, and the downstream layer retains its data from those files.
"""

import logging
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from tierline.functions.times import normalize_iso_dates
from tierline.operators.frames import (
    collect_distinct_dates,
    join_null_safe,
    date_filter,
)
from tierline.operators.layers import to_bronze, to_silver
from tierline.operators.quality import BRONZE_CHECKS, SILVER_CHECKS
from tierline.operators.shares import compute_partial_metrics
from tierline.plans import publishing
from tierline.plans.event_layer import EventLayer
from tierline.plans.gates import GateResult, run_quality_gate, reconcile_row_count
from tierline.plans.lake import Lake
from tierline.plans.scope import Scope
from tierline.runtime import staged, staging_folder
from tierline.sources.raw import RawSource, RawZone
from tierline.sources.tables import Table, get_top_level_partition_values

logger = logging.getLogger(__name__)

Dates = date | str | Iterable[date | str]


def bronze_job(raw: RawSource, lake: Lake, dates: Dates | None = None) -> GateResult:
    """Cast and validate raw batches, then overwrite each batch in bronze. Expired rows are not reloaded."""
    batches = Scope.of_dates(
        lake.spark, "dt", raw.dates() if dates is None else normalize_iso_dates(dates)
    )
    lake.recover()
    return load_bronze(raw, lake, batches, as_one=dates is None)


def silver_job(
    lake: Lake, dates: Dates | None = None, trust_input: bool = False
) -> GateResult:
    """Standardise and validate bronze events by event date, then overwrite those dates in silver.

    Where bronze is known to have lost or expired rows, silver retains the events missing from bronze. `trust_input`
    marks the dates as complete in bronze, so that only expired events are retained.
    """
    lake.recover()
    bronze = lake.bronze
    target_dates = (
        bronze.stored_dates() if dates is None else normalize_iso_dates(dates)
    )
    bronze.require_dates(target_dates)
    bronze.note_losses(None if dates is None else target_dates)
    if trust_input:
        bronze.mark_incomplete(complete=target_dates)
    return load_silver_dates(lake, target_dates, as_one=dates is None)


def gold_job(
    lake: Lake,
    dates: Dates | None = None,
    day_by_day: bool = False,
    trust_input: bool = False,
) -> GateResult:
    """Aggregate silver by UTC day, validate the metrics, and overwrite those days in gold.

    Events count towards the UTC day of their timestamp, whichever partition holds them. If `dates` is given, only
    partitions that may contain those days are read. `day_by_day` validates each day independently even without `dates`.

    The metrics still include events that have expired from silver. They also include events known to be lost, unless
    `trust_input` marks the days as complete.
    """
    lake.recover()
    silver = lake.silver
    target_dates = None if dates is None else normalize_iso_dates(dates)
    silver.require_dates(target_dates or (), wherever_filed=True)
    partials_df = publishing.compute_partials_from_silver(silver, target_dates)
    days = (
        collect_distinct_dates(partials_df, "event_date")
        if target_dates is None
        else target_dates
    )
    # Index externally written partitions now: once a file is lost, its event days can no longer be read.
    silver.holdings()
    silver.note_losses(target_dates)
    if trust_input:
        silver.mark_incomplete(complete=days)
    else:
        _mark_incomplete_dates(silver, lake.gold, days)
    return publishing.publish_days(
        lake, partials_df, days, as_one=dates is None and not day_by_day
    )


@contextmanager
def typed_batches(raw: RawSource, batches: Scope) -> Iterator[DataFrame]:
    """Yield raw batches as bronze rows. Files are parsed once and staged until the context exits."""
    bronze_df = to_bronze(raw.read(batches.dates))
    with staging_folder(bronze_df.sparkSession, "parsed") as staging_dir:
        yield batches.inside(
            staged(bronze_df, f"{staging_dir}/rows")
            if isinstance(raw, RawZone)
            else bronze_df
        )


def load_bronze(
    raw: RawSource, lake: Lake, batches: Scope, as_one: bool = False
) -> GateResult:
    bronze = lake.bronze
    with typed_batches(raw, batches) as df:
        result = run_quality_gate("bronze", df, BRONZE_CHECKS, batches, as_one)
        df = bronze.without_expired(result.accepted.inside(df))
        partition_counts = bronze.parts_of(df)
        _mark_incomplete_dates(
            bronze, lake.silver, {part.folder for part in partition_counts}
        )
        return _reconcile_written_rows(
            result,
            sum(part.rows for part in partition_counts),
            bronze.put_batches(df, result.accepted, partition_counts),
        )


def load_silver(
    raw: RawSource,
    lake: Lake,
    batches: Scope,
    bronze_result: GateResult | None = None,
    exclude_dates: Collection[str] = (),
) -> GateResult:
    """Load bronze batches into silver, replacing their existing rows on all event dates except `exclude_dates`.

    Other batches are not read from bronze, so they don't need to be present there. If `bronze_result` is given,
    the number of rows read must match the number accepted by that bronze load.
    """
    bronze, silver = lake.bronze, lake.silver
    # Expired rows are never reloaded into bronze, so a batch that has any must be read from raw.
    is_partial = bronze.expired.folders_of(batches.dates)
    df = to_silver(
        batches.inside(to_bronze(raw.read(batches.dates)))
        if is_partial
        else bronze.of_batches(batches)
    )
    result = run_quality_gate("silver", df, SILVER_CHECKS, batches)
    if bronze_result:
        reconcile_row_count(
            "Reading bronze back", bronze_result.rows, result.rows + result.refused_rows
        )

    accepted = result.accepted
    accepted_df = result.accepted.inside(df)
    df = silver.without_expired(accepted_df).filter(
        ~date_filter("event_date", exclude_dates)
    )
    partition_counts = silver.parts_of(df)
    partition_index = silver.holdings()
    existing_days = {
        day
        for partition in silver.folders_of(accepted.dates)
        for day in partition_index[partition].days
    }
    has_expired = silver.expired.folders_of(accepted.dates)
    if has_expired:
        existing_days.update(
            collect_distinct_dates(silver.expired.of_batches(accepted), "event_date")
        )
    silver.create()
    expected_days = () if lake.is_kept_by_day else silver.days()
    publishing.refresh_stale_partials(
        lake,
        existing_days.union(part.day for part in partition_counts),
        batches.keys,
        expected_days,
    )
    _mark_incomplete_dates(
        silver, lake.gold, {part.folder for part in partition_counts}
    )
    written = silver.put_batches(df, accepted, partition_counts)
    if has_expired:
        silver.restate_expired(accepted, compute_partial_metrics(accepted_df))
    return _reconcile_written_rows(
        result, sum(part.rows for part in partition_counts), written
    )


def load_silver_dates(
    lake: Lake, dates: Collection[str], as_one: bool = False
) -> GateResult:
    bronze, silver = lake.bronze, lake.silver
    df = to_silver(bronze.read(event_date=dates))
    result = run_quality_gate(
        "silver",
        df,
        SILVER_CHECKS,
        Scope.of_dates(lake.spark, "event_date", dates),
        as_one,
    )
    dates = set(result.accepted.dates)
    df = silver.without_expired(df)

    silver.create()
    publishing.refresh_stale_partials(
        lake, _mark_incomplete_dates(silver, lake.gold, dates)
    )
    expired_days = bronze.expired.days()
    incomplete_days = dates.intersection(bronze.incomplete_days())
    merge_dates = dates.intersection(
        [*incomplete_days, *(silver.folders_on(expired_days) if expired_days else ())]
    )
    written = silver.put_dates(
        df.filter(date_filter("event_date", dates - merge_dates)), dates - merge_dates
    )
    if merge_dates:
        df = df.filter(date_filter("event_date", merge_dates))
        join_keys = ["event_date", "dt"]
        existing_df = silver.read(event_date=merge_dates)
        is_incomplete = date_filter("event_date", incomplete_days)
        retained_df = join_null_safe(
            existing_df.filter(~is_incomplete),
            df.select(*join_keys).distinct(),
            join_keys,
            "left_anti",
        )
        retained_df = retained_df.unionByName(
            _find_missing_events(existing_df.filter(is_incomplete), df)
        )
        restored_dates = merge_dates.difference(
            collect_distinct_dates(retained_df, "event_date")
        )
        written += silver.rewrite_beside(df, retained_df, event_date=merge_dates)
        bronze.mark_incomplete(complete=restored_dates)
    return _reconcile_written_rows(
        result, written if silver.expired.has_folders() else result.rows, written
    )


def _find_missing_events(existing_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return existing events missing from the source, except those superseded by another extraction of their batch."""
    event_keys = ["event_date", "dt", "event_id"]
    common_columns = set(existing_df.columns).intersection(source_df.columns)
    batch_keys = [
        name for name in ("event_date", "dt", "_source") if name in common_columns
    ]
    delivery_keys = [*batch_keys, *common_columns.intersection(["_request_id"])]
    deliveries_df = source_df.select(*delivery_keys).distinct()
    missing_deliveries_df = join_null_safe(
        existing_df.select(*delivery_keys).distinct(),
        deliveries_df,
        delivery_keys,
        "left_anti",
    )
    superseded_df = join_null_safe(
        missing_deliveries_df,
        deliveries_df.select(*batch_keys),
        batch_keys,
        "left_semi",
    )
    missing_events_df = join_null_safe(
        existing_df, source_df.select(*event_keys), event_keys, "left_anti"
    )
    return join_null_safe(missing_events_df, superseded_df, delivery_keys, "left_anti")


def _mark_incomplete_dates(
    layer: EventLayer, downstream: Table, dates: Collection[str]
) -> set[str]:
    """Mark dates as incomplete if they exist downstream but are neither stored nor expired in `layer`, and return them."""
    missing_dates = set(
        get_top_level_partition_values(downstream.partitions(event_date=dates))
    )
    missing_dates -= set(
        get_top_level_partition_values(layer.data_files(event_date=missing_dates))
    )
    if missing_dates := missing_dates and missing_dates - layer.expired.days():
        logger.warning(
            "%s has lost %s, which the next layer has",
            layer.name,
            ", ".join(sorted(missing_dates)),
        )
        layer.mark_incomplete(missing_dates)
    return missing_dates


def _reconcile_written_rows(
    result: GateResult, expected: int, written: int
) -> GateResult:
    reconcile_row_count(f"The write of {result.name}", expected, written)
    logger.info("%s: %d rows accepted, %d written", result.name, result.rows, written)
    return replace(result, written=written)
