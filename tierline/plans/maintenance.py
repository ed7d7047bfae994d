"""Maintenance jobs that correct stored events.

Each job first scans a few columns to find the affected date partitions, then rewrites only those. The
rewrite is journaled, so a job that fails at any point can safely be rerun.
"""

import logging
from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    when,
)

from tierline.functions.events import any_null
from tierline.functions.times import date_literal, shift_date, utc_date
from tierline.operators.dedupe import keep_greatest
from tierline.operators.frames import (
    collect_distinct_dates,
    join_null_safe,
    join_totals,
    date_filter,
)
from tierline.operators.layers import (
    compute_daily_metrics,
    to_bronze,
    to_silver,
    with_event_date,
)
from tierline.operators.shares import (
    PARTIAL_METRIC_KEYS,
    find_gold_mismatches,
    compute_excess_metrics,
    compute_partial_metrics,
)
from tierline.operators.widening import union_widened
from tierline.plans import publishing
from tierline.plans.event_layer import EventLayer
from tierline.plans.lake import Lake
from tierline.plans.releases import VersionedLake
from tierline.runtime import checkpoint_to_shared_dir, new_scratch_path, staged
from tierline.schema import CORE_FIELDS, GOLD_KEYS
from tierline.sources.indexed import NULL_DATE
from tierline.sources.tables import Table, get_top_level_partition_values

logger = logging.getLogger(__name__)

# An upsert orders the versions of an event by these columns and keeps the greatest.
PRECEDENCE_COLUMNS = (
    "ingest_ts",
    "dt",
    "_stored",
    "event_ts",
    "user_id",
    "event_type",
    "value",
    "event_date",
)


class OrphanFilesError(RuntimeError):
    """Killed writers left uncommitted files, which may contain rows that have since been deleted."""


def repair_event_dates(table: Table) -> DataFrame:
    """Move events stored in the wrong partition to the partition for their UTC date.

    Returns `rows_before`, `moved_out` and `moved_in` for each date that has rows before or after the repair.
    """
    table.recover()
    stored = table.read({"event_ts": "timestamp", "event_date": "date"})
    date_pair_counts = stored.groupBy(
        "event_date", utc_date("event_ts").alias("utc_date")
    ).count()
    row_count = col("count")
    zero = lit(0).cast("long")
    moved_count = when(col("event_date") != col("utc_date"), row_count).otherwise(zero)
    source_and_target = array(
        _named_struct(
            event_date=col("event_date"),
            rows_before=row_count,
            moved_out=moved_count,
            moved_in=zero,
        ),
        _named_struct(
            event_date=col("utc_date"),
            rows_before=zero,
            moved_out=zero,
            moved_in=moved_count,
        ),
    )
    totals = [
        F.sum(name).alias(name) for name in ("rows_before", "moved_out", "moved_in")
    ]
    report = checkpoint_to_shared_dir(
        date_pair_counts.select(inline(source_and_target))
        .groupBy("event_date")
        .agg(*totals)
    )
    report = report.withColumn("rewritten", col("moved_out") + col("moved_in") > 0)
    affected_days = collect_distinct_dates(report.filter("rewritten"), "event_date")
    if affected_days:
        table.rewrite(
            with_event_date(table.read(event_date=affected_days)),
            event_date=affected_days,
        )
    return report


def upsert_events(table: Table, raw_events: DataFrame) -> DataFrame:
    """Upsert raw events into the table, leaving one row per `event_id`.

    The most recently ingested version is kept, so a correction replaces the stored row and a stale
    redelivery doesn't. Ties keep the stored row. Incoming rows with a null core field are ignored.
    Returns each `event_id` with its `action`: inserted, updated or kept.
    """
    table.recover()
    stored = table.read().withColumn("_stored", lit(True))
    incoming = (
        to_bronze(raw_events)
        .filter(~any_null(CORE_FIELDS))
        .withColumn("_stored", lit(False))
    )
    versions = union_widened([stored, incoming])
    decisions = staged(
        _resolve_latest_versions(versions),
        new_scratch_path(table.spark, "merge-decisions"),
    )
    affected_days = collect_distinct_dates(decisions, explode("changed_dates"))
    if affected_days:
        # An event's latest version may be outside the affected partitions, so join against the global latest.
        candidates = versions.filter(date_filter("event_date", affected_days))
        deduplicated = keep_greatest(
            candidates, "event_id", [col(name) for name in PRECEDENCE_COLUMNS]
        )
        global_latest = decisions.select(col("event_id").alias("_id"), "winner")
        is_latest = (col("event_id") == col("_id")) & (
            struct(*PRECEDENCE_COLUMNS) >= col("winner")
        )
        latest_events = deduplicated.join(global_latest, is_latest, "left_semi").drop(
            "_stored"
        )
        table.rewrite(with_event_date(latest_events), event_date=affected_days)
    return decisions.select("event_id", "action")


def _resolve_latest_versions(versions: DataFrame) -> DataFrame:
    """Find the latest version of each event and the date partitions that lose or gain a row as a result."""
    is_stored = col("_stored")
    latest = col("winner")
    by_event_id = versions.groupBy("event_id").agg(
        F.max(struct(*PRECEDENCE_COLUMNS)).alias("winner"),
        count_if(is_stored).alias("stored_rows"),
        collect_set(when(is_stored, col("event_date"))).alias("stored_dates"),
    )
    target_date = utc_date(latest["event_ts"])
    is_in_target_partition = latest["_stored"] & (latest["event_date"] == target_date)
    is_unique_per_partition = col("stored_rows") == size("stored_dates")
    changed_dates = when(
        is_in_target_partition & is_unique_per_partition,
        array_remove("stored_dates", target_date),
    ).otherwise(array_append("stored_dates", target_date))
    action = (
        when(col("stored_rows") == 0, "inserted")
        .when(latest["_stored"], "kept")
        .otherwise("updated")
    )
    return by_event_id.select(
        "event_id",
        "winner",
        action.alias("action"),
        changed_dates.alias("changed_dates"),
    )


def erase_users(lake: Lake, requests: DataFrame) -> DataFrame:
    """Delete users' events up to their `requested_at` from bronze and silver, and restate gold.

    Returns `rows_before`, `rows_erased` and `users_erased` for each layer and date partition. The raw
    zone is not modified, so rerun this after reloading old batches. Expired events remain counted in
    gold. If a killed writer left uncommitted files in a layer, the erasure still runs and then raises
    `OrphanFilesError`, listing the files to delete manually.
    """
    lake.recover()
    cutoffs = _get_erasure_cutoffs(requests)
    reports = {
        "bronze": _build_erasure_report(lake.bronze, cutoffs),
        "silver": _build_erasure_report(lake.silver, cutoffs),
    }
    # Update gold first: once silver is rewritten, a retry could no longer tell which days changed.
    erased_days = collect_distinct_dates(reports["silver"], explode("erased_days"))
    if gold_days := get_top_level_partition_values(
        lake.gold.partitions(event_date=erased_days)
    ):
        _restate_gold(lake, gold_days, cutoffs)
    for table, report in zip((lake.bronze, lake.silver), reports.values()):
        partition_dates = collect_distinct_dates(
            report.filter(col("rows_erased") > 0), "event_date"
        )
        if partition_dates:
            table.rewrite(
                _drop_erased_events(table.read(event_date=partition_dates), cutoffs),
                event_date=partition_dates,
            )
    if orphan_paths := [*lake.bronze.uncommitted(), *lake.silver.uncommitted()]:
        raise OrphanFilesError(
            f"The erasure is complete only once you delete {', '.join(orphan_paths)}"
        )
    bronze_report, silver_report = (
        report.select(lit(name).alias("layer"), "*") for name, report in reports.items()
    )
    return bronze_report.unionByName(silver_report).drop("erased_days")


def _restate_gold(lake: Lake, days: Collection[str], cutoffs: DataFrame) -> None:
    """Recompute published batches' metrics without the erased events. Events no longer in silver stay counted."""
    publishing.refresh_stale_partials(lake, days)
    events = lake.silver.on_days(days, publishing.METRIC_INPUT_FIELDS)
    stored_partials = lake.batch_metrics.on_days(days)
    before, after = (
        lake.silver.without_expired(compute_partial_metrics(df))
        for df in (events, _drop_erased_events(events, cutoffs))
    )
    published = join_null_safe(
        after,
        stored_partials.select(*PARTIAL_METRIC_KEYS),
        PARTIAL_METRIC_KEYS,
        "left_semi",
    ).filter(~any_null(GOLD_KEYS))
    publishing.write_days(
        lake,
        days,
        checkpoint_to_shared_dir(
            published.unionByName(compute_excess_metrics(stored_partials, before))
        ),
    )


def erase_released_users(lake: VersionedLake, requests: DataFrame) -> None:
    """Like `erase_users`, but across every load of a versioned lake, so a rollback can't restore erased events.

    This modifies past releases, and is the only operation that is not atomic for readers.
    """
    bronze, silver, gold = map(lake.table, ("bronze", "silver", "gold"))
    cutoffs = _get_erasure_cutoffs(requests)
    for table in (silver, bronze):
        table.recover()
        key_fields = {
            name: table.fields[name]
            for name in ("user_id", "event_ts", *table.partition_by)
        }
        erased_events = _flag_erased_events(table.read(key_fields), cutoffs).filter(
            "_erased"
        )
        affected_partitions = erased_events.agg(
            *(
                collect_set(col(name).cast("string")).alias(name)
                for name in table.partition_by
            )
        )
        partition_filter = affected_partitions.first().asDict()
        if not partition_filter["load"]:
            continue
        if table is silver:
            # Update gold first: once silver is rewritten, a retry could no longer tell which batches changed.
            batch_filter = {name: partition_filter[name] for name in gold.partition_by}
            retained_events = _drop_erased_events(
                silver.read(silver.fields, **batch_filter), cutoffs
            )
            gold.replace(
                compute_daily_metrics(retained_events, by=gold.partition_by),
                **batch_filter,
            )
        table.rewrite(
            _drop_erased_events(table.read(**partition_filter), cutoffs),
            **partition_filter,
        )


def expire_events(
    lake: Lake,
    retention_days: int,
    layers: Collection[str] = ("silver",),
    as_of: date | str | None = None,
) -> DataFrame:
    """Delete events with a UTC date more than `retention_days` before `as_of` from bronze, silver or both.

    `as_of` defaults to the latest stored batch date. Gold is never modified: a batch's events for a day are
    deleted only if gold counts all of them, and their partial metrics are first recorded in the layer. Later
    loads use that record, so late events add to the day and deleted events are not reloaded or double-counted.

    Returns one row per `layer` and `event_date`, with `rows_before`, `rows_expired` and `action`: kept if the
    day is within retention, expired if rows were deleted, and held if none could be reconciled with gold.
    Days within retention are scanned lazily, so consume the result before the layers change again.
    """
    if retention_days < 0 or not layers or set(layers) - {"bronze", "silver"}:
        raise ValueError(
            "Expected keep_days of at least 0, and bronze, silver or both as layers"
        )
    lake.recover()
    tables = [table for table in (lake.silver, lake.bronze) if table.name in layers]
    for table in (lake.silver, *tables):
        table.require()
    as_of = as_of or max(
        {batch for table in tables for batch in table.batches()}, default=NULL_DATE
    )
    if as_of == NULL_DATE and any(table.days() for table in tables):
        raise ValueError(
            "These layers don't record their batches, so as_of has to be given"
        )
    cutoff = shift_date(as_of or date.min, -retention_days)

    old_days = {day for table in tables for day in table.days() if day < cutoff}
    old_days = get_top_level_partition_values(lake.gold.partitions(event_date=old_days))
    publishing.refresh_stale_partials(lake, old_days)
    published_partials = lake.batch_metrics.on_days(old_days)
    if old_days:
        mismatches = find_gold_mismatches(
            published_partials,
            lake.gold.read(event_date=old_days),
            [*GOLD_KEYS, "events"],
        )
        published_partials = published_partials.filter(
            ~date_filter("event_date", collect_distinct_dates(mismatches, "event_date"))
        )
    published_partials = checkpoint_to_shared_dir(published_partials)
    return reduce(
        DataFrame.union,
        [_expire_layer(table, published_partials, cutoff) for table in tables],
    )


def _expire_layer(
    layer: EventLayer, published_partials: DataFrame, cutoff: str
) -> DataFrame:
    """Record expiring metrics, then delete their rows, so a failed run loses no counts and a rerun finishes it."""
    old_events = layer.on_days(
        [day for day in layer.days() if day < cutoff], publishing.METRIC_INPUT_FIELDS
    )
    partials = checkpoint_to_shared_dir(compute_partial_metrics(to_silver(old_events)))
    matched = join_null_safe(
        published_partials,
        partials.select(*PARTIAL_METRIC_KEYS),
        PARTIAL_METRIC_KEYS,
        "left_semi",
    )
    to_expire = join_null_safe(
        matched,
        compute_excess_metrics(partials, published_partials).select(
            *PARTIAL_METRIC_KEYS
        ),
        PARTIAL_METRIC_KEYS,
        "left_anti",
    )
    to_expire = checkpoint_to_shared_dir(layer.without_expired(to_expire))
    if days := collect_distinct_dates(to_expire, "event_date"):
        layer.expired.replace_days(
            days, layer.expired.on_days(days).unionByName(to_expire), journaled=True
        )

    expired_counts = checkpoint_to_shared_dir(
        layer.only_expired(partials)
        .groupBy("event_date")
        .agg(F.sum("events").alias("rows_expired"))
    )
    if partition_dates := layer.folders_on(
        collect_distinct_dates(expired_counts, "event_date")
    ):
        expired_events = layer.only_expired(
            layer.read(publishing.METRIC_INPUT_FIELDS, event_date=partition_dates)
        )
        partition_dates = collect_distinct_dates(expired_events, "event_date")
        layer.rewrite(
            layer.without_expired(layer.read(event_date=partition_dates)),
            event_date=partition_dates,
        )
    for orphan_path in layer.uncommitted():
        logger.warning(
            "%s was left by a killed writer, and may hold expired rows", orphan_path
        )

    is_recent = col("event_date") >= date_literal(cutoff)
    recent_events = (
        with_event_date(layer.read({"event_ts": "timestamp"}))
        .filter(is_recent)
        .select("event_date", lit(1))
    )
    days = (
        partials.select("event_date", "events")
        .union(recent_events)
        .groupBy("event_date")
    )
    return (
        days.agg(F.sum("events").alias("rows_before"))
        .join(expired_counts, "event_date", "left")
        .select(
            lit(layer.name).alias("layer"),
            "event_date",
            when(is_recent, "kept")
            .when(isnotnull("rows_expired"), "expired")
            .otherwise("held")
            .alias("action"),
            "rows_before",
            coalesce("rows_expired", lit(0)).alias("rows_expired"),
        )
    )


def _get_erasure_cutoffs(requests: DataFrame) -> DataFrame:
    return requests.groupBy("user_id").agg(F.max("requested_at").alias("_erase_until"))


def _flag_erased_events(events: DataFrame, cutoffs: DataFrame) -> DataFrame:
    is_erased = coalesce(col("event_ts") <= col("_erase_until"), lit(False))
    return join_totals(events, cutoffs, "user_id", "left").select(
        *events.columns, is_erased.alias("_erased")
    )


def _drop_erased_events(events: DataFrame, cutoffs: DataFrame) -> DataFrame:
    return _flag_erased_events(events, cutoffs).filter(~col("_erased")).drop("_erased")


def _build_erasure_report(table: Table, cutoffs: DataFrame) -> DataFrame:
    events = table.read(
        {"user_id": "string", "event_ts": "timestamp", "event_date": "date"}
    )
    is_erased = col("_erased")
    return checkpoint_to_shared_dir(
        _flag_erased_events(events, cutoffs)
        .groupBy("event_date")
        .agg(
            count("*").alias("rows_before"),
            count_if(is_erased).alias("rows_erased"),
            count_distinct(when(is_erased, col("user_id"))).alias("users_erased"),
            collect_set(when(is_erased, utc_date("event_ts"))).alias("erased_days"),
        )
    )


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
