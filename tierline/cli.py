"""Command-line interface: `python -m tierline <command>`. Exits with status 1 if a check or operation fails."""

import argparse
import logging
import os
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import SparkSession

from tierline.functions.times import normalize_iso_dates
from tierline.operators.quality import DataQualityError
from tierline.plans import compaction, extract, layers, maintenance, refresh, restore
from tierline.plans.extract import Extraction
from tierline.plans.gates import GateResult, RowCountError
from tierline.plans.lake import Lake
from tierline.plans.releases import VersionedLake, ReleaseError
from tierline.schema import ENDPOINT_COLUMN
from tierline.sources.api import (
    PAGES_PER_ROUND,
    EventsApi,
    LiveApi,
    RateLimit,
    plan_runs,
)
from tierline.sources.paging import EnvironmentKey
from tierline.sources.raw import MissingBatchError, RawZone
from tierline.sources.tables import (
    DEFAULT_FILE_MB,
    MissingTableError,
    MixedLayoutError,
    Table,
)

logger = logging.getLogger("tierline")

# Maps each path option to its environment variable and default value.
PATH_OPTIONS = {
    "raw": ("RAW_EVENTS_PATH", "data/raw/events"),
    "bronze": ("BRONZE_EVENTS_PATH", "data/out/bronze/events"),
    "silver": ("SILVER_EVENTS_PATH", "data/out/silver/events"),
    "gold": ("GOLD_DAILY_METRICS_PATH", "data/out/gold/daily_metrics"),
    "state": ("TIERLINE_STATE_PATH", None),
}

COMMANDS = {
    "run": "extract the dates from the API and take them to gold",
    "extract": "extract the dates from the API into the raw zone",
    "backfill": "extract those of the dates that haven't landed yet",
    "bronze": "load raw batches into bronze; without dates, all as one",
    "silver": "standardise bronze event dates; without dates, all as one",
    "gold": "measure silver event dates; without dates, all as one",
    "refresh": "take raw batches to gold; without dates, the whole raw zone as one",
    "resume": "finish the batches that were stopped between layers",
    "status": "count the batches by outcome, and list every one that is not published",
    "compact": "merge the batches' files in bronze and silver to the target size",
    "repair": "move bronze and silver events to the folder of their UTC date",
    "erase": "delete the events that --requests names from the layers, and from --releases if given",
    "expire": "delete from --layers the events more than --keep-days older than the date or the newest batch",
    "verify": "name the days on which bronze or silver has lost files, from their listings alone",
    "restore": "restore the days that silver or gold have lost from the layer before",
    "publish": "release raw batches to all layers under --releases at once; without dates, every batch",
    "rollback": "make a new release with the content of release --to",
}
API_COMMANDS = ("run", "extract", "backfill")
REQUIRED_OPTIONS = {
    "erase": ("requests",),
    "expire": ("keep_days",),
    "publish": ("releases",),
    "rollback": ("releases", "to"),
}
HANDLED_ERRORS = (
    DataQualityError,
    MissingBatchError,
    MissingTableError,
    MixedLayoutError,
    ReleaseError,
    RowCountError,
    compaction.CompactionError,
    extract.ExtractionError,
    maintenance.OrphanFilesError,
)


def date_range(text: str) -> list[date]:
    """Parse a single date (`2025-03-01`) or an inclusive range (`2025-03-01..2025-03-07`)."""
    start, _, end = text.partition("..")
    start_date = date.fromisoformat(start)
    end_date = date.fromisoformat(end or start)
    if end_date < start_date:
        raise ValueError(f"{text} ends before it starts")
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def whole_number(text: str) -> int:
    if int(text) < 0:
        raise ValueError(f"{text} is negative")
    return int(text)


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="tierline",
        epilog="commands:\n"
        + "\n".join(
            f"  {name:9} {description}" for name, description in COMMANDS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("command", choices=COMMANDS, metavar="command")
    parser.add_argument(
        "--process-date",
        dest="dates",
        type=date_range,
        default=os.environ.get("PROCESS_DATE") or None,
        metavar="DATE[..DATE]",
        help="the dates to process, each gated on its own (default: $PROCESS_DATE)",
    )
    for name, (env_var, default) in PATH_OPTIONS.items():
        parser.add_argument(
            f"--{name}",
            default=os.environ.get(env_var, default),
            help=f"default: ${env_var} or {default or 'beside gold'}",
        )
    parser.add_argument(
        "--target-file-mb",
        type=float,
        default=os.environ.get("TARGET_FILE_MB", DEFAULT_FILE_MB),
    )
    parser.add_argument(
        "--infer-fields",
        action="store_true",
        help="give undeclared raw fields typed columns",
    )
    parser.add_argument(
        "--base-url", action="append", help="repeatable (default: $EVENTS_API_BASE_URL)"
    )
    parser.add_argument(
        "--requests-per-second", type=float, help="the API's rate limit"
    )
    parser.add_argument(
        "--pages-per-leg",
        type=whole_number,
        default=PAGES_PER_ROUND,
        help="between saved cursors",
    )
    parser.add_argument(
        "--key-on-executors",
        action="store_true",
        help="read $EVENTS_API_KEY there, not here",
    )
    parser.add_argument(
        "--requests", metavar="PATH", help="a Parquet table of user_id and requested_at"
    )
    parser.add_argument("--keep-days", type=whole_number, help="the retention period")
    parser.add_argument(
        "--layers",
        nargs="+",
        choices=("bronze", "silver"),
        default=["silver"],
        help="to expire",
    )
    parser.add_argument(
        "--trust-input",
        action="store_true",
        help="let silver or gold shrink to incomplete input",
    )
    parser.add_argument(
        "--releases",
        default=os.environ.get("TIERLINE_RELEASES_PATH") or None,
        help="the folder of a lake that is read through releases (default: $TIERLINE_RELEASES_PATH)",
    )
    parser.add_argument(
        "--to", type=whole_number, metavar="RELEASE", help="the release to go back to"
    )
    options = parser.parse_args(argv)
    for name in REQUIRED_OPTIONS.get(options.command, ()):
        if getattr(options, name) in (None, ""):
            parser.error(f"{options.command} needs --{name.replace('_', '-')}")
    options.state = options.state or f"{options.gold.rstrip('/')}_state"
    if options.command in API_COMMANDS:
        options.base_url = options.base_url or [
            os.environ.get("EVENTS_API_BASE_URL", "")
        ]
        env_var = EnvironmentKey().variable
        options.key = (
            EnvironmentKey()
            if options.key_on_executors
            else os.environ.get(env_var, "").strip()
        )
        if not (
            options.dates and all(map(str.strip, options.base_url)) and options.key
        ):
            parser.error(
                f"{options.command} needs a process date, a base URL and ${env_var}"
            )
    return options


def _run_api_command(
    options: argparse.Namespace, api: EventsApi, raw_zone: RawZone, lake: Lake
) -> list[Extraction | GateResult]:
    runs = plan_runs(raw_zone.spark, options.base_url, options.dates)
    if options.command == "backfill":
        return extract.backfill(api, raw_zone, runs, options.key, lake.log)
    extraction = extract.extract_runs(api, raw_zone, runs, options.key, lake.log)
    if options.command == "extract":
        return [extraction]
    return [
        extraction,
        *refresh.advance(
            _infer_raw_fields(raw_zone, lake, options), lake, extraction.landed
        ),
    ]


def _infer_raw_fields(
    raw_zone: RawZone, lake: Lake, options: argparse.Namespace
) -> RawZone:
    if not options.infer_fields:
        return raw_zone
    bronze_schema = lake.bronze.read().schema if lake.bronze.exists() else None
    return raw_zone.with_inferred_fields(
        options.dates and normalize_iso_dates(options.dates), bronze_schema
    )


def _print_status(lake: Lake) -> None:
    status_df = lake.log.status()
    for outcome, batch_count in sorted(status_df.groupBy("outcome").count().collect()):
        print(f"{outcome}: {batch_count}")
    for batch in (
        status_df.filter("outcome != 'published'")
        .orderBy("dt", ENDPOINT_COLUMN)
        .toLocalIterator()
    ):
        failures = ", ".join(
            f"{check} ({row_count})" for check, row_count in batch.failures or ()
        )
        print(
            batch.dt,
            batch[ENDPOINT_COLUMN] or "-",
            batch.outcome,
            f"at {batch.stage}",
            failures,
        )


def _get_existing_layers(lake: Lake) -> list[Table]:
    lake.recover()
    return [table for table in (lake.bronze, lake.silver) if table.exists()]


def _restore(lake: Lake) -> None:
    report_df = restore.restore_lost_days(lake).filter(
        "action != 'unchanged' OR refused_by IS NOT NULL"
    )
    for row in report_df.orderBy("event_date").collect():
        print(
            row.event_date,
            row.action,
            *(["refused by", row.refused_by] if row.refused_by else []),
        )


def _publish(
    options: argparse.Namespace, raw_zone: RawZone, versioned_lake: VersionedLake
) -> GateResult:
    dates = normalize_iso_dates(options.dates) if options.dates else raw_zone.dates()
    raw_zone.require(dates)
    release, gate_result = versioned_lake.publish(raw_zone, dates)
    print(f"release {release.number}")
    return gate_result


def _run_job(
    options: argparse.Namespace, raw_zone: RawZone, lake: Lake
) -> list[GateResult]:
    versioned_lake = options.releases and VersionedLake(
        lake.spark, options.releases, options.target_file_mb
    )
    match options.command:
        case "bronze":
            return [layers.bronze_job(raw_zone, lake, options.dates)]
        case "silver":
            return [layers.silver_job(lake, options.dates, options.trust_input)]
        case "gold":
            return [
                layers.gold_job(lake, options.dates, trust_input=options.trust_input)
            ]
        case "refresh" if options.dates:
            return refresh.incremental_refresh(raw_zone, lake, options.dates)
        case "refresh":
            return refresh.full_refresh(raw_zone, lake)
        case "resume":
            return refresh.resume(raw_zone, lake)
        case "status":
            _print_status(lake)
        case "compact":
            compaction.compact_lake(lake)
        case "repair":
            for table in _get_existing_layers(lake) or [lake.bronze]:
                maintenance.repair_event_dates(table)
        case "erase":
            requests_df = lake.spark.read.parquet(options.requests)
            if not versioned_lake or _get_existing_layers(lake):
                maintenance.erase_users(lake, requests_df)
            if versioned_lake:
                maintenance.erase_released_users(versioned_lake, requests_df)
        case "expire":
            report_df = maintenance.expire_events(
                lake, options.keep_days, options.layers, max(options.dates or [None])
            )
            for action, count in sorted(report_df.groupBy("action").count().collect()):
                print(f"{action}: {count}")
        case "verify":
            restore.require_no_missing_files(
                lake, options.dates and normalize_iso_dates(options.dates)
            )
        case "restore":
            _restore(lake)
        case "publish":
            return [_publish(options, raw_zone, versioned_lake)]
        case "rollback":
            print(f"release {versioned_lake.roll_back(options.to).number}")
    return []


def main(argv: Sequence[str] | None = None, api: EventsApi | None = None) -> int:
    options = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"tierline {options.command}").getOrCreate()
    raw_zone = RawZone(spark, options.raw, target_file_mb=options.target_file_mb)
    lake = Lake(
        spark,
        options.bronze,
        options.silver,
        options.gold,
        options.state,
        options.target_file_mb,
    )
    try:
        if options.command in API_COMMANDS:
            rate_limit = (
                RateLimit(options.requests_per_second)
                if options.requests_per_second
                else None
            )
            results = _run_api_command(
                options,
                api or LiveApi(rate_limit, pages_per_leg=options.pages_per_leg),
                raw_zone,
                lake,
            )
        else:
            results = _run_job(
                options, _infer_raw_fields(raw_zone, lake, options), lake
            )
        for result in results:
            result.raise_if_failed()
    except HANDLED_ERRORS as error:
        logger.error("%s", error)
        return 1
    return 0
