"""Extract events from the API into the raw zone as JSON Lines."""

import logging
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, col, struct, when, xxhash64

from tierline.functions import json_text
from tierline.functions.reuse import bind_once
from tierline.operators.frames import collect_distinct_dates, date_filter
from tierline.operators.pages import Lineage, explode_items_with_lineage
from tierline.plans.layers import Dates
from tierline.plans.runlog import RunLog
from tierline.plans.scope import Scope
from tierline.runtime import checkpoint_to_shared_dir
from tierline.schema import ENDPOINT_COLUMN
from tierline.sources import files
from tierline.sources.api import (
    RUN_KEYS,
    EventsApi,
    fetch_and_persist,
    get_run_outcomes,
    get_fetched_pages,
    plan_runs,
)
from tierline.sources.paging import ApiKey, EnvironmentKey, resolve_api_key
from tierline.sources.raw import RawZone, resolve_endpoint

logger = logging.getLogger(__name__)

# Raw zone directory that stages fetched pages until they land, and how long a retry may resume from them.
FETCH_PROGRESS_DIR = "_fetching"
RESUME_WINDOW_SECONDS = 24 * 3_600


class ExtractionError(RuntimeError):
    """Raised when one or more runs end before fetching all their pages."""


@dataclass(frozen=True)
class Extraction:
    """The result of an extraction. `outcomes` holds each run's final status, and `landed` the successful runs."""

    outcomes: DataFrame
    landed: Scope

    def raise_if_failed(self) -> None:
        failure_counts = (
            self.outcomes.filter(col("outcome") != "ok")
            .groupBy("outcome")
            .count()
            .collect()
        )
        if failure_counts:
            summary = ", ".join(
                f"{outcome} ({run_count})"
                for outcome, run_count in sorted(failure_counts)
            )
            raise ExtractionError(f"Extraction runs failed: {summary}")


def extract(
    api: EventsApi,
    zone: RawZone,
    base_urls: str | Iterable[str],
    dates: Dates,
    key: ApiKey,
    run_log: RunLog | None = None,
) -> Extraction:
    """Extract the given dates from one or more endpoints. Raise `ValueError` if a URL or the key is blank."""
    return extract_runs(
        api, zone, plan_runs(zone.spark, base_urls, dates), key, run_log
    )


def extract_runs(
    api: EventsApi,
    zone: RawZone,
    runs_df: DataFrame,
    key: ApiKey,
    run_log: RunLog | None = None,
    lineage: Lineage | None = None,
) -> Extraction:
    """Fetch each run (`base_url`, `dt`) once, and write the successful runs to the raw zone with their lineage.

    A run overwrites its previous output and preserves other endpoints' records for the same date.
    A failed run lands no data, not even the pages it already fetched, and keeps its previous output.

    If the job crashes, retrying the same runs within a day resumes from their saved cursors.
    """
    if not isinstance(key, EnvironmentKey):
        key = resolve_api_key(key)
    with _progress_folder(zone, runs_df) as progress_dir:
        fetched_df = fetch_and_persist(api, runs_df, key, progress_dir)
        outcomes_df = checkpoint_to_shared_dir(get_run_outcomes(fetched_df))
        succeeded_df = outcomes_df.filter(col("outcome") == "ok")
        landed = Scope.of_units(
            succeeded_df.select("dt", col("base_url").alias(ENDPOINT_COLUMN))
        )
        if landed.size:
            pages_df = landed.inside(
                get_fetched_pages(fetched_df).withColumn(
                    ENDPOINT_COLUMN, col("base_url")
                )
            )
            # A single task fetches all of a run's pages, so rebalance before exploding them.
            lines_df = explode_items_with_lineage(
                pages_df.hint("rebalance"), lineage or Lineage()
            ).select("dt", "line")
            zone.table.recover()
            existing_dates = zone.dates(landed.dates)
            zone.land(
                lines_df.unionByName(
                    _read_other_endpoints(zone, existing_dates, landed)
                ),
                landed.dates,
                bool(existing_dates),
            )
    if run_log:
        run_log.record("raw", _outcomes_to_verdicts(outcomes_df))
    logger.info("raw: %d runs landed", landed.size)
    return Extraction(outcomes_df, landed)


def backfill(
    api: EventsApi,
    zone: RawZone,
    runs_df: DataFrame,
    key: ApiKey,
    run_log: RunLog,
    dates_per_step: int = 30,
) -> list[Extraction]:
    """Extract the runs that are not yet recorded as landed in the run log.

    Progress is logged after every `dates_per_step` dates, so an interrupted or partially failed
    backfill can simply be rerun. Configure the API with a `RateLimit` to stay within its quota,
    and use an `EnvironmentKey` to keep the key on the executors.
    """
    landed_df = run_log.landed().withColumnRenamed(ENDPOINT_COLUMN, "base_url")
    pending_df = checkpoint_to_shared_dir(
        runs_df.join(landed_df, ["base_url", "dt"], "left_anti")
    )
    dates = collect_distinct_dates(pending_df, "dt")
    date_chunks = [
        dates[start : start + dates_per_step]
        for start in range(0, len(dates), dates_per_step)
    ]
    return [
        extract_runs(
            api, zone, pending_df.filter(date_filter("dt", chunk)), key, run_log
        )
        for chunk in date_chunks
    ]


@contextmanager
def _progress_folder(zone: RawZone, runs_df: DataFrame) -> Iterator[str]:
    """Yield the progress directory of a recent interrupted attempt at exactly these runs, or else a new one."""
    spark = zone.spark
    parent = f"{zone.path}/{FETCH_PROGRESS_DIR}"
    digest = runs_df.agg(F.hex(bit_xor(xxhash64(*RUN_KEYS)))).first()[0]
    attempts = files.list_matching_paths(spark, parent, f"{digest}-*")
    recent_dirs = (
        f"{parent}/{name}"
        for name in attempts
        if time.time() - int(name.split("-")[1]) < RESUME_WINDOW_SECONDS
    )
    resume_dir = next(
        (path for path in recent_dirs if not files.exists(spark, f"{path}/closed")),
        None,
    )
    if resume_dir:
        yield resume_dir
        files.publish_text(spark, f"{resume_dir}/closed", "")
        logger.warning(
            "Finished an interrupted extraction; %s is no longer needed", resume_dir
        )
    else:
        path = f"{parent}/{digest}-{int(time.time())}-{uuid.uuid4().hex}"
        yield path
        files.delete_owned_path(spark, path)


def _read_other_endpoints(zone: RawZone, dates: list[str], landed: Scope) -> DataFrame:
    """Read the existing raw lines for `dates` that belong to runs outside `landed`."""
    lineage = json_text.parse_json_struct(
        col("line"), {ENDPOINT_COLUMN: "string", "_source": "string"}
    )
    endpoint = bind_once(
        lineage,
        lambda parsed: resolve_endpoint(parsed[ENDPOINT_COLUMN], parsed["_source"]),
    )
    return landed.outside(
        zone.lines(dates).withColumn(ENDPOINT_COLUMN, endpoint)
    ).select("dt", "line")


def _outcomes_to_verdicts(outcomes_df: DataFrame) -> DataFrame:
    passed = col("outcome") == "ok"
    return outcomes_df.select(
        "dt",
        col("base_url").alias(ENDPOINT_COLUMN),
        passed.alias("passed"),
        col("items").alias("row_count"),
        when(~passed, array(struct("outcome", "items"))).alias("failures"),
    )
