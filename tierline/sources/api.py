"""DataFrame sources for the paginated events API, either live or replayed from recorded responses.

A run extracts one date (`dt`) from one endpoint (`base_url`). Runs are distributed across
tasks that only handle pagination; items are parsed later, in parallel.
Long runs are fetched in rounds (`leg` in paths and columns), each persisted with a cursor to resume from.
"""

import itertools
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Protocol

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    explode,
    forall,
    isnotnull,
    isnull,
    lit,
    map_contains_key,
    map_keys,
    nullif,
    reverse,
    rtrim,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tierline.functions import json_text
from tierline.functions.reuse import evaluate_once, bind_once
from tierline.functions.times import normalize_iso_dates
from tierline.operators.frames import create_dates_df, create_empty_df
from tierline.runtime import staged, staging_folder
from tierline.sources import files, paging
from tierline.sources.paging import ApiKey, Transport

cloudpickle.register_pickle_by_value(paging)

RUN_KEYS = ("base_url", "dt")
FETCH_RESULT_SCHEMA = from_arrow_schema(paging.FETCHED)
REPLAY_INPUT_SCHEMA = from_arrow_schema(paging.ASKED)

# Maximum pages refetched per run after a task failure. Lower values mean more Spark jobs.
PAGES_PER_ROUND = 1_000

# Keep Parquet row groups small: a page can be a megabyte, and Spark reads thousands of rows from a group at once.
PAGE_GROUP_MB = 8

# Like `fetch`, but takes the remaining paused runs and the zero-based index of their next round.
RoundFetcher = Callable[[DataFrame, int], DataFrame]


class EventsApi(Protocol):
    def fetch(self, runs_df: DataFrame, key: ApiKey) -> DataFrame:
        """Fetch one round per run, resuming from its `cursor` if set. Every Spark action calls the API again."""

    def later_legs(
        self, paused_df: DataFrame, key: ApiKey
    ) -> AbstractContextManager[RoundFetcher]:
        """Prepare a fetcher for the remaining rounds of paused runs, so each round processes only its own pages."""


def plan_runs(
    spark: SparkSession,
    base_urls: str | Iterable[str],
    dates: date | str | Iterable[date | str],
) -> DataFrame:
    """Create one run per endpoint and date. URLs that differ only in trailing slashes are deduplicated."""
    raw_urls = [base_urls] if isinstance(base_urls, str) else list(base_urls or ())
    urls = sorted({(url or "").strip().rstrip("/") for url in raw_urls})
    if not urls or not all(urls):
        raise ValueError("The API's base URL is missing or blank")
    dates_df = create_dates_df(spark, "dt", normalize_iso_dates(dates))
    return dates_df.select(explode(lit(urls)).alias("base_url"), "dt")


def fetch_and_persist(
    api: EventsApi, runs_df: DataFrame, key: ApiKey, output_dir: str
) -> DataFrame:
    """Fetch runs to completion, persisting each round so that downstream steps don't call the API again.

    A round is committed once its marker file points to its data, so a failed task repeats only its own round.
    Reusing the directory of a failed call resumes after the last committed round. Each page is returned once.
    """
    spark, round_paths = runs_df.sparkSession, []
    is_paused = col("outcome").eqNullSafe(paging.PAUSED)

    def get_marker_path() -> str:
        return f"{output_dir}/leg-{len(round_paths)}"

    def advance_round(fetched_df: DataFrame | None = None) -> DataFrame:
        """Commit a new round or load an already committed one, and return its paused runs."""
        if fetched_df is not None:
            dir_name = f"pages-{uuid.uuid4().hex}"
            staged(fetched_df, f"{output_dir}/{dir_name}", PAGE_GROUP_MB)
            files.publish_text(spark, get_marker_path(), dir_name)
        round_paths.append(
            files.escape_glob(
                f"{output_dir}/{files.read_text(spark, get_marker_path())}"
            )
        )
        return (
            spark.read.schema(FETCH_RESULT_SCHEMA)
            .parquet(round_paths[-1])
            .where(is_paused)
            .select(*RUN_KEYS, "cursor")
        )

    while files.exists(spark, get_marker_path()):
        runs_df = advance_round()
    if not round_paths:
        runs_df = advance_round(api.fetch(runs_df, key))
    if not runs_df.isEmpty():
        with api.later_legs(runs_df, key) as fetch_round:
            for round_index in itertools.count():
                runs_df = advance_round(fetch_round(runs_df, round_index))
                if runs_df.isEmpty():
                    break
    return (
        spark.read.schema(FETCH_RESULT_SCHEMA).parquet(*round_paths).where(~is_paused)
    )


def _with_cursor(runs_df: DataFrame) -> DataFrame:
    return runs_df.select(
        *RUN_KEYS,
        (
            "cursor"
            if "cursor" in runs_df.columns
            else lit(None).cast("string").alias("cursor")
        ),
    )


def get_run_outcomes(fetched_df: DataFrame) -> DataFrame:
    """Return the outcome and metrics of each run.

    `outcome` is ok, no_answer, retries_exhausted, http_error, bad_body or token_loop.
    """
    outcomes_df = fetched_df.where(isnotnull("outcome"))
    return outcomes_df.select(
        *RUN_KEYS, "outcome", *paging.RUN_COUNTERS, "waited_seconds"
    )


def get_fetched_pages(fetched_df: DataFrame) -> DataFrame:
    """Return all well-formed pages received, including those from runs that later failed."""
    return fetched_df.where(isnull("outcome")).select(*RUN_KEYS, "page_no", "body")


def parse_page_summary(body: Column) -> Column:
    """Extract a body's `next_token` and `items` count. The count is null if `paging.read_page` would reject the body."""

    def build_summary(fields: Column) -> Column:
        def get_field(name: str) -> Column:
            return json_text.get_last_value(
                fields, reverse(map_keys(fields)), json_text.STRING_TAG + name
            )

        def count_items(items: Column) -> Column:
            return when(forall(items, lambda item: item.startswith("{")), size(items))

        has_items = map_contains_key(fields, json_text.STRING_TAG + "items")
        item_count = when(
            has_items,
            bind_once(
                json_text.cast_json_value(get_field("items"), "array<string>"),
                count_items,
            ),
        ).otherwise(0)
        token = nullif(json_text.untag_value(get_field("next_page_token")), lit(""))
        return when(
            fields.isNotNull(),
            struct(token.alias("next_token"), item_count.cast("long").alias("items")),
        )

    return bind_once(json_text.parse_tagged_json_map(body), build_summary)


@dataclass(frozen=True)
class RateLimit:
    """API rate limit, split evenly across at most `connections` concurrent tasks."""

    requests_per_second: float
    connections: int = 8

    @property
    def interval(self) -> float:
        return self.connections / self.requests_per_second


def _get_task_count_and_interval(
    runs_df: DataFrame, rate_limit: RateLimit | None
) -> tuple[int, float]:
    if rate_limit:
        return rate_limit.connections, rate_limit.interval
    return runs_df.sparkSession.sparkContext.defaultParallelism, 0.0


@dataclass(frozen=True)
class LiveApi:
    """HTTP client for the events API. Disable speculative execution to avoid fetching slow runs twice."""

    limit: RateLimit | None = None
    transport: Transport = paging.http_get
    sleep: bool = True
    pages_per_leg: int = PAGES_PER_ROUND

    def fetch(self, runs_df: DataFrame, key: ApiKey) -> DataFrame:
        num_tasks, interval = _get_task_count_and_interval(runs_df, self.limit)
        fetch_options = {
            "interval": interval,
            "sleep": self.sleep,
            "max_pages": self.pages_per_leg,
        }
        fetch_partition = partial(
            paging.fetch_live, key=key, send=self.transport, **fetch_options
        )
        return (
            _with_cursor(runs_df)
            .repartition(num_tasks)
            .mapInArrow(fetch_partition, FETCH_RESULT_SCHEMA)
        )

    def later_legs(
        self, paused_df: DataFrame, key: ApiKey
    ) -> AbstractContextManager[RoundFetcher]:
        return nullcontext(lambda runs_df, _: self.fetch(runs_df, key))


@dataclass(frozen=True)
class RecordedApi:
    """Events API backed by a table of recorded responses, for replaying or auditing extractions.

    `responses` has `response_id`, `base_url`, `dt`, `page_token`, `status` and `body`. Responses
    to the same request are replayed in `response_id` order. A replay tracks wait time but doesn't sleep.
    """

    responses: DataFrame
    limit: RateLimit | None = None
    pages_per_leg: int = PAGES_PER_ROUND

    def runs(self) -> DataFrame:
        return self.responses.select(*RUN_KEYS).distinct()

    def _as_recorded(self, runs_df: DataFrame) -> DataFrame:
        """Add each run's `recorded_url`, preferring an exact URL match over one with trailing slashes."""
        trimmed_url = rtrim("base_url", lit("/")).alias("base_url")
        url_lookup_df = self.responses.groupBy(trimmed_url, "dt").agg(
            F.min("base_url").alias("recorded_url")
        )
        joined_df = (
            runs_df.select(*RUN_KEYS)
            .distinct()
            .join(url_lookup_df, list(RUN_KEYS), "left")
        )
        return joined_df.withColumn(
            "recorded_url", coalesce("recorded_url", "base_url")
        )

    def _answers(self, runs_df: DataFrame) -> DataFrame:
        """Return all recorded responses for the runs, replacing each body with its page summary."""
        return (
            self.responses.withColumnRenamed("base_url", "recorded_url")
            .join(self._as_recorded(runs_df), ["recorded_url", "dt"])
            .withColumn("page", evaluate_once(parse_page_summary(col("body"))))
            .select(
                *RUN_KEYS,
                "response_id",
                "page_token",
                "status",
                "page.next_token",
                "page.items",
            )
        )

    def _replay(
        self,
        runs_df: DataFrame,
        responses_df: DataFrame,
        key: ApiKey,
        max_pages: int | None,
    ) -> DataFrame:
        num_tasks, interval = _get_task_count_and_interval(runs_df, self.limit)
        replay_partition = partial(
            paging.fetch_recorded, key=key, interval=interval, max_pages=max_pages
        )
        return _partition_by_run(runs_df, responses_df, num_tasks).mapInArrow(
            replay_partition, FETCH_RESULT_SCHEMA
        )

    def _leg(
        self,
        runs_df: DataFrame,
        responses_df: DataFrame,
        bodies_df: DataFrame,
        key: ApiKey,
    ) -> DataFrame:
        replayed_df = self._replay(runs_df, responses_df, key, self.pages_per_leg).drop(
            "body"
        )
        return replayed_df.join(
            bodies_df.select("response_id", "body"), "response_id", "left"
        ).select(FETCH_RESULT_SCHEMA.names)

    def walk(
        self, runs_df: DataFrame, key: ApiKey, max_pages: int | None = None
    ) -> DataFrame:
        """Replay runs without response bodies, so that even large runs shuffle only pagination metadata."""
        return self._replay(runs_df, self._answers(runs_df), key, max_pages)

    def fetch(self, runs_df: DataFrame, key: ApiKey) -> DataFrame:
        return self._leg(runs_df, self._answers(runs_df), self.responses, key)

    @contextmanager
    def later_legs(self, paused_df: DataFrame, key: ApiKey) -> Iterator[RoundFetcher]:
        """Stage the remaining responses partitioned by round to avoid a full scan in every round."""
        spark = paused_df.sparkSession
        recording_df = _partition_by_run(
            paused_df, self._answers(paused_df), spark.sparkContext.defaultParallelism
        )
        pending_df = recording_df.mapInArrow(
            partial(paging.answers_by_leg, key=key, max_pages=self.pages_per_leg),
            REPLAY_INPUT_SCHEMA,
        )
        with staging_folder(spark, "recording") as staging_dir:
            pending_df = staged(pending_df, f"{staging_dir}/asked")
            page_rounds_df = (
                pending_df.where(isnotnull("items"))
                .select("response_id", "leg")
                .distinct()
            )
            read_responses = _write_partitioned_by_round(
                pending_df, f"{staging_dir}/answers"
            )
            pages_df = self.responses.select("response_id", "body").join(
                page_rounds_df, "response_id"
            )
            read_bodies = _write_partitioned_by_round(pages_df, f"{staging_dir}/bodies")
            yield lambda runs_df, round_index: self._leg(
                runs_df, read_responses(round_index), read_bodies(round_index), key
            )


def _partition_by_run(
    runs_df: DataFrame, responses_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Repartition by run and sort so that each run's row precedes its responses in `response_id` order."""
    return (
        responses_df.unionByName(_with_cursor(runs_df), allowMissingColumns=True)
        .repartition(num_partitions, *RUN_KEYS)
        .sortWithinPartitions(*RUN_KEYS, asc_nulls_first("response_id"))
    )


def _write_partitioned_by_round(
    df: DataFrame, output_dir: str
) -> Callable[[int], DataFrame]:
    """Write a DataFrame partitioned by `leg` and return a function that reads a single partition."""
    spark = df.sparkSession
    schema = df.drop("leg").schema
    writer = df.hint("rebalance", "leg").write.option(
        "parquet.block.size", PAGE_GROUP_MB << 20
    )
    writer.partitionBy("leg").parquet(output_dir)

    def read_partition(round_index: int) -> DataFrame:
        path = f"{output_dir}/leg={round_index}"
        if not files.exists(spark, path):
            return create_empty_df(spark, schema)
        return spark.read.schema(schema).parquet(files.escape_glob(path))

    return read_partition
