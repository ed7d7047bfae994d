"""The data lake's tables and their storage paths."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tierline.plans.event_layer import EventLayer, ShareTable
from tierline.plans.runlog import RunLog
from tierline.schema import EVENT_FIELDS, GOLD_FIELDS, STORED_FIELDS
from tierline.sources import files
from tierline.sources.tables import DEFAULT_FILE_MB, MixedLayoutError, Table

BY_DAY = ("event_date",)
BY_BATCH = ("event_date", "dt")

# Marker file. It is stored inside bronze so that it moves with the table, and readers ignore it.
MERGED_BATCHES_MARKER = "_MERGED_BATCHES"


@dataclass(frozen=True)
class Lake:
    """The bronze, silver and gold tables, plus the state used by incremental runs.

    Bronze and silver are partitioned by event date and then by batch. Each batch writes only its own
    partitions, so a few late-arriving events never force a rewrite of a large historical date. A table may
    also be partitioned by event date alone, as it is after compaction. In that case a new batch appends files,
    and a redelivery rewrites the dates that contained the batch. The partition layout is inferred from the
    table's directories; `event_layout` only applies to a lake with no partitions yet.

    Reading a layer whose directory doesn't exist raises an error. Everything under `state_path` is a cache,
    except for the run log and the file manifests.
    """

    spark: SparkSession
    bronze_path: str
    silver_path: str
    gold_path: str
    state_path: str
    target_file_mb: float = DEFAULT_FILE_MB
    event_layout: tuple[str, ...] = BY_BATCH

    @classmethod
    def under(cls, spark: SparkSession, root: str, **options: object) -> "Lake":
        """Return a lake that uses the default paths under `root`."""
        subdirs = ("bronze/events", "silver/events", "gold/daily_metrics", "state")
        return cls(spark, *(f"{root}/{subdir}" for subdir in subdirs), **options)

    @property
    def bronze(self) -> EventLayer:
        return self._events(
            "bronze",
            self.bronze_path,
            laid_out_like=(self.bronze_path, self.silver_path),
        )

    @property
    def silver(self) -> EventLayer:
        return self._events(
            "silver",
            self.silver_path,
            laid_out_like=(self.silver_path, self.bronze_path),
        )

    @property
    def gold(self) -> Table:
        """The daily metrics table, with one file per date."""
        return Table(
            self.spark,
            self.gold_path,
            GOLD_FIELDS,
            target_file_mb=None,
            fixed_schema=True,
            required=True,
        )

    @property
    def batch_metrics(self) -> ShareTable:
        """The partial metrics that each published batch contributes to gold."""
        return ShareTable.at(
            self.spark,
            f"{self.state_path}/batch_metrics",
            f"{self.state_path}/index/batch_metrics",
        )

    @property
    def log(self) -> RunLog:
        return RunLog(self.spark, f"{self.state_path}/run_log")

    @property
    def is_kept_by_day(self) -> bool:
        """Whether the layers were loaded by event date, so that gaps in silver are whole days rather than batches."""
        has_merged_batches = files.exists(
            self.spark, f"{self.bronze_path}/{MERGED_BATCHES_MARKER}"
        )
        return self.bronze.partition_by == BY_DAY and not has_merged_batches

    def mark_merged_batches(self) -> None:
        marker_path = f"{self.bronze_path}/{MERGED_BATCHES_MARKER}"
        if not files.exists(self.spark, marker_path):
            files.publish_text(self.spark, marker_path, "")

    def create(self) -> "Lake":
        """Create an empty directory for each layer that doesn't exist yet."""
        for path in (self.bronze_path, self.silver_path, self.gold_path):
            files.make_dir(self.spark, path)
        return self

    def recover(self) -> None:
        """Complete any bronze or silver rewrites interrupted by a crash."""
        for layer in (
            self._events("bronze", self.bronze_path),
            self._events("silver", self.silver_path),
        ):
            layer.expired.recover()
            layer.recover()

    def _events(
        self, name: str, path: str, laid_out_like: tuple[str, ...] = ()
    ) -> EventLayer:
        layout = next(filter(None, map(self._layout, laid_out_like)), self.event_layout)
        return EventLayer(
            self.spark,
            path,
            STORED_FIELDS,
            layout,
            self.target_file_mb,
            always=(*EVENT_FIELDS, "dt"),
            required=True,
            cluster_by="event_ts",
            index_path=f"{self.state_path}/index/{name}",
            name=name,
        )

    def _layout(self, path: str) -> tuple[str, ...] | None:
        """Infer a table's partition layout from its first and last date partitions."""
        date_dirs = files.list_matching_paths(self.spark, path, "event_date=*")
        names = [
            name
            for date_dir in {*date_dirs[:1], *date_dirs[-1:]}
            for name in files.list_matching_paths(
                self.spark, f"{path}/{date_dir}", "[^._]*"
            )
        ]
        layouts = {BY_BATCH if name.startswith("dt=") else BY_DAY for name in names}
        if len(layouts) > 1:
            raise MixedLayoutError(
                f"{path} has dates both with and without folders for batches"
            )
        return layouts.pop() if layouts else None
