"""Atomic publishing of batches to all three layers, with rollback.

Loads only add new partitions. A small numbered release file maps each batch to the load that
contains it and determines what readers see, so creating that file commits all layers at once.
"""

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from tierline.functions.times import normalize_iso_dates
from tierline.operators.layers import (
    merge_metrics,
    compute_daily_metrics,
    to_bronze,
    to_silver,
)
from tierline.plans.gates import GateResult
from tierline.plans.layers import Dates
from tierline.plans.refresh import preflight
from tierline.plans.scope import Scope
from tierline.schema import GOLD_FIELDS, STORED_FIELDS
from tierline.sources import files
from tierline.sources.raw import RawSource
from tierline.sources.tables import DEFAULT_FILE_MB, Table


class ReleaseError(Exception):
    """The requested release doesn't exist, or a concurrent job committed the next release first."""


@dataclass(frozen=True)
class Release:
    """A snapshot of all layers. `loads` maps each batch date to the ID of the load that contains it."""

    number: int
    loads: Mapping[str, str]


@dataclass(frozen=True)
class VersionedLake:
    """Bronze, silver and gold under one root path, read through numbered releases."""

    spark: SparkSession
    path: str
    target_file_mb: float = DEFAULT_FILE_MB

    def release(self, number: int | None = None) -> Release:
        """Look up a release, defaulting to the latest. Release 0 is the empty lake."""
        if number is None:
            file_names = files.list_matching_paths(
                self.spark, f"{self.path}/releases", "*.json"
            )
            number = max(
                (int(name.removesuffix(".json")) for name in file_names), default=0
            )
        elif number and not files.exists(self.spark, self._file(number)):
            raise ReleaseError(f"{self.path} has no release {number}")
        loads = (
            json.loads(files.read_text(self.spark, self._file(number)))
            if number
            else {}
        )
        return Release(number, loads)

    def read(self, layer: str, release: Release) -> DataFrame:
        """Read a layer as of a release. Layers read at the same release are consistent with each other."""
        df = self.table(layer).read(load=set(release.loads.values()), dt=release.loads)
        released_partitions = [
            f"{day}/{load_id}" for day, load_id in release.loads.items()
        ]
        df = df.filter(
            concat_ws("/", col("dt").cast("string"), "load").isin(released_partitions)
        )
        return merge_metrics(df) if layer == "gold" else df.drop("load")

    def publish(self, raw: RawSource, dates: Dates) -> tuple[Release, GateResult]:
        """Release the batches that pass all checks, replacing their previous versions.

        If the job fails or a concurrent job publishes first, none of the changes are visible to readers.
        """
        base_release = self.release()
        gate_result = preflight(
            raw, Scope.of_dates(self.spark, "dt", normalize_iso_dates(dates))
        )
        if not gate_result.accepted.size:
            return base_release, gate_result
        load_id = f"r{base_release.number + 1}-{uuid.uuid4().hex}"
        bronze, silver, gold = map(self.table, ("bronze", "silver", "gold"))
        bronze.overwrite(
            to_bronze(raw.read(gate_result.accepted.dates)).withColumn(
                "load", lit(load_id)
            )
        )
        silver.overwrite(to_silver(bronze.read(load=[load_id])))
        gold.overwrite(
            compute_daily_metrics(
                silver.read(silver.fields, load=[load_id]), by=("load", "dt")
            )
        )
        loads = {
            **base_release.loads,
            **dict.fromkeys(gate_result.accepted.dates, load_id),
        }
        return self._commit(base_release, loads), gate_result

    def roll_back(self, release_number: int) -> Release:
        """Create a new release with the contents of an earlier one. No data is moved."""
        return self._commit(self.release(), self.release(release_number).loads)

    def _commit(self, base_release: Release, loads: Mapping[str, str]) -> Release:
        release_json = json.dumps(loads, indent=1, sort_keys=True)
        try:
            files.publish_text(
                self.spark, self._file(base_release.number + 1), release_json
            )
        except FileExistsError as error:
            raise ReleaseError(
                f"Another job made release {base_release.number + 1} first"
            ) from error
        return Release(base_release.number + 1, loads)

    def _file(self, number: int) -> str:
        return f"{self.path}/releases/{number:08d}.json"

    def table(self, layer: str) -> Table:
        """Return a layer's table with all loads, released or not. Gold is stored per batch and merged on read."""
        path = f"{self.path}/{layer}"
        if layer == "gold":
            fields = {**GOLD_FIELDS, "load": "string", "dt": "date"}
            return Table(
                self.spark, path, fields, ("load", "dt"), None, fixed_schema=True
            )
        fields = {**STORED_FIELDS, "load": "string"}
        return Table(
            self.spark, path, fields, ("load", "dt", "event_date"), self.target_file_mb
        )
