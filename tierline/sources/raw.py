"""Raw batch sources: JSON Lines files in `dt=` partitions, or an equivalent DataFrame."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    lit,
    map_keys,
    nullif,
    regexp_replace,
    reverse,
    size,
    struct,
    substring,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from tierline.functions import json_text
from tierline.functions.reuse import evaluate_once
from tierline.functions.times import epoch_as_iso_text
from tierline.operators.frames import collect_distinct_dates, date_filter
from tierline.operators.widening import parse_object_variant
from tierline.schema import (
    ENDPOINT_COLUMN,
    EVENT_FIELDS,
    LINEAGE_FIELDS,
    OPTIONAL_FIELDS,
    TIME_FIELDS,
    Fields,
    quoted,
)
from tierline.sources import files
from tierline.sources.tables import (
    DEFAULT_FILE_MB,
    Table,
    get_top_level_partition_values,
)

logger = logging.getLogger(__name__)

LINE_FIELDS = {"value": "string", "dt": "date"}

# Variant column for undeclared fields, and for values that their typed columns can't represent losslessly.
EXTRA_COLUMN = "_extra"

# Whether a line had an explicit endpoint. Otherwise the endpoint is derived from its source.
HAS_ENDPOINT_COLUMN = "_has_endpoint"


class MissingBatchError(FileNotFoundError):
    """Raised when a requested batch has not been delivered."""


class RawSource(Protocol):
    """A source of untyped events in daily batches."""

    def dates(self) -> list[str]:
        """List the dates that have a batch."""

    def require(self, dates: Sequence[str]) -> None:
        """Raise `MissingBatchError` unless all these dates have a batch."""

    def read(self, dates: Sequence[str] | None = None) -> DataFrame:
        """Read the given batches (all by default), including `dt`. Raise `MissingBatchError` if any is missing."""


def _require_batches(
    dates: Iterable[str], available_dates: Iterable[str], location: str
) -> None:
    missing = sorted(set(dates).difference(available_dates))
    if missing:
        raise MissingBatchError(f"No batch for {', '.join(missing)} in {location}")


def parse_lines(
    lines_df: DataFrame, optional_fields: Fields, epoch_times: bool = True
) -> DataFrame:
    """Parse the JSON in `line` into event columns, passing the other columns through.

    The output schema doesn't depend on the data, so no inference pass is needed, and a typical line
    is parsed once. Blank lines are skipped. A line that isn't exactly one JSON object produces
    a row of nulls with its text in `corrupt_line`. Both timestamp fields remain strings; with
    `epoch_times`, numeric epoch seconds are converted to ISO-8601.

    No field is lost. The `_extra` variant preserves undeclared fields as delivered, along with declared fields
    whose cast is lossy and declared non-core fields with a mismatched JSON type. Variants don't support
    duplicate keys, so an object that has them is stored there as a JSON string.
    """
    non_core_fields = {
        **optional_fields,
        **dict.fromkeys((*LINEAGE_FIELDS, ENDPOINT_COLUMN), "string"),
    }
    declared_fields = {
        **EVENT_FIELDS,
        **dict.fromkeys(TIME_FIELDS, "string"),
        **non_core_fields,
    }
    line = col("line")
    json_map = col("_members")
    json_keys = col("_names")
    raw_values = {
        name: json_text.get_last_value(json_map, json_keys, name)
        for name in declared_fields
    }
    for name in TIME_FIELDS:
        # Reparse only values that don't start like a date, to distinguish JSON numbers from quoted digits.
        numeric_value = json_text.convert_unquoted_field(
            line, name, epoch_as_iso_text if epoch_times else lambda digits: digits
        )
        raw_values[name] = coalesce(
            when(substring(raw_values[name], 5, 1) != "-", numeric_value),
            raw_values[name],
        )
    raw_values[ENDPOINT_COLUMN] = resolve_endpoint(
        raw_values[ENDPOINT_COLUMN], raw_values["_source"]
    )
    cast_fields = {
        name: data_type
        for name, data_type in declared_fields.items()
        if data_type.lower() != "string"
    }
    raw_column_names = {
        name: f"_text_{index}" for index, name in enumerate(cast_fields)
    }
    lossy_fields = [
        when(
            json_text.is_lossy_cast(
                col(raw_column_names[name]), col(quoted(name)), data_type
            ),
            name,
        )
        for name, data_type in cast_fields.items()
    ]
    has_extra_fields = exists(
        json_keys, lambda name: ~name.isin(list(declared_fields))
    ) | (size("_lossy") > 0)
    extra_json = when(
        has_extra_fields,
        coalesce(
            json_text.drop_json_fields(line, list(declared_fields), col("_lossy")), line
        ),
    )
    passthrough_cols = [name for name in lines_df.columns if name != "line"]
    return (
        lines_df.filter(~json_text.is_blank(line))
        .withColumn("_members", evaluate_once(json_text.parse_json_map(line, "string")))
        .withColumn("_names", reverse(map_keys(json_map)))
        .withColumns(
            {raw_name: raw_values[name] for name, raw_name in raw_column_names.items()}
        )
        .withColumns(
            {
                name: json_text.cast_json_value(col(raw_column_names[name]), data_type)
                for name, data_type in cast_fields.items()
            }
        )
        .withColumn(
            "_lossy",
            concat(
                array_compact(array(*lossy_fields)),
                json_text.find_type_mismatches(line, non_core_fields),
            ),
        )
        .withColumn("_others", extra_json)
        .select(
            *(
                (
                    col(quoted(name))
                    if name in cast_fields
                    else raw_values[name].alias(name)
                )
                for name in declared_fields
            ),
            parse_object_variant(col("_others")).alias(EXTRA_COLUMN),
            json_text.get_last_value(json_map, json_keys, ENDPOINT_COLUMN)
            .isNotNull()
            .alias(HAS_ENDPOINT_COLUMN),
            *passthrough_cols,
            when(json_map.isNull(), line).alias("corrupt_line"),
        )
    )


def non_core_fields_to_json(optional_fields: Iterable[str] = OPTIONAL_FIELDS) -> Column:
    """Serialize all non-core fields of a parsed line as one JSON object, preserving their original types.

    If a key is in both a typed column and `_extra`, the `_extra` value comes last and so takes precedence.
    """
    endpoint = when(col(HAS_ENDPOINT_COLUMN), col(ENDPOINT_COLUMN)).alias(
        ENDPOINT_COLUMN
    )
    objects = to_json(
        struct(*map(quoted, optional_fields), *LINEAGE_FIELDS, endpoint)
    ), col(EXTRA_COLUMN)
    fragments = (
        regexp_replace(obj.cast("string"), r"\A\s*\{\s*|\}\s*\z", "") for obj in objects
    )
    return concat(
        lit("{"),
        concat_ws(",", *(nullif(fragment, lit("")) for fragment in fragments)),
        lit("}"),
    )


def resolve_endpoint(endpoint: Column, source: Column) -> Column:
    """Return a line's endpoint, or derive it from `_source`, since other extractors only record the request URL."""
    return coalesce(endpoint, regexp_replace(source, r"/events\z", ""))


def to_json_lines(events_df: DataFrame) -> DataFrame:
    """Serialize each event as one line of JSON, keeping `dt` as a separate column."""
    fields = [quoted(name) for name in events_df.columns if name != "dt"]
    return events_df.select(
        "dt", to_json(struct(*fields), json_text.JSON_TIMESTAMP_OPTIONS).alias("line")
    )


@dataclass(frozen=True)
class RawZone:
    """JSON Lines files stored in one partition per batch.

    `optional_fields` are read as typed columns. Undeclared fields are kept in the `_extra` variant, and can be
    read with, for example, `try_variant_get(_extra, '$.device.os', 'string')`.
    """

    spark: SparkSession
    path: str
    optional_fields: Fields = field(default_factory=OPTIONAL_FIELDS.copy)
    target_file_mb: float = DEFAULT_FILE_MB

    @property
    def table(self) -> Table:
        return Table(
            self.spark,
            self.path,
            LINE_FIELDS,
            partition_by=("dt",),
            target_file_mb=self.target_file_mb,
            fixed_schema=True,
            format="text",
        )

    def dates(self, candidate_dates: Sequence[str] | None = None) -> list[str]:
        """List the batch dates with a file visible to Spark, which skips hidden names like `.jsonl`.

        Raise `MissingBatchError` if all batches are requested and the zone doesn't exist.
        """
        if candidate_dates is None and not self.table.exists():
            raise MissingBatchError(f"There is no raw zone at {self.path}")
        data_files = self.table.data_files(
            **({} if candidate_dates is None else {"dt": candidate_dates})
        )
        dates = {path.partition("/")[0].removeprefix("dt=") for path in data_files}
        for day in (
            sorted(set(get_top_level_partition_values(self.table.folders())) - dates)
            if candidate_dates is None
            else ()
        ):
            logger.warning(
                "%s/dt=%s has no visible file and is not a batch", self.path, day
            )
        return sorted(dates)

    def land(
        self,
        lines_df: DataFrame,
        dates: Iterable[str] = (),
        reads_from_target: bool = False,
    ) -> None:
        """Write `line` partitioned by `dt`, overwriting the existing files of those batches.

        Any date in `dates` with no lines becomes an empty batch, which is distinct from a missing one.
        Set `reads_from_target` if some lines come from the files being overwritten and have no other copy.
        """
        dates = list(dates)
        write = self.table.rewrite if reads_from_target else self.table.replace
        write(lines_df.select(col("line").alias("value"), "dt"), dt=dates)
        for day in sorted(set(dates).difference(self.dates(dates))):
            self.table.write_empty(f"dt={day}")

    def require(self, dates: Sequence[str]) -> None:
        _require_batches(dates, self.dates(dates), self.path)

    def lines(self, dates: Sequence[str] | None = None) -> DataFrame:
        if dates is None:
            return self.table.read().withColumnRenamed("value", "line")
        self.require(dates)
        return self.table.read(dt=dates).withColumnRenamed("value", "line")

    def read(self, dates: Sequence[str] | None = None) -> DataFrame:
        """Read events for loading. A corrupt line becomes a row of nulls, which fails the first quality check."""
        return parse_lines(self.lines(dates), self.optional_fields).drop("corrupt_line")

    def inspect(self, dates: Sequence[str] | None = None) -> DataFrame:
        """Read events for manual inspection, preserving original timestamp values and corrupt lines."""
        return parse_lines(self.lines(dates), self.optional_fields, epoch_times=False)

    def with_inferred_fields(
        self, dates: Sequence[str] | None = None, stored: StructType | None = None
    ) -> "RawZone":
        """Return a copy that also declares all fields inferred from the given batches, at the cost of an extra pass.

        Fields in the `stored` schema keep their types, so that old and new files stay compatible.
        """
        batch_paths = [
            files.escape_glob(f"{self.path}/dt={day}") for day in self.dates(dates)
        ]
        inferred_schema = (
            self.spark.read.json(batch_paths).schema if batch_paths else []
        )
        reserved_names = {
            *EVENT_FIELDS,
            *LINEAGE_FIELDS,
            ENDPOINT_COLUMN,
            EXTRA_COLUMN,
            "dt",
            "event_date",
            "line",
            "corrupt_line",
        }
        reserved_names.update(
            (
                HAS_ENDPOINT_COLUMN,
                *self.optional_fields,
                self.spark.conf.get("spark.sql.columnNameOfCorruptRecord"),
            )
        )
        column_types = {
            column.name: column.dataType
            for column in (*inferred_schema, *(stored or ()))
        }
        inferred_fields = {
            name: StructType().add("x", data_type).toDDL().removeprefix("x ")
            for name, data_type in column_types.items()
            if name.lower() not in reserved_names
        }
        return replace(
            self, optional_fields={**self.optional_fields, **inferred_fields}
        )


@dataclass(frozen=True)
class DataFrameRawSource:
    """A raw event source backed by a DataFrame with a `dt` column.

    Batches default to the distinct `dt` values. Pass `delivered` to list them explicitly, including empty ones.
    """

    events: DataFrame
    delivered: Sequence[str] | None = None

    @cached_property
    def _dates(self) -> Sequence[str]:
        return (
            collect_distinct_dates(self.events, "dt")
            if self.delivered is None
            else self.delivered
        )

    def dates(self) -> list[str]:
        return list(self._dates)

    def require(self, dates: Sequence[str]) -> None:
        _require_batches(dates, self._dates, "the raw events")

    def read(self, dates: Sequence[str] | None = None) -> DataFrame:
        if dates is None:
            return self.events
        self.require(dates)
        return self.events.filter(date_filter("dt", dates))
