"""Data quality checks, reporting and enforcement.

Each check is an aggregate expression, so a whole suite runs in a single scan over any number of batches.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tierline.functions.events import any_null, count_distinct_keys, outside
from tierline.schema import CORE_FIELDS, COUNTRIES, EVENT_TYPES, GOLD_KEYS, quoted

RESULTS_TYPE = "array<struct<check_name:string,failed_rows:bigint>>"


@dataclass(frozen=True)
class NotNull:
    """Counts rows with a null in any of the columns as failures."""

    name: str
    columns: Sequence[str]

    def violation(self) -> Column:
        return any_null(self.columns)

    def failed_rows(self) -> Column:
        return count_if(self.violation())


@dataclass(frozen=True)
class AllowedValues:
    """Counts rows whose value is not in `allowed` as failures. Matching is case-sensitive, and nulls pass."""

    name: str
    column: str
    allowed: Sequence[str | None]

    def violation(self) -> Column:
        return outside(col(quoted(self.column)), self.allowed)

    def failed_rows(self) -> Column:
        return count_if(self.violation())


@dataclass(frozen=True)
class Unique:
    """Counts duplicates as failures, so three rows with the same key count as two. Null is treated as a key value."""

    name: str
    columns: Sequence[str]

    def __post_init__(self) -> None:
        if not self.columns:
            raise ValueError(f"The check {self.name} needs at least one column")

    def failed_rows(self) -> Column:
        return count("*") - count_distinct_keys(self.columns)


@dataclass(frozen=True)
class NotNullGroups:
    """Counts distinct combinations of column values that contain a null as failures.

    Equivalent to grouping the events by these columns and then applying `NotNull`.
    """

    name: str
    columns: Sequence[str]

    def failed_rows(self) -> Column:
        return count_distinct(when(any_null(self.columns), struct(*self.columns)))


Check = NotNull | AllowedValues | Unique | NotNullGroups

# Checks for each layer, in reporting order.
BRONZE_CHECKS = (
    NotNull("bronze_not_null_core_fields", CORE_FIELDS),
    Unique("bronze_event_id_unique", ("event_id",)),
)
SILVER_CHECKS = (
    NotNull("silver_not_null", (*CORE_FIELDS, "event_date")),
    AllowedValues("silver_event_type_allowed", "event_type", EVENT_TYPES),
    AllowedValues("silver_country_allowed", "country", COUNTRIES),
)
GOLD_CHECKS = (NotNull("gold_not_null", (*GOLD_KEYS, "events")),)

# Checks for all layers, in a form that can be evaluated together on standardised events.
CHECKS_BY_LAYER = {
    "bronze": BRONZE_CHECKS,
    "silver": SILVER_CHECKS,
    "gold": (NotNullGroups(GOLD_CHECKS[0].name, GOLD_KEYS),),
}
ALL_CHECKS = tuple(check for checks in CHECKS_BY_LAYER.values() for check in checks)


class CheckFailure(NamedTuple):
    check_name: str
    failed_rows: int
    details: str | None = None


class DataQualityError(ValueError):
    """Raised when data fails quality checks. `failures` lists every failed check."""

    def __init__(self, failures: Iterable[CheckFailure]) -> None:
        self.failures = list(failures)
        super().__init__(self.failures)

    def __str__(self) -> str:
        template = "\n- {}: failed_rows={} details={}"
        return "Data Quality Failed:" + "".join(
            template.format(*failure) for failure in self.failures
        )


def evaluate_checks(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Return `row_count` and an array of check `results`, optionally grouped by the `by` columns."""
    results = [
        struct(
            lit(check.name).alias("check_name"),
            check.failed_rows().alias("failed_rows"),
        )
        for check in checks
    ]
    return df.groupBy(*by).agg(
        count("*").alias("row_count"),
        array(*results).cast(RESULTS_TYPE).alias("results"),
    )


def filter_failed_checks(results: Column | str) -> Column:
    return F.filter(results, lambda result: result["failed_rows"] > 0)


def build_check_report(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per check, or per `by` group and check, without raising on failures."""
    results_df = evaluate_checks(df, checks, by).select(
        *by, "row_count", inline("results")
    )
    return results_df.select(
        *by,
        "check_name",
        (col("failed_rows") == 0).alias("passed"),
        "failed_rows",
        lit(None).cast("string").alias("details"),
        "row_count",
    )


def enforce_checks(df: DataFrame, checks: Sequence[Check]) -> int:
    """Evaluate every check and raise `DataQualityError` if any fails. Returns the row count."""
    row_count, results = evaluate_checks(df, checks).first()
    failures = [CheckFailure(*result) for result in results if result.failed_rows]
    if failures:
        raise DataQualityError(failures)
    return row_count
