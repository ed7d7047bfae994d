"""Data quality gates that validate rows before they are written."""

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    size,
    struct,
    when,
)

from tierline.operators import quality
from tierline.operators.frames import create_records_df
from tierline.operators.quality import Check, DataQualityError, CheckFailure
from tierline.plans.scope import Scope
from tierline.runtime import checkpoint_to_shared_dir
from tierline.sources.tables import Table

logger = logging.getLogger(__name__)


class RowCountError(RuntimeError):
    """Raised when the row count changes between two steps that must preserve it."""


def reconcile_row_count(step: str, expected: int, actual: int) -> None:
    if actual != expected:
        raise RowCountError(f"{step}: expected {expected} rows, but found {actual}")


@dataclass(frozen=True)
class GateResult:
    """The result of a quality gate.

    `verdicts` holds each unit's keys, `passed`, `row_count` and `failures`. `rows` and `refused_rows`
    count the rows in accepted and rejected units, respectively. `failures` totals the failed rows per
    check across rejected units. `written` is the row count observed during the subsequent write.
    """

    name: str
    verdicts: DataFrame
    accepted: Scope
    rows: int
    failures: tuple[CheckFailure, ...] = ()
    refused_rows: int = 0
    written: int = 0

    def raise_if_failed(self) -> None:
        if self.failures:
            raise DataQualityError(self.failures)


def run_quality_gate(
    name: str,
    df: DataFrame,
    checks: Sequence[Check],
    scope: Scope,
    as_one: bool = False,
) -> GateResult:
    """Validate each unit in `scope` independently, in a single scan. Empty units pass.

    `df` must contain only rows within the scope. With `as_one`, all rows are validated together instead, and any
    failure raises `DataQualityError`.
    """
    if as_one:
        row_count = quality.enforce_checks(df, checks)
        return GateResult(
            name, scope.units.withColumn("passed", lit(True)), scope, row_count
        )

    results_df = quality.evaluate_checks(df, checks, scope.keys)
    if not scope.whole_dates:
        results_df = checkpoint_to_shared_dir(results_df)
    totals = _collect_totals_by_date(results_df, scope.keys[0], checks)
    for day, total in sorted(totals.items()):
        for failure in total.failures:
            logger.warning(
                "%s refused %s=%s: %s failed_rows=%d",
                name,
                scope.keys[0],
                day,
                *failure,
            )

    verdicts_df = (
        _build_date_verdicts(scope, totals)
        if scope.whole_dates
        else _build_unit_verdicts(scope, results_df)
    )
    rejected_by_date = {day: total.refused for day, total in totals.items()}
    accepted_by_date = {
        day: unit_count - rejected_by_date.get(day, 0)
        for day, unit_count in scope.units_by_date.items()
    }
    failed_rows = Counter({check.name: 0 for check in checks})
    for total in totals.values():
        failed_rows.update(dict(total.failures))
    return GateResult(
        name,
        verdicts_df,
        Scope(verdicts_df.filter("passed").select(*scope.keys), accepted_by_date),
        sum(total.accepted_rows for total in totals.values()),
        tuple(
            CheckFailure(check, count) for check, count in failed_rows.items() if count
        ),
        sum(total.row_count - total.accepted_rows for total in totals.values()),
    )


def _collect_totals_by_date(
    results_df: DataFrame, date_column: str, checks: Sequence[Check]
) -> dict[str, Row]:
    """Aggregate check results by date, so that the driver collects at most one row per date."""
    passed = size(quality.filter_failed_checks("results")) == 0
    check_totals = [
        struct(lit(check.name), F.sum(col("results")[index]["failed_rows"]))
        for index, check in enumerate(checks)
    ]
    totals_df = results_df.groupBy(date_column).agg(
        count_if(~passed).alias("refused"),
        F.sum("row_count").alias("row_count"),
        F.sum(when(passed, col("row_count")).otherwise(0)).alias("accepted_rows"),
        quality.filter_failed_checks(
            array(*check_totals).cast(quality.RESULTS_TYPE)
        ).alias("failures"),
    )
    return {
        total[0]: total
        for total in totals_df.withColumn(
            date_column, col(date_column).cast("string")
        ).collect()
    }


def _build_date_verdicts(scope: Scope, totals: Mapping[str, Row]) -> DataFrame:
    """Build verdicts directly from the per-date totals, for scopes with one unit per date."""
    date_column = scope.keys[0]
    verdicts = {
        day: {date_column: day, "passed": True, "row_count": 0, "failures": []}
        for day in scope.dates
    }
    for day, total in totals.items():
        failures = [failure.asDict() for failure in total.failures]
        verdicts[day].update(
            passed=not failures, row_count=total.row_count, failures=failures
        )
    fields = {
        date_column: "date",
        "passed": "boolean",
        "row_count": "bigint",
        "failures": quality.RESULTS_TYPE,
    }
    return create_records_df(scope.units.sparkSession, list(verdicts.values()), fields)


def _build_unit_verdicts(scope: Scope, results_df: DataFrame) -> DataFrame:
    failures = coalesce(
        quality.filter_failed_checks("results"), array().cast(quality.RESULTS_TYPE)
    )
    return checkpoint_to_shared_dir(
        scope.units.join(results_df, scope.keys, "left").select(
            *scope.keys,
            (size(failures) == 0).alias("passed"),
            coalesce("row_count", lit(0)).alias("row_count"),
            failures.alias("failures"),
        )
    )


def validate_and_overwrite(table: Table, df: DataFrame, checks: Sequence[Check]) -> int:
    """Validate `df`, overwrite its partitions in `table`, and return the row count.

    If any check fails, raise `DataQualityError` without modifying the table.
    """
    row_count = quality.enforce_checks(df, checks)
    table.overwrite(df)
    return row_count
