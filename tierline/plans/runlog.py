"""Run log that tracks each batch's progress so interrupted jobs can resume."""

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnotnull, lit, struct, when

from tierline.operators.quality import RESULTS_TYPE
from tierline.plans.scope import Scope
from tierline.runtime import checkpoint_to_shared_dir
from tierline.schema import ENDPOINT_COLUMN
from tierline.sources.tables import Table

STAGES = ("raw", "bronze", "silver", "gold")

LOG_FIELDS = {
    "dt": "date",
    ENDPOINT_COLUMN: "string",
    "stage": "string",
    "passed": "boolean",
    "row_count": "bigint",
    "failures": RESULTS_TYPE,
    "logged_at": "timestamp",
    "log_date": "date",
}


@dataclass(frozen=True)
class RunLog:
    """An append-only table with a row for each batch and stage that completed or was rejected.

    A stage is recorded only after its write has committed, so an interrupted write is never
    treated as complete. Only one job should write to a log at a time.
    """

    spark: SparkSession
    path: str

    @property
    def table(self) -> Table:
        return Table(
            self.spark, self.path, LOG_FIELDS, ("log_date",), fixed_schema=True
        )

    def record(self, stage: str, batch_results: DataFrame) -> None:
        """Append an entry per batch, including the `passed`, `row_count` and `failures` columns if present."""
        now = datetime.now(timezone.utc)
        value_exprs = {
            "stage": f"'{stage}'",
            "passed": "true",
            "logged_at": f"'{now}'",
            "log_date": f"'{now.date()}'",
        }
        value_exprs.update((name, name) for name in batch_results.columns)
        select_exprs = [
            f"CAST({value_exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
            for name, data_type in LOG_FIELDS.items()
        ]
        self.table.write_as_is(batch_results.selectExpr(*select_exprs), "append")

    def status(self) -> DataFrame:
        """Return each batch's latest entry, with an `outcome`: published, failed_<stage> or pending."""
        entry = struct("logged_at", "stage", "passed", "row_count", "failures")
        latest = (
            self.table.read()
            .groupBy("dt", ENDPOINT_COLUMN)
            .agg(F.max(entry).alias("entry"))
        )
        outcome = (
            when(~col("passed"), concat(lit("failed_"), "stage"))
            .when(col("stage") == STAGES[-1], "published")
            .otherwise("pending")
        )
        return latest.select("dt", ENDPOINT_COLUMN, "entry.*").withColumn(
            "outcome", outcome
        )

    def unfinished(self) -> list[tuple[str, Scope]]:
        """Group pending batches by their next stage."""
        pending = checkpoint_to_shared_dir(
            self.status().filter(col("outcome") == "pending")
        )
        endpoint_not_null = isnotnull(ENDPOINT_COLUMN)
        next_stages = []
        for stage, has_endpoint in sorted(
            pending.select("stage", endpoint_not_null).distinct().collect()
        ):
            batches = pending.filter(
                (col("stage") == stage) & (endpoint_not_null == has_endpoint)
            )
            keys = ["dt", ENDPOINT_COLUMN] if has_endpoint else ["dt"]
            next_stages.append(
                (STAGES[STAGES.index(stage) + 1], Scope.of_units(batches.select(keys)))
            )
        return next_stages

    def landed(self) -> DataFrame:
        """Return all batches that have ever landed in the raw zone."""
        entries = self.table.read().filter((col("stage") == STAGES[0]) & col("passed"))
        return entries.select("dt", ENDPOINT_COLUMN).distinct()
