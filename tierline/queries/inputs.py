"""Helpers that read input tables and stage them for jobs in new scratch directories."""

from pyspark.sql import DataFrame, SparkSession

from tierline.operators.frames import collect_distinct_dates, date_filter
from tierline.plans.lake import Lake
from tierline.runtime import new_scratch_path
from tierline.schema import OPTIONAL_FIELDS, Fields
from tierline.sources.api import RecordedApi
from tierline.sources.raw import RawZone, to_json_lines
from tierline.sources.tables import Table, read_input

# The recorded API accepts any API key, but requests must still include one.
REPLAY_KEY = "replay"


def silver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "silver_history")


def create_temp_lake(spark: SparkSession) -> Lake:
    return Lake.under(spark, new_scratch_path(spark, "lake")).create()


def create_date_partitioned_lake(spark: SparkSession) -> Lake:
    """Create a lake whose events are partitioned by event date only, with no batch partitions."""
    return Lake.under(
        spark, new_scratch_path(spark, "lake"), event_layout=("event_date",)
    ).create()


def create_raw_zone(
    spark: SparkSession, optional_fields: Fields = OPTIONAL_FIELDS
) -> RawZone:
    return RawZone(spark, new_scratch_path(spark, "raw"), optional_fields)


def create_empty_table(
    template_df: DataFrame, partition_by: str = "event_date", **options: object
) -> Table:
    """Create an empty table with the schema of `template_df`."""
    spark = template_df.sparkSession
    path = new_scratch_path(spark, "table")
    return Table(
        spark,
        path,
        dict(template_df.dtypes),
        (partition_by,),
        fixed_schema=True,
        **options
    )


def write_temp_table(
    df: DataFrame, partition_by: str = "event_date", **options: object
) -> Table:
    table = create_empty_table(df, partition_by, **options)
    table.overwrite(df)
    return table


def land_events(events_df: DataFrame) -> RawZone:
    raw_zone = create_raw_zone(events_df.sparkSession)
    raw_zone.land(to_json_lines(events_df))
    return raw_zone


def land_raw_lines(
    spark: SparkSession, data_dir: str, optional_fields: Fields = OPTIONAL_FIELDS
) -> RawZone:
    raw_zone = create_raw_zone(spark, optional_fields)
    raw_zone.land(read_input(spark, data_dir, "raw_lines"))
    return raw_zone


def read_latest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw events, with each redelivered batch replacing its original delivery."""
    redelivered_df = read_input(spark, data_dir, "redelivered_events")
    is_superseded = date_filter("dt", collect_distinct_dates(redelivered_df, "dt"))
    return (
        read_input(spark, data_dir, "raw_events")
        .filter(~is_superseded)
        .unionByName(redelivered_df)
    )


def load_recorded_api(spark: SparkSession, data_dir: str) -> RecordedApi:
    return RecordedApi(read_input(spark, data_dir, "api_responses"))


def split_dates_for_restart(dates: list[str]) -> tuple[list[str], list[str]]:
    """Split the dates in half to simulate a job that stops midway and restarts for the rest."""
    return dates[: len(dates) // 2], dates[len(dates) // 2 :]
