"""Daily event count forecasts per country."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    median,
    percentile,
    pmod,
    sequence,
    try_divide,
    when,
)

from tierline.functions.times import date_literal, utc_date
from tierline.runtime import checkpoint_to_shared_dir

# All history is used, with weights that decay exponentially at these half-lives.
PROFILE_HALF_LIFE_DAYS = 28
LEVEL_HALF_LIFE_DAYS = 10


def forecast_traffic(
    silver: DataFrame, cutoff: date, horizon_days: int = 14
) -> DataFrame:
    """Forecast daily events from the cutoff onward, alongside actuals and a seasonal naive baseline (last week).

    The forecast is the country's recent level times a weekday factor shared by all countries. Both
    are recency-weighted medians, which makes the forecast robust to a single spike or outage.
    """
    day = col("day")
    day_offset = datediff(utc_date("event_ts"), date_literal(cutoff)).alias("day")
    counts = checkpoint_to_shared_dir(
        silver.filter(isnotnull("country")).groupBy("country", day_offset).count()
    )
    series = (
        counts.filter(day < 0)
        .groupBy("country")
        .agg(F.min(day).alias("first_day"))
        .select(
            "country",
            explode(sequence("first_day", lit(horizon_days - 1))).alias("day"),
        )
        .join(counts, ["country", "day"], "left")
        .select(
            "country",
            day,
            pmod(day, lit(7)).alias("weekday"),
            coalesce("count", lit(0)).alias("events"),
        )
    )
    weekly_median = median("events").over(Window.partitionBy(floor(day / 7)))
    weekday_factors = (
        series.filter(day < 0)
        .groupBy("day", "weekday")
        .agg(F.sum("events").alias("events"))
        .withColumn("factor", try_divide("events", weekly_median))
        .groupBy("weekday")
        .agg(
            _decay_weighted_median(col("factor"), PROFILE_HALF_LIFE_DAYS).alias(
                "factor"
            )
        )
    )
    factor = coalesce("factor", lit(1.0))
    deseasonalised = when(day < 0, try_divide("events", factor))
    level = _decay_weighted_median(deseasonalised, LEVEL_HALF_LIFE_DAYS).over(
        Window.partitionBy("country")
    )
    last_week = F.max(when(day.between(-7, -1), col("events")))
    return (
        series.join(weekday_factors, "weekday", "left")
        .select(
            "country",
            date_add(date_literal(cutoff), day).alias("event_date"),
            col("events").alias("actual"),
            coalesce(
                last_week.over(Window.partitionBy("country", "weekday")), lit(0)
            ).alias("naive"),
            coalesce(level * factor, lit(0.0)).alias("forecast"),
        )
        .filter(col("event_date") >= date_literal(cutoff))
    )


def _decay_weighted_median(value: Column, half_life_days: float) -> Column:
    """Return a weighted median whose weights decay exponentially with the number of days before the cutoff."""
    weight = ceil(1e9 * F.pow(2.0, least("day", lit(0)) / half_life_days)) + 1
    return percentile(value, 0.5, weight)
