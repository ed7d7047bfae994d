"""Audience analytics: active users, growth, retention and identity resolution.

Events are first aggregated to one row per user and day or week, so the size of each per-user window
partition is bounded by the date range, regardless of how many events the user has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    conv,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    first,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    nullif,
    sequence,
    sha2,
    struct,
    substring,
    try_divide,
    when,
)

from tierline.functions.events import purchase_revenue
from tierline.functions.money import sum_money
from tierline.functions.times import utc_date, utc_week
from tierline.operators.frames import (
    get_date_bounds,
    explode_date_range,
    join_totals,
    create_single_row_df,
)
from tierline.operators.graphs import connected_components
from tierline.operators.timeline import build_validity_periods
from tierline.runtime import checkpoint_to_shared_dir

ACTIVE_WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 30}


def active_users(silver: DataFrame) -> DataFrame:
    """Compute exact DAU, WAU and MAU (trailing 1, 7 and 30 days) for each date in the batch date range.

    On any date, a user is counted only through their latest active day. Each active day therefore
    covers the dates until the next one, so counts can be aggregated before being exploded into dates.
    """
    max_window_days = lit(max(ACTIVE_WINDOW_DAYS.values()))
    next_active_day = lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    age = col("age")
    counts = (
        silver.select("user_id", utc_date("event_ts").alias("day"))
        .distinct()
        .withColumn("covers", least(datediff(next_active_day, "day"), max_window_days))
        .groupBy("day", "covers")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("covers") - 1)))
        .groupBy(date_add("day", age).alias("event_date"))
        .agg(
            *(
                F.sum(when(age < days, col("count"))).alias(name)
                for name, days in ACTIVE_WINDOW_DAYS.items()
            )
        )
    )
    date_spine = create_single_row_df(
        silver.sparkSession,
        event_date=explode_date_range(*get_date_bounds(silver, "dt")),
    )
    daily_counts = date_spine.join(counts, "event_date", "left").fillna(0)
    return daily_counts.withColumn("stickiness", try_divide("dau", "mau"))


def growth_accounting(silver: DataFrame) -> DataFrame:
    """Count new, retained, returning and lapsed users per week."""
    user_window = Window.partitionBy("user_id").orderBy("week")
    week = col("week")
    next_week = date_add("week", 7)
    previous_active_week = lag("week").over(user_window)
    state = (
        when(previous_active_week.isNull(), "new")
        .when(datediff(week, previous_active_week) == 7, "retained")
        .otherwise("returning")
    )
    lapses_next_week = ~lead("week").over(user_window).eqNullSafe(next_week)
    weekly_states = array(
        struct(week.alias("week_start"), "state"),
        struct(
            next_week.alias("week_start"), when(col("lapses"), "lapsed").alias("state")
        ),
    )
    max_week = silver.agg(utc_week(F.max("event_ts"))).scalar()

    def count_users(*states: str) -> Column:
        return count_if(col("state").isin(*states))

    return (
        silver.select("user_id", utc_week("event_ts").alias("week"))
        .distinct()
        .withColumns({"state": state, "lapses": lapses_next_week})
        .select(inline(weekly_states))
        .filter(isnotnull("state") & (col("week_start") <= max_week))
        .groupBy("week_start")
        .agg(
            count_users("new", "retained", "returning").alias("active_users"),
            *(
                count_users(name).alias(f"{name}_users")
                for name in ("new", "retained", "returning", "lapsed")
            ),
        )
    )


def cohort_retention(silver: DataFrame) -> DataFrame:
    """Compute weekly retention and cumulative revenue per user, with cohorts defined by first active week."""
    cohort_window = Window.partitionBy("cohort_week").orderBy("week_no")
    cohort_users = first("active_users").over(cohort_window)
    return (
        silver.groupBy("user_id", utc_week("event_ts").alias("week"))
        .agg(purchase_revenue())
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(
            count("*").alias("active_users"),
            coalesce(sum_money("revenue"), lit(0.0)).alias("revenue"),
        )
        .select(
            "cohort_week",
            "week_no",
            cohort_users.alias("cohort_users"),
            "active_users",
            (col("active_users") / cohort_users).alias("retention"),
            "revenue",
            (sum_money("revenue", cohort_window) / cohort_users).alias(
                "revenue_per_user"
            ),
        )
    )


def country_history(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's country, with no gaps or overlaps between periods."""
    periods = build_validity_periods(silver.filter(isnotnull("country")), "country")
    return periods.select(
        "user_id",
        "version",
        "country",
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
        "events",
    )


def sample_users(events: DataFrame, num_buckets: int = 10) -> DataFrame:
    """Return all events for roughly one in `num_buckets` users, sampled by a hash of the user ID.

    The sample is deterministic across runs, tables and any engine that supports SHA-256.
    """
    user_hash = conv(substring(sha2("user_id", 256), 1, 8), 16, 10).cast("long")
    return events.filter(user_hash % num_buckets == 0)


def resolve_identities(silver: DataFrame) -> DataFrame:
    """Group users connected by shared devices, using each group's minimum user ID as its identity ID."""
    device_id = nullif(col("device.id"), lit("")).alias("device_id")
    user_devices = checkpoint_to_shared_dir(
        silver.select("user_id", device_id).distinct()
    )
    # Linking a device's users to its minimum user ID connects them all without generating every pair.
    device_owners = (
        user_devices.dropna().groupBy("device_id").agg(F.min("user_id").alias("owner"))
    )
    edges = join_totals(user_devices.dropna(), device_owners, "device_id").selectExpr(
        "user_id AS a", "owner AS b"
    )
    components = connected_components(edges).withColumnRenamed("node", "user_id")
    device_counts = device_owners.groupBy(col("owner").alias("user_id")).agg(
        count("*").alias("devices")
    )
    user_identities = (
        user_devices.select("user_id")
        .distinct()
        .join(components, "user_id", "left")
        .join(device_counts, "user_id", "left")
        .withColumn("identity_id", coalesce("component", "user_id"))
    )
    identity_sizes = user_identities.groupBy("identity_id").agg(
        count("*").alias("identity_users"),
        coalesce(F.sum("devices"), lit(0)).alias("identity_devices"),
    )
    return join_totals(user_identities, identity_sizes, "identity_id").select(
        "user_id", *identity_sizes.columns
    )
