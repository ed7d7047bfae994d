"""Purchase propensity and churn prediction for the two weeks starting at a cutoff date.

Training examples are snapshots at earlier dates whose labels were known by the cutoff. Events on
or after the cutoff are used only for the actual outcome reported alongside the score.
"""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    exp,
    explode,
    isnotnull,
    least,
    lit,
    ln,
    log1p,
    when,
)

from tierline.functions.events import is_event_type, purchase_count
from tierline.functions.times import (
    SECONDS_PER_DAY,
    date_literal,
    seconds_between,
    utc_date,
    utc_midnight,
)
from tierline.runtime import checkpoint_to_shared_dir

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 200

HORIZON_DAYS = 14
RECENT_DAYS = 28

# Offsets of the training snapshots, in days before the cutoff.
TRAINING_LAGS = (HORIZON_DAYS, HORIZON_DAYS + 7, HORIZON_DAYS + 14)


def predict_purchase_propensity(silver: DataFrame, cutoff: date) -> DataFrame:
    """Predict the purchase probability of every user seen before the cutoff."""
    scored = _fit_and_score(_build_user_features(silver, cutoff), "bought")
    return scored.select("user_id", "past_purchases", "bought", "score")


def predict_churn_risk(silver: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability of churn (no events in the horizon) for users active in the last four weeks."""
    active_users = _build_user_features(silver, cutoff).filter(
        col("idle_days") <= RECENT_DAYS
    )
    return _fit_and_score(active_users, "churned").select(
        "user_id", "idle_days", "churned", "score"
    )


def _build_user_features(silver: DataFrame, cutoff: date) -> DataFrame:
    """Build features and labels for each user as of the cutoff (`lag` 0) and each training date."""
    daily_activity = silver.groupBy("user_id", utc_date("event_ts").alias("day")).agg(
        F.max("event_ts").alias("last_ts"),
        count("*").alias("events"),
        count_if(is_event_type("add_to_cart")).alias("carts"),
        purchase_count(),
    )
    as_of = date_sub(date_literal(cutoff), col("lag"))
    age_days = datediff(as_of, "day")
    in_horizon = age_days.between(1 - HORIZON_DAYS, 0)

    def sum_history(metric: Column | str, decay_days: int | None = None) -> Column:
        metric = col(metric) if isinstance(metric, str) else metric
        return F.sum(
            when(
                age_days > 0,
                metric * exp(-age_days / decay_days) if decay_days else metric,
            )
        )

    last_seen = F.max(when(age_days > 0, col("last_ts")))
    idle_days = seconds_between(last_seen, utc_midnight(as_of)) / SECONDS_PER_DAY
    activity_features = [
        idle_days,
        least(F.max(age_days), lit(90)),
        sum_history(lit(1)),
        sum_history(lit(1), decay_days=7),
        sum_history(lit(1), decay_days=28),
        sum_history("events", decay_days=28),
        sum_history("purchases", decay_days=28),
    ]
    smoothed_rates = [
        (sum_history(name) + 0.5) / (sum_history("events") + 10)
        for name in ("purchases", "carts")
    ]
    return (
        daily_activity.withColumn("lag", explode(lit([0, *TRAINING_LAGS])))
        .groupBy("user_id", "lag")
        .agg(
            idle_days.alias("idle_days"),
            sum_history("purchases").alias("past_purchases"),
            array(*map(log1p, activity_features), *map(ln, smoothed_rates)).alias(
                "features"
            ),
            bool_or(in_horizon & (col("purchases") > 0)).alias("bought"),
            (~bool_or(in_horizon)).alias("churned"),
        )
        .filter(isnotnull("idle_days"))
    )


def _fit_and_score(snapshots: DataFrame, label_col: str) -> DataFrame:
    """Fit a logistic regression on the historical snapshots and score the current snapshot."""
    examples = checkpoint_to_shared_dir(snapshots).withColumn(
        "label", col(label_col).cast("double")
    )
    training = examples.filter(col("lag") > 0)
    current = examples.filter(col("lag") == 0)
    positive_rate = training.agg(avg("label")).first()[0] or 0.0
    if positive_rate in (0.0, 1.0):
        return current.withColumn("score", lit(positive_rate))
    training = training.withColumn("features", array_to_vector("features"))
    model = LogisticRegression(regParam=0.02, maxIter=MAX_ITERATIONS, tol=1e-4).fit(
        training
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        logger.warning(
            "The regression had not converged after %d iterations", MAX_ITERATIONS
        )
    # Score from the coefficients: the model summary references the SparkSession, which can't be
    # serialised to tasks once it has collected observed metrics for a write.
    terms = (
        col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    )
    return current.withColumn("score", 1 / (1 + exp(-sum(terms, lit(model.intercept)))))
