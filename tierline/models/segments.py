"""Behavioural user segmentation and anomaly detection."""

import logging
from datetime import timedelta

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    ln,
    size,
    sqrt,
    struct,
)

from tierline.functions.events import is_event_type
from tierline.functions.times import time_bucket, utc_date
from tierline.operators.ranks import compute_distribution
from tierline.runtime import checkpoint_to_shared_dir

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 200

SHARE_BY_TYPE = {
    "view_share": "page_view",
    "cart_share": "add_to_cart",
    "purchase_share": "purchase",
    "search_share": "search",
    "login_share": "login",
}

# Users whose squared distance per feature exceeds this threshold are excluded when refitting the Gaussian.
OUTLIER_DISTANCE = 3.0

# Added to each feature's variance, so that a near-constant feature can't dominate the score.
MIN_VARIANCE = 1e-3


def segment_users(silver: DataFrame, n_segments: int = 4, seed: int = 1) -> DataFrame:
    """Cluster users with k-means on each event type's share of their events."""
    shares = [
        avg(is_event_type(event_type).cast("int")).alias(name)
        for name, event_type in SHARE_BY_TYPE.items()
    ]
    users = checkpoint_to_shared_dir(silver.groupBy("user_id").agg(*shares))
    # Spark's k-means needs at least two distinct points.
    if len(users.select(*SHARE_BY_TYPE).distinct().take(2)) < 2:
        return users.withColumn("segment", lit(0))
    points = users.withColumn("features", array_to_vector(array(*SHARE_BY_TYPE)))
    model = KMeans(
        k=n_segments,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        tol=1e-3,
        predictionCol="segment",
    ).fit(points)
    if model.summary.numIter >= MAX_ITERATIONS:
        logger.warning(
            "The segments were still moving after %d iterations", MAX_ITERATIONS
        )
    return model.transform(points).drop("features")


def detect_anomalous_users(silver: DataFrame) -> DataFrame:
    """Rank users by Mahalanobis distance from baseline behaviour; `place` 1 is the most anomalous.

    The baseline is a multivariate Gaussian, refitted without first-pass outliers so that bots don't
    inflate its variance. `reason` is the feature with the largest absolute z-score.
    """
    features = _feature_columns()
    users = checkpoint_to_shared_dir(
        _aggregate_user_activity(silver).withColumn("point", array(*features.values()))
    )
    _, initial_squared_distance = _fit_gaussian(users, len(features))
    inliers = users.filter(initial_squared_distance <= OUTLIER_DISTANCE * len(features))
    z_scores, squared_distance = _fit_gaussian(inliers, len(features))
    top_feature = greatest(
        *(
            struct(F.abs(z).alias("size"), lit(name).alias("trait"))
            for name, z in zip(features, z_scores)
        )
    )
    scored = users.withColumns(
        {"score": sqrt(squared_distance), "reason": top_feature["trait"]}
    )
    rank = col("total") - col("below") - col("copies") + 1
    ranks = compute_distribution(scored, [], "score").select(
        "score", rank.alias("place")
    )
    return scored.join(ranks, "score").select(
        "user_id",
        "place",
        "score",
        "reason",
        "events",
        "active_days",
        "peak_per_minute",
    )


def _aggregate_user_activity(silver: DataFrame) -> DataFrame:
    count_cols = ("events", "instants", *SHARE_BY_TYPE.values())
    minute = time_bucket("event_ts", timedelta(minutes=1)).alias("minute")
    minute_counts = silver.groupBy(
        "user_id", utc_date("event_ts").alias("day"), minute
    ).agg(
        count("*").alias("events"),
        count_distinct("event_ts").alias("instants"),
        *(
            count_if(is_event_type(event_type)).alias(event_type)
            for event_type in SHARE_BY_TYPE.values()
        ),
    )
    return minute_counts.groupBy("user_id").agg(
        *(F.sum(name).alias(name) for name in count_cols),
        count("*").alias("active_minutes"),
        F.max("events").alias("peak_per_minute"),
        size(collect_set("day")).alias("active_days"),
    )


def _feature_columns() -> dict[str, Column]:
    """Return log-scaled feature expressions. Shares are smoothed because they are noisy for users with few events."""
    events = col("events")

    def smoothed_log_share(type_count: Column) -> Column:
        return ln((type_count + 1) / (events + 10))

    return {
        "volume": ln(events),
        "events_per_day": ln(events / col("active_days")),
        "events_per_minute": ln(events / col("active_minutes")),
        "peak_rate": ln("peak_per_minute"),
        "repeated_times": ln((events + 10) / (col("instants") + 10)),
        **{
            name: smoothed_log_share(col(event_type))
            for name, event_type in SHARE_BY_TYPE.items()
        },
    }


def _fit_gaussian(users: DataFrame, n_features: int) -> tuple[list[Column], Column]:
    """Fit a Gaussian and return expressions for each feature's z-score and the squared Mahalanobis distance."""
    features = [col("point")[index] for index in range(n_features)]
    product_means = [avg(x * y) for x in features for y in features]
    moments = users.agg(array(*map(avg, features)), array(*product_means)).first()
    mean, raw_moments = (
        np.nan_to_num(np.array(values, dtype=float)) for values in moments
    )
    covariance = (
        raw_moments.reshape(n_features, n_features)
        - np.outer(mean, mean)
        + MIN_VARIANCE * np.eye(n_features)
    )
    centred = [
        feature - feature_mean for feature, feature_mean in zip(features, mean.tolist())
    ]
    whitening_matrix = np.linalg.inv(np.linalg.cholesky(covariance)).tolist()
    whitened = [
        sum(weight * value for weight, value in zip(row, centred) if weight)
        for row in whitening_matrix
    ]
    stddevs = np.sqrt(np.diag(covariance)).tolist()
    return [value / stddev for value, stddev in zip(centred, stddevs)], sum(
        value**2 for value in whitened
    )
