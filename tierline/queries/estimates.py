"""Sketch-based and ML queries. They have no SQL equivalent, so the tests check error bounds instead."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierline.analytics import sketches
from tierline.models import forecast, propensity, recommend, segments
from tierline.queries import inputs
from tierline.queries.inputs import silver_history
from tierline.sources.tables import read_input

# Models are trained on events before this UTC date and evaluated on the two weeks starting on it.
CUTOFF_DATE = date(2025, 3, 18)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users using only stored daily sketches."""
    summaries = sketches.daily_user_summaries(silver_history(spark, data_dir))
    return sketches.estimate_active_users(
        inputs.write_temp_table(summaries, target_file_mb=None).read()
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly user overlap for each pair of platforms."""
    return sketches.audience_overlap(silver_history(spark, data_dir))


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail event-to-ingestion latency for each batch and platform."""
    return sketches.ingest_lag(read_input(spark, data_dir, "raw_events"))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent users, devices, pages and products in the raw events."""
    return sketches.heavy_hitters(read_input(spark, data_dir, "raw_events"))


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's probability of purchasing in the two weeks from the cutoff."""
    return propensity.predict_purchase_propensity(
        silver_history(spark, data_dir), CUTOFF_DATE
    )


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recently active user's probability of being inactive for the two weeks from the cutoff."""
    return propensity.predict_churn_risk(silver_history(spark, data_dir), CUTOFF_DATE)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per user, excluding those they had seen before the cutoff."""
    return recommend.recommend_products(silver_history(spark, data_dir), CUTOFF_DATE)


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual event counts per country for the two weeks from the cutoff."""
    return forecast.forecast_traffic(silver_history(spark, data_dir), CUTOFF_DATE)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by their event type distribution."""
    return segments.segment_users(silver_history(spark, data_dir))


def unusual_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by how anomalous their behaviour is."""
    return segments.detect_anomalous_users(silver_history(spark, data_dir))
