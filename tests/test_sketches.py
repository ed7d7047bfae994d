"""Sketch estimates stay within their error bounds on edge-case data and at cardinalities too high to count exactly."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import date_format, octet_length

from tests.compare import bag, run_duckdb_query
from tierline.analytics import sketches
from tierline.queries import estimates, sql_parts


def close(estimate: int, expected: int, rel_tol: float, of: int | None = None) -> bool:
    return abs(estimate - expected) <= max(2, rel_tol * (of or expected))


def index_by_key(rows: list[dict], *keys: str) -> dict[tuple, dict]:
    indexed = {tuple(row[key] for key in keys): row for row in rows}
    assert len(indexed) == len(rows)
    return indexed


@pytest.fixture(scope="module")
def crowd_dir(spark, tmp_path_factory) -> str:
    """Write a dataset whose user and item cardinality far exceeds sketch capacity, with a third of the rows on one user."""
    output_dir = tmp_path_factory.mktemp("crowd")
    events_df = spark.range(450_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, '', concat('u', pmod(xxhash64(id), 200000))) AS user_id",
        "timestamp_seconds(1740700000 + id) AS event_ts",
        "timestamp_seconds(1740700000 + id + pow(pmod(xxhash64(id, 1), 1000) / 100, 4) - 3) AS ingest_ts",
        "elt(1 + id % 2, 'US', NULL) AS country",
        "elt(1 + (id % 7) % 3, 'web', 'ios', NULL) AS platform",
        "concat('/', if(id % 199 = 0, 'in', if(id % 251 = 0, 'out', string(id)))) AS page",
        "CAST(450000 / (id + 1) AS BIGINT) AS product_id",
        "named_struct('id', CAST(NULL AS STRING)) AS device",
        "DATE'2025-03-01' AS dt",
    )
    formatted_timestamps = {
        name: date_format(name, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        for name in ("event_ts", "ingest_ts")
    }
    for table_name, df in (
        ("silver_history", events_df),
        ("raw_events", events_df.withColumns(formatted_timestamps)),
    ):
        pq.write_table(
            df.toArrow(), output_dir / f"{table_name}.parquet", row_group_size=50_000
        )
    return str(output_dir)


@pytest.fixture(params=["awkward_dir", "crowd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_users(spark, data_dir):
    exact_sql = f"""
        SELECT grain, date_trunc(grain, event_ts)::DATE AS period_start,
               if(grouping(country) = 0, 'country', 'total') AS level, country,
               count(*) AS events, count(DISTINCT user_id) AS users
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM {sql_parts.SILVER_HISTORY})
        GROUP BY grain, period_start, ROLLUP (country)"""
    keys = ("grain", "period_start", "level", "country")
    expected = index_by_key(run_duckdb_query(data_dir, exact_sql).to_pylist(), *keys)
    actual = index_by_key(
        estimates.approx_active_users(spark, data_dir).toArrow().to_pylist(), *keys
    )
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        assert row["events"] == expected[key]["events"]
        assert row["users"] >= 1 and close(row["users"], expected[key]["users"], 0.05)


def test_audience_overlap(spark, data_dir):
    exact_sql = f"""SELECT date_trunc('month', event_ts)::DATE AS month_start, platform, list(DISTINCT user_id) AS users
                FROM {sql_parts.SILVER_HISTORY} WHERE platform IS NOT NULL GROUP BY ALL"""
    audiences = {
        (month, platform): set(users)
        for month, platform, users in bag(run_duckdb_query(data_dir, exact_sql))
    }
    rows = estimates.approx_audience_overlap(spark, data_dir).toArrow().to_pylist()
    actual = index_by_key(rows, "month_start", "platform_a", "platform_b")
    assert actual.keys() == {
        (month_a, a, b)
        for (month_a, a), (month_b, b) in combinations(sorted(audiences), 2)
        if month_a == month_b
    }
    for (month, a, b), row in actual.items():
        users_a = audiences[month, a]
        users_b = audiences[month, b]
        assert close(row["users_a"], len(users_a), 0.05) and close(
            row["users_b"], len(users_b), 0.05
        )
        assert close(row["users_either"], len(users_a | users_b), 0.05)
        assert close(
            row["users_both"], len(users_a & users_b), 0.03, of=len(users_a | users_b)
        )
        assert 0 <= row["users_both"] <= min(row["users_a"], row["users_b"])


def test_ingest_lag(spark, data_dir):
    exact_sql = f"""SELECT dt, lower(platform) AS platform,
                       list_sort(list((epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6)) AS lags
                FROM {sql_parts.TYPED_RAW} WHERE event_ts IS NOT NULL AND ingest_ts IS NOT NULL GROUP BY ALL"""
    expected = index_by_key(
        run_duckdb_query(data_dir, exact_sql).to_pylist(), "dt", "platform"
    )
    actual = index_by_key(
        estimates.approx_ingest_lag(spark, data_dir).toArrow().to_pylist(),
        "dt",
        "platform",
    )
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        lags = expected[key]["lags"]
        assert (row["events"], row["max_lag"]) == (len(lags), lags[-1])
        for column, probability in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert bisect_left(lags, row[column]) / len(lags) <= probability + 0.005
            assert bisect_right(lags, row[column]) / len(lags) >= probability - 0.005


def test_heavy_hitters(spark, data_dir):
    exact_sql = """SELECT dimension, item, count(*) AS n, (sum(n) OVER (PARTITION BY dimension))::BIGINT AS total
               FROM (UNPIVOT (SELECT user_id, device.id AS device_id, page, product_id::VARCHAR AS product_id
                              FROM raw_events)
                     ON COLUMNS(*) INTO NAME dimension VALUE item)
               GROUP BY dimension, item QUALIFY n >= 0.004 * total"""
    expected = index_by_key(
        run_duckdb_query(data_dir, exact_sql).to_pylist(), "dimension", "item"
    )
    actual = index_by_key(
        estimates.approx_heavy_hitters(spark, data_dir).toArrow().to_pylist(),
        "dimension",
        "item",
    )
    assert (
        {key for key, row in expected.items() if row["n"] >= 0.005 * row["total"]}
        <= actual.keys()
        <= expected.keys()
    )
    for key, row in actual.items():
        assert row["total"] == expected[key]["total"]
        assert abs(row["estimate"] - expected[key]["n"]) <= 0.001 * row["total"]


def test_daily_user_sketch_size_is_bounded(spark, crowd_dir):
    summaries_df = sketches.daily_user_summaries(
        spark.read.parquet(f"{crowd_dir}/silver_history.parquet")
    )
    assert (
        summaries_df.agg(F.max(octet_length("users"))).first()[0]
        <= 2**sketches.SKETCH_BUCKET_BITS + 100
    )
