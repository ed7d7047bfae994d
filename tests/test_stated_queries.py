"""Compare each query that has reference SQL with the result of running that SQL in DuckDB."""

import pytest

from tests.compare import assert_matches_sql
from tests.stated_queries import QUERY_SQL_PAIRS
from tierline.queries import loads

# These queries validate the whole input as one batch. The edge-case tables fail that check, so use the sample data.
GATED_QUERIES = (loads.bronze_events, loads.silver_events, loads.full_refresh)


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(spark, awkward_dir, request, query, sql):
    data_dir = (
        str(request.getfixturevalue("sample_root") / "sf0.001")
        if query in GATED_QUERIES
        else awkward_dir
    )
    assert assert_matches_sql(query(spark, data_dir), data_dir, sql) > 0


def test_full_refresh_returns_no_rows_when_quality_gate_fails(spark, awkward_dir):
    assert (
        assert_matches_sql(
            loads.full_refresh(spark, awkward_dir),
            awkward_dir,
            loads.GOLD_SINGLE_BATCH_SQL,
        )
        == 0
    )


def test_daily_metrics_match_reference_sql_on_sample_data(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    assert (
        assert_matches_sql(
            loads.gold_daily_metrics(spark, data_dir), data_dir, loads.GOLD_BY_DAY_SQL
        )
        > 0
    )
