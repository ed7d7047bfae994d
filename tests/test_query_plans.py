"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.builders import make_api_item, write_batch
from tierline.operators import quality
from tierline.operators.frames import join_totals
from tierline.operators.layers import compute_daily_metrics, to_bronze
from tierline.queries import journeys
from tierline.queries import quality as audits
from tierline.queries.inputs import silver_history
from tierline.runtime import settings


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_plan_nodes(plan) -> list:
    children = plan.children()
    return [
        plan,
        *(
            node
            for index in range(children.size())
            for node in collect_plan_nodes(children.apply(index))
        ),
    ]


def test_gold_prunes_columns_and_partially_aggregates_before_single_shuffle(
    spark, awkward_dir
):
    metrics_df = compute_daily_metrics(silver_history(spark, awkward_dir))
    scan = collect_plan_nodes(metrics_df._jdf.queryExecution().sparkPlan())[-1]
    required_columns = {
        "user_id",
        "event_type",
        "event_ts",
        "country",
        "platform",
        "value",
    }
    assert set(scan.requiredSchema().fieldNames()) == required_columns
    assert re.findall(r"HashAggregate|Exchange", get_executed_plan(metrics_df)) == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]


@pytest.mark.parametrize("query", [audits.dq_report, audits.dq_report_by_batch])
def test_quality_report_scans_input_once(spark, awkward_dir, query):
    assert get_executed_plan(query(spark, awkward_dir)).count("FileScan") == 1


def test_bronze_checks_parse_each_line_once_without_python_udfs(zone):
    write_batch(zone, 1, [make_api_item("a")])
    plan = get_executed_plan(
        quality.evaluate_checks(to_bronze(zone.read()), quality.BRONZE_CHECKS, ["dt"])
    )
    assert plan.count("from_json(ArrayType(MapType(") == 1
    assert "Python" not in plan and "to_json" not in plan


def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(journeys.top_search_terms(spark, awkward_dir)),
    )


def test_join_totals_uses_skew_join_when_totals_are_too_large_to_broadcast(spark):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1024,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1024,
    }
    with settings(spark, skew_join_conf):
        joined_df = join_totals(
            skewed_df, skewed_df.groupBy("key").count(), "key", "left"
        )
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_executed_plan(joined_df)
