"""Compare the distributed operators with brute-force reference implementations on small random inputs."""

import math
import random
from collections import Counter
from datetime import timedelta
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lead, least

from tests.builders import at, make_df, make_silver_event
from tests.compare import assert_same_rows, bag
from tierline.operators import chunks, graphs, pairs, ranks, timeline
from tierline.schema import EVENT_ORDER


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_across_chunks(spark, forward):
    rng = random.Random(5)
    events = [
        make_silver_event(
            f"e{n}", at(1, minutes=20 * rng.randrange(200)), user_id=rng.choice("ab")
        )
        for n in range(170)
    ]
    left = events[:120]
    right = events[120:]
    tolerance = timedelta(hours=3)

    def find_nearest_event_id(row):
        window_start = row["event_ts"] if forward else row["event_ts"] - tolerance
        user_events = [
            (other["event_ts"], other["event_id"])
            for other in right
            if other["user_id"] == row["user_id"]
        ]
        candidates = [
            match
            for match in user_events
            if window_start <= match[0] <= window_start + tolerance
        ]
        return (min if forward else max)(candidates, default=(None, None))[1]

    input_dfs = (
        make_df(spark, rows).select("user_id", "event_ts", "event_id")
        for rows in (left, right)
    )
    joined_df = timeline.asof_join(*input_dfs, ["user_id"], tolerance, forward)
    assert_same_rows(
        joined_df.select("event_id", "match.event_id"),
        [(row["event_id"], find_nearest_event_id(row)) for row in left],
    )


def test_skewed_user_with_identical_timestamps_is_chunked_in_order(spark):
    events_df = spark.range(9_000).selectExpr(
        "if(id % 3 = 0, 'stuck', string(id % 50)) AS user_id",
        "timestamp_seconds(if(id % 3 = 0, 0, id)) AS event_ts",
        "md5(string(id)) AS event_id",
        "DATE'2025-03-01' AS dt",
    )
    chunk_sizes_df = (
        chunks.with_chunks(events_df, ["user_id"], EVENT_ORDER, overlap=2)
        .groupBy("user_id", "chunk")
        .count()
    )
    assert chunk_sizes_df.agg(F.max("count")).first()[0] < 700

    user_window = Window.partitionBy("user_id").orderBy(*EVENT_ORDER)
    expected_df = events_df.select(
        "event_id", *(lead("event_id", offset).over(user_window) for offset in (1, 2))
    )
    next_events_df = timeline.with_next_events(events_df, ["event_id"], steps=2)
    assert_same_rows(
        next_events_df.select("event_id", "next_1.event_id", "next_2.event_id"),
        expected_df,
    )

    skewed_user_df = events_df.filter("user_id = 'stuck'").drop("dt")
    match_counts_df = (
        timeline.asof_join(skewed_user_df, skewed_user_df, ["user_id"], timedelta())
        .groupBy("match.event_id")
        .count()
    )
    assert_same_rows(
        match_counts_df, skewed_user_df.agg(F.max("event_id"), F.count("*"))
    )


def test_gap_equal_to_session_timeout_does_not_end_session(spark):
    timestamps = [
        at(1, minutes=210),
        at(1, minutes=240),
        at(1, minutes=270),
        at(1, minutes=300, microseconds=1),
    ]
    events_df = make_df(
        spark,
        [make_silver_event(f"e{n}", event_ts) for n, event_ts in enumerate(timestamps)],
    )
    next_events_df = timeline.with_next_events(events_df, ["event_id"], steps=2)
    expected = [
        ("e0", "e1", "e2"),
        ("e1", "e2", None),
        ("e2", None, None),
        ("e3", None, None),
    ]
    assert_same_rows(
        next_events_df.select("event_id", "next_1.event_id", "next_2.event_id"),
        expected,
    )
    sessions_df = timeline.merge_partial_sessions(
        timeline.build_partial_sessions(events_df, timeline.SESSION_GAP),
        timeline.SESSION_GAP,
    )
    assert bag(sessions_df.select("session_no", "events")) == [(1, 3), (2, 1)]


def test_quantiles_with_heavy_ties_and_many_ranges(spark):
    rng = np.random.default_rng(2)
    groups = {
        "ties": np.r_[np.zeros(2_000), rng.normal(size=4_000)],
        None: 1e9 + rng.random(999),
        "one": [-3.5],
    }
    keys = [key for key, values in groups.items() for _ in values]
    df = table(spark, key=keys, value=np.concatenate([*groups.values()]))
    probabilities = {"least": 0.0, "median": 0.5, "p99": 0.99, "greatest": 1.0}
    expected = [
        (key, *np.quantile(values, list(probabilities.values())).tolist())
        for key, values in groups.items()
    ]
    assert_same_rows(
        ranks.exact_quantiles(df, ["key"], "value", probabilities), expected
    )


def test_distribution_orders_infinities_and_skips_nulls(spark):
    df = table(spark, value=[math.inf, -math.inf, 0.0, -0.0, None, math.nan])
    expected = [
        (-math.inf, 1, 0, 5),
        (0.0, 2, 1, 5),
        (math.inf, 1, 3, 5),
        (math.nan, 1, 4, 5),
    ]
    assert_same_rows(ranks.compute_distribution(df, [], "value"), expected)


def test_connected_components_with_long_chain_hub_and_random_edges(spark):
    rng = random.Random(8)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((499, leaf) for leaf in range(400, 450)),
        (700, 700),
    ]
    edges += [
        (rng.randrange(1_000, 1_200), rng.randrange(1_000, 1_200)) for _ in range(110)
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]
    edges_df = table(spark, a=[a for a, _ in edges], b=[b for _, b in edges])
    assert_same_rows(graphs.connected_components(edges_df), expected)


def test_fixed_point_solver_handles_slowly_converging_system(spark):
    rng = np.random.default_rng(4)
    weights = rng.random((25, 25)) * (rng.random((25, 25)) < 0.4)
    weights *= 0.998 / weights.sum(axis=1, keepdims=True)
    constants = rng.random(25) / 1_000
    targets, sources = np.nonzero(weights)
    edges_df = table(
        spark, source=sources, target=targets, weight=weights[targets, sources]
    )
    solution_df = graphs.solve_fixed_point(
        table(spark, node=np.arange(25), b=constants), edges_df, links_per_shard=4
    )
    assert_same_rows(
        solution_df,
        list(enumerate(np.linalg.solve(np.eye(25) - weights, constants).tolist())),
    )


@pytest.mark.parametrize("small_basket", [0, pairs.MAX_SMALL_BASKET_SIZE])
def test_recurring_pairs_with_large_baskets_and_a_popular_item(spark, small_basket):
    rng = random.Random(6)
    baskets = [
        {0, *rng.sample(range(150), size)}
        for size in [1, 2, 3, 5] * 30 + [40, 45, 60, 140]
    ]
    expected_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items_df = table(
        spark, basket=[basket for basket, _ in rows], item=[item for _, item in rows]
    )
    item_counts_df = basket_items_df.groupBy("item").agg(F.count("*").alias("baskets"))
    pair_counts_df = pairs.count_recurring_pairs(
        basket_items_df, item_counts_df, small_basket
    )
    assert_same_rows(
        pair_counts_df.select(
            least("item", "other"), greatest("item", "other"), "baskets"
        ),
        [(*pair, count) for pair, count in expected_counts.items() if count > 1],
    )
