"""Compare reports on small inputs with manually calculated results. 3 March 2025 is a Monday."""

import math
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    RAW_SCHEMA,
    STORED_SCHEMA,
    at,
    make_api_item,
    march_date,
    make_silver_event,
)
from tests.compare import assert_same_rows
from tierline.queries import journeys, quality


@pytest.fixture
def report(spark, tmp_path):
    def run_query(query, events, raw_events=()):
        pq.write_table(
            pa.Table.from_pylist(events, STORED_SCHEMA),
            tmp_path / "silver_history.parquet",
        )
        pq.write_table(
            pa.Table.from_pylist(list(raw_events), RAW_SCHEMA),
            tmp_path / "raw_events.parquet",
        )
        return query(spark, str(tmp_path))

    return run_query


def make_event(
    user_id: str, event_ts: datetime, event_type: str = "login", **overrides
) -> dict:
    return make_silver_event(
        "e", event_ts, user_id=user_id, event_type=event_type, **overrides
    )


def test_funnel_requires_strictly_ordered_steps_within_24_hours(report):
    def make_funnel_events(user_id, cart_hours, purchase_hours):
        step_offsets = {
            "page_view": 0,
            "add_to_cart": cart_hours,
            "purchase": purchase_hours,
        }
        return [
            make_event(user_id, at(3, hours=12 + hours), event_type)
            for event_type, hours in step_offsets.items()
        ]

    events = [
        *make_funnel_events("quick", 1, 2),
        *make_funnel_events("just", 1, 24),
        *make_funnel_events("late", 1, 25),
        *make_funnel_events("tied", 0, 2),
    ]
    assert_same_rows(
        report(journeys.purchase_funnel, events),
        [(march_date(3), 4, 3, 2, 0.5, 13 * 3600.0)],
    )


def test_tied_buyers_get_equal_rfm_scores(report):
    purchases = [("a", 1, 1.005), ("b", 1, None), ("c", 2, 5.0), ("c", 4, -1.0)]
    events = [
        make_event(user_id, at(day), "purchase", value=value)
        for user_id, day, value in purchases
    ] + [make_event("d", at(6))]
    expected = [
        ("a", 5, 1, 1.01, 1, 1, 2),
        ("b", 5, 1, 0.0, 1, 1, 1),
        ("c", 2, 2, 4.0, 4, 4, 4),
    ]
    assert_same_rows(report(journeys.rfm_scores, events), expected)


def test_burst_window_spans_midnight_and_excludes_events_exactly_one_minute_old(report):
    events = [make_event("a", at(4, seconds=-30))] * 29 + [
        make_event("a", at(4, seconds=seconds)) for seconds in (0, 29, 30)
    ]
    assert_same_rows(
        report(journeys.user_bursts, events),
        [("a", march_date(4), 31, datetime(2025, 3, 4, 0, 0, 29), 2, 3)],
    )


def test_drift_psi_uses_minimum_baseline_share_for_unseen_values(report):
    raw_events = [
        {
            **make_api_item("a", event_type="LOGIN", country=country),
            "dt": date(2025, 4, 1),
        }
        for country in ("us", None)
    ]
    psi = 0.5 * math.log(2) + 0.4999 * math.log(5_000)
    expected = [
        ("event_type", 0.0, 0, False),
        ("country", psi, 1, True),
        ("platform", 0.0, 0, False),
    ]
    assert_same_rows(
        report(quality.dimension_drift, [make_event("a", at(1))], raw_events).drop(
            "dt"
        ),
        expected,
    )
