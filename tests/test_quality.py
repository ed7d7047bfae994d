import pickle

import pytest

from tests.builders import (
    RAW_SCHEMA,
    STORED_SCHEMA,
    at,
    list_data_files,
    make_df,
    make_api_item,
    make_raw_df,
    make_silver_event,
)
from tierline.analytics.audits import check_report
from tierline.operators import quality
from tierline.operators.layers import to_bronze
from tierline.operators.quality import AllowedValues, DataQualityError, NotNull, Unique
from tierline.plans.gates import validate_and_overwrite
from tierline.schema import STORED_FIELDS
from tierline.sources.tables import Table

DIRTY_BATCH = [
    make_api_item("b1"),
    make_api_item("b1"),
    make_api_item("b1", user_id="u2", event_type="search"),
    make_api_item(None),
    make_api_item(None, user_id=None),
    make_api_item("b2", event_ts="2025-02-30T00:00:00Z"),
    make_api_item("b3", event_type=None),
    make_api_item("b4", event_type="refund"),
    make_api_item("b5", country="fr"),
    make_api_item("b6", country=" us"),
    make_api_item("b7", country=None),
    make_api_item("b8", platform=None),
    make_api_item("b9", platform=None),
]


def failed_rows(report_df) -> dict[str, int]:
    return {row.check_name: row.failed_rows for row in report_df.collect()}


def test_report_counts_failed_rows_per_check(spark):
    assert failed_rows(check_report(make_raw_df(spark, {1: DIRTY_BATCH}))) == {
        "bronze_not_null_core_fields": 4,
        "bronze_event_id_unique": 3,
        "silver_not_null": 4,
        "silver_event_type_allowed": 1,
        "silver_country_allowed": 2,
        "gold_not_null": 3,
    }


def test_empty_input_passes_all_checks(spark):
    assert (
        list(failed_rows(check_report(make_df(spark, [], RAW_SCHEMA))).values())
        == [0] * 6
    )


def test_checks_handle_edge_cases(spark):
    raw_df = make_raw_df(
        spark,
        {
            1: [
                make_api_item("", country=None),
                make_api_item("", user_id=None),
                make_api_item("a", country="us"),
            ]
        },
    )
    checks = [
        NotNull("no columns", []),
        NotNull("empty text", ["event_id"]),
        Unique("composite", ["event_id", "user_id"]),
        AllowedValues("empty list", "country", []),
        AllowedValues("null in list", "country", ["US", None]),
    ]
    assert list(failed_rows(quality.build_check_report(raw_df, checks)).values()) == [
        0,
        0,
        0,
        2,
        1,
    ]
    assert quality.enforce_checks(raw_df, []) == 3
    with pytest.raises(ValueError):
        Unique("no key", [])


def test_failed_validation_reports_all_failed_checks_and_writes_nothing(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), STORED_FIELDS)
    table.overwrite(
        make_df(
            spark,
            [make_silver_event("old", at(1)), make_silver_event("other", at(2))],
            STORED_SCHEMA,
        )
    )
    files_before = list_data_files(table.path)
    with pytest.raises(DataQualityError) as exc_info:
        validate_and_overwrite(
            table,
            to_bronze(make_raw_df(spark, {1: DIRTY_BATCH})),
            quality.BRONZE_CHECKS,
        )
    assert str(pickle.loads(pickle.dumps(exc_info.value))) == (
        "Data Quality Failed:\n"
        "- bronze_not_null_core_fields: failed_rows=4 details=None\n"
        "- bronze_event_id_unique: failed_rows=3 details=None"
    )
    assert list_data_files(table.path) == files_before

    assert (
        validate_and_overwrite(
            table,
            to_bronze(make_raw_df(spark, {1: [make_api_item("new")]})),
            quality.BRONZE_CHECKS,
        )
        == 1
    )
    assert {row.event_id for row in table.read().collect()} == {"new", "other"}
