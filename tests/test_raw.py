from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.builders import make_api_item, march_date, make_raw_df, write_batch
from tests.compare import assert_same_rows, bag
from tierline.analytics.profiles import schema_drift
from tierline.functions import json_text
from tierline.plans.layers import bronze_job
from tierline.sources.raw import MissingBatchError, to_json_lines


def test_read_raises_for_missing_or_hidden_batch_but_allows_empty_batch(zone):
    write_batch(zone, 1, [])
    write_batch(zone, 2, [make_api_item("hidden")], name=".jsonl")
    assert zone.dates() == ["2025-03-01"]
    assert zone.read(["2025-03-01"]).count() == 0
    with pytest.raises(MissingBatchError, match="2025-03-02, 2025-03-03"):
        zone.read(["2025-03-01", "2025-03-02", "2025-03-03"])


def test_landing_overwrites_only_target_batches(spark, zone):
    zone.land(
        to_json_lines(
            make_raw_df(
                spark,
                {
                    1: [make_api_item("a")],
                    2: [make_api_item("b")],
                    3: [make_api_item("c")],
                },
            )
        )
    )
    zone.land(
        to_json_lines(make_raw_df(spark, {2: [make_api_item("é")]})),
        ["2025-03-02", "2025-03-03", "2025-03-04"],
    )
    assert len(zone.dates()) == 4
    assert_same_rows(
        zone.read().select("dt", "event_id"),
        [(march_date(1), "a"), (march_date(2), "é")],
    )


def test_parser_uses_last_value_of_duplicate_json_keys(zone):
    write_batch(
        zone,
        1,
        ['{"event_id":"a","event_id":7,"value":1,"value":"2.5","x":{"y":1,"y":2}}'],
    )
    assert bag(zone.inspect().select("event_id", "value", "corrupt_line")) == [
        ("7", 2.5, None)
    ]


def test_schema_drift_uses_last_value_of_duplicate_json_keys(spark):
    lines = ['{"a":1,"a":"1"}', '{"a":null,"b":{"c":1,"c":2}}']
    report_df = schema_drift(
        spark.createDataFrame(pa.table({"dt": [march_date(1)] * 2, "line": lines}))
    )
    expected = [
        ("a", "string", 0.5, False),
        ("a", "null", 0.5, False),
        ("b", "object", 0.5, False),
    ]
    assert_same_rows(
        report_df.select("field", "json_type", "share", "is_mixed"), expected
    )


def test_unknown_fields_are_preserved_and_can_be_added_to_schema_later(zone, lake):
    write_batch(
        zone, 1, [make_api_item("a", consent=True, offer={"id": 1}), make_api_item("b")]
    )
    write_batch(
        zone,
        2,
        [make_api_item("c", 2, consent=False, **{"utm.source": {"sent by": "mail"}})],
    )
    write_batch(zone, 3, [make_api_item("d", 3, consent="true")])
    bronze_job(zone, lake, "2025-03-01")
    for batch_date in ("2025-03-02", "2025-03-03"):
        bronze_job(
            zone.with_inferred_fields([batch_date], stored=lake.bronze.read().schema),
            lake,
            batch_date,
        )

    rows_by_id = {row.event_id: row for row in lake.bronze.read().collect()}
    assert rows_by_id["a"]["_extra"].toPython() == {"consent": True, "offer": {"id": 1}}
    assert rows_by_id["b"]["_extra"] is None
    assert [rows_by_id[event_id].consent for event_id in "abcd"] == [
        None,
        None,
        False,
        True,
    ]
    assert rows_by_id["c"]["utm.source"]["sent by"] == "mail"


def test_malformed_line_fails_batch_but_blank_lines_are_ignored(zone, lake):
    write_batch(zone, 1, [make_api_item("a"), "{broken"])
    write_batch(zone, 2, [make_api_item("b"), "", "  "])
    result = bronze_job(zone, lake, zone.dates())
    assert result.rows == 1
    assert [failure[:2] for failure in result.failures] == [
        ("bronze_not_null_core_fields", 1)
    ]


def test_line_with_injected_end_sentinel_is_marked_corrupt(zone):
    # Synthetic input: an event, then a sentinel that would close the parser's wrapper array, then trailing junk.
    write_batch(zone, 1, ['{"event_id":"a"},{"_end_of_json_text":1}] junk'])
    row = zone.inspect().first()
    assert row.event_id is None and row.corrupt_line.endswith("junk")


def test_quoted_values_are_inferred_as_strings_despite_duplicate_nested_keys(spark):
    line = r'{"o":{"x":1,"x":2},"a":"12.5","b":"true","c":"[x","d":"\"\\","e":-1,"f":false,"g":[],"h":null}'
    field_types = (
        spark.range(1).select(json_text.infer_field_types(lit(line))).first()[0]
    )
    assert dict(field_types) == {
        "o": "object",
        **dict.fromkeys("abcd", "string"),
        "e": "number",
        "f": "boolean",
        "g": "array",
        "h": "null",
    }
