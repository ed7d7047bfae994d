"""Strict JSON parsing.

Spark's parsers stop after the first value and ignore trailing content, so a truncated line
concatenated with the next one could be accepted as a valid event. To detect this, the input is
wrapped in an array that ends with a sentinel. The sentinel is the second and last element only if
the input was exactly one JSON value.
"""

import re
import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    concat,
    from_json,
    get,
    left,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    schema_of_variant,
    size,
    struct,
    substr,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    when,
)

from tierline.functions.reuse import bind_once
from tierline.schema import Fields, to_ddl

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
DECIMAL_NUMBER_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'

# Randomized so that input data cannot spoof the sentinel.
END_SENTINEL = f"_end_{uuid.uuid4().hex}"

# Prefix that `parse_tagged_json_map` adds to every JSON string.
STRING_TAG = "s"

# The Spark types for each non-string JSON type, and the possible first characters of each JSON type.
SPARK_TYPES_BY_JSON_TYPE = {
    "object": ("struct", "map"),
    "array": ("array",),
    "boolean": ("boolean",),
    "number": (
        "tinyint",
        "smallint",
        "int",
        "bigint",
        "long",
        "float",
        "double",
        "decimal",
    ),
}
FIRST_CHARS_BY_JSON_TYPE = {
    "object": "{",
    "array": r"\[",
    "boolean": "tf",
    "number": r"\-0-9",
    "string": '"',
}

# Matches a Unicode escape that could encode an ASCII character in a field name.
ESCAPED_ASCII_PATTERN = r"\\u00[2-7]"

# JSON write options. By default, Spark truncates timestamps to milliseconds.
JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def is_blank(text: Column) -> Column:
    return ~text.rlike(r"\S")


def _wrap_with_sentinel(text: Column) -> Column:
    return concat(lit("["), text, lit(f',{{"{END_SENTINEL}":"end"}}]'))


def _parse_single_object(text: Column, element_type: str) -> Column:
    def unwrap(values: Column) -> Column:
        is_single_value = (size(values) == 2) & get(values, 1)[END_SENTINEL].isNotNull()
        return when(is_single_value, get(values, 0))

    return bind_once(
        from_json(
            _wrap_with_sentinel(text), f"array<{element_type}>", STRICT_JSON_OPTIONS
        ),
        unwrap,
    )


def parse_json_struct(text: Column, fields: Fields) -> Column:
    """Parse the given fields into a struct. Returns null unless the input is exactly one JSON object."""
    return _parse_single_object(
        text, f"struct<{to_ddl({**fields, END_SENTINEL: 'string'})}>"
    )


def parse_json_map(text: Column, value_type: str = "variant") -> Column:
    """Parse all fields into a map, keeping duplicate keys. Returns null unless the input is exactly one object."""
    return _parse_single_object(text, f"map<string,{value_type}>")


def parse_tagged_json_map(text: Column) -> Column:
    """Like `parse_json_map` with string values, but prefix every key and JSON string with `STRING_TAG`.

    A value's first character then identifies its JSON type, even if nested objects have duplicate keys.
    """
    return parse_json_map(tag_strings(text), "string")


def tag_strings(text: Column) -> Column:
    return regexp_replace(text, JSON_STRING_PATTERN, f'"{STRING_TAG}$1"')


def get_last_value(
    json_map: Column, reversed_keys: Column, key: Column | str
) -> Column:
    """Return the last value for a key in a `parse_json_map` result. A plain lookup would return the first."""
    return get(
        map_values(json_map),
        size(json_map) - array_position(reversed_keys, key).cast("int"),
    )


def cast_json_value(text: Column, data_type: str) -> Column:
    """Cast the text of a JSON value to a Spark type, returning null if the cast fails.

    Quoted numbers are accepted, but `NaN` is not.
    """
    if data_type.lower().startswith(("struct", "array", "map")):
        return from_json(when(left(text, lit(1)).isin("{", "["), text), data_type)
    return (
        when(text.rlike(DECIMAL_NUMBER_PATTERN), text)
        if data_type.lower() == "double"
        else text
    ).try_cast(data_type)


def is_lossy_cast(text: Column, cast_value: Column, data_type: str) -> Column:
    """Return true where `cast_value`, the result of `cast_json_value`, may have lost data from `text`."""
    if data_type.lower().startswith(("struct", "array", "map")):
        return text.isNotNull() & ~to_json(cast_value).eqNullSafe(text)
    return text.isNotNull() & cast_value.isNull()


def find_type_mismatches(text: Column, fields: Fields) -> Column:
    """Return the names of the fields whose JSON type does not match their declared Spark type.

    Typed columns hide these mismatches because `5` and `"5"` parse to the same value. A regex
    pre-check avoids parsing objects that have the expected types.
    """
    expected = {
        name: _expected_json_type(data_type) for name, data_type in fields.items()
    }
    mismatch_patterns = [
        rf'{re.escape(name)}"\s*+:\s*+[^n{FIRST_CHARS_BY_JSON_TYPE[json_type]}]'
        for name, json_type in expected.items()
    ]
    may_mismatch = text.rlike(
        f'"(?:{"|".join(mismatch_patterns)})|{ESCAPED_ASCII_PATTERN}'
    ) | lit(not "".join(expected).isascii())
    expected_map = map_from_arrays(lit(list(expected)), lit(list(expected.values())))

    def is_mismatch(entry: Column) -> Column:
        return (entry["json_type"] != "null") & (
            entry["json_type"] != try_element_at(expected_map, entry["field"])
        )

    return coalesce(
        when(may_mismatch, F.filter(infer_field_types(text), is_mismatch)["field"]),
        array(),
    )


def _expected_json_type(data_type: str) -> str:
    return next(
        (
            name
            for name, spark_types in SPARK_TYPES_BY_JSON_TYPE.items()
            if data_type.lower().startswith(spark_types)
        ),
        "string",
    )


def convert_unquoted_field(
    text: Column, name: str, convert: Callable[[Column], Column]
) -> Column:
    """Apply `convert` to the text of an unquoted field, such as a number. Returns null for JSON strings."""
    value = parse_json_struct(text, {name: "variant"})[name]
    return bind_once(
        value,
        lambda v: when(schema_of_variant(v) != "STRING", convert(v.cast("string"))),
    )


def drop_json_fields(
    text: Column, names: list[str], keep: Column | None = None
) -> Column:
    """Remove the named fields from a JSON object, except those listed in the array column `keep`.

    Returns null if a nested object has duplicate keys.
    """

    def should_keep(name: Column, _: Column) -> Column:
        return (
            ~name.isin(names)
            if keep is None
            else ~name.isin(names) | array_contains(keep, name)
        )

    return to_json(map_filter(parse_json_map(text), should_keep))


def extract_array_objects(text: Column, name: str) -> Column:
    """Return the elements of an array field as JSON strings, with null for non-object elements."""

    def to_object_json(element: Column) -> Column:
        return when(
            element.try_cast(f"struct<{END_SENTINEL}:string>").isNotNull(),
            element.cast("string"),
        )

    # A variant can't hold an object with duplicate keys, so fall back to parsing those arrays as strings.
    variants, strings = (
        parse_json_struct(text, {name: f"array<{data_type}>"})[name]
        for data_type in ("variant", "string")
    )
    return coalesce(
        transform(variants, to_object_json),
        transform(strings, lambda element: when(element.startswith("{"), element)),
    )


def shape(text: Column) -> Column:
    """Return a schema fingerprint that two JSON strings share only if they have the same fields and types."""
    parsed = try_parse_json(
        concat(lit('{"text":'), text, lit(f',"{END_SENTINEL}":true}}'))
    )
    return coalesce(schema_of_variant(parsed), concat(lit("unparsed "), text))


def infer_field_types(text: Column) -> Column:
    """Return a (`field`, `json_type`) struct for each key of a JSON object. Duplicate keys use the last value."""

    def describe_fields(json_map: Column) -> Column:
        reversed_keys = reverse(map_keys(json_map))

        def describe_field(key: Column) -> Column:
            return struct(
                untag_value(key).alias("field"),
                json_type(get_last_value(json_map, reversed_keys, key)).alias(
                    "json_type"
                ),
            )

        return transform(array_distinct(reversed_keys), describe_field)

    return bind_once(parse_tagged_json_map(text), describe_fields)


def untag_value(value: Column) -> Column:
    """Strip `STRING_TAG` from a key or scalar value returned by `parse_tagged_json_map`."""
    return when(value.startswith(STRING_TAG), substr(value, lit(2))).otherwise(value)


def json_type(value: Column) -> Column:
    """Return the JSON type name of a value that was parsed as a string from tagged JSON."""

    def classify(first_char: Column) -> Column:
        return (
            when(first_char.isNull(), "null")
            .when(first_char == STRING_TAG, "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )

    return bind_once(left(value, lit(1)), classify)
