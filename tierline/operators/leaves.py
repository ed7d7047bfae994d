"""Flatten arbitrarily nested JSON into one row per string, number or boolean value."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    from_json,
    inline,
    left,
    lit,
    map_keys,
    replace,
    reverse,
    struct,
    transform,
    when,
)

from tierline.functions import json_text
from tierline.functions.reuse import bind_once
from tierline.runtime import new_scratch_path, staged


def flatten_json(df: DataFrame, column: str) -> DataFrame:
    """Replace a column of JSON objects with `path` (a JSON Pointer), `json_type`, `text_value` and `number_value`.

    Nulls and empty containers produce no rows. For duplicate keys, the last value is kept. Each
    iteration expands one nesting level, processing only the containers found at the previous level.
    """
    other_columns = [name for name in df.columns if name != column]
    node = col("_node")
    is_container = left(node, lit(1)).isin("{", "[")
    level_df = df.select(
        *other_columns,
        lit("").alias("path"),
        json_text.tag_strings(col(column)).alias("_node")
    )
    leaf_dfs = []
    while not leaf_dfs or not level_df.isEmpty():
        children_df = level_df.select(
            *other_columns, "path", inline(_child_entries(node))
        )
        children_df = children_df.select(
            *other_columns,
            concat_ws("/", "path", "_step").alias("path"),
            col("_member").alias("_node")
        )
        children_df = staged(children_df, new_scratch_path(df.sparkSession, "leaves"))
        leaf_dfs.append(children_df.filter(~is_container))
        level_df = children_df.filter(is_container)
    json_type = col("json_type")
    return (
        reduce(DataFrame.union, leaf_dfs)
        .withColumn("json_type", json_text.json_type(node))
        .withColumn(
            "text_value", when(json_type != "number", json_text.untag_value(node))
        )
        .withColumn("number_value", when(json_type == "number", node.cast("double")))
        .drop("_node")
    )


def _child_entries(container: Column) -> Column:
    """Return the children of a tagged object or array, each with its JSON Pointer segment."""

    def make_entry(segment: Column, value: Column) -> Column:
        return struct(segment.alias("_step"), value.alias("_member"))

    def get_object_entries(json_map: Column) -> Column:
        reversed_keys = reverse(map_keys(json_map))

        def get_last_entry(key: Column) -> Column:
            escaped = replace(
                replace(json_text.untag_value(key), lit("~"), lit("~0")),
                lit("/"),
                lit("~1"),
            )
            return make_entry(
                escaped, json_text.get_last_value(json_map, reversed_keys, key)
            )

        return transform(array_distinct(reversed_keys), get_last_entry)

    array_entries = transform(
        from_json(container, "array<string>"),
        lambda x, i: make_entry(i.cast("string"), x),
    )
    object_entries = bind_once(
        from_json(container, "map<string,string>"), get_object_entries
    )
    return when(container.startswith("["), array_entries).otherwise(object_entries)
