"""Measure overlap between document filters and attribute removals to each filter under every ordering.

Filters are modelled as players in a cooperative game, where a coalition's value is the number of documents that
fail at least one of its filters. A single scan counts documents by the set of filters they fail. All metrics are
derived from the coalition values, stored as one bitmask-indexed array per part of the corpus:

- The number of documents removed by a step is the coalition value after it minus the value before it.
- The potential of Hart and Mas-Colell (1989) is P(S) = (value(S) + sum of P(S - i) over i in S) / |S|.
  A filter's Shapley value is the potential of all filters minus the potential of all filters except that one.
"""

import math
from collections.abc import Mapping
from functools import reduce
from itertools import permutations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    struct,
    substr,
    transform,
    unhex,
    when,
)

from tierline.functions.reuse import evaluate_once
from tierline.llm.corpus import unique_column_name

# Every permutation of the filters is reported, and six filters already have 720.
MAX_FILTERS = 6

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#$%&*|]"


def audit_filters(
    docs_df: DataFrame,
    filters: Mapping[str, Column],
    group_key: Column,
    loss_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute row counts for each step of every filter ordering, grouped by `group_key`.

    `filters` maps one-character names to conditions that are true for failing rows. Returns `part` (the group
    key), `filter_order` (the names, applied left to right), `step` (1-based) and these row counts:

    - `kept`: remaining after the step; `removed`: removed by the step;
    - `redundant`: failing the step's filter, but removed earlier; `unique_fails`: failing only this filter;
    - one column per name in `loss_conditions`: removed by the step and matching that condition;
    - `shapley`: removed by the filter, summed over all orderings. Divide by their number for the Shapley value.

    Duplicate rows are counted. A null condition is treated as false, and null group keys form their own group.
    Only the given expressions are selected, so column names cannot collide. Empty input returns no rows.
    """
    if not 1 <= len(filters) <= MAX_FILTERS or any(len(name) != 1 for name in filters):
        raise ValueError(
            f"Expected 1 to {MAX_FILTERS} filters, each named by one character"
        )
    loss_conditions, num_filters = loss_conditions or {}, len(filters)
    removals = col("games")[0]
    potential = col("potential")
    removals_df = count_coalition_removals(
        docs_df,
        list(filters.values()),
        group_key,
        [lit(True), *loss_conditions.values()],
    )
    steps_df = removals_df.withColumn(
        "potential", evaluate_once(compute_shapley_potentials(removals, num_filters))
    )
    steps_df = steps_df.select(
        "*",
        explode(lit(["".join(order) for order in permutations(filters)])).alias(
            "order"
        ),
    )
    steps_df = steps_df.select(
        "*", inline(_coalition_masks_by_step(col("order"), "".join(filters)))
    )

    before = col("before")
    current = col("own")
    after = col("before") + col("own")
    all_filters = lit((1 << num_filters) - 1)
    loss_cols = [
        (col("games")[i][after] - col("games")[i][before]).alias(name)
        for i, name in enumerate(loss_conditions, 1)
    ]
    return steps_df.select(
        "part",
        col("order").alias("filter_order"),
        "step",
        (col("total") - removals[after]).alias("kept"),
        (removals[after] - removals[before]).alias("removed"),
        (removals[current] - (removals[after] - removals[before])).alias("redundant"),
        (removals[all_filters] - removals[all_filters - current]).alias("unique_fails"),
        *loss_cols,
        (potential[all_filters] - potential[all_filters - current]).alias("shapley"),
    )


def count_coalition_removals(
    docs_df: DataFrame,
    filters: list[Column],
    group_key: Column,
    categories: list[Column],
) -> DataFrame:
    """Return each `part` with its `total` row count and `games`, the removal counts by row category and coalition."""
    failure_mask = reduce(
        add, (when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(filters))
    )
    cells_df = docs_df.select(
        group_key.alias("part"),
        failure_mask.alias("failed"),
        array(*categories).alias("kinds"),
    )
    cells_df = cells_df.groupBy("part", "failed").agg(
        count("*").alias("rows"),
        array(*(count_if(col("kinds")[i]) for i in range(len(categories)))).alias(
            "counts"
        ),
    )

    def count_removed(coalition: Column, category: Column) -> Column:
        failing_cells = F.filter(
            "cells", lambda cell: cell["failed"].bitwiseAND(coalition) != 0
        )
        return aggregate(
            failing_cells,
            lit(0).cast("long"),
            lambda acc, cell: acc + cell["counts"][category],
        )

    def count_by_coalition(category: Column) -> Column:
        return transform(
            _index_range(0, 1 << len(filters)),
            lambda coalition: count_removed(coalition, category),
        )

    grouped_df = cells_df.groupBy("part").agg(
        F.sum("rows").alias("total"),
        collect_list(struct("failed", "counts")).alias("cells"),
    )
    return grouped_df.select(
        "part",
        "total",
        evaluate_once(
            transform(_index_range(0, len(categories)), count_by_coalition)
        ).alias("games"),
    )


def compute_shapley_potentials(coalition_values: Column, num_players: int) -> Column:
    """Return the potential of every coalition, scaled by the number of orderings so that each is an integer.

    A coalition's bitmask is greater than those of its subsets, so ascending order computes the subsets first.
    """

    def append_potential(potentials: Column, coalition: Column) -> Column:
        player_masks = [1 << bit for bit in range(num_players)]
        subset_potentials = (
            when(
                coalition.bitwiseAND(mask) != 0, potentials[coalition - mask]
            ).otherwise(0)
            for mask in player_masks
        )
        total = reduce(
            add,
            subset_potentials,
            coalition_values[coalition] * math.factorial(num_players),
        )
        return array_append(
            potentials, call_function("div", total, bit_count(coalition))
        )

    return aggregate(
        _index_range(1, 1 << num_players),
        array(lit(0)).cast("array<long>"),
        append_potential,
    )


def compute_text_metrics(text: Column) -> dict[str, Column]:
    """Return document-level metrics for heuristic filters. Null is treated as empty, and words are case-sensitive."""
    text = coalesce(text, lit(""))
    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    return {
        "n_words": size(words).cast("long"),
        "n_distinct_words": size(array_distinct(words)).cast("long"),
        "n_chars": length(text).cast("long"),
        "n_capitals": regexp_count(text, lit("[A-Z]")).cast("long"),
        "has_symbols": text.rlike(SYMBOL_PATTERN),
        "digest": unhex(sha2(text, 256)),
    }


def with_duplicate_flag(
    df: DataFrame, content_col: str = "digest", output_col: str = "is_copy"
) -> DataFrame:
    """Flag rows whose `content_col` matches a row with a smaller `doc_id`. Rows with a null id are never flagged.

    The join key includes each original's `doc_id`, so heavily duplicated text does not cause partition skew.
    """
    first_col = unique_column_name(df, "first")
    originals_df = df.groupBy(content_col).agg(
        F.min("doc_id").alias("doc_id"), lit(True).alias(first_col)
    )
    # A single struct join key prevents Spark from reusing the partitioning by content alone.
    join_key = unique_column_name(df, "key")
    keyed_df, originals_df = (
        side.withColumn(join_key, struct("doc_id", content_col))
        for side in (df, originals_df)
    )
    joined_df = keyed_df.join(
        originals_df.select(join_key, first_col).hint("shuffle_hash"), join_key, "left"
    )
    return joined_df.withColumn(
        output_col, isnotnull("doc_id") & isnull(first_col)
    ).drop(join_key, first_col)


def _index_range(start: int, stop: int) -> Column:
    return sequence(lit(start), lit(stop - 1))


def _coalition_masks_by_step(order: Column, filter_names: str) -> Column:
    """Return each `step` of an ordering with the bitmasks of its filter (`own`) and all earlier filters (`before`)."""

    def to_bitmask(subset: Column) -> Column:
        return reduce(
            add,
            (
                when(subset.contains(name), 1 << bit).otherwise(0)
                for bit, name in enumerate(filter_names)
            ),
        )

    def build_step_masks(step: Column) -> Column:
        current = substr(order, step, lit(1))
        before = left(order, step - 1)
        return struct(
            step.alias("step"),
            to_bitmask(current).alias("own"),
            to_bitmask(before).alias("before"),
        )

    return transform(_index_range(1, len(filter_names) + 1), build_step_masks)
