"""Corpus mixing to target token shares by iterative proportional fitting (raking), using native Spark functions.

Token counts are aggregated into cells, one per combination of source, language and topic. Raking rescales
the cells along each margin in turn until all margins meet their targets simultaneously. A cell's factor
is then the sampling probability of each of its documents.
"""

import logging
import math
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    dense_rank,
    desc,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tierline.functions.reuse import bind_once
from tierline.llm.corpus import materialize, unique_column_name, expand_struct
from tierline.operators.frames import join_totals
from tierline.runtime import staging_folder

logger = logging.getLogger(__name__)

# Up to this many cells are raked in a single task and broadcast. Larger tables stay distributed, with the same result.
FEW_CELLS = 100_000

# Sweeps per round, doubling each round. Convergence is checked after every round.
ROUND_SWEEPS = tuple(4 << exponent for exponent in range(12))

# Cap the factors: those of saturated cells would grow without bound when a target is infeasible.
MAX_FACTOR = 1e3

# Keywords for a few broad topics, for corpora without topic labels. The first matching topic is used.
TOPIC_KEYWORDS = {
    "legal": ("licensed under", "license", "copyright", "all rights reserved"),
    "technical": ("password", "api_key", "token", "secret"),
    "contact": ("@", "phone", "contact"),
}


class RakingConvergenceError(RuntimeError):
    """Raking reached the iteration limit with the factors still changing and the margin targets unmet."""


@dataclass(frozen=True)
class Margin:
    """Target token shares for the values of one column.

    If `weights` is set, the listed values get shares proportional to their weights, and all other values
    are pooled with weight `other`. Otherwise, a value's weight is its current share raised to the power
    `smoothing`: 0 gives uniform shares and 1 leaves them unchanged. This applies to every value unless
    `max_values` limits it to the largest ones, in which case the rest are pooled and keep their combined
    share. Nulls are always pooled. The weight of a value missing from the corpus is redistributed to the rest.
    """

    column: str
    weights: Mapping[str, float] | None = None
    other: float = 0.0
    smoothing: float = 0.5
    max_values: int | None = None

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf
            for weight in (*(self.weights or {}).values(), self.other)
        ):
            raise ValueError("Weights must be finite and not negative")


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words as a proxy for tokens. Null text counts as 0."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def estimate_tokens(
    text: Column, per_character: float = 0.38, per_extra_byte: float = 1.0
) -> Column:
    """Estimate a byte-level tokenizer's token count, including the end-of-text token. Null is treated as empty.

    Byte-level vocabularies favour ASCII, so the extra bytes of multi-byte characters add to the estimate.
    Calibrate both rates against `tokens.count_tokens` on a sample of your own text.
    """
    text = coalesce(text, lit(""))
    return (
        ceil(
            per_character * length(text)
            + per_extra_byte * (octet_length(text) - length(text))
        )
        + 1
    )


def classify_topic(
    text: Column, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the first topic with a keyword anywhere in the lowercased text, or `general` if none matches."""
    lower_text = lower(text)
    topic_matches = [
        when(reduce(or_, (lower_text.contains(word) for word in words)), topic)
        for topic, words in keywords.items()
    ]
    return coalesce(*topic_matches, lit("general"))


def sample_mixture(
    docs: DataFrame,
    margins: Sequence[Margin],
    token_share: float,
    tokens: str = "n_tokens",
    seed: int = 0,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Add `keep_probability` and `keep` so that the sample has `token_share` of the tokens and meets all margins.

    Sampling is without replacement: probabilities are capped at 1, and raking compensates in other cells.
    Also adds `target_miss`, the largest relative error in expected tokens across the row's targets. It exceeds
    `tolerance` only if raking has stalled because the targets are infeasible, which logs a warning.
    Raises `RakingConvergenceError` if raking neither converges nor stalls.

    Sampling uses a hash of `doc_id` and `seed`, so it is deterministic, and rows with the same id, or a null id,
    get the same random value. Null or negative `tokens` count as 0. The text is never read. All rows are
    returned, so empty input gives empty output. Existing columns with the added names are overwritten.
    """
    if not 0 < token_share <= 1 or not margins:
        raise ValueError(
            "Expected at least one margin, and a token_share above 0 and at most 1"
        )
    margin_cols = [col(margin.column).cast("string") for margin in margins]
    token_count = greatest(col(tokens), lit(0)).cast("double")
    with staging_folder(docs.sparkSession, "mixing") as staging_dir:
        totals = materialize(
            docs.groupBy(array(*margin_cols).alias("values")).agg(
                F.sum(token_count).alias("tokens")
            ),
            f"{staging_dir}/totals",
        )
        categories = [
            _get_margin_categories(totals, index, margin)
            for index, margin in enumerate(margins)
        ]
        cell_key = _build_cell_key(
            [col("values")[index] for index in range(len(margins))], categories
        )
        cells = totals.groupBy(cell_key.alias("cell")).agg(
            F.sum("tokens").alias("tokens")
        )
        is_small = cells.count() <= FEW_CELLS
        raked_cells = _rake(
            cells, margins, token_share, tolerance, staging_dir, is_small
        )
        rates = materialize(
            raked_cells.select("cell", struct("rate", "miss").alias("fit"))
        )

    join_key = unique_column_name(docs, "cell")
    rate_col = unique_column_name(docs, "rate")
    keyed_docs = docs.withColumn(join_key, _build_cell_key(margin_cols, categories))
    rates = rates.toDF(join_key, rate_col)
    docs_with_rates = (
        keyed_docs.join(broadcast(rates), join_key)
        if is_small
        else join_totals(keyed_docs, rates, join_key)
    )
    random_value = shiftrightunsigned(xxhash64("doc_id", lit(seed)), 11) / 2.0**53
    probability = col(rate_col)["rate"]
    error = col(rate_col)["miss"]
    new_columns = struct(
        probability.alias("keep_probability"),
        (random_value < probability).alias("keep"),
        error.alias("target_miss"),
    )
    return expand_struct(docs_with_rates, new_columns).drop(join_key, rate_col)


def _get_margin_categories(
    totals: DataFrame, index: int, margin: Margin
) -> list[str] | None:
    """Return the values that a margin treats as separate categories, or None if every value is its own category."""
    if margin.weights is not None:
        return list(margin.weights)
    if margin.max_values is None:
        return None
    value_totals = (
        totals.groupBy(col("values")[index].alias("value"))
        .agg(F.sum("tokens").alias("tokens"))
        .dropna()
    )
    return [
        row.value
        for row in value_totals.orderBy(desc("tokens"), "value")
        .limit(margin.max_values)
        .collect()
    ]


def _build_cell_key(
    values: Sequence[Column], categories: Sequence[list[str] | None]
) -> Column:
    """Build an array with one value per margin, replacing values outside the margin's categories with null."""
    return array(
        *(
            value if allowed is None else when(value.isin(allowed), value)
            for value, allowed in zip(values, categories)
        )
    )


def _with_group_sums(
    cells: DataFrame, key: str, staging_dir: str | None, **measures: Column
) -> DataFrame:
    """Add the per-`key` sum of each measure, using a join staged in `staging_dir`, or a window if that is None."""
    if staging_dir is None:
        return cells.withColumns(
            {
                name: F.sum(expr).over(Window.partitionBy(key))
                for name, expr in measures.items()
            }
        )
    cells = materialize(cells, f"{staging_dir}/{uuid.uuid4().hex}")
    group_sums = cells.groupBy(key).agg(
        *(F.sum(expr).alias(name) for name, expr in measures.items())
    )
    return join_totals(cells.drop(*measures), group_sums, key)


def _rake(
    cells: DataFrame,
    margins: Sequence[Margin],
    token_share: float,
    tolerance: float,
    staging_dir: str,
    is_small: bool,
) -> DataFrame:
    """Fit each cell's sampling `rate` and relative error `miss`, in one task if `is_small`, else with a join per step."""
    # Wrap each value in a single-element array to get a null-safe join key.
    margin_keys = {
        f"value_{index}": F.slice("cell", index + 1, 1) for index in range(len(margins))
    }
    cells = (cells.repartition(1) if is_small else cells).withColumns(
        {"factor": lit(token_share), "everything": size("cell"), **margin_keys}
    )
    for index, margin in enumerate(margins):
        cells = _with_target_tokens(
            cells,
            margin,
            f"value_{index}",
            f"target_{index}",
            token_share,
            None if is_small else staging_dir,
        )

    rate = least("factor", lit(1.0))
    cells = materialize(cells.withColumn("rate", rate), f"{staging_dir}/targets")
    for num_sweeps in ROUND_SWEEPS:
        with staging_folder(cells.sparkSession, "raking") as round_dir:
            margin_order = list(range(len(margins))) * num_sweeps
            cells = (
                _sweep_with_arrays(cells, margin_order)
                if is_small
                else _sweep_with_joins(cells, margin_order, round_dir)
            )
            cells = cells.withColumns({"miss": lit(0.0), "moved": lit(0.0)})
            measures = {
                "kept": col("tokens") * rate,
                "shifted": col("tokens") * F.abs(rate - col("rate")),
            }
            for index in range(len(margins)):
                target_ratio, relative_change = (
                    try_divide(name, f"target_{index}") for name in measures
                )
                max_metrics = {
                    "miss": greatest("miss", F.abs(target_ratio - 1)),
                    "moved": greatest("moved", relative_change),
                }
                cells = _with_group_sums(
                    cells, f"value_{index}", None if is_small else round_dir, **measures
                ).withColumns(max_metrics)
            cells = materialize(
                cells.withColumn("rate", rate), f"{staging_dir}/{num_sweeps}"
            )
        max_error, max_change = cells.agg(F.max("miss"), F.max("moved")).first()
        if not max_error or max_error <= tolerance:
            return cells
        # Detect a stall: even the slowest convergence halves the error each round, a change about as large as the error.
        if max_change <= max(tolerance / 4, max_error * tolerance):
            logger.warning(
                "Without repeating documents, a target is out of reach by %.1f%%",
                100 * max_error,
            )
            return cells
    raise RakingConvergenceError(
        f"After {sum(ROUND_SWEEPS)} sweeps, a target is still missed by {max_error:.2%}"
    )


def _sweep_with_joins(
    cells: DataFrame, margin_order: Sequence[int], staging_dir: str
) -> DataFrame:
    """Rescale each cell's `factor` to the target of each margin in `margin_order`, one at a time."""
    for index in margin_order:
        cells = _with_group_sums(
            cells,
            f"value_{index}",
            staging_dir,
            kept=col("tokens") * least("factor", lit(1.0)),
        )
        scale = coalesce(try_divide(f"target_{index}", "kept"), lit(1.0))
        cells = cells.withColumn(
            "factor", least(col("factor") * scale, lit(MAX_FACTOR))
        )
    return cells


def _sweep_with_arrays(cells: DataFrame, margin_order: Sequence[int]) -> DataFrame:
    """Run `_sweep_with_joins` as a single fold over an array of all factors, so the query plan doesn't grow."""
    num_margins = max(margin_order) + 1
    global_window = Window.partitionBy("everything")
    group_ids = array(
        *(
            dense_rank().over(global_window.orderBy(f"value_{index}")) - 1
            for index in range(num_margins)
        )
    )
    cell_index = row_number().over(global_window.orderBy("cell")) - 1
    indexed_cells = cells.coalesce(1).select(
        cell_index.alias("place"), group_ids.alias("groups"), "*"
    )
    targets = array(*(f"target_{index}" for index in range(num_margins)))

    def collect_sorted(*columns: str) -> Column:
        return sort_array(collect_list(struct(*columns)))

    margin_groups = (
        indexed_cells.select("*", posexplode("groups").alias("margin", "group"))
        .groupBy("everything", "margin", "group")
        .agg(
            F.max(targets[col("margin")]).alias("target"),
            collect_sorted("place", "tokens").alias("members"),
        )
        .groupBy("everything", "margin")
        .agg(collect_sorted("group", "target", "members").alias("values"))
        .groupBy("everything")
        .agg(collect_sorted("margin", "values")["values"].alias("margins"))
    )

    def rescale_factors(factors: Column, step: Column) -> Column:
        def add_expected_tokens(acc: Column, member: Column) -> Column:
            return acc + member["tokens"] * least(factors[member["place"]], lit(1.0))

        def compute_scale(group: Column) -> Column:
            expected_tokens = aggregate(group["members"], lit(0.0), add_expected_tokens)
            return coalesce(try_divide(group["target"], expected_tokens), lit(1.0))

        def apply_scales(scales: Column) -> Column:
            cell_scales = transform(
                "cells", lambda cell: scales[cell["groups"][step % num_margins]]
            )
            return zip_with(
                factors,
                cell_scales,
                lambda factor, scale: least(factor * scale, lit(MAX_FACTOR)),
            )

        return bind_once(
            transform(col("margins")[step % num_margins], compute_scale), apply_scales
        )

    factors = aggregate(
        sequence(lit(0), lit(len(margin_order) - 1)),
        col("cells.factor"),
        rescale_factors,
    )
    collected_cells = (
        indexed_cells.groupBy("everything")
        .agg(collect_sorted("*").alias("cells"))
        .join(margin_groups, "everything")
    )
    updated_cells = zip_with(
        "cells", factors, lambda cell, factor: cell.withField("factor", factor)
    )
    return (
        collected_cells.select(inline(updated_cells))
        .drop("place", "groups")
        .coalesce(1)
    )


def _with_target_tokens(
    cells: DataFrame,
    margin: Margin,
    key: str,
    target: str,
    token_share: float,
    staging_dir: str | None,
) -> DataFrame:
    """Add a `target` column with the total number of tokens to sample from all cells with the same `key`."""
    cells = _with_group_sums(
        cells, key, staging_dir, available=col("tokens"), siblings=lit(1)
    )
    value = col(key)[0]
    available = col("available")
    if margin.weights is None:
        is_pooled = isnull(value)
        weight = when(~is_pooled, F.pow(available, margin.smoothing))
    else:
        is_pooled = lit(False)
        weight_index = coalesce(
            array_position(lit(list(margin.weights)).cast("array<string>"), value),
            lit(0),
        )
        weight = lit(
            [float(weight) for weight in (margin.other, *margin.weights.values())]
        )[weight_index.cast("int")]
    cells = _with_group_sums(
        cells.withColumn("weight", when(available > 0, weight)),
        "everything",
        staging_dir,
        to_share=when(~is_pooled, col("tokens")),
        all_weight=col("weight") / col("siblings"),
    )
    tokens = when(is_pooled, available).otherwise(
        try_divide("weight", "all_weight") * col("to_share")
    )
    cells = cells.withColumn(target, coalesce(tokens * token_share, lit(0.0)))
    return cells.drop("available", "siblings", "weight", "to_share", "all_weight")
