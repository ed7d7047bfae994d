"""Helpers that stop Spark from re-evaluating an expensive expression at every reference."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer, get, transform


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`, which may reference it multiple times."""
    return get(transform(array(value), lambda x: func(x)), 0)


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a single-row generator so that downstream filters and projections can't re-evaluate it."""
    return explode_outer(array(value))
