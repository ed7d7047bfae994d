"""Predicates and aggregate expressions for event columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, count_distinct, count_if, lit, struct, when

from tierline.functions.money import sum_money
from tierline.schema import quoted


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def any_null(columns: Iterable[str]) -> Column:
    """Return true where any of the columns is null. Empty strings and NaN do not count as null."""
    return any_of(col(quoted(name)).isNull() for name in columns)


def outside(column: Column, allowed_values: Iterable[str | None]) -> Column:
    """Return true where the value is non-null and not in `allowed_values`. Nulls in the list are ignored."""
    return column.isNotNull() & ~column.isin(
        [value for value in allowed_values if value is not None]
    )


def count_distinct_keys(columns: Iterable[str]) -> Column:
    """Count distinct combinations of the given columns, including those that contain nulls."""
    return count_distinct(struct(*map(quoted, columns)))


def is_event_type(event_type: str) -> Column:
    return col("event_type") == event_type


def purchase_flag() -> Column:
    """Return 1 for a purchase, 0 for any other event type, and null if the type is null."""
    return is_event_type("purchase").cast("int")


def purchase_count() -> Column:
    return count_if(is_event_type("purchase")).alias("purchases")


def purchase_revenue() -> Column:
    """Sum purchase values, including refunds. Returns null if no purchase has a value."""
    return sum_money(when(is_event_type("purchase"), col("value"))).alias("revenue")
