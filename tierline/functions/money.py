"""Deterministic monetary sums that are independent of row order.

Amounts are summed as integer micros (millionths) stored in doubles. This is exact for totals up to
nine billion, so reruns and incremental loads give bit-identical results. Larger totals are subject
to normal floating-point rounding, whereas a decimal sum would overflow.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, when

MICROS_PER_UNIT = 1e6

# Micros are scaled down by this power of two, which is lossless and keeps any finite amount from overflowing.
HEADROOM = 2.0**20

# Doubles of this magnitude have no fractional part to round.
MAX_EXACT_INTEGER = 2.0**53


def _to_column(amount: Column | str) -> Column:
    return col(amount) if isinstance(amount, str) else amount


def sum_money(amount: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum amounts in a group or over a window. Returns null if there are no non-null amounts."""
    amount = _to_column(amount)
    scale = MICROS_PER_UNIT / HEADROOM
    total = F.sum(
        when(
            F.abs(amount) < MAX_EXACT_INTEGER, rint(amount * MICROS_PER_UNIT) / HEADROOM
        ).otherwise(amount * scale)
    )
    return (total if window is None else total.over(window)) / scale


def round_to_cents(amount: Column | str) -> Column:
    """Round to two decimal places, with ties away from zero, matching decimal HALF_UP rounding."""
    amount = _to_column(amount)
    return when(
        F.abs(amount) < MAX_EXACT_INTEGER,
        F.round(rint(amount * MICROS_PER_UNIT) / 1e4) / 100,
    ).otherwise(amount)
