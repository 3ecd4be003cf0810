"""Safe division and sum helpers that never raise, with or without ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickpulse.functions.columns import ColumnOrName, as_column


def div0(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide, returning 0 if the divisor is 0 and null if either operand is null."""
    dividend = as_column(dividend)
    divisor = as_column(divisor)
    return F.when(dividend.isNotNull() & (divisor == 0), 0.0).otherwise(
        F.try_divide(dividend, divisor)
    )


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(100.0 * as_column(part), total)


def pct_change(old_value: ColumnOrName, new_value: ColumnOrName) -> Column:
    return percent(as_column(new_value) - as_column(old_value), old_value)


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Aggregate function: sum ``value`` over the rows matching ``condition``, or 0 if none match."""
    return F.sum(F.when(condition, as_column(value)).otherwise(0))
