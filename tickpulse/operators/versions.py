"""Deduplicate records by selecting one complete row per key.

This uses an aggregate rather than a window, so duplicates of a hot key are combined map-side before
the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_first_version(
    rows: DataFrame,
    key: str,
    order_cols: Sequence[str],
    columns: Sequence[str],
    **measures: Column,
) -> DataFrame:
    """Return ``columns`` from each key's first row by ``order_cols``, plus ``measures`` aggregated over all its rows.

    Ties are broken by the remaining columns in the given order, nulls first, so input order never affects the result.
    """
    return _select_version(F.min, rows, key, order_cols, columns, measures)


def select_last_version(
    rows: DataFrame,
    key: str,
    order_cols: Sequence[str],
    columns: Sequence[str],
    **measures: Column,
) -> DataFrame:
    """Like :func:`select_first_version`, but select each key's last row."""
    return _select_version(F.max, rows, key, order_cols, columns, measures)


def _select_version(
    agg_fn: Callable[[Column], Column],
    rows: DataFrame,
    key: str,
    order_cols: Sequence[str],
    columns: Sequence[str],
    measures: dict[str, Column],
) -> DataFrame:
    sort_struct = F.struct(
        *order_cols,
        *(name for name in columns if name != key and name not in order_cols),
    )
    deduplicated_df = rows.groupBy(key).agg(
        agg_fn(sort_struct).alias("chosen"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return deduplicated_df.select(key, "chosen.*", *measures).select(
        *columns, *measures
    )
