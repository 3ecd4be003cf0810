"""Exact, linearly interpolated percentiles that do not buffer a whole group in memory.

Spark's built-in ``percentile`` keeps every distinct value of a group in one in-memory buffer. This module
first builds a histogram with a hash aggregate whose grouping key includes the value, which distributes a
hot group across the cluster, and then derives ranks from the cumulative counts.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickpulse.operators.joins import broadcast_if_small, null_safe_join

_BINS_PER_DOUBLING = 256


def with_histogram_ranks(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the cumulative count ``values_below`` and the group total ``group_values``, both excluding nulls.

    ``histogram_df`` has one row per group and distinct value, with its count in ``frequency``. Use this for
    values of moderate cardinality, such as milliseconds or cents; otherwise see :func:`compute_exact_percentiles`.
    """
    non_null_count = F.sum(F.when(F.isnotnull(value_col), F.col("frequency")))
    window = Window.partitionBy(*keys).orderBy(value_col)
    count_below = non_null_count.over(window.rowsBetween(Window.unboundedPreceding, -1))
    group_total = non_null_count.over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return histogram_df.withColumns(
        {"values_below": F.zeroifnull(count_below), "group_values": group_total}
    )


def _percentile_position(fraction: float) -> Column:
    return (F.col("group_values") - 1) * fraction


def _contains_rank(rank: Column) -> Column:
    return (rank - F.col("values_below")).between(0, F.col("frequency") - 1)


def ranked_percentile(value_col: str, fraction: float) -> Column:
    """Return a percentile aggregate over the output of :func:`with_histogram_ranks`, null for an all-null group."""
    position = _percentile_position(fraction)
    lower = F.max(F.when(_contains_rank(F.floor(position)), F.col(value_col))).cast(
        "double"
    )
    upper = F.max(F.when(_contains_rank(F.ceil(position)), F.col(value_col))).cast(
        "double"
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))


def compute_exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute named percentiles per group for a high-cardinality column.

    The first pass counts values in narrow logarithmic bins, a few thousand per group. The second pass resolves
    only the bins that contain a target rank, so roughly 1% of the rows are shuffled.
    """
    non_null_df = df.select(*keys, value_col).filter(F.isnotnull(value_col))
    bin_index = F.signum(value_col) * F.ceil(
        F.log2(1 + F.abs(value_col)) * _BINS_PER_DOUBLING
    )
    binned_df = non_null_df.withColumn("band", bin_index.cast("long"))

    bins_df = with_histogram_ranks(
        binned_df.groupBy(*keys, "band").agg(F.count("*").alias("frequency")),
        keys,
        "band",
    )
    target_ranks = [
        round_fn(_percentile_position(fraction))
        for fraction in fractions.values()
        for round_fn in (F.floor, F.ceil)
    ]
    target_bins_df = bins_df.filter(
        reduce(operator.or_, map(_contains_rank, target_ranks))
    ).select(
        *keys,
        "band",
        F.col("values_below").alias("below_band"),
        F.col("group_values").alias("all_values"),
    )

    histogram_df = (
        null_safe_join(binned_df, broadcast_if_small(target_bins_df), [*keys, "band"])
        .groupBy(*keys, "band", "below_band", "all_values", value_col)
        .agg(F.count("*").alias("frequency"))
    )
    ranked_df = with_histogram_ranks(
        histogram_df, [*keys, "band"], value_col
    ).withColumns(
        {
            "values_below": F.col("below_band") + F.col("values_below"),
            "group_values": F.col("all_values"),
        }
    )
    return ranked_df.groupBy(*keys).agg(
        *(
            ranked_percentile(value_col, fraction).alias(name)
            for name, fraction in fractions.items()
        )
    )
