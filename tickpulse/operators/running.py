"""Skew-resistant running aggregates that avoid sorting all rows of a key in one task.

A window partitioned only by ticker sends a hot ticker to a single task. Instead, each key's ordered rows
are split into blocks with one window partition per block. The contribution of earlier blocks is carried in
from a running aggregate over per-block summaries, which can be split recursively into coarser blocks.
Keys and ordering columns must not be null.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from tickpulse.functions.clock import DAY, HOUR, floor_time
from tickpulse.operators.joins import null_safe_join
from tickpulse.operators.skew import MIN_ROWS_PER_SALT, SkewedKeys, deterministic_salt
from tickpulse.workspace import checkpoint_to_shared_storage, materialize_to_parquet

# Maps an ordering value to its block key. Must be monotonically non-decreasing.
BlockKeyFn = Callable[[Column], Column]

# The decay factor stays above 1e-100 within one block, and underflows a double to zero after four full blocks.
_BLOCK_DECAY_DIGITS = 100
_BLOCKS_TO_UNDERFLOW = 4


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate function and a combiner that merges two partial results, either of which may be null."""

    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


RUNNING_SUM = RunningAggregate(
    F.sum, lambda left, right: F.coalesce(left + right, left, right)
)
RUNNING_MAX = RunningAggregate(F.max, F.greatest)


def by_day(instant: Column) -> Column:
    return floor_time(instant, DAY)


def by_hour(instant: Column) -> Column:
    return floor_time(instant, HOUR)


def by_second(instant: Column) -> Column:
    return floor_time(instant, 1)


def by_instant(instant: Column) -> Column:
    return instant


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    measures: Mapping[str, RunningAggregate],
    block_fns: Sequence[BlockKeyFn],
) -> DataFrame:
    """Add ``<measure>_before``: the aggregate over the key's preceding rows, or null if there are none.

    Rows must be unique by ``keys`` and ``order_col``, so that ``block_fns`` (finest first) bound the size of
    each window partition. If ``block_fns`` is non-empty, ``df`` is scanned twice.
    """

    def aggregate_preceding(*partition_cols: str) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {
            f"{name}_before": agg.aggregate(name).over(window)
            for name, agg in measures.items()
        }

    if not block_fns:
        return df.withColumns(aggregate_preceding(*keys))

    block_col = f"{order_col}_block"
    blocked_df = df.withColumn(block_col, block_fns[0](F.col(order_col)))
    carry_df = _summarize_blocks(blocked_df, keys, block_col, measures, block_fns[1:])
    preceding_cols = {
        f"{name}_before": agg.combine(F.col(f"{name}_carried"), F.col(f"{name}_before"))
        for name, agg in measures.items()
    }
    partial_df = blocked_df.withColumns(aggregate_preceding(*keys, block_col))
    return (
        partial_df.join(carry_df, [*keys, block_col])
        .withColumns(preceding_cols)
        .select(*df.columns, *preceding_cols)
    )


def with_preceding_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    measures: Sequence[str],
    skewed_keys: SkewedKeys | None = None,
) -> DataFrame:
    """Add ``<measure>_before``: the sum over the key's preceding rows, or 0 if there are none. Keys may be null.

    Rows must be unique by ``keys`` and ``order_cols``, which may be of any type. Blocks are evenly sized range
    partitions, so they stay small for any data distribution, at the cost of three shuffles. If ``skewed_keys`` is
    given, only those keys are range-partitioned and the rest are shuffled once. ``df`` should then be materialized,
    because both branches scan it.
    """

    def sum_preceding(window: WindowSpec, suffix: str) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name + suffix: F.zeroifnull(F.sum(name).over(preceding_window))
            for name in measures
        }

    def sum_with_range_partitioning(input_df: DataFrame) -> DataFrame:
        partitioned_df = input_df.repartitionByRange(*keys, *order_cols).withColumn(
            "slice", F.spark_partition_id()
        )
        # With no skewed keys this branch is empty. Skip materializing it so that Spark can prune it from the plan.
        if skewed_keys is None or skewed_keys:
            partitioned_df = materialize_to_parquet(partitioned_df)
        sums_df = partitioned_df.groupBy(*keys, "slice").agg(
            *(F.sum(name).alias(name) for name in measures)
        )
        carry_df = sums_df.withColumns(
            sum_preceding(Window.partitionBy(*keys).orderBy("slice"), "_carried")
        ).drop(*measures)
        partial_df = partitioned_df.withColumns(
            sum_preceding(
                Window.partitionBy(*keys, "slice").orderBy(*order_cols), "_before"
            )
        )
        preceding_cols = [
            _add_preserving_scale(
                f"{name}_before", f"{name}_carried", sums_df.schema[name].dataType
            ).alias(f"{name}_before")
            for name in measures
        ]
        return null_safe_join(partial_df, carry_df, [*keys, "slice"]).select(
            *df.columns, *preceding_cols
        )

    if skewed_keys is None:
        return sum_with_range_partitioning(df)
    annotated_df = skewed_keys.with_pieces(df)
    unskewed_df, skewed_df = (
        annotated_df.filter(predicate).select(*df.columns)
        for predicate in ("pieces = 1", "pieces > 1")
    )
    unskewed_sums_df = unskewed_df.withColumns(
        sum_preceding(Window.partitionBy(*keys).orderBy(*order_cols), "_before")
    )
    return unskewed_sums_df.unionByName(sum_with_range_partitioning(skewed_df))


def _add_preserving_scale(left_col: str, right_col: str, data_type: DataType) -> Column:
    """Add two columns, casting decimals to precision 37 because Spark reduces the scale of a sum at precision 38."""
    if isinstance(data_type, DecimalType):
        data_type = DecimalType(37, data_type.scale)
    return F.col(left_col).cast(data_type) + F.col(right_col).cast(data_type)


def accumulate_over_time(
    df: DataFrame,
    keys: Sequence[str],
    instant: str,
    measures: Mapping[str, RunningAggregate],
    min_piece_rows: int = MIN_ROWS_PER_SALT,
) -> DataFrame:
    """Replace each measure with its running aggregate per key, up to and including the row's ``instant``.

    Rows are shuffled once and may be arbitrarily skewed in time. Blocks start as hours; a skewed hour is split
    into seconds, and a skewed second into individual timestamps. All rows of a skewed timestamp get the same
    result from the block summary, so they are salted across several tasks.
    """
    block_keys = [*keys, "block"]
    is_skewed = F.col("pieces") > 1
    blocked_df = df.withColumns(
        {"block": by_hour(F.col(instant)), "was_cut": F.lit(False)}
    )
    skewed_keys = SkewedKeys.find(blocked_df, block_keys, min_piece_rows)
    coarser_block_fns = []
    for coarse_fn, fine_fn in pairwise((by_hour, by_second, by_instant)):
        if not skewed_keys:
            break
        split_cols = {
            "block": F.when(is_skewed, fine_fn(F.col(instant))).otherwise(
                F.col("block")
            ),
            "was_cut": is_skewed,
        }
        blocked_df = (
            skewed_keys.with_pieces(blocked_df).withColumns(split_cols).drop("pieces")
        )
        skewed_keys = SkewedKeys.find(blocked_df, block_keys, min_piece_rows)
        coarser_block_fns.insert(0, coarse_fn)

    summaries_df = _summarize_blocks(
        blocked_df, keys, "block", measures, coarser_block_fns
    )
    is_salted = F.lit(False)
    if skewed_keys:
        is_salted = F.col("was_cut") & is_skewed
        blocked_df = skewed_keys.with_pieces(blocked_df).withColumn(
            "piece", F.when(is_salted, deterministic_salt()).otherwise(0)
        )
        summaries_df = skewed_keys.replicate(summaries_df)
        block_keys = [*block_keys, "piece"]

    def combine_with_carry(name: str, agg: RunningAggregate) -> Column:
        in_block_value = F.when(is_salted, F.col(f"{name}_in_block")).otherwise(
            F.col(name)
        )
        return agg.combine(F.col(f"{name}_carried"), in_block_value)

    running_window = Window.partitionBy(*block_keys).orderBy(instant)
    return (
        blocked_df.withColumns(
            {
                name: agg.aggregate(name).over(running_window)
                for name, agg in measures.items()
            }
        )
        .join(summaries_df, block_keys)
        .withColumns(
            {name: combine_with_carry(name, agg) for name, agg in measures.items()}
        )
        .select(*df.columns)
    )


def _summarize_blocks(
    df: DataFrame,
    keys: Sequence[str],
    block_col: str,
    measures: Mapping[str, RunningAggregate],
    coarser_block_fns: Sequence[BlockKeyFn],
) -> DataFrame:
    """Aggregate each measure per block, over the block itself (``_in_block``) and all preceding ones (``_carried``)."""
    summaries_df = df.groupBy(*keys, block_col).agg(
        *(agg.aggregate(name).alias(name) for name, agg in measures.items())
    )
    if coarser_block_fns:
        summaries_df = checkpoint_to_shared_storage(summaries_df)
    return with_preceding_aggregates(
        summaries_df, keys, block_col, measures, coarser_block_fns
    ).select(
        *keys,
        block_col,
        *(F.col(name).alias(f"{name}_in_block") for name in measures),
        *(F.col(f"{name}_before").alias(f"{name}_carried") for name in measures),
    )


def with_rank(
    df: DataFrame, rank_col: str, score: Column, block_width: float
) -> DataFrame:
    """Add each row's global rank by descending ``score``. Ties share a rank, and a null score gets a null rank."""
    scored_df = checkpoint_to_shared_storage(df.withColumn("descent", -score))
    counts_df = (
        scored_df.filter(F.isnotnull("descent"))
        .groupBy("descent")
        .agg(F.count("*").alias("rows"))
    )
    cumulative_df = with_preceding_aggregates(
        counts_df,
        [],
        "descent",
        {"rows": RUNNING_SUM},
        [lambda sort_key: F.floor(sort_key / block_width)],
    )
    ranks_df = cumulative_df.select(
        "descent", (F.zeroifnull("rows_before") + 1).alias(rank_col)
    )
    unscored_df = scored_df.filter(F.isnull("descent"))
    return (
        scored_df.join(ranks_df, "descent")
        .unionByName(unscored_df, allowMissingColumns=True)
        .select(*df.columns, rank_col)
    )


def decayed_sums(
    df: DataFrame, keys: Sequence[str], step_col: str, decays: Mapping[str, float]
) -> DataFrame:
    """Replace each column in ``decays`` with its exponentially decayed running sum, including the current row.

    A value is multiplied by its column's decay factor, between 0 and 1, once per elapsed unit of the integer
    column ``step_col``. Rows must be unique by ``keys`` and ``step_col``, which must not be null.

    Within a block, values are rescaled to the start of the block, which turns the recurrence into a plain
    running sum. The block length is the largest that the fastest decay allows without overflow. The carry
    looks back until the slowest decay underflows, so no contribution representable as a double is lost.
    """
    if not all(0 < decay < 1 for decay in decays.values()):
        raise ValueError("A decay must lie strictly between 0 and 1.")
    safe_lengths = [
        max(1, int(-_BLOCK_DECAY_DIGITS / math.log10(decay)))
        for decay in decays.values()
    ]
    block_length = min(safe_lengths)
    lookback_blocks = math.ceil(_BLOCKS_TO_UNDERFLOW * max(safe_lengths) / block_length)

    def apply_decay(name: str, value: Column, age: Column) -> Column:
        return value * F.pow(F.lit(decays[name]), age)

    offset = F.pmod(step_col, F.lit(block_length))
    blocked_df = df.withColumn("block_start", F.col(step_col) - offset)
    block_end_sums_df = blocked_df.groupBy(*keys, "block_start").agg(
        *(
            F.sum(apply_decay(name, F.col(name), block_length - offset)).alias(name)
            for name in decays
        )
    )
    gap = F.col("blocks_between") * block_length
    carry_df = (
        block_end_sums_df.withColumn(
            "blocks_between",
            F.explode(F.sequence(F.lit(0), F.lit(lookback_blocks - 1))),
        )
        .groupBy(
            *keys, (F.col("block_start") + block_length + gap).alias("block_start")
        )
        .agg(
            *(
                F.sum(apply_decay(name, F.col(name), gap)).alias(f"{name}_carried")
                for name in decays
            )
        )
    )
    running_window = (
        Window.partitionBy(*keys, "block_start")
        .orderBy(step_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def compute_decayed_sum(name: str) -> Column:
        rescaled_sum = F.zeroifnull(f"{name}_carried") + F.sum(
            apply_decay(name, F.col(name), -offset)
        ).over(running_window)
        return apply_decay(name, rescaled_sum, offset)

    joined_df = blocked_df.join(carry_df, [*keys, "block_start"], "left")
    return joined_df.withColumns(
        {name: compute_decayed_sum(name) for name in decays}
    ).select(*df.columns)
