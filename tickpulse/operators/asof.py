"""As-of joins of probe rows, which have a non-null ``ticker`` and ``instant``, against that ticker's trades.

Probes and trades are unioned into one timeline, and a running aggregate carries earlier trade values forward
to each probe. This avoids a range join, so the cost is linear in both inputs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickpulse.functions.clock import seconds_between
from tickpulse.operators.bars import TICK_ORDER
from tickpulse.operators.running import (
    RUNNING_MAX,
    RUNNING_SUM,
    RunningAggregate,
    accumulate_over_time,
)


def with_last_price(
    probes: DataFrame, trades: DataFrame, max_age_seconds: int
) -> DataFrame:
    """Add ``price`` and ``price_time`` of the last trade at or before each probe.

    Both are null if there is no such trade, or if it is older than ``max_age_seconds``.
    """
    joined = _as_of_join(
        probes,
        trades,
        F.col("event_timestamp"),
        {"tick": F.expr(TICK_ORDER)},
        RUNNING_MAX,
    )
    recent_tick = F.when(
        seconds_between("tick.event_timestamp", "instant") <= max_age_seconds,
        F.col("tick"),
    )
    return joined.withColumns(
        {"price": recent_tick["price"], "price_time": recent_tick["event_timestamp"]}
    ).drop("tick")


def with_totals_before(
    probes: DataFrame, trades: DataFrame, measures: Mapping[str, Column]
) -> DataFrame:
    """Add the cumulative sum of each measure over trades strictly before the probe, or 0 if there are none.

    The sum over any time range is the difference between the cumulative sums at its endpoints.
    """
    next_instant = F.timestamp_micros(F.unix_micros("event_timestamp") + 1)
    return _as_of_join(probes, trades, next_instant, measures, RUNNING_SUM).fillna(
        0, list(measures)
    )


def _as_of_join(
    probes: DataFrame,
    trades: DataFrame,
    effective_from: Column,
    measures: Mapping[str, Column],
    agg: RunningAggregate,
) -> DataFrame:
    events = trades.withColumns({"instant": effective_from, **measures}).select(
        "ticker", "instant", *measures
    )
    timeline = events.unionByName(
        probes.withColumn("is_probe", F.lit(True)), allowMissingColumns=True
    )
    accumulated = accumulate_over_time(
        timeline, ["ticker"], "instant", dict.fromkeys(measures, agg)
    )
    return accumulated.filter("is_probe").select(*probes.columns, *measures)
