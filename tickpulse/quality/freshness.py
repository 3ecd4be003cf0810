"""Freshness checks for raw sources: current staleness, historical SLA breaches and ingestion lag."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickpulse.functions.clock import DAY, HOUR, MINUTE, floor_time, seconds_between
from tickpulse.operators.percentiles import compute_exact_percentiles
from tickpulse.sources.tables import read_table

# Default reference time for the freshness report. The CLI passes the current time instead.
DEFAULT_CHECK_TIME = datetime(2025, 3, 11, 20, 3, tzinfo=UTC)


@dataclass(frozen=True)
class Source:
    """A raw table and its freshness thresholds, in seconds since the last load."""

    name: str
    table: str
    warn_after: int
    error_after: int
    event_time: str
    load_time: str = "ingested_at"

    def status(self, idle_seconds: Column) -> Column:
        """Return ``pass``, ``warn`` or ``error``. A source that was never loaded gets ``error``."""
        return (
            F.when(idle_seconds <= self.warn_after, "pass")
            .when(idle_seconds <= self.error_after, "warn")
            .otherwise("error")
        )


SOURCES = (
    Source(
        "trades",
        "raw_trades",
        warn_after=MINUTE,
        error_after=5 * MINUTE,
        event_time="event_timestamp",
    ),
    Source(
        "news",
        "scored_news",
        warn_after=HOUR,
        error_after=DAY,
        event_time="published_at",
    ),
)


def freshness(raw: DataFrame, source: Source, now: datetime | None = None) -> DataFrame:
    """Return one row with the latest load time, its age at ``now`` (default: current time) and a status."""
    age = seconds_between("max_loaded_at", F.lit(now) if now else F.current_timestamp())
    return raw.agg(F.max(source.load_time).alias("max_loaded_at")).select(
        "max_loaded_at", age.alias("age_seconds"), source.status(age).alias("status")
    )


def breach_periods(raw: DataFrame, source: Source) -> DataFrame:
    """Return each pair of consecutive loads whose gap exceeds the source's warning threshold.

    Such a gap cannot fit inside a time bucket as wide as the threshold, so rows are pre-aggregated to the
    first and last load per bucket. Gaps are then detected between buckets within each day, and between days.
    """

    def aggregate_by_bucket(loads_df: DataFrame, bucket_seconds: int) -> DataFrame:
        return loads_df.groupBy(
            floor_time("first_load", bucket_seconds).alias("span")
        ).agg(
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )

    def find_gaps(loads_df: DataFrame, *partition_cols: Column) -> DataFrame:
        previous_load = F.lag("last_load").over(
            Window.partitionBy(*partition_cols).orderBy("span")
        )
        return loads_df.select(
            previous_load.alias("last_load_at"),
            F.col("first_load").alias("next_load_at"),
        )

    # Round the day to a multiple of the bucket width so that no bucket straddles two days.
    day_seconds = source.warn_after * max(1, DAY // source.warn_after)
    loaded_at = F.col(source.load_time)
    buckets_df = aggregate_by_bucket(
        raw.select(loaded_at.alias("first_load"), loaded_at.alias("last_load")),
        source.warn_after,
    )
    gap_seconds = seconds_between("last_load_at", "next_load_at")
    return (
        find_gaps(buckets_df, floor_time("span", day_seconds))
        .unionByName(find_gaps(aggregate_by_bucket(buckets_df, day_seconds)))
        .filter(gap_seconds > source.warn_after)
        .withColumns({"gap_seconds": gap_seconds, "status": source.status(gap_seconds)})
    )


def hourly_lag(raw: DataFrame, source: Source) -> DataFrame:
    """Summarize the lag from event time to load time for each load hour, with exact percentiles."""
    lags_df = raw.select(
        floor_time(source.load_time, HOUR).alias("load_hour"),
        seconds_between(source.event_time, source.load_time).alias("lag"),
    )
    totals_df = lags_df.groupBy("load_hour").agg(
        F.count("*").alias("loaded_rows"),
        F.count_if(F.isnull("lag")).alias("undated_rows"),
        F.count_if(F.col("lag") < 0).alias("early_rows"),
        F.count_if(F.col("lag") > source.warn_after).alias("late_rows"),
        F.max("lag").alias("max_lag_seconds"),
    )
    percentiles = {"p50_lag_seconds": 0.5, "p95_lag_seconds": 0.95}
    return totals_df.join(
        compute_exact_percentiles(lags_df, ["load_hour"], "lag", percentiles),
        "load_hour",
        "left",
    ).select(
        "load_hour",
        "loaded_rows",
        "undated_rows",
        "early_rows",
        "late_rows",
        *percentiles,
        "max_lag_seconds",
    )


def _for_each_source(
    spark: SparkSession,
    data_dir: str,
    check_fn: Callable[[DataFrame, Source], DataFrame],
    sources: Sequence[Source] = SOURCES,
) -> DataFrame:
    results = [
        check_fn(read_table(spark, data_dir, source.table), source).select(
            F.lit(source.name).alias("source_name"), "*"
        )
        for source in sources
    ]
    return reduce(DataFrame.unionByName, results)


def check_source_freshness(
    spark: SparkSession, data_dir: str, now: datetime | None = DEFAULT_CHECK_TIME
) -> DataFrame:
    """Check each raw source against its freshness thresholds at ``now``; None means the current time."""
    return _for_each_source(
        spark, data_dir, lambda raw, source: freshness(raw, source, now)
    )


def freshness_breach_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all past periods in which the gap between a raw source's loads exceeded its warning threshold."""
    return _for_each_source(spark, data_dir, breach_periods)


def ingest_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly ingestion lag of the raw trade and news tables."""
    return _for_each_source(spark, data_dir, hourly_lag)
