"""Finalized bars, which are emitted once and never updated.

Spark's watermark cannot finalize them: when a backlog is split into batches, the first batch would advance it past
on-time trades that have not been read yet. Instead, each batch only appends partial bars, and minutes are finalized
once all available input has been read. Every priced trade with a ticker and a timestamp then ends up in an emitted
bar, a pending bar, or the late trades table.
"""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickpulse.functions.clock import MINUTE, period_number
from tickpulse.operators.bars import (
    BAR_KEY,
    MERGEABLE_BAR_COLUMNS,
    bar_output_columns,
    merge_bars,
    build_mergeable_bars,
)
from tickpulse.plans.staging import IS_PRICED
from tickpulse.schemas import MESSAGE_POSITION, RAW_TRADES, TRADE_EVENT, TRADE_MESSAGES
from tickpulse.sources.append_table import AppendOnlyTable
from tickpulse.sources.folders import Journal
from tickpulse.sources.messages import decode_trades
from tickpulse.sources.tables import ALL_FILES, rebalance_for_write, stream_table
from tickpulse.streaming.batches import (
    BATCH_SECONDS,
    StreamingJob,
    await_queries,
    start_foreach_batch,
)
from tickpulse.workspace import cached

GRACE_MINUTES = 10
MAX_LAG_MINUTES = 24 * 60

BAR_COLUMNS = (
    "ticker string, bar_timestamp timestamp, open double, high double, low double, close double, "
    "total_volume bigint, vwap double, trade_count bigint"
)

_SLOT_MINUTES = 10


@dataclass(frozen=True)
class _WatermarkState:
    """Finalization progress, with times in minutes since the epoch.

    The most recently finalized range is ``[closing_from, closed_before)``. ``clocks`` maps each feed to its latest
    arrival time, and ``open_loads`` maps each load ID to the time buckets in which it has partial bars.
    """

    clocks: dict[str, int] = field(default_factory=dict)
    open_loads: dict[str, list[int]] = field(default_factory=dict)
    closing_from: int = -(1 << 62)
    closed_before: int = -(1 << 62)


class BarFinalizer(StreamingJob):
    """Appends each bar once every feed has passed the bar's deadline, ``grace_minutes`` after the bar ends.

    A trade that arrives at or after the deadline goes to the late trades table. So does a trade whose minute was
    finalized before it was read, because its file was backdated or its feed was more than ``max_lag_minutes``
    behind the leading feed.
    """

    late_schema: StructType
    part_columns: str

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        grace_minutes: int = GRACE_MINUTES,
        max_lag_minutes: int = MAX_LAG_MINUTES,
    ) -> None:
        super().__init__(spark, folder)
        self.grace_minutes = grace_minutes
        self.max_lag_minutes = max_lag_minutes
        self._bars = self._table("final_bars", BAR_COLUMNS)
        self._parts = self._table(
            "parts_of_bars", f"{self.part_columns}, minute bigint"
        )
        self._late = AppendOnlyTable(
            spark, f"{self.folder}/late_trades", self.late_schema
        )
        self._journal = Journal(spark, f"{self.folder}/progress")

    @abstractmethod
    def arrivals(self, stream: DataFrame) -> DataFrame:
        """Add the ``feed``, ``arrived_at`` and ``is_trade`` columns to the stream."""

    @abstractmethod
    def reduce(self, trades: DataFrame) -> DataFrame:
        """Reduce a batch's trades to partial results per ``minute``, which are stored until finalization."""

    @abstractmethod
    def combine(self, partials: DataFrame) -> DataFrame:
        """Combine the partial results of several batches into mergeable bars."""

    def start(
        self, stream: DataFrame, every_seconds: int | None = BATCH_SECONDS
    ) -> list[StreamingQuery]:
        """Start a query that finalizes bars after every batch. Each batch must include all available input."""

        def stage_and_finalize(batch_df: DataFrame, load_id: str) -> None:
            self._take(batch_df, load_id)
            self._close()

        return [
            start_foreach_batch(
                self.arrivals(stream),
                stage_and_finalize,
                f"{self.folder}/checkpoint",
                every_seconds,
            )
        ]

    def run(
        self,
        data_dir: str,
        every_seconds: int | None = BATCH_SECONDS,
        files_per_batch: int | None = None,
    ) -> None:
        """Process the backlog in bounded batches, finalize the bars that are due, then continue streaming."""
        backlog = stream_table(self.spark, data_dir, *self.reads, files_per_batch)
        await_queries(
            start_foreach_batch(
                self.arrivals(backlog), self._take, f"{self.folder}/checkpoint", None
            )
        )
        self._close()
        if every_seconds is not None:
            super().run(data_dir, every_seconds, ALL_FILES)

    def read(self) -> DataFrame:
        return self._bars.read()

    def read_late_trades(self) -> DataFrame:
        return self._late.read()

    def read_withheld(self) -> DataFrame:
        """Return the current values of the bars that are not yet finalized."""
        state = self._progress()
        return self._bars_of(
            list(state.open_loads), F.col("minute") >= state.closed_before
        )

    def _take(self, batch_df: DataFrame, load_id: str) -> None:
        state, minute = self._progress(), F.col("minute")
        arrival_minute = period_number("arrived_at", MINUTE)
        is_on_time = (arrival_minute <= minute + self.grace_minutes) & (
            minute >= state.closed_before
        )
        is_valid_trade = F.col("is_trade") & F.expr(IS_PRICED) & F.isnotnull("ticker")
        key_columns = {
            "ticker": F.upper("ticker"),
            "minute": F.when(is_valid_trade, period_number("event_timestamp", MINUTE)),
        }
        with cached(batch_df.withColumns(key_columns)) as keyed:
            bucket_set = F.collect_set(
                F.when(is_on_time, F.floor(minute / _SLOT_MINUTES))
            )
            feed_stats = (
                keyed.groupBy(F.col("feed").cast("string"))
                .agg(F.max(arrival_minute), bucket_set)
                .collect()
            )
            self._parts.append(load_id, self.reduce(keyed.filter(is_on_time)))
            self._late.append(load_id, rebalance_for_write(keyed.filter(~is_on_time)))
        latest_arrivals = {
            feed: max(latest, state.clocks.get(feed, latest))
            for feed, latest, _ in feed_stats
        }
        buckets = sorted(
            {bucket for _, _, feed_buckets in feed_stats for bucket in feed_buckets}
        )
        self._note(
            replace(
                state,
                clocks=state.clocks | latest_arrivals,
                open_loads={load_id: buckets} | state.open_loads,
            )
        )

    def _close(self) -> None:
        """Advance the watermark and emit the bars that are due.

        The watermark is persisted before the bars are written, so no trade can be added to them after a crash.
        """
        state = self._progress()
        self._emit(state)
        if not state.clocks:
            return
        latest_arrivals = state.clocks.values()
        old_watermark = state.closed_before
        new_watermark = (
            max(min(latest_arrivals), max(latest_arrivals) - self.max_lag_minutes)
            - self.grace_minutes
        )
        if new_watermark > old_watermark:
            first_bucket = old_watermark // _SLOT_MINUTES
            open_loads = {
                load_id: buckets
                for load_id, buckets in state.open_loads.items()
                if buckets and buckets[-1] >= first_bucket
            }
            self._emit(
                self._note(
                    _WatermarkState(
                        state.clocks, open_loads, old_watermark, new_watermark
                    )
                )
            )

    def _emit(self, state: _WatermarkState) -> None:
        first_minute = state.closing_from
        last_minute = state.closed_before - 1
        if first_minute <= last_minute and not self._bars.has_load(
            f"through-{last_minute}"
        ):
            due_buckets = range(
                first_minute // _SLOT_MINUTES, last_minute // _SLOT_MINUTES + 1
            )
            load_ids = [
                load_id
                for load_id, buckets in state.open_loads.items()
                if any(bucket in due_buckets for bucket in buckets)
            ]
            self._bars.append(
                f"through-{last_minute}",
                self._bars_of(
                    load_ids, F.col("minute").between(first_minute, last_minute)
                ),
            )

    def _bars_of(self, load_ids: list[str], minute_filter: Column) -> DataFrame:
        return self.combine(
            self._parts.read_loads(load_ids).filter(minute_filter)
        ).select(*BAR_KEY, *bar_output_columns())

    def _progress(self) -> _WatermarkState:
        return _WatermarkState(**self._journal.latest() or {})

    def _note(self, state: _WatermarkState) -> _WatermarkState:
        self._journal.add(asdict(state))
        return state

    def _table(self, name: str, schema_ddl: str) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.spark, f"{self.folder}/{name}", StructType.fromDDL(schema_ddl)
        )


class FinalBars(BarFinalizer):
    """Finalized bars from the raw trades table, treated as a single feed with ``ingested_at`` as the arrival time."""

    late_schema = RAW_TRADES
    part_columns = MERGEABLE_BAR_COLUMNS

    def arrivals(self, raw_trades: DataFrame) -> DataFrame:
        return raw_trades.withColumns(
            {
                "feed": F.lit(0),
                "arrived_at": F.col("ingested_at"),
                "is_trade": F.lit(True),
            }
        )

    def reduce(self, trades: DataFrame) -> DataFrame:
        return build_mergeable_bars(trades, "minute")

    def combine(self, partials: DataFrame) -> DataFrame:
        return merge_bars(partials)


class TopicBars(BarFinalizer):
    """Finalized bars built directly from the trade topic, with retried messages deduplicated.

    Each topic partition is a feed, with ``appended_at`` as the arrival time.
    """

    reads = ("trade_messages",)
    late_schema = StructType(
        [*MESSAGE_POSITION, TRADE_MESSAGES["appended_at"], *TRADE_EVENT]
    )
    part_columns = "ticker string, event_timestamp timestamp, trade_id string, price double, volume int"

    def arrivals(self, messages: DataFrame) -> DataFrame:
        arrival_columns = {
            "feed": F.col("log_partition"),
            "arrived_at": F.col("appended_at"),
            "is_trade": F.isnull("reason"),
        }
        return decode_trades(messages).withColumns(arrival_columns).drop("payload")

    def reduce(self, trades: DataFrame) -> DataFrame:
        return trades.select(*self._parts.schema.names).distinct()

    def combine(self, partials: DataFrame) -> DataFrame:
        return build_mergeable_bars(partials.distinct())


def stream_topic_bars(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Emit finalized one-minute bars directly from the trade topic, deduplicating retried messages."""
    return TopicBars(spark, folder).catch_up(data_dir)


def stream_final_bars(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Emit each one-minute bar once, ten minutes after it ends, and route later trades to the late trades table."""
    return FinalBars(spark, folder).catch_up(data_dir)
