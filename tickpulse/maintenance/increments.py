"""High-water mark tracking for incremental loads from append-only raw tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpulse.functions.clock import on_utc_dates, utc_date
from tickpulse.sources.partitioned_table import PartitionedTable, Partitions
from tickpulse.sources.tables import filter_loaded_since

_LOAD_PREFIX = "through-"


@dataclass(frozen=True)
class Increment:
    """The raw rows with ``ingested_at`` in the range ``(after, through]``.

    Each increment is committed as a load named after its upper bound, which is where the next one starts.
    Every row is processed exactly once regardless of job frequency, provided that loads are never backdated.
    """

    after: datetime | None
    through: datetime

    @classmethod
    def missing_from(cls, table: PartitionedTable, through: datetime) -> Increment:
        """Return the pending increment up to ``through``, or an empty one named after the last load if up to date."""
        load_ends = [
            load.removeprefix(_LOAD_PREFIX)
            for load in table.loads()
            if load.startswith(_LOAD_PREFIX)
        ]
        high_water_mark = max(map(datetime.fromisoformat, load_ends), default=None)
        return cls(high_water_mark, max(high_water_mark or through, through))

    @property
    def name(self) -> str:
        return f"{_LOAD_PREFIX}{self.through.astimezone(UTC):%Y%m%dT%H%M%S.%fZ}"

    def of(self, raw: DataFrame) -> DataFrame:
        snapshot = raw.filter(F.col("ingested_at") <= self.through)
        return (
            snapshot
            if self.after is None
            else filter_loaded_since(snapshot, self.after + timedelta.resolution)
        )

    def touched_dates(self, trades: DataFrame) -> tuple[Partitions, DataFrame]:
        """Return the increment's event dates and all trades on those dates ingested up to ``through``."""
        snapshot = trades.filter(F.col("ingested_at") <= self.through)
        if self.after is None:
            return None, snapshot
        dates = [
            day
            for (day,) in self.of(trades)
            .select(utc_date("event_timestamp"))
            .distinct()
            .collect()
        ]
        return list(map(str, dates)), snapshot.filter(
            on_utc_dates("event_timestamp", dates)
        )
