"""Working copies of input tables that jobs can append to, since the inputs are read-only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.schemas import INPUT_TABLES
from tickpulse.sources.append_table import AppendOnlyTable
from tickpulse.sources.tables import stream_table
from tickpulse.streaming.batches import await_queries, start_foreach_batch

_COPIED_LOAD_PREFIX = "copied-"
_KEY_COLUMNS = {"raw_trades": "trade_id", "scored_news": "article_id"}


def _is_copied_row() -> Column:
    return F.col("_metadata.file_path").rlike(
        f"/load={_COPIED_LOAD_PREFIX}[^/]+/[^/]+$"
    )


@dataclass(frozen=True)
class WorkingCopy(AppendOnlyTable):
    """A table of rows copied incrementally from a source, plus the rows that a job appends.

    If the source later receives a ``key`` that the job has already appended, those source rows are written to a
    separate table to avoid duplicates in the copy.
    """

    key: str

    def take_in(self, source_df: DataFrame, load_name: str) -> None:
        if any(
            not name.startswith(_COPIED_LOAD_PREFIX) for name in self._notes.names()
        ):
            appended_keys_df = self.read_appended().select(self.key).distinct()
            self._set_aside.append(
                load_name, source_df.join(appended_keys_df, self.key, "left_semi")
            )
            source_df = source_df.join(appended_keys_df, self.key, "left_anti")
        self.append(_COPIED_LOAD_PREFIX + load_name, source_df)

    def read_appended(self) -> DataFrame:
        """Return only the rows appended by the job."""
        return self.read().filter(~_is_copied_row())

    def source_keys(self) -> DataFrame:
        """Return the key of every source row as of the last sync."""
        return (
            self.read()
            .filter(_is_copied_row())
            .select(self.key)
            .union(self._set_aside.read().select(self.key))
        )

    @property
    def _set_aside(self) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, f"{self.path}.set_aside", self.schema)


def sync_working_copy(
    spark: SparkSession, data_dir: str, table_name: str, folder: str
) -> WorkingCopy:
    """Ingest a raw table's new files into its working copy in the job folder and return the copy."""
    copy = WorkingCopy(
        spark,
        f"{folder}/{table_name}",
        INPUT_TABLES[table_name],
        _KEY_COLUMNS[table_name],
    )
    copy.create()
    await_queries(
        start_foreach_batch(
            stream_table(spark, data_dir, table_name),
            copy.take_in,
            f"{copy.path}.checkpoint",
            None,
        )
    )
    return copy
