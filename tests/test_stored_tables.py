"""Test that stored tables apply each load exactly once, regardless of where a write is interrupted."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import (
    crash_in,
    list_data_files,
    create_df,
    get_query_plan,
    trade,
    values,
)
from tickpulse.maintenance.increments import Increment
from tickpulse.schemas import RAW_TRADES
from tickpulse.sources.append_table import AppendOnlyTable
from tickpulse.sources.folders import Folder, Journal
from tickpulse.sources.partitioned_table import PartitionedTable
from tickpulse.sources.tables import read_by_load_date
from tickpulse.workspace import (
    cached,
    checkpoint_to_shared_storage,
    run_in_parallel,
    resolve_job_folder,
    get_shared_folder,
)

SCHEMA_DDL = "total bigint, day date"
MONDAY = date(2025, 3, 10)
TUESDAY = date(2025, 3, 11)


def add_up(rows):
    return rows.groupBy("day").agg(F.sum("total").alias("total"))


@pytest.fixture
def table(spark, folder) -> PartitionedTable:
    partitioned_table = PartitionedTable(spark, folder, SCHEMA_DDL, "day")
    partitioned_table.create(
        create_df(spark, SCHEMA_DDL, [(1, MONDAY), (2, TUESDAY), (3, None)])
    )
    return partitioned_table


def test_append_skips_committed_load_and_rewrites_incomplete_load(spark, folder):
    append_table = AppendOnlyTable(spark, folder, StructType.fromDDL("id bigint"))
    assert values(append_table.read(), "id") == []
    append_table.append("first", spark.range(0, 2))
    append_table.append("second", spark.range(2, 3))
    next(Path(folder).glob("load_date=*/load=second/_SUCCESS")).unlink()

    append_table.append("first", spark.range(7, 9))
    append_table.append("second", spark.range(2, 4))
    assert values(append_table.read(), "id") == [0, 1, 2, 3]
    assert values(append_table.append_missing(spark.range(3, 5), ["id"]), "id") == [4]


def test_incremental_read_prunes_earlier_load_date_partitions(spark, folder):
    now = datetime.now(UTC)
    trades_table = AppendOnlyTable(spark, f"{folder}/raw_trades.parquet", RAW_TRADES)
    trades_table.append(
        "recent", create_df(spark, "raw_trades", [trade(ingested_at=now)])
    )
    # This file is corrupt on purpose, so the read fails if it is opened.
    Folder(spark, f"{trades_table.path}/load_date=2025-03-06/load=old").write_text(
        "part-0.parquet", "unreadable"
    )
    increment_df = Increment(now - timedelta(hours=1), now).of(
        read_by_load_date(spark, folder, "raw_trades")
    )
    assert "PartitionFilters: [isnotnull(load_date" in get_query_plan(increment_df)
    assert values(increment_df, "ingested_at") == [now]


def test_journal_returns_latest_entry(spark, folder):
    journal = Journal(spark, folder)
    assert journal.latest() is None
    for number in range(6):
        journal.add({"number": number})
        assert Journal(spark, folder).latest() == {"number": number}


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, table):
    monday_files = list_data_files(f"{table.path}/day={MONDAY}")
    for _ in range(2):
        affected_partitions = table.fold(
            "late", create_df(spark, SCHEMA_DDL, [(10, TUESDAY), (10, None)]), add_up
        )
        assert set(affected_partitions) == {str(TUESDAY), None}
    assert values(spark.read.parquet(table.path), "day", "total") == [
        (None, 13),
        (MONDAY, 1),
        (TUESDAY, 12),
    ]
    assert list_data_files(f"{table.path}/day={MONDAY}") == monday_files


@pytest.mark.parametrize(
    "crash",
    [
        (Folder, "write_text", 1),
        (PartitionedTable, "overwrite_partitions", 1),
        (Folder, "write_text", 2),
    ],
    ids=["while staging", "before publishing", "after publishing"],
)
def test_interrupted_merge_is_applied_exactly_once(spark, table, crash):
    late_df = create_df(spark, SCHEMA_DDL, [(10, TUESDAY)])
    with crash_in(*crash):
        table.fold("late", late_df, add_up)
    table.fold("late", late_df, add_up)
    assert values(table.read(), "total") == [1, 3, 12]


def test_recovers_partition_lost_during_publish(spark, table):
    with crash_in(PartitionedTable, "overwrite_partitions"):
        table.fold("late", create_df(spark, SCHEMA_DDL, [(10, TUESDAY)]), add_up)
    for file in list_data_files(f"{table.path}/day={TUESDAY}"):
        Path(file).unlink()
    table.fold("later", create_df(spark, SCHEMA_DDL, [(100, TUESDAY)]), add_up)
    assert values(table.read(), "total") == [1, 3, 112]


def test_replace_clears_partition_with_no_new_rows(spark, table):
    table.replace(
        "withdrawal",
        [str(MONDAY), None],
        create_df(spark, SCHEMA_DDL, [(7, None), (8, TUESDAY)]),
    )
    assert values(table.read(), "day", "total") == [(None, 7), (TUESDAY, 2)]


def test_empty_load_is_noop(spark, table):
    files = list_data_files(table.path)
    assert table.fold("nothing", create_df(spark, SCHEMA_DDL, []), add_up) == []
    assert list_data_files(table.path) == files


def test_outputs_and_checkpoints_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    df = checkpoint_to_shared_storage(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 3
    assert resolve_job_folder(spark).startswith(checkpoint_dir)


def test_small_cached_result_is_written_as_one_file_and_unpersisted(spark, folder):
    original_conf = spark.conf.getAll
    with cached(
        spark.range(100).groupBy((F.col("id") % 30).alias("key")).count()
    ) as counts_df:
        counts_df.write.parquet(folder)
    assert len(list_data_files(folder)) == 1
    assert not counts_df.storageLevel.useMemory
    assert spark.conf.getAll == original_conf


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_run_in_parallel_waits_for_all_steps_before_raising(spark):
    assert run_in_parallel(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(2).count())
        )
    assert finished == [2]
