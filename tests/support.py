"""Shared test helpers: fixture data, synthetic row builders and result assertions."""

from __future__ import annotations

import io
import itertools
import json
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickpulse.portable_sql import load_portable_sql, with_shared_relations
from tickpulse.schemas import INPUT_TABLES, TRADE_EVENT


def fixture_data_dir(scale: str = "sf0.01") -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def at(text: str) -> datetime:
    """Parse "10:00:05" or "07 10:00:05" as a UTC timestamp in March 2025. The day defaults to the 6th."""
    day, _, time_of_day = text.rpartition(" ")
    return datetime.fromisoformat(f"2025-03-{day or '06'}T{time_of_day}+00:00")


# All rows below are synthetic test data.


def trade(time: str | None = "10:00:00", **values) -> dict:
    return {
        "trade_id": f"trade-{time}",
        "ticker": "NVDA",
        "action": "buy",
        "price": 10.0,
        "volume": 1,
        "bid": 9.5,
        "ask": 10.5,
        "spread": 1.0,
        "trader_id": "trader",
        "trader_type": "retail",
        "order_type": "market",
        "execution_latency_ms": 100,
        "session": "regular",
        "event_timestamp": time and at(time),
        "ingested_at": at(time or "10:00:00"),
    } | values


def article(time: str | None = "10:00:00", **values) -> dict:
    return {
        "article_id": f"article-{time}",
        "ticker": "NVDA",
        "headline": "Chip firm reports",
        "source": "Wire",
        "published_at": time and at(time),
        "ingested_at": at(time or "10:00:00"),
        "sentiment": "positive",
        "sentiment_score": 0.9,
    } | values


def raw_news_row(raw_id: str, title: str | None, **values) -> dict:
    source = '{"id": null, "name": "Wire"}'
    return {
        "raw_id": raw_id,
        "extracted_at": at("10:15:00"),
        "title": title,
        "source": source,
    } | values


def payload(time: str | None = "10:00:00", **values) -> str:
    row = trade(time, **values)
    return json.dumps(
        {name: row[name] for name in TRADE_EVENT.names}, default=datetime.isoformat
    )


def message(
    offset: int, text: str | None, time: str = "10:00:00", partition: int = 0
) -> dict:
    return {
        "log_partition": partition,
        "log_offset": offset,
        "appended_at": at(time),
        "payload": text,
    }


def _to_arrow_table(rows: Iterable[Mapping | Sequence], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame from rows. `schema` is either an input table name or a DDL string."""
    struct_type = INPUT_TABLES.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(rows, struct_type), struct_type)


class DataFolder:
    """A data directory whose tables start empty and are appended to one file at a time, like a landing zone."""

    def __init__(self, path: Path) -> None:
        self.path = str(path)
        self._files = 0
        for name in INPUT_TABLES:
            (path / f"{name}.parquet").mkdir(parents=True)

    def add(self, **tables: Iterable[Mapping | Sequence] | pa.Table) -> str:
        for name, rows in tables.items():
            self._files += 1
            file_path = f"{self.path}/{name}.parquet/part-{self._files:04d}.parquet"
            pq.write_table(
                (
                    rows
                    if isinstance(rows, pa.Table)
                    else _to_arrow_table(rows, INPUT_TABLES[name])
                ),
                file_path,
            )
            # Streaming file sources process files in modification time order.
            mtime = os.stat(self.path).st_mtime + self._files
            os.utime(file_path, (mtime, mtime))
        return self.path


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name, schema in INPUT_TABLES.items():
            connection.register(
                name,
                pq.read_table(
                    f"{data_dir}/{name}.parquet", schema=to_arrow_schema(schema)
                ),
            )
        return pa.table(connection.sql(statement).arrow())


def query_records(statement: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query that may reference the shared relations and return its rows as dicts."""
    return to_records(run_sql(with_shared_relations(statement), data_dir))


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dicts in a deterministic order, with timestamps normalized to UTC."""

    def normalize_timestamp(value):
        return (
            value.replace(tzinfo=value.tzinfo or UTC).astimezone(UTC)
            if isinstance(value, datetime)
            else value
        )

    def sort_key(row: dict) -> tuple:
        non_float_values = [
            repr(value) for value in row.values() if not isinstance(value, float)
        ]
        return non_float_values, [
            value for value in row.values() if isinstance(value, float)
        ]

    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        (
            {name: normalize_timestamp(value) for name, value in row.items()}
            for row in table.to_pylist()
        ),
        key=sort_key,
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as sorted scalars for a single column. Nulls sort first."""
    rows = [
        tuple(row[name] for name in columns) for row in to_records(df.select(*columns))
    ]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(columns) > 1 else [row[0] for row in rows]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that the rows are equal in any order. Doubles use a tolerance because summation order can vary."""
    actual_rows = to_records(actual)
    expected_rows = to_records(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert list(actual_row) == list(expected_row)
        for name, value in actual_row.items():
            if isinstance(value, float) and isinstance(expected_row[name], float):
                assert math.isclose(
                    value, expected_row[name], rel_tol=1e-9, abs_tol=1e-9
                ), (name, actual_row, expected_row)
            else:
                assert value == expected_row[name], (name, actual_row, expected_row)


def assert_matches_sql(actual_df: DataFrame, job_name: str, data_dir: str) -> int:
    """Assert that a job's columns, types and rows match its reference SQL, and return the row count."""

    def get_column_types(table: pa.Table) -> list[str]:
        return [str(field.type).partition("[")[0] for field in table.schema]

    actual, expected = actual_df.toArrow(), run_sql(
        load_portable_sql(job_name), data_dir
    )
    # The reference SQL cannot reproduce write timestamps or the number formatting in payloads.
    excluded_columns = sorted(
        {"ingested_at", "payload"}
        & (set(actual.column_names) - set(expected.column_names))
    )
    assert all(actual[name].null_count == 0 for name in excluded_columns)
    actual = actual.drop_columns(excluded_columns)
    assert actual.column_names == expected.column_names
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual, expected)
    return actual.num_rows


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def list_data_files(directory: str) -> set[str]:
    """List Parquet files recursively. Spark gives each file a unique name, so a rewrite changes this set."""
    return {str(path) for path in Path(directory).rglob("*.parquet") if path.is_file()}


@contextmanager
def crash_in(
    owner: type, method: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a failure just before or after the nth call to a method, and assert that the block raises it."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def failing_method(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("staged crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="staged crash"
    ):
        patch.setattr(owner, method, failing_method)
        yield
