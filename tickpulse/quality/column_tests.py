"""Declarative column tests for the staging models.

All tests for a model share one scan and one shuffle: each row is exploded into candidate (test, value)
violations, which are then counted. A failing test therefore never prevents another from running.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse import market
from tickpulse.plans.warehouse import VIEWS
from tickpulse.sources.tables import read_table, overwrite_table
from tickpulse.workspace import resolve_job_folder


@dataclass(frozen=True)
class ColumnTest:
    """Base column test. A value fails if it occurs in more than ``tolerated_rows`` rows matching ``is_suspect``."""

    column: str
    name: ClassVar[str]
    tolerated_rows: ClassVar[int] = 0

    def is_suspect(self) -> Column:
        raise NotImplementedError


class NotNull(ColumnTest):
    name = "not_null"

    def is_suspect(self) -> Column:
        return F.isnull(self.column)


class Unique(ColumnTest):
    """Check that a column has no duplicate values. Nulls are ignored."""

    name = "unique"
    tolerated_rows = 1

    def is_suspect(self) -> Column:
        return F.isnotnull(self.column)


@dataclass(frozen=True)
class AcceptedValues(ColumnTest):
    """Check that a column only contains the given ``values``. Nulls are ignored."""

    values: tuple[str, ...]
    name = "accepted_values"

    def is_suspect(self) -> Column:
        return ~F.col(self.column).isin(*self.values)


ColumnTestsByModel = Mapping[str, Sequence[ColumnTest]]

STAGING_TESTS: ColumnTestsByModel = {
    "stg_trades": (
        NotNull("trade_id"),
        Unique("trade_id"),
        NotNull("ticker"),
        AcceptedValues("ticker", market.TRACKED_TICKERS),
        AcceptedValues("action", market.ACTIONS),
        NotNull("price"),
        AcceptedValues("trader_type", market.TRADER_TYPES),
    ),
    "stg_news": (
        NotNull("article_id"),
        Unique("article_id"),
        AcceptedValues("sentiment", market.SENTIMENTS),
        NotNull("sentiment_score"),
    ),
    "stg_prices": (NotNull("ticker"), NotNull("vwap")),
}


def _count_failing_values(df: DataFrame, tests: Sequence[ColumnTest]) -> DataFrame:
    candidate_violations = [
        F.when(
            test.is_suspect(),
            F.struct(F.col(test.column).cast("string").alias("bad_value")),
        )
        for test in tests
    ]
    thresholds = F.lit([test.tolerated_rows for test in tests])
    return (
        df.select(
            F.posexplode(F.array(*candidate_violations)).alias("test_index", "suspect")
        )
        .filter(F.isnotnull("suspect"))
        .groupBy("test_index", F.col("suspect.bad_value"))
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > F.get(thresholds, "test_index"))
    )


def _test_label_columns(model: str, tests: Sequence[ColumnTest]) -> list[Column]:
    return [
        F.lit(model).alias("model"),
        F.get(F.lit([test.column for test in tests]), "test_index").alias(
            "column_name"
        ),
        F.get(F.lit([test.name for test in tests]), "test_index").alias("test"),
    ]


def find_failures(
    models: Mapping[str, DataFrame], tests_by_model: ColumnTestsByModel = STAGING_TESTS
) -> DataFrame:
    """Return one row per test and failing value, with the number of rows containing that value."""
    failure_dfs = [
        _count_failing_values(models[model], tests).select(
            *_test_label_columns(model, tests), "bad_value", "row_count"
        )
        for model, tests in tests_by_model.items()
    ]
    return reduce(DataFrame.unionByName, failure_dfs)


def run_tests(
    models: Mapping[str, DataFrame], tests_by_model: ColumnTestsByModel = STAGING_TESTS
) -> DataFrame:
    """Run the column tests and return one result row per test.

    ``failures`` counts null rows or distinct failing values; ``failing_rows`` counts all affected rows.
    """

    def run_model_tests(model: str, tests: Sequence[ColumnTest]) -> DataFrame:
        df = models[model]
        all_tests_df = df.sparkSession.range(len(tests), numPartitions=1).selectExpr(
            "int(id) AS test_index", "0L AS row_count"
        )
        failure_count = F.sum(
            F.when(F.isnull("bad_value"), F.col("row_count")).otherwise(1)
        )
        return (
            _count_failing_values(df, tests)
            .unionByName(all_tests_df, allowMissingColumns=True)
            .groupBy("test_index")
            .agg(
                failure_count.alias("failures"),
                F.sum("row_count").alias("failing_rows"),
            )
            .select(*_test_label_columns(model, tests), "failures", "failing_rows")
        )

    report_df = reduce(
        DataFrame.unionByName,
        (run_model_tests(model, tests) for model, tests in tests_by_model.items()),
    )
    return report_df.withColumn(
        "status", F.when(F.col("failures") == 0, "pass").otherwise("fail")
    )


def _load_staging_models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: view.over(read_table(spark, data_dir, view.source))
        for name, view in VIEWS.items()
    }


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared column tests on the staging models and report failure counts per test."""
    return run_tests(_load_staging_models(spark, data_dir))


def data_test_failures(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write each test's failing values to an audit table so that they can be traced and fixed."""
    failures_df = find_failures(_load_staging_models(spark, data_dir))
    return overwrite_table(
        failures_df, resolve_job_folder(spark, folder), "data_test_failures"
    )
