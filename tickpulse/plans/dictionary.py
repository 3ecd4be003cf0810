"""Data dictionary for the published models and their columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.plans.warehouse import (
    BUILD_LOCK,
    MARTS,
    MODELS,
    VIEWS,
    Warehouse,
    qualified_name,
)
from tickpulse.quality.column_tests import STAGING_TESTS
from tickpulse.quality.freshness import SOURCES
from tickpulse.sources.tables import rebalance_for_write, overwrite_table


def get_upstream_sources(model: str) -> list[str]:
    """Return the raw sources that a model depends on, directly or through staging views."""
    source_tables = {
        VIEWS[view].source
        for view in (MARTS[model].reads if model in MARTS else [model])
    }
    return sorted(source.name for source in SOURCES if source.table in source_tables)


def describe_model(spark: SparkSession, model: str) -> DataFrame:
    """Return one row per column of a published model, with exact null counts computed in a single scan."""
    model_df = spark.table(qualified_name(model))
    description = spark.catalog.getTable(qualified_name(model)).description

    def build_entry(column: str, data_type: str) -> Column:
        test_names = sorted(
            test.name for test in STAGING_TESTS.get(model, ()) if test.column == column
        )
        metadata = {
            "model": model,
            "column_name": column,
            "data_type": data_type,
            "model_description": description,
            "sources": ",".join(get_upstream_sources(model)),
            "tests": ",".join(test_names) or None,
        }
        counts = F.count("*").alias("row_count"), F.count_if(F.isnull(column)).alias(
            "null_rows"
        )
        return F.struct(
            *(
                F.lit(value).cast("string").alias(name)
                for name, value in metadata.items()
            ),
            *counts,
        )

    return model_df.agg(
        F.array(*(build_entry(*column) for column in model_df.dtypes)).alias("entries")
    ).select(F.inline("entries"))


def publish_data_dictionary(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish all models with their descriptions, and a table of their columns, sources, tests and null counts."""
    warehouse = Warehouse.over(spark, data_dir, folder)
    with BUILD_LOCK:
        warehouse.build()
        dictionary_df = reduce(
            DataFrame.unionByName, (describe_model(spark, model) for model in MODELS)
        )
        return overwrite_table(
            rebalance_for_write(dictionary_df), warehouse.folder, "data_dictionary"
        )
