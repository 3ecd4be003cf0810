"""Publish the models in the Spark catalog: views in schema ``staging``, tables in schema ``marts``."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.plans import marts, staging
from tickpulse.schemas import INPUT_TABLES
from tickpulse.session import briefly_set
from tickpulse.sources.folders import Folder
from tickpulse.sources.tables import parse_catalog_name, table_path
from tickpulse.workspace import cached, run_in_parallel, resolve_job_folder


@dataclass(frozen=True)
class Mart:
    """A table built from staging views. Only marts that grow with event volume need ``partition_by``."""

    build: Callable[..., DataFrame]
    reads: tuple[str, ...]
    description: str
    partition_by: str | None = None


VIEWS = {
    "stg_trades": staging.trades_view(),
    "stg_news": staging.news_view(),
    "stg_prices": staging.prices_view(),
}

MARTS = {
    "mart_trade_activity": Mart(
        marts.trade_activity,
        ("stg_trades",),
        "Volume, prices, trader and order mix, buy pressure and latency for each ticker and UTC hour.",
    ),
    "mart_stock_sentiment": Mart(
        marts.stock_sentiment,
        ("stg_news", "stg_prices"),
        "Each staged article against its ticker's price at publication and one and four hours later.",
        partition_by="news_date",
    ),
    "mart_ticker_health": Mart(
        marts.ticker_health,
        ("stg_prices", "stg_news"),
        "Prices, volume, news sentiment and a volume spike signal for each ticker and UTC hour with trades.",
    ),
    "mart_ai_sector_pulse": Mart(
        marts.ai_sector_pulse,
        ("stg_news", "stg_prices"),
        "Each UTC hour's AI-sector news beside the peak closes of the sector's tickers and the market.",
    ),
}

MODELS = (*VIEWS, *MARTS)

# Serializes builds within an application, since they all publish under the same catalog names. Code that reads
# the models by name between builds must also hold this lock.
BUILD_LOCK = threading.RLock()


class BuildError(RuntimeError):
    """Raised when any model fails. ``built`` holds the published models and ``errors`` the exception per failed one."""

    def __init__(
        self, built: dict[str, DataFrame], errors: dict[str, Exception]
    ) -> None:
        super().__init__(
            "\n".join(
                f"{name} failed: {str(error).splitlines()[:1]}"
                for name, error in errors.items()
            )
        )
        self.built, self.errors = built, errors


def qualified_name(model: str) -> str:
    return f"{_get_model_schema(model)}.{model}"


def _get_model_schema(model: str) -> str:
    return "staging" if model in VIEWS else "marts"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def build_report(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per built model with its catalog schema, materialization and row count."""
    count_dfs = [
        df.agg(
            F.lit(name).alias("model"),
            F.lit(_get_model_schema(name)).alias("schema_name"),
            F.lit("view" if name in VIEWS else "table").alias("materialization"),
            F.count("*").alias("row_count"),
        )
        for name, df in models.items()
    ]
    return reduce(DataFrame.unionByName, count_dfs)


@dataclass(frozen=True)
class Warehouse:
    """Builds models from the raw tables in ``sources`` (paths or ``table:<name>``), storing marts under ``folder``."""

    spark: SparkSession
    sources: Mapping[str, str]
    folder: str

    @classmethod
    def over(
        cls, spark: SparkSession, data_dir: str, folder: str | None = None
    ) -> Warehouse:
        """Create a warehouse that reads the raw tables in ``data_dir``."""
        sources = {
            view.source: table_path(data_dir, view.source) for view in VIEWS.values()
        }
        return cls(spark, sources, resolve_job_folder(spark, folder))

    def build(
        self,
        select: Iterable[str] = MODELS,
        meanwhile: Callable[[Mapping[str, DataFrame]], object] | None = None,
        afterwards: Callable[[], object] | None = None,
    ) -> dict[str, DataFrame]:
        """Build the selected models and their upstream views in dependency order, and return them keyed by name.

        Each mart is replaced atomically. A failure only blocks downstream models; :class:`BuildError` is raised after
        the rest finish. ``meanwhile`` is called with the views while the marts are built, and shares their cache.
        ``afterwards`` is called if all models succeed, before the cache is released, so its catalog reads reuse it.
        """
        selected = set(select)
        if unknown := selected - set(MODELS):
            raise ValueError(f"Unknown models: {', '.join(sorted(unknown))}.")
        mart_names = [name for name in MARTS if name in selected]
        upstream_views = [view for name in mart_names for view in MARTS[name].reads]
        view_names = [
            name for name in VIEWS if name in selected or name in upstream_views
        ]
        built, errors = {}, {}

        def try_publish(
            name: str,
            publish: Callable[[str], DataFrame],
            dependencies: Iterable[str] = (),
        ) -> None:
            try:
                if failed := sorted(errors.keys() & dependencies):
                    raise RuntimeError(f"It reads {failed[0]}, which failed.")
                built[name] = publish(name)
            except Exception as error:
                errors[name] = error

        with BUILD_LOCK, ExitStack() as cache_stack:
            for name in view_names:
                try_publish(name, self._publish_view)
            # Cache views shared by several marts so they are computed once. Aggregated views are small; the others
            # grow with event volume, so persist them to disk to avoid competing with tasks for memory.
            for name in [name for name in built if upstream_views.count(name) > 1]:
                view = self.model(name)
                if VIEWS[name].group_by:
                    cache_stack.enter_context(cached(view))
                else:
                    view.persist(StorageLevel.DISK_ONLY)
                    cache_stack.callback(view.unpersist)
            steps = {
                name: partial(try_publish, name, self._build_mart, MARTS[name].reads)
                for name in mart_names
            }
            # Concurrent readers would each recompute uncached data, so run each view's first consumer before the rest.
            first_consumers = {
                next(name for name in mart_names if view in MARTS[name].reads)
                for view in upstream_views
            }
            remaining_steps = [
                step for name, step in steps.items() if name not in first_consumers
            ]
            if meanwhile and not errors:
                remaining_steps.append(
                    partial(meanwhile, {name: self.model(name) for name in view_names})
                )
            run_in_parallel(self.spark, *(steps[name] for name in first_consumers))
            run_in_parallel(self.spark, *remaining_steps)
            if afterwards and not errors:
                afterwards()
        ordered_models = {name: built[name] for name in MODELS if name in built}
        if errors:
            raise BuildError(ordered_models, errors) from next(iter(errors.values()))
        return ordered_models

    def model(self, name: str) -> DataFrame:
        return self.spark.table(qualified_name(name))

    def add_mart(self, name: str, df: DataFrame, description: str) -> DataFrame:
        """Publish ``df`` as an additional table ``marts.<name>``, replacing any previous build, and read it back."""
        with BUILD_LOCK:
            return self._write_mart(name, df, description)

    def _write_mart(
        self,
        name: str,
        df: DataFrame,
        description: str,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Publish a mart with a blue-green swap: write to its inactive directory, then point the table at it."""
        self.create_schema("marts")
        table = qualified_name(name)
        exists = self.spark.catalog.tableExists(table)
        table_metadata = (
            self.spark.sql(f"DESCRIBE EXTENDED {table}").collect() if exists else []
        )
        is_first_active = any(
            row.col_name == "Location" and row.data_type.endswith("/first")
            for row in table_metadata
        )
        path = self._absolute(
            f"{self.folder}/marts/{name}/{'second' if is_first_active else 'first'}"
        )
        output_df = df.hint("rebalance", partition_by) if partition_by else df
        output_df.write.option("partitionOverwriteMode", "static").parquet(
            path, "overwrite", partition_by
        )

        if exists and sorted(self.model(name).dtypes) == sorted(df.dtypes):
            self.spark.sql(
                f"ALTER TABLE {table} SET LOCATION {_quote_sql_string(path)}"
            )
            self.spark.sql(
                f"ALTER TABLE {table} SET TBLPROPERTIES (comment = {_quote_sql_string(description)})"
            )
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            partition_clause = (
                f"PARTITIONED BY ({partition_by})" if partition_by else ""
            )
            # Discover partitions from the table location, not the catalog, so SET LOCATION switches them all at once.
            with briefly_set(
                self.spark, "spark.sql.hive.manageFilesourcePartitions", "false"
            ):
                self.spark.sql(
                    f"CREATE TABLE {table} ({df.schema.toNullable().toDDL()}) USING parquet {partition_clause} "
                    f"COMMENT {_quote_sql_string(description)} LOCATION {_quote_sql_string(path)}"
                )
        self.spark.catalog.refreshTable(table)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def _absolute(self, path: str) -> str:
        # The catalog would resolve a relative location against the schema's directory.
        return Folder(self.spark, path).absolute()

    def create_schema(self, name: str) -> None:
        location = _quote_sql_string(self._absolute(f"{self.folder}/{name}"))
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {location}")

    def _source_relation(self, name: str) -> str:
        """Return the SQL relation that a view selects from. Catalog tables are cast to their declared schema.

        File sources are registered as the external table ``sources.<name>``, which is never dropped, to avoid any
        risk of deleting source data.
        """
        schema = INPUT_TABLES[name]
        if table := parse_catalog_name(self.sources[name]):
            self.spark.catalog.refreshTable(table)
            casts = (
                f"try_cast({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
                for field in schema
            )
            return f"(SELECT {', '.join(casts)} FROM {table})"
        self.create_schema("sources")
        location = _quote_sql_string(self._absolute(self.sources[name]))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS sources.{name} ({schema.toDDL()}) "
            f"USING parquet OPTIONS (recursiveFileLookup true) LOCATION {location}"
        )
        self.spark.sql(f"ALTER TABLE sources.{name} SET LOCATION {location}")
        self.spark.catalog.refreshTable(f"sources.{name}")
        return f"sources.{name}"

    def _publish_view(self, name: str) -> DataFrame:
        self.create_schema("staging")
        view = VIEWS[name]
        statement = view.sql(self._source_relation(view.source))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW staging.{name} COMMENT {_quote_sql_string(view.description)} AS {statement}"
        )
        return self.model(name)

    def _build_mart(self, name: str) -> DataFrame:
        mart = MARTS[name]
        return self._write_mart(
            name,
            mart.build(*map(self.model, mart.reads)),
            mart.description,
            mart.partition_by,
        )
