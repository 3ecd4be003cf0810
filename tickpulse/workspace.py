"""Helpers for storing job outputs and intermediate results, and for running job steps.

All data is stored under the folder configured in ``spark.checkpoint.dir``, so that it
survives executor loss.
"""

from __future__ import annotations

import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tickpulse.session import briefly_set

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to all executors. Only local mode may fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="tickpulse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_job_folder(spark: SparkSession, folder: str | None = None) -> str:
    """Return the folder for a job's tables and checkpoints: ``folder`` if given, else a new path in shared storage."""
    return folder or f"{get_shared_folder(spark)}/tickpulse-{uuid.uuid4().hex}"


def new_load_name() -> str:
    """Generate a unique load name for a write that is not a retry of an earlier one."""
    return f"run-{uuid.uuid4().hex}"


def checkpoint_to_shared_storage(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, to avoid recomputing results that a lazy plan reads several times."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write rows to a new Parquet table, by default in the shared folder, and read them back.

    This truncates lineage like a checkpoint, but the data is compressed and downstream steps benefit from column
    pruning. Spark cleans up the write's shuffle files once it completes.
    """
    spark = rows.sparkSession
    path = resolve_job_folder(spark, folder)
    with briefly_set(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class _PickleByValue:
    """Serialize with cloudpickle, since broadcasts use plain pickle, which stores this package's classes by reference."""

    def __init__(self, value: Any) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def shared(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value of bounded size to the executors, where each Python worker deserializes it once."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lineage is kept, so lost cache blocks are recomputed."""
    # By default a cached result keeps every shuffle partition, so a small batch would produce many small files.
    with briefly_set(
        rows.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that one step's straggler tasks do not leave the cluster idle.

    Returns their results in order. Waits for all steps to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
