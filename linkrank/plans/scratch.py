"""Scratch tables in the cluster's shared checkpoint directory.

Materializing an intermediate result truncates its lineage and lets it survive executor loss. Unlike an RDD
checkpoint, a Parquet table also gives the optimizer accurate size statistics, supports column pruning,
and can be deleted as soon as an iterative job no longer needs it.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkrank.sources.folders import resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_PROCESS_FOLDER = f"linkrank-{uuid.uuid4().hex}"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkrank-"))
    return sc.getCheckpointDir()


def _delete_path(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in this process's subdirectory of the checkpoint directory."""
    path = f"{_get_checkpoint_dir(spark)}/{_PROCESS_FOLDER}/{prefix}-{uuid.uuid4().hex}"
    if (cleanup := _scope.get()) is not None:
        cleanup.callback(_delete_path, spark, path)
    return path


@contextmanager
def _use_cleanup_scope(cleanup: ExitStack | None) -> Iterator[None]:
    token = _scope.set(cleanup)
    try:
        yield
    finally:
        _scope.reset(token)


@contextmanager
def scratch_scope() -> Iterator[Callable[..., "Stored"]]:
    """Delete the scratch paths created inside the ``with`` block on exit.

    Results must be consumed or saved before the block ends. Yields a variant of ``store`` whose tables
    belong to the parent scope and therefore outlive the block.
    """
    parent_scope = _scope.get()

    def store_in_parent_scope(df: DataFrame, **stats: Column) -> Stored:
        with _use_cleanup_scope(parent_scope):
            return store(df, **stats)

    with ExitStack() as cleanup, _use_cleanup_scope(cleanup):
        yield store_in_parent_scope


@dataclass(frozen=True)
class Stored:
    """A materialized scratch table, with the row count and statistics collected during the write."""

    df: DataFrame
    rows: int
    stats: dict[str, Any]
    _path: str

    def discard(self) -> None:
        """Delete the table. No pending computation may depend on it."""
        _delete_path(self.df.sparkSession, self._path)


def store(df: DataFrame, **stats: Column) -> Stored:
    """Materialize ``df`` as a scratch table. ``stats`` are aggregates evaluated in the same pass."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    observation = Observation()
    metrics = [column.alias(name) for name, column in stats.items()]
    df.observe(observation, F.expr("count(1) AS _rows"), *metrics).write.parquet(path)
    observed_metrics = observation.get
    return Stored(
        spark.read.schema(df.schema).parquet(path),
        observed_metrics.pop("_rows"),
        observed_metrics,
        path,
    )
