"""Lineage truncation using the cluster's shared checkpoint directory.

Iterative jobs write each step to Parquet. Losing an executor then recomputes one step rather than
the full lineage, and Spark plans the next step from actual sizes instead of compounded estimates.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quadframes.sources.storage import UniqueDirectory

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a single-machine session may go without the setting, and gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="quadframes-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_temp_dir(spark: SparkSession, label: str) -> UniqueDirectory:
    """Return a unique path under the checkpoint directory."""
    return UniqueDirectory(spark, get_checkpoint_dir(spark), f"quadframes-{label}")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write rows to the checkpoint directory and retain them until the application exits.

    This also gives Spark accurate size statistics, so it can plan a broadcast join up front
    instead of discovering that a table is small only after shuffling the other side of the join.
    """
    with TempTableScope() as temp_tables:
        return temp_tables.keep(temp_tables.save(rows))


def materialize_preserving_partitions(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but preserve the partitioning and the row order within partitions."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class TempTableScope:
    """Context manager that tracks a computation's intermediate tables and deletes them on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, UniqueDirectory] = {}

    def __enter__(self) -> TempTableScope:
        return self

    def __exit__(self, *_: object) -> None:
        for temp_dir in self._folders.values():
            temp_dir.remove()

    def save(self, rows: DataFrame, compression: str | None = None) -> DataFrame:
        """Write rows to a temporary Parquet table and return a DataFrame that reads it."""
        temp_dir = create_temp_dir(rows.sparkSession, "step")
        rows.write.parquet(str(temp_dir), compression=compression)
        table = rows.sparkSession.read.schema(rows.schema).parquet(str(temp_dir))
        self._folders[table] = temp_dir
        return table

    def save_measured(self, rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Like ``save``, but also return an aggregate metric observed during the write."""
        observation = Observation()
        table = self.save(rows.observe(observation, metric.alias("value")))
        return table, observation.get["value"]

    def save_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Like ``save``, but also return the row count."""
        return self.save_measured(rows, F.count(F.lit(1)))

    def advance(
        self, previous: DataFrame, rows: DataFrame, metric: Column
    ) -> tuple[DataFrame, Any]:
        """Like ``save_measured``, but delete the ``previous`` saved table afterwards."""
        result = self.save_measured(rows, metric)
        self._folders.pop(previous).remove()
        return result

    def keep(self, table: DataFrame) -> DataFrame:
        """Retain a saved table until the application exits, for results that still read from it."""
        self._folders.pop(table).remove_at_exit()
        return table
