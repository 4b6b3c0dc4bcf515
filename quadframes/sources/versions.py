"""Publish a job's output tables atomically as a single version.

    <root>/<table>/<version>-<attempt>/part-...    immutable Parquet or text files
    <root>/_versions/<version>.json                manifest listing the version's directories

Writing the manifest commits the version. A run that fails before then leaves only unreferenced
directories, so it is safe to retry. Table data is never overwritten, moved or deleted, so the
protocol also works on object stores. Assumes a single writer per root.
"""

from __future__ import annotations

import copy
import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadframes.plans.lineage import create_temp_dir
from quadframes.sources.storage import StoragePath

# Compaction threshold: this many directories of one generation are merged into one of the next.
FOLDERS_PER_GENERATION = 8

Combine = Callable[[DataFrame], DataFrame]
FolderPredicate = Callable[[dict[str, Any]], bool]


def _manifest_path(spark: SparkSession, root: str, number: int) -> StoragePath:
    return StoragePath(spark, f"{root}/_versions/{number:010d}.json")


@dataclass
class Version:
    """A snapshot of an output location: its tables and job metadata (``notes``)."""

    spark: SparkSession
    root: str
    number: int
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def folders(self, name: str, predicate: FolderPredicate | None = None) -> list[str]:
        """List a table's directories, oldest first, filtering manifest entries by ``predicate``."""
        if name not in self.tables:
            raise LookupError(
                f"version {self.number} of {self.root} has no table {name}"
            )
        entries = filter(predicate, self.tables[name]["folders"])
        return [f"{self.root}/{entry['path']}" for entry in entries]

    def read(self, name: str, predicate: FolderPredicate | None = None) -> DataFrame:
        """Read a Parquet table at this version, optionally pruning directories by ``predicate``."""
        paths = self.folders(name, predicate)
        schema = StructType.fromJson(self.tables[name]["schema"])
        return self.spark.read.schema(schema).parquet(*paths)


class DraftVersion(Version):
    """An uncommitted version that is not yet visible to readers."""

    def add_folder(self, name: str) -> str:
        """Register a new table directory and return its path, to be written in any format."""
        return self._register(name, self.fresh_path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table's contents with ``df`` and return the written rows."""
        self.tables.pop(name, None)
        return self._add_rows(name, df)

    def split(
        self,
        df: DataFrame,
        target_table: Column,
        compression: str | None = None,
        **columns_by_table: Sequence[str],
    ) -> list[DataFrame]:
        """Write multiple tables in one pass, routing each row by ``target_table``.

        Keyword arguments map table names to their columns. Tables are returned in that order.
        """
        path = self.fresh_path("+".join(columns_by_table))
        table_col = F.col("_table")
        tables_by_column = {
            column: [
                name for name, columns in columns_by_table.items() if column in columns
            ]
            for column in df.columns
        }
        projections = [
            F.when(table_col.isin(table_names), F.col(column)).alias(column)
            for column, table_names in tables_by_column.items()
            if table_names
        ]
        routed_df = df.withColumn("_table", target_table).select(
            table_col.alias("table"), *projections
        )
        routed_df.write.partitionBy("table").parquet(
            f"{self.root}/{path}", compression=compression
        )
        for name, columns in columns_by_table.items():
            self.tables[name] = {
                "folders": [],
                "schema": df.select(*columns).schema.jsonValue(),
            }
            StoragePath(
                self.spark, self._register(name, f"{path}/table={name}")
            ).make_folder()
        return [self.read(name) for name in columns_by_table]

    def append(
        self, name: str, df: DataFrame, combine: Combine | None = None
    ) -> DataFrame:
        """Append ``df`` to a table and return the written rows.

        Small directories are compacted by generation, so each row is rewritten only a logarithmic
        number of times. ``combine`` is applied during compaction and may reduce the rows.
        """
        appended_df = self._add_rows(name, df)
        entries = self.tables[name]["folders"]
        while len(entries) >= FOLDERS_PER_GENERATION:
            generation = entries[-1]["generation"]
            if entries[-FOLDERS_PER_GENERATION]["generation"] != generation:
                break
            paths = self.folders(name)[-FOLDERS_PER_GENERATION:]
            compaction_df = self.spark.read.schema(df.schema).parquet(*paths)
            del entries[-FOLDERS_PER_GENERATION:]
            self._add_rows(
                name,
                combine(compaction_df) if combine else compaction_df,
                generation + 1,
            )
        return appended_df

    def fresh_path(self, name: str) -> str:
        """Generate a unique directory path for a table, relative to the root."""
        return f"{name}/{self.number:010d}-{uuid.uuid4().hex[:12]}"

    def _register(self, name: str, path: str, generation: int = 0) -> str:
        table_metadata = self.tables.setdefault(name, {"folders": []})
        table_metadata["folders"].append({"path": path, "generation": generation})
        return f"{self.root}/{path}"

    def _add_rows(self, name: str, df: DataFrame, generation: int = 0) -> DataFrame:
        path = self._register(name, self.fresh_path(name), generation)
        df.write.parquet(path)
        self.tables[name]["schema"] = df.schema.jsonValue()
        return self.spark.read.schema(df.schema).parquet(path)


def open_version(spark: SparkSession, root: str, number: int) -> Version:
    """Load a published version by its 1-based number."""
    manifest = json.loads(_manifest_path(spark, root, number).read_text())
    return Version(spark, str(root), number, manifest["tables"], manifest["notes"])


def latest_version(spark: SparkSession, root: str) -> Version | None:
    """Return the latest version, if any. Contiguous numbering avoids a directory listing."""

    def is_missing(number: int) -> bool:
        return not _manifest_path(spark, root, number).exists()

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    if upper_bound == 1:
        return None
    first_missing = bisect_left(
        range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
    )
    return open_version(spark, root, first_missing - 1)


def resolve_output_root(spark: SparkSession, root: str | None) -> str:
    """Return ``root``, defaulting to a new location in the shared checkpoint directory."""
    return str(create_temp_dir(spark, "output") if root is None else root)


@contextmanager
def publish(
    spark: SparkSession, root: str | None, carry_over: bool = False
) -> Iterator[DraftVersion]:
    """Yield a draft of the next version of ``root`` and commit it if the block succeeds.

    ``root=None`` uses a new location in the shared checkpoint directory. With ``carry_over``, the
    draft inherits the previous version's tables and metadata, as streaming jobs require.
    """
    root = resolve_output_root(spark, root)
    previous = latest_version(spark, root)
    draft = DraftVersion(spark, root, previous.number + 1 if previous else 1)
    if previous and carry_over:
        draft.tables, draft.notes = copy.deepcopy((previous.tables, previous.notes))
    yield draft
    manifest_json = json.dumps({"tables": draft.tables, "notes": draft.notes}, indent=1)
    _manifest_path(spark, root, draft.number).create_text(manifest_json)


def publish_table(root: str | None, name: str, df: DataFrame) -> DataFrame:
    """Publish a single-table version and return the written rows."""
    with publish(df.sparkSession, root) as draft:
        return draft.write(name, df)
