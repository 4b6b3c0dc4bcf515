"""Incrementally updated Parquet tables, bucketed by a hash of the key.

Updates are copy-on-write: a new version rewrites only the affected buckets and references the
existing directories for the rest, so readers never need to merge.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadframes.plans.lineage import TempTableScope
from quadframes.plans.pruning import split_by_hashes, split_by_keys
from quadframes.sources.storage import StoragePath
from quadframes.sources.versions import DraftVersion, Version

BUCKET_BYTES_SETTING = "spark.quadframes.bucketBytes"
DEFAULT_BUCKET_BYTES = 256 * 2**20


def _bucket_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES)))


def _initial_bucket_count(df: DataFrame) -> int:
    """Choose a bucket count based on the estimated input size.

    The bucket count divides the shuffle partition count, and both use the same hash function. Rows
    just grouped by the key are therefore written without a shuffle, each partition to one bucket.
    """
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    input_sizes = {
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    }
    min_buckets = min(
        sum(input_sizes) // _bucket_bytes(df.sparkSession) + 1, num_partitions
    )
    return next(
        count
        for count in range(min_buckets, num_partitions + 1)
        if num_partitions % count == 0
    )


class BucketSpec(NamedTuple):
    """Bucket layout for a ``table`` whose rows are unique on ``keys``.

    ``section`` assigns rows to a few fixed partitions, each with its own directories. ``spread``
    gives an expression to hash instead of the full key, to co-locate rows that are read together.
    Files are sorted by ``order`` so that scans can skip most pages.
    """

    table: str
    keys: Sequence[str]
    section: Callable[[], Column] = lambda: F.lit("all")
    spread: Callable[[], Column] | None = None
    order: Sequence[str] = ()

    def write(
        self, draft: DraftVersion, df: DataFrame, subset_col: str | None = None
    ) -> None:
        """Overwrite the entire table with ``df``. See ``replace`` for ``subset_col``."""
        self._write_all(draft, df, _initial_bucket_count(df), subset_col)

    def touched(self, version: Version, *changes: DataFrame) -> set[str]:
        """Return the buckets affected by ``changes``. The result is bounded by the bucket count."""
        bucket_dfs = (df.select(self._bucket(version)) for df in changes)
        return {
            bucket
            for (bucket,) in reduce(DataFrame.union, bucket_dfs).distinct().collect()
        }

    def filled(self, version: Version) -> set[str]:
        """Return the non-empty buckets."""
        return {folder["bucket"] for folder in version.tables[self.table]["folders"]}

    def read(self, version: Version, buckets: set[str]) -> DataFrame:
        """Read the rows in the given buckets."""
        return version.read(self.table, lambda folder: folder["bucket"] in buckets)

    def get(self, version: Version, lookup: DataFrame) -> DataFrame:
        """Return the stored rows whose keys appear in ``lookup``."""
        candidates = self.read(version, self.touched(version, lookup))
        return split_by_keys(candidates, lookup, self.keys)[0]

    def replace(
        self,
        draft: DraftVersion,
        buckets: set[str],
        df: DataFrame,
        subset_col: str | None = None,
    ) -> None:
        """Overwrite ``buckets`` with ``df``, doubling the bucket count if they grow too large.

        ``subset_col`` names a boolean column that is not stored. Directories holding the rows where
        it is true are also registered as a separate table named after the column.
        """
        bytes_written = self._write_some(draft, buckets, df, subset_col)
        if bytes_written > 2 * max(len(buckets), 1) * _bucket_bytes(draft.spark):
            num_buckets = 2 * draft.tables[self.table]["buckets"]
            full_table = (
                self.flagged(draft, subset_col)
                if subset_col
                else draft.read(self.table)
            )
            self._write_all(draft, full_table, num_buckets, subset_col)

    def flagged(self, version: Version, subset_col: str) -> DataFrame:
        """Read the entire table and restore the boolean column ``subset_col``."""
        subset_paths = {
            folder["path"] for folder in version.tables[subset_col]["folders"]
        }
        non_members = version.read(
            self.table, lambda folder: folder["path"] not in subset_paths
        )
        members = version.read(subset_col).withColumn(subset_col, F.lit(True))
        return non_members.withColumn(subset_col, F.lit(False)).union(members)

    def merge(
        self,
        draft: DraftVersion,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Apply ``merge_fn(existing, changes)`` to potentially affected rows and write the result.

        ``merge_fn`` must return unmatched existing rows unchanged. The first merge creates the table.
        """
        with TempTableScope() as temp_tables:
            changes = temp_tables.save(changes)
            if self.table not in draft.tables:
                self.write(draft, merge_fn(changes.limit(0), changes))
                return
            buckets = self.touched(draft, changes)
            candidates, unaffected = split_by_hashes(
                self.read(draft, buckets), changes, self.keys
            )
            self.replace(
                draft, buckets, unaffected.unionByName(merge_fn(candidates, changes))
            )

    def put(self, draft: DraftVersion, df: DataFrame) -> None:
        """Upsert rows by key."""

        def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
            combined = existing.withColumn("_age", F.lit(1)).unionByName(
                updates.withColumn("_age", F.lit(0))
            )
            latest = F.min_by(F.struct(*updates.columns), "_age").alias("_row")
            return combined.groupBy(*self.keys).agg(latest).select("_row.*")

        self.merge(draft, df, upsert)

    def _bucket(self, version: Version) -> Column:
        key_hash = F.hash(self.spread()) if self.spread else F.hash(*self.keys)
        bucket_id = F.pmod(key_hash, F.lit(version.tables[self.table]["buckets"]))
        return F.concat_ws("-", self.section(), bucket_id)

    def _write_all(
        self,
        draft: DraftVersion,
        df: DataFrame,
        num_buckets: int,
        subset_col: str | None,
    ) -> None:
        draft.tables[self.table] = {"folders": [], "buckets": num_buckets}
        if self.spread:
            # Unlike the full key, this value may be skewed; rebalancing splits it across tasks.
            repartitioned = (
                df.withColumn("_by", self.spread()).hint("rebalance", "_by").drop("_by")
            )
        else:
            repartitioned = df.repartition(*self.keys)
        self._write_some(
            draft, set(), repartitioned if num_buckets > 1 else df, subset_col
        )

    def _write_some(
        self,
        draft: DraftVersion,
        buckets: set[str],
        df: DataFrame,
        subset_col: str | None,
    ) -> int:
        """Overwrite the given buckets with ``df`` and return the number of bytes written."""
        path = draft.fresh_path(self.table)
        stored = df.drop(subset_col) if subset_col else df
        subset_suffix = F.when(F.col(subset_col), "in") if subset_col else F.lit(None)
        partition_value = F.concat_ws(".", self._bucket(draft), subset_suffix)
        bucketed = df.select(*stored.columns, partition_value.alias("at"))
        target = StoragePath(draft.spark, f"{draft.root}/{path}")
        bucketed.sortWithinPartitions("at", *self.order).write.partitionBy(
            "at"
        ).parquet(str(target))
        new_folders = [
            {
                "path": f"{path}/{name}",
                "bucket": name.removeprefix("at=").removesuffix(".in"),
            }
            for name in target.names()
            if name.startswith("at=")
        ]
        metadata = draft.tables[self.table]
        metadata["schema"] = stored.schema.jsonValue()
        metadata["folders"] = [
            folder for folder in metadata["folders"] if folder["bucket"] not in buckets
        ] + new_folders
        if subset_col:
            subset_folders = [
                folder for folder in new_folders if folder["path"].endswith(".in")
            ]
            draft.tables[subset_col] = {
                "schema": metadata["schema"],
                "folders": subset_folders,
            }
        return target.size()
