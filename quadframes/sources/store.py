"""The published store: deduplicated statements, bucketed by graph scope and hash.

An in-place update rewrites only the affected buckets. In each version, ``quads`` is the full store
and ``added`` contains the statements that were not in the previous version.
"""

import copy
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadframes.operators.statements import STATEMENT_COLUMNS
from quadframes.operators.updates import Update, apply_update
from quadframes.plans.lineage import TempTableScope
from quadframes.session import apply_runtime_defaults
from quadframes.sources.buckets import BucketSpec
from quadframes.sources.storage import StoragePath
from quadframes.sources.tables import Tables, read_table, table_location
from quadframes.sources.versions import DraftVersion, Version, latest_version, publish

QUADS_LAYOUT = BucketSpec(
    "quads",
    STATEMENT_COLUMNS,
    section=lambda: F.when(F.col("g").isNull(), "default").otherwise("named"),
    order=("p", "s"),
)
ADDED = "added"


class Store(NamedTuple):
    """The ``quads`` table and its ``version``. Raw dumps have none and may contain duplicates."""

    quads: DataFrame
    version: Version | None = None

    @property
    def is_set(self) -> bool:
        """Whether the statements are known to be deduplicated."""
        return self.version is not None

    def near_default_graph(self) -> DataFrame:
        """Return a superset of the default graph, pruning named-graph buckets where possible."""
        if self.version is None:
            return self.quads
        return self.version.read(
            "quads", lambda entry: entry["bucket"].startswith("default")
        )


def read_store(spark: SparkSession, tables: Tables) -> Store:
    """Read the ``quads`` table from a raw dump or a published store."""
    version = latest_version(
        apply_runtime_defaults(spark), table_location(tables, "quads")
    )
    if version and "buckets" in version.tables.get("quads", ()):
        return Store(version.read("quads"), version)
    return Store(read_table(spark, tables, "quads"))


def update_store(draft: DraftVersion, store: Store, update: Update) -> DataFrame:
    """Write the updated store and return it with inserted statements flagged by ``is_new``."""

    def apply_and_flag_added(quads: DataFrame, update: Update) -> DataFrame:
        return apply_update(quads, update, store.is_set).withColumnRenamed(
            "is_new", ADDED
        )

    version = store.version
    if version is None:
        QUADS_LAYOUT.write(draft, apply_and_flag_added(store.quads, update), ADDED)
    else:
        with TempTableScope() as temp_tables:
            if update.patch is not None:
                update = update._replace(patch=temp_tables.save(update.patch))
            if (
                len({str(StoragePath(draft.spark, v.root)) for v in (version, draft)})
                == 1
            ):
                buckets = QUADS_LAYOUT.touched(version, *update.concerned(store.quads))
            else:
                buckets = QUADS_LAYOUT.filled(version)
            updated_df = apply_and_flag_added(
                QUADS_LAYOUT.read(version, buckets), update
            )
            draft.tables["quads"] = copy.deepcopy(version.tables["quads"])
            QUADS_LAYOUT.replace(draft, buckets, updated_df, ADDED)
    return QUADS_LAYOUT.flagged(draft, ADDED).withColumnRenamed(ADDED, "is_new")


def publish_update(output: str | None, store: Store, update: Update) -> DataFrame:
    """Run ``update_store`` and publish the result as a new version."""
    with publish(store.quads.sparkSession, output) as draft:
        return update_store(draft, store, update)


def publish_store(output: str | None, quads: DataFrame) -> DataFrame:
    """Publish already deduplicated statements as a store and return the written rows."""
    with publish(quads.sparkSession, output) as draft:
        QUADS_LAYOUT.write(draft, quads)
        return draft.read("quads")
