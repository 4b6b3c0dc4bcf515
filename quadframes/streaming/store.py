"""Incrementally update a store from a streaming transaction log.

Every version exposes the full store as ``quads``, which any job can read. The ``winners`` table
holds the latest change to each modified statement, so a late-arriving older transaction cannot
overwrite a newer one. ``snapshot`` references the first version's directories; a statement reverts
to its snapshot state when all its changes are retracted.
"""

import copy

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadframes.operators.statements import STATEMENT_COLUMNS, statements
from quadframes.operators.transactions import COMMIT_ORDER
from quadframes.operators.updates import (
    Update,
    get_latest_changes,
    flag_table_membership,
)
from quadframes.plans.lineage import TempTableScope
from quadframes.plans.pruning import split_by_keys
from quadframes.plans.skew import join_aggregate
from quadframes.sources.buckets import BucketSpec
from quadframes.sources.store import QUADS_LAYOUT, Store, update_store
from quadframes.sources.versions import DraftVersion
from quadframes.streaming.batches import publish_initial_version
from quadframes.streaming.commits import ReleaseResult, read_active_rows, stream_commits

WINNERS_LAYOUT = BucketSpec("winners", STATEMENT_COLUMNS)
SNAPSHOT = "snapshot"


def initialize_from_snapshot(
    draft: DraftVersion, layout: BucketSpec, snapshot: DataFrame
) -> None:
    """Write the deduplicated initial statements and also register them as ``snapshot``."""
    layout.write(draft, statements(snapshot))
    draft.tables[SNAPSHOT] = copy.deepcopy(draft.tables[layout.table])


def _recompute_latest_changes(
    affected: DataFrame, draft: DraftVersion, layout: BucketSpec
) -> DataFrame:
    """Return the latest active change per affected statement, falling back to the snapshot."""
    snapshot_df = layout._replace(table=SNAPSHOT).get(draft, affected)
    baseline_changes = flag_table_membership(
        affected=affected, stored=snapshot_df
    ).select(
        *STATEMENT_COLUMNS,
        F.when(F.col("stored"), "add").otherwise("remove").alias("op")
    )
    changes, _ = split_by_keys(read_active_rows(draft), affected, STATEMENT_COLUMNS)
    return get_latest_changes(
        changes.unionByName(baseline_changes, allowMissingColumns=True), COMMIT_ORDER
    )


def resolve_patch(
    release: ReleaseResult,
    draft: DraftVersion,
    layout: BucketSpec,
    temp_tables: TempTableScope,
) -> DataFrame:
    """Compute a release's patch for the ``layout`` table and upsert it into ``winners``."""
    patch = temp_tables.save(get_latest_changes(release.changes, COMMIT_ORDER))
    if WINNERS_LAYOUT.table in draft.tables:
        patch = get_latest_changes(
            patch.unionByName(WINNERS_LAYOUT.get(draft, patch)), COMMIT_ORDER
        )
        affected, affected_count = temp_tables.save_counted(
            statements(release.taken_back)
        )
        if affected_count:
            unaffected = join_aggregate(patch, affected, STATEMENT_COLUMNS, "anti")
            patch = unaffected.unionByName(
                _recompute_latest_changes(affected, draft, layout)
            )
        patch = temp_tables.save(patch)
    WINNERS_LAYOUT.put(draft, patch)
    return patch


def stream_log_to_store(
    snapshot: DataFrame, log: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Apply the log to the store in ``output``. The snapshot is read only on the first run."""

    def on_release(release: ReleaseResult, draft: DraftVersion) -> None:
        with TempTableScope() as temp_tables:
            patch = resolve_patch(release, draft, QUADS_LAYOUT, temp_tables)
            update_store(draft, Store(draft.read("quads"), draft), Update(patch))

    publish_initial_version(
        log.sparkSession,
        output,
        lambda draft: initialize_from_snapshot(draft, QUADS_LAYOUT, snapshot),
    )
    return stream_commits(log, output, every, on_release)
