"""Set operations on the quad store. Each returns a new DataFrame of deduplicated statements.

The store and the changes are unioned and grouped by all statement columns. This single shuffle also
deduplicates rows, benefits from map-side aggregation, and is not skewed by a hot subject or graph.

A store that is already deduplicated (``is_set``) does not need a full shuffle for a small update:
only the rows that the changes may affect are grouped, and the rest pass through unchanged.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadframes.functions.iris import graph_iri
from quadframes.functions.terms import BLANK_PREFIX, null_text
from quadframes.operators.statements import STATEMENT_COLUMNS, statements
from quadframes.plans.lineage import materialize
from quadframes.plans.pruning import split_by_hashes, split_by_keys
from quadframes.plans.skew import join_aggregate


class Update(NamedTuple):
    """A store update that deletes selected rows and then applies a patch.

    ``patch`` holds statements with an ``op`` of add or remove, never both for the same statement.
    ``split`` splits any subset of the store into rows to delete and rows to retain.
    """

    patch: DataFrame | None = None
    split: Callable[[DataFrame], tuple[DataFrame, DataFrame]] | None = None

    def concerned(self, quads: DataFrame) -> list[DataFrame]:
        """Return DataFrames covering every statement that the update may add or remove."""
        deleted = [self.split(quads)[0]] if self.split else []
        return deleted if self.patch is None else [*deleted, self.patch]


def adding(new: DataFrame) -> Update:
    """Build an update that adds each statement to its own graph."""
    return Update(new.select(*STATEMENT_COLUMNS, F.lit("add").alias("op")))


def removing(old: DataFrame) -> Update:
    """Build an update that removes each statement from its own graph."""
    return Update(old.select(*STATEMENT_COLUMNS, F.lit("remove").alias("op")))


def apply_update(quads: DataFrame, update: Update, is_set: bool = False) -> DataFrame:
    """Return the updated store, with ``is_new`` flagging statements that came only from the patch."""
    retained = (update.split(quads)[1] if update.split else quads).select(
        *STATEMENT_COLUMNS
    )
    if update.patch is None:
        return (retained if is_set else retained.distinct()).withColumn(
            "is_new", F.lit(False)
        )
    if is_set:
        candidates, unaffected = split_by_hashes(
            retained, update.patch, STATEMENT_COLUMNS
        )
        patched = apply_update(candidates, Update(update.patch))
        return patched.union(unaffected.withColumn("is_new", F.lit(False)))
    added, stored, removed = range(3)
    combined = retained.withColumn("_state", F.lit(stored)).union(
        update.patch.select(
            *STATEMENT_COLUMNS,
            F.when(F.col("op") == "remove", removed).otherwise(added)
        )
    )
    merged = combined.groupBy(*STATEMENT_COLUMNS).agg(F.max("_state").alias("_state"))
    state = F.col("_state")
    return merged.filter(state != removed).select(
        *STATEMENT_COLUMNS, (state == added).alias("is_new")
    )


def flag_table_membership(**tables: DataFrame) -> DataFrame:
    """Return the distinct statements of all tables, with a boolean membership column per table."""
    tagged = [
        table.select(*STATEMENT_COLUMNS, F.lit(2**bit).alias("_tables"))
        for bit, table in enumerate(tables.values())
    ]
    bitmask = F.bit_or("_tables")
    flags = (
        (F.bit_get(bitmask, F.lit(bit)) == 1).alias(name)
        for bit, name in enumerate(tables)
    )
    return reduce(DataFrame.union, tagged).groupBy(*STATEMENT_COLUMNS).agg(*flags)


def copy_to_graphs(quads: DataFrame, graphs: Sequence[str]) -> DataFrame:
    """Copy each statement to every graph in ``graphs``, keeping its own only if none are given."""
    copies = quads.withColumn("g", F.explode(F.lit(list(graphs)))) if graphs else quads
    return copies.withColumn("g", graph_iri(F.col("g")))


def add(quads: DataFrame, new: DataFrame, is_set: bool = False) -> DataFrame:
    """Add statements to the store, with ``is_new`` flagging those not already present."""
    return apply_update(quads, adding(new), is_set)


def add_to_graphs(
    quads: DataFrame, new: DataFrame, graphs: Sequence[str], is_set: bool = False
) -> DataFrame:
    """Add every new statement to each of ``graphs``, regardless of its original graph."""
    return add(quads, copy_to_graphs(new, graphs), is_set)


def remove(
    quads: DataFrame, old: DataFrame, graphs: Sequence[str] = (), is_set: bool = False
) -> DataFrame:
    """Remove statements from their own graph or from ``graphs``. Missing statements are ignored."""
    old = copy_to_graphs(old, graphs) if graphs else old
    return apply_update(quads, removing(old), is_set).drop("is_new")


def clear(quads: DataFrame, *graphs: str | None) -> DataFrame:
    """Clear the given graphs, or all graphs if none are given. ``None`` is the default graph."""
    named_graphs = [graph for graph in graphs if graph is not None]
    if any(graph.startswith(BLANK_PREFIX) for graph in named_graphs):
        raise ValueError("a blank node cannot name a graph to clear")
    should_clear = F.coalesce(F.col("g").isin(named_graphs), F.lit(False)) | F.lit(
        not graphs
    )
    if None in graphs:
        should_clear |= F.col("g").isNull()
    return statements(quads.filter(~should_clear))


def get_latest_changes(
    changes: DataFrame, order_by: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return the latest change per statement, with its ``op``, ``order_by`` and ``keep`` columns."""
    latest = F.max(F.struct(*order_by, "op", *keep)).alias("_last")
    return (
        changes.groupBy(*STATEMENT_COLUMNS)
        .agg(latest)
        .select(*STATEMENT_COLUMNS, "_last.*")
    )


def apply_patch(quads: DataFrame, patch: DataFrame, is_set: bool = False) -> DataFrame:
    """Apply a patch that has at most one add or remove per statement."""
    return apply_update(quads, Update(patch), is_set).drop("is_new")


def build_changes_update(
    changes: DataFrame, order_by: Sequence[str] = ("seq",)
) -> Update:
    """Build an update from ordered adds and removes, keeping the latest change per statement."""
    return Update(get_latest_changes(changes, order_by))


def apply_changes(
    quads: DataFrame,
    changes: DataFrame,
    order_by: Sequence[str] = ("seq",),
    is_set: bool = False,
) -> DataFrame:
    """Apply ordered adds and removes and return the updated store."""
    return apply_update(quads, build_changes_update(changes, order_by), is_set).drop(
        "is_new"
    )


def filter_effective_changes(quads: DataFrame, patch: DataFrame) -> DataFrame:
    """Drop no-ops from a patch, keeping adds of missing statements and removes of existing ones."""
    candidates, _ = split_by_hashes(quads, patch, STATEMENT_COLUMNS)
    membership = flag_table_membership(stored=candidates, patched=patch).filter(
        "patched"
    )
    is_effective = (F.col("op") == "remove") == F.col("stored")
    return (
        join_aggregate(patch, membership, STATEMENT_COLUMNS)
        .filter(is_effective)
        .select(*patch.columns)
    )


def diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compute the patch that turns ``old`` into ``new``."""
    changed = flag_table_membership(old=old, new=new).filter(
        F.col("old") != F.col("new")
    )
    return changed.select(
        *STATEMENT_COLUMNS, F.when(F.col("new"), "add").otherwise("remove").alias("op")
    )


def filter_to_matching_graphs(quads: DataFrame, other: DataFrame) -> DataFrame:
    """Return the quads whose graph also appears in ``other``."""
    return split_by_keys(quads, materialize(other.select("g").distinct()), ["g"])[0]


def build_replace_graphs_update(quads: DataFrame, dumps: DataFrame) -> Update:
    """Build a minimal update that replaces the content of each dumped graph with its dump."""
    return Update(diff(filter_to_matching_graphs(quads, dumps), dumps))


def build_replace_values_update(
    subjects: DataFrame, predicates: Sequence[str], graph: str | None, new: DataFrame
) -> Update:
    """Build an update that deletes matches on subject ``s``, predicate and graph, then adds ``new``."""
    in_scope = F.col("g").eqNullSafe(graph) & F.col("p").isin(list(predicates))

    def split_outdated(quads: DataFrame) -> tuple[DataFrame, DataFrame]:
        outdated, unmatched = split_by_keys(quads.filter(in_scope), subjects, ["s"])
        return outdated, quads.filter(~in_scope).union(unmatched)

    return adding(new)._replace(split=split_outdated)


def replace_values(
    quads: DataFrame,
    subjects: DataFrame,
    predicates: Sequence[str],
    graph: str | None,
    new: DataFrame,
    is_set: bool = False,
) -> DataFrame:
    """Replace the statements for the given subjects and predicates in ``graph`` with ``new``."""
    update = build_replace_values_update(subjects, predicates, graph, new)
    return apply_update(quads, update, is_set).drop("is_new")


def split_by_resource_reference(
    quads: DataFrame, resources: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split quads into those whose subject or object is in single-column ``resources`` and the rest."""
    subject_matches, remaining = split_by_keys(quads, resources.toDF("s"), ["s"])
    object_keys = resources.toDF("o").withColumn("dt", null_text())
    object_matches, unmatched = split_by_keys(remaining, object_keys, ["o", "dt"])
    return subject_matches.union(object_matches), unmatched


def build_delete_resources_update(resources: DataFrame) -> Update:
    """Build an update that deletes quads whose subject or object is in single-column ``resources``."""
    resources_to_delete = materialize(resources.distinct())
    return Update(
        split=lambda quads: split_by_resource_reference(quads, resources_to_delete)
    )
