"""Jobs that publish a new version of the store from update calls, dumps or patterns."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadframes.functions.literals import boolean
from quadframes.jobs import names
from quadframes.operators import calls, updates
from quadframes.operators.isomorphism import compare_graphs
from quadframes.operators.joins import join_patterns
from quadframes.operators.patterns import construct, match, match_links
from quadframes.operators.solutions import filter_values
from quadframes.operators.statements import (
    STATEMENT_COLUMNS,
    is_valid_statement,
    skolemize_graphs,
)
from quadframes.plans.lineage import TempTableScope
from quadframes.session import apply_runtime_defaults
from quadframes.sources.nquads import parse_nquads
from quadframes.sources.store import (
    QUADS_LAYOUT,
    publish_update,
    read_store,
    update_store,
)
from quadframes.sources.tables import Tables, read_table, table_location
from quadframes.sources.versions import DraftVersion, publish, publish_table


class _UpdateBatch(NamedTuple):
    """The calls that passed validation, and the statements submitted with any call."""

    calls: DataFrame
    handed: DataFrame

    def carried(self) -> DataFrame:
        return calls.calls_to_changes(self.calls, self.handed)


@contextmanager
def _update_context(
    spark: SparkSession, tables: Tables, output: str | None, which: Column
) -> Iterator[tuple[_UpdateBatch, DraftVersion]]:
    """Yield the valid calls matching ``which`` and a draft with failed calls fully quarantined."""
    selected_calls = read_table(spark, tables, "update_calls").filter(which)
    statements = read_table(spark, tables, "call_statements")
    with publish(spark, output) as draft:
        reasons = calls.failed_calls(selected_calls, statements)
        failed = draft.write("failed_calls", selected_calls.join(reasons, "call_id"))
        draft.write("failed_statements", statements.join(failed, "call_id", "semi"))
        yield _UpdateBatch(
            selected_calls.join(failed, "call_id", "anti"), statements
        ), draft


def _import_lines(
    lines: DataFrame, scope: Column | None, output: str | None
) -> DataFrame:
    with publish(lines.sparkSession, output) as draft, TempTableScope() as temp_tables:
        parsed = skolemize_graphs(parse_nquads(lines, scope))
        bad_line = F.when(~is_valid_statement(), F.struct(*lines.columns)).alias("bad")
        flagged = temp_tables.save(
            parsed.select(*STATEMENT_COLUMNS, bad_line), compression="zstd"
        )
        draft.write(
            "bad_lines", flagged.filter("bad IS NOT NULL").select("bad.*").distinct()
        )
        QUADS_LAYOUT.write(draft, flagged.filter("bad IS NULL").drop("bad").distinct())
        return draft.read("quads")


def import_nquads(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    labels_by_file: bool = False,
) -> DataFrame:
    """Publish the N-Quads or N-Triples files in ``nquads`` as a store, quarantining ``bad_lines``.

    By default, blank node labels are shared across files, as in a single dump. For independent
    documents, set ``labels_by_file`` to scope the labels to each file.
    """
    text = apply_runtime_defaults(spark).read.text(table_location(tables, "nquads"))
    lines = text.select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    )
    return _import_lines(lines, F.md5("file") if labels_by_file else None, output)


def import_dump_lines(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Publish ``dump_lines`` as one store, scoping blank nodes to their source document."""
    lines = read_table(spark, tables, "dump_lines")
    return _import_lines(lines, F.col("file_id").cast("string"), output)


def add_statements(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Atomically apply each add call that lists no graphs, using each statement's own graph."""
    condition = (F.col("op") == "add") & ~calls.has_graphs()
    with _update_context(spark, tables, output, condition) as (batch, draft):
        return update_store(
            draft, read_store(spark, tables), updates.adding(batch.carried())
        )


def add_to_graphs(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Copy the statements of each add call that lists graphs into every one of those graphs."""
    condition = (F.col("op") == "add") & calls.has_graphs()
    with _update_context(spark, tables, output, condition) as (batch, draft):
        return update_store(
            draft, read_store(spark, tables), updates.adding(batch.carried())
        )


def remove_statements(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Delete the statements of each remove call, from their own graph or from the listed ones."""
    with _update_context(spark, tables, output, F.col("op") == "remove") as (
        batch,
        draft,
    ):
        update = updates.removing(batch.carried())
        return update_store(draft, read_store(spark, tables), update).drop("is_new")


def clear_graphs(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Apply clear calls to their targets: named graphs, the default graph or the whole store."""
    clears = read_table(spark, tables, "update_calls").filter(F.col("op") == "clear")
    with publish(spark, output) as draft:
        failed = draft.write(
            "failed_calls", clears.join(calls.failed_calls(clears), "call_id")
        )
        update = calls.build_clear_update(clears.join(failed, "call_id", "anti"))
        return update_store(draft, read_store(spark, tables), update).drop("is_new")


def apply_update_calls(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Apply the full backlog of update calls to the store, in call order."""
    condition = F.col("op").isin("add", "remove", "clear")
    with _update_context(spark, tables, output, condition) as (batch, draft):
        all_calls = read_table(spark, tables, "update_calls")
        draft.write(
            "orphan_statements", batch.handed.join(all_calls, "call_id", "anti")
        )
        update = calls.build_backlog_update(*batch)
        return update_store(draft, read_store(spark, tables), update).drop("is_new")


def replace_graphs(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Atomically replace named graphs with the contents of their newer dumps."""
    store = read_store(spark, tables)
    dumps = read_table(spark, tables, "graph_dumps")
    return publish_update(
        output, store, updates.build_replace_graphs_update(store.quads, dumps)
    )


def diff_graph_dumps(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Publish the ``patch`` of adds and removes needed to sync graphs with their dumps."""
    quads = read_table(spark, tables, "quads")
    dumps = read_table(spark, tables, "graph_dumps")
    return publish_table(
        output, "patch", updates.build_replace_graphs_update(quads, dumps).patch
    )


def compare_graphs_modulo_blanks(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compare graphs with their dumps, distinguishing real changes from relabelled blank nodes."""
    return compare_graphs(
        read_table(spark, tables, "quads"), read_table(spark, tables, "graph_dumps")
    )


def insert_where(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    graph: str = names.DERIVED_GRAPH,
) -> DataFrame:
    """Link each work to the employers of its creators, and add those links to a named graph."""
    store = read_store(spark, tables)
    matches = join_patterns(
        match_links(store.quads, "?work", names.CREATOR, "?person"),
        match_links(store.quads, "?person", names.EMPLOYER, "?org"),
    )
    derived = construct(matches, "?work", names.MADE_AT, "?org", graph)
    return publish_update(output, store, updates.adding(derived))


def delete_where(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Delete every resource that is marked inactive, and all links to it."""
    store = read_store(spark, tables)
    flags = match(store.quads, "?resource", names.ACTIVE, "?active", distinct=False)
    inactive = filter_values(flags, ~boolean(F.col("active"))).select("resource")
    return publish_update(
        output, store, updates.build_delete_resources_update(inactive)
    ).drop("is_new")
