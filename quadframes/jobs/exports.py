"""Jobs that export the store, its update calls and its transactions to other systems.

Scripts of any size are written to the ``scripts`` table. To reassemble a script, concatenate its
``text`` values in ``part`` order. If ``files`` is set, each is also written as one ``.ru`` file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadframes.jobs.inputs import ALL_TRIPLES_VARIABLES, read_default_graph
from quadframes.operators import calls, dictionary, exports, scripts, transactions
from quadframes.operators.requests import render_request_queries, select_triple_requests
from quadframes.operators.statements import (
    is_valid_statement,
    skolemize_graphs,
    statements,
    serialization_error,
)
from quadframes.plans.lineage import TempTableScope, materialize
from quadframes.plans.pruning import split_by_hashes
from quadframes.plans.skew import merge_parts, join_aggregate
from quadframes.sources.nquads import format_nquads_line
from quadframes.sources.tables import Tables, read_table
from quadframes.sources.text_files import write_csv, write_lines, write_parted_documents
from quadframes.sources.versions import DraftVersion, publish, publish_table


def _save_lines(
    rendered_df: DataFrame,
    columns: Sequence[str],
    output: str | None,
    compressed: bool = False,
) -> DataFrame:
    """Publish statements to ``lines`` and ``text``, routing null-line rows to ``invalid``."""
    destination = F.when(F.col("line").isNull(), "invalid").otherwise("lines")
    with publish(rendered_df.sparkSession, output) as draft:
        invalid_columns = rendered_df.drop("line").columns
        codec = "zstd" if compressed else None
        lines_df, _ = draft.split(
            rendered_df, destination, codec, lines=columns, invalid=invalid_columns
        )
        write_lines(lines_df, draft.add_folder("text"), compressed=compressed)
        return lines_df


def _save_scripts(
    draft: DraftVersion, parts_df: DataFrame, file_stem: Column, files: bool
) -> DataFrame:
    saved_df = draft.write("scripts", parts_df)
    if files:
        write_parted_documents(
            saved_df, F.concat(file_stem, F.lit(".ru")), draft.add_folder("files")
        )
    return saved_df


def select_to_csv(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Export the default graph as one SPARQL CSV document, split into a directory of part files."""
    lines_df = materialize(
        exports.results_to_csv(read_default_graph(spark, tables), ALL_TRIPLES_VARIABLES)
    )
    header = exports.csv_header(ALL_TRIPLES_VARIABLES)
    with publish(spark, output) as draft:
        write_csv(lines_df, header, draft.add_folder("csv"))
    header_df = spark.range(1, numPartitions=1).select(F.lit(True), F.lit(header))
    return header_df.union(lines_df.select(F.lit(False), "line")).toDF(
        "is_header", "line"
    )


def select_to_json(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Export the default graph as JSON Lines, one SPARQL JSON binding object per statement."""
    json_df = exports.results_to_json(
        read_default_graph(spark, tables), ALL_TRIPLES_VARIABLES
    )
    with publish(spark, output) as draft:
        output_dir = draft.add_folder("bindings")
        write_lines(json_df.withColumnRenamed("json", "line"), output_dir)
    return spark.read.text(output_dir, lineSep="\n").toDF("json")


def export_statement_lines(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Export the store as text, one ``subject predicate object .`` line per statement."""
    rendered_df = scripts.quads_to_lines(statements(read_table(spark, tables, "quads")))
    return _save_lines(rendered_df, ["g", "line"], output)


def export_nquads(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    compressed: bool = False,
) -> DataFrame:
    """Export the store, including graph names, as N-Quads for bulk loading into other stores.

    If ``compressed`` is set, the files are gzipped. ``import_nquads`` can read them directly.
    """
    statements_df = statements(read_table(spark, tables, "quads"))
    validated_df = statements_df.withColumn("reason", serialization_error())
    rendered_df = validated_df.withColumn(
        "line", F.when(F.col("reason").isNull(), format_nquads_line())
    )
    return _save_lines(rendered_df, ["line"], output, compressed)


def encode_store(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    loads: Sequence[str] = ("quads", "graph_dumps"),
) -> DataFrame:
    """Dictionary-encode statements, writing integer IDs to ``encoded`` and terms to ``dictionary``.

    The tables in ``loads`` are appended to the existing output in order, and assigned IDs never
    change. Return the statements decoded from the ``encoded`` table.
    """
    with publish(
        spark, output, carry_over=True
    ) as draft, TempTableScope() as temp_tables:
        for table_name in loads:
            quads_df, is_initial_load = (
                read_table(spark, tables, table_name),
                "dictionary" not in draft.tables,
            )
            dictionary_df = None if is_initial_load else draft.read("dictionary")
            draft.append(
                "dictionary", dictionary.build_new_entries(quads_df, dictionary_df)
            )
            encoded_df = dictionary.encode(quads_df, draft.read("dictionary"))
            if not is_initial_load:
                encoded_df = temp_tables.save(encoded_df)
                existing_df, _ = split_by_hashes(
                    draft.read("encoded"), encoded_df, dictionary.IDS
                )
                encoded_df = join_aggregate(
                    encoded_df, existing_df, dictionary.IDS, "anti"
                )
            draft.append("encoded", encoded_df)
    return dictionary.decode(draft.read("encoded"), draft.read("dictionary"))


def export_request_queries(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Render each request as a SPARQL query, or null if it cannot be rendered safely."""
    requests_df = read_table(spark, tables, "requests")
    select_df, ask_df = (
        render_request_queries(select_triple_requests(requests_df, form), form)
        for form in ("select", "ask")
    )
    return publish_table(
        output, "queries", select_df.union(ask_df).select("request_id", "query")
    )


def export_clear_scripts(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Render each valid clear call as a SPARQL CLEAR request."""
    clear_calls_df = read_table(spark, tables, "update_calls").filter(
        F.col("op") == "clear"
    )
    with publish(spark, output) as draft:
        failed_df = draft.write("failed_calls", calls.failed_calls(clear_calls_df))
        valid_df = clear_calls_df.join(failed_df, "call_id", "anti")
        return draft.write("scripts", scripts.clears_to_updates(valid_df))


def export_update_scripts(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    files: bool = False,
) -> DataFrame:
    """Render each add or remove call as an INSERT DATA or DELETE DATA script for an endpoint."""
    calls_df = read_table(spark, tables, "update_calls").filter(
        F.col("op").isin("add", "remove")
    )
    statements_df = read_table(spark, tables, "call_statements")
    with publish(spark, output) as draft:
        failed_df = draft.write(
            "failed_calls", calls.failed_calls(calls_df, statements_df, for_export=True)
        )
        parts_df = scripts.calls_to_updates(
            calls_df.join(failed_df, "call_id", "anti"), statements_df
        )
        saved_df = _save_scripts(
            draft, parts_df, F.col("call_id").cast("string"), files
        )
        return merge_parts(saved_df, ["call_id"], "script")


def export_transaction_scripts(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    files: bool = False,
) -> DataFrame:
    """Render each committed transaction as one update request; file names sort in commit order."""
    log_df = read_table(spark, tables, "txn_log")
    with publish(spark, output) as draft:
        failed_df = draft.write(
            "failed_transactions", scripts.find_unexportable_transactions(log_df)
        )
        exportable_df = transactions.get_committed_transactions(log_df).join(
            failed_df, "txn", "anti"
        )
        parts_df = scripts.changes_to_updates(log_df, exportable_df)
        saved_df = _save_scripts(
            draft, parts_df, F.format_string("%019d", "commit_seq"), files
        )
        return merge_parts(saved_df, ["txn", "commit_seq"], "script")


def export_patch_scripts(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    max_statements: int = scripts.MAX_STATEMENTS_PER_SCRIPT,
    files: bool = False,
) -> DataFrame:
    """Render the transaction log's net changes as scripts that a mirror can apply in any order.

    The mirror's initial state is ``quads``. Changes that reference a blank node already in the
    mirror, or that cannot be serialized, are written to ``left_out`` with a reason.
    """
    with publish(spark, output) as draft, TempTableScope() as temp_tables:
        net_changes_df = temp_tables.save(
            transactions.get_net_changes(read_table(spark, tables, "txn_log"))
        )
        mirror_df = read_table(spark, tables, "quads")
        exportable_df, rejected_df = scripts.split_for_mirror(
            skolemize_graphs(net_changes_df), mirror_df
        )
        draft.write("left_out", rejected_df)
        exportable_df = temp_tables.save(exportable_df)

        def build_scripts(op: str) -> DataFrame:
            changes_df = exportable_df.filter(F.col("op") == op)
            return scripts.quads_to_updates(
                changes_df, op, most=max_statements
            ).withColumn("op", F.lit(op))

        parts_df = build_scripts("add").union(build_scripts("remove"))
        saved_df = _save_scripts(
            draft, parts_df, F.concat_ws("-", "op", "script_id"), files
        )
        return merge_parts(saved_df, ["op", "script_id"], "script")


def export_store_scripts(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    max_statements: int = scripts.MAX_STATEMENTS_PER_SCRIPT,
    files: bool = False,
) -> DataFrame:
    """Split the store into independently loadable INSERT DATA scripts and return their contents."""
    with publish(spark, output) as draft, TempTableScope() as temp_tables:
        statements_df = statements(read_table(spark, tables, "quads"))
        validated_df = temp_tables.save(
            statements_df.withColumn("sound", is_valid_statement())
        )
        draft.write("invalid", validated_df.filter(~F.col("sound")).drop("sound"))
        contents_df = draft.write(
            "contents",
            scripts.assign_scripts(validated_df.filter("sound"), max_statements),
        )
        parts_df = scripts.render_scripts(contents_df)
        _save_scripts(draft, parts_df, F.col("script_id").cast("string"), files)
        return contents_df
