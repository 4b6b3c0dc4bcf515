"""Serialize results as SPARQL CSV or JSON. Only projections are used, so streaming is supported."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadframes.functions.formats import (
    CSV_LINE_END,
    csv_cell,
    format_csv_line,
    to_json_binding,
    format_json,
)
from quadframes.functions.variables import as_term
from quadframes.operators.replies import result_rows
from quadframes.sources.result_xml import get_bound_terms


def csv_header(names: Sequence[str]) -> str:
    """Return the CSV header for the given variables, without a line terminator."""
    return ",".join(names)


def results_to_csv(solutions: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace the named variables with a CSV ``line`` column, which ``write_csv`` can write."""
    line = format_csv_line([as_term(solutions, name) for name in names])
    other_cols = [name for name in solutions.columns if name not in names]
    return solutions.select(*other_cols, line.alias("line"))


def results_to_json(solutions: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace the named variables with ``json``, an object with one key per bound variable."""
    values = F.array(*(as_term(solutions, name) for name in names))
    other_cols = [name for name in solutions.columns if name not in names]
    binding = to_json_binding(F.lit(list(names)), values)
    return solutions.select(*other_cols, format_json(binding).alias("json"))


def csv_documents(replies: DataFrame) -> DataFrame:
    """Serialize each reply as a CSV document, including the header even if there are no results."""
    lines = F.transform(
        result_rows(), lambda row: F.array_join(F.transform(row, csv_cell), ",")
    )
    document = F.concat_ws(
        CSV_LINE_END, F.array_join("variables", ","), lines, F.lit("")
    )
    return replies.select("doc_id", document.alias("csv"))


def _result_to_binding(result: Column) -> Column:
    names = F.array_distinct("variables")
    return to_json_binding(names, get_bound_terms(result, names))


def json_bindings(replies: DataFrame) -> DataFrame:
    """Return one row per result, with its ``binding`` as a map ready for JSON serialization."""
    rows = replies.select(
        "doc_id", "variables", F.posexplode("results").alias("row_no", "result")
    )
    return rows.select(
        "doc_id", "row_no", _result_to_binding(F.col("result")).alias("binding")
    )


def json_documents(replies: DataFrame) -> DataFrame:
    """Serialize each reply as a complete document in the SPARQL Query Results JSON Format."""
    document = F.struct(
        F.struct(F.col("variables").alias("vars")).alias("head"),
        F.struct(F.transform("results", _result_to_binding).alias("bindings")).alias(
            "results"
        ),
    )
    return replies.select("doc_id", format_json(document).alias("json"))
