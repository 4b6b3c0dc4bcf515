"""Helpers for building test tables and comparing results."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quadframes.sources.tables import SCHEMAS

START = datetime(2024, 3, 1, tzinfo=UTC)


def timestamp_at_minute(minute):
    return START + timedelta(minutes=minute)


def make_arrow_table(schema, records):
    """Build an Arrow table from tuples, given a DDL schema or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    columns = list(zip(*records, strict=True)) or [[] for _ in arrow_schema]
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.Table.from_arrays(arrays, schema=arrow_schema)


def make_df(schema, records):
    return SparkSession.active().createDataFrame(
        make_arrow_table(schema, list(records))
    )


def write_tables(folder, **tables):
    for name, records in tables.items():
        pq.write_table(
            make_arrow_table(name, records), Path(folder) / f"{name}.parquet"
        )
    return str(folder)


def quad(s, p, o, dt=None, lang=None, g=None):
    return s, p, o, dt, lang, g


def quads(*records):
    return make_df("quads", [quad(*row) for row in records])


def log_row(seq, txn, op, statement=(None,) * 6, n_changes=None, at=None):
    timestamp = timestamp_at_minute(seq if at is None else at)
    return seq, txn, op, *statement, n_changes, timestamp, timestamp


def response(
    doc_id, body, status=200, form="select", endpoint="urn:e:1", query_id=1, at=0
):
    return doc_id, query_id, form, endpoint, timestamp_at_minute(at), 10, status, body


def select_xml(variables, *results):
    """Build a SPARQL XML results document. Each result is a list of (variable, term XML) pairs."""
    head = "".join(f'<variable name="{name}"/>' for name in variables)
    xml_rows = (
        "".join(f'<binding name="{name}">{value}</binding>' for name, value in result)
        for result in results
    )
    body = "".join(f"<result>{row}</result>" for row in xml_rows)
    root = '<sparql xmlns="http://www.w3.org/2005/sparql-results#">'
    return f'<?xml version="1.0"?>\n{root}<head>{head}</head><results>{body}</results></sparql>\n'


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return tuple(map(_normalize_value, value)) if isinstance(value, list) else value


def rows(table):
    """Collect a DataFrame or Arrow table as tuples, converting nested values to tuples too."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(
        zip(
            *(map(_normalize_value, column.to_pylist()) for column in table.columns),
            strict=True,
        )
    )


def collect_multiset(table):
    return Counter(rows(table))


def collect_column(table, expression):
    return [value for (value,) in rows(table.select(expression))]


def connect_duckdb(folder):
    """Open a DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return connection


def assert_matches_sql(result_df, folder, sql):
    expected = connect_duckdb(folder).sql(sql).to_arrow_table()
    assert result_df.columns == expected.column_names

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)]), repr(row)

    actual_rows, expected_rows = (
        sorted(rows(table), key=sort_key) for table in (result_df, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        if actual_row != expected_row:
            approx_values = (
                (
                    pytest.approx(value, rel=1e-9, abs=0, nan_ok=True)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )
            assert actual_row == tuple(approx_values)


def folder_text(folder):
    """Concatenate the contents of a folder's non-hidden files in filename order."""
    files = sorted(
        path for path in local_path(folder).iterdir() if path.name[0] not in "._"
    )
    return b"".join(path.read_bytes() for path in files).decode()


def local_path(location):
    return Path(str(location).removeprefix("file:"))


def get_executed_plan(table):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    table.collect()
    return (
        table._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
