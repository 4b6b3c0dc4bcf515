"""Check each job that has reference SQL against it, using inputs with injected edge cases."""

import importlib

import pytest

from quadframes.cli import get_all_jobs
from quadframes.vocabulary import RDF_TYPE, RDFS_DOMAIN, RDFS_SUB_PROPERTY_OF
from tests.support import assert_matches_sql, connect_duckdb

# Tables to inject nulls and duplicates into: (key shared by duplicate rows, nullable columns).
NULLABLE_COLUMNS = {
    "quads": ("s, p, o", "dt lang g"),
    "graph_dumps": ("s, p, o", "dt lang"),
    "entity_records": (
        "record_id",
        "name employer age rating balance joined active handle homepage",
    ),
    "responses": ("doc_id", "elapsed_ms status body"),
    "call_statements": ("call_id, pos", "s o dt lang g"),
    "txn_log": ("seq", "s p dt lang g n_changes"),
    "requests": ("request_id", "a b c c_dt c_lang"),
    "customer": ("c_custkey", "c_name c_nationkey c_acctbal"),
    "orders": ("o_orderkey", "o_custkey o_totalprice o_orderdate"),
}
UNIQUE_KEY_TABLES = ("requests", "customer", "orders")

TYPE_RULES_SQL = f"""VALUES
    ('urn:x:p:homepage', '{RDFS_SUB_PROPERTY_OF}', '{RDF_TYPE}'),
    ('{RDF_TYPE}', '{RDFS_DOMAIN}', 'urn:x:c:Typed')"""


def get_reference_sql(job):
    try:
        return getattr(
            importlib.import_module(f"{job.__module__}_sql"), job.__name__.upper(), None
        )
    except ModuleNotFoundError:
        return None


@pytest.fixture(scope="module")
def rough_tables(data, tmp_path_factory):
    folder = tmp_path_factory.mktemp("rough")
    connection = connect_duckdb(data / "sf0.001")
    queries = {name: f"FROM {name}" for name in ("region", "nation", "update_calls")}
    queries["ontology"] = f"FROM ontology UNION ALL {TYPE_RULES_SQL}"
    for name, (key, nullable_columns) in NULLABLE_COLUMNS.items():
        null_exprs = ", ".join(
            f"if(hash({key}, '{c}') % 40 = 0, NULL, {c}) AS {c}"
            for c in nullable_columns.split()
        )
        duplicates_sql = (
            ""
            if name in UNIQUE_KEY_TABLES
            else f"UNION ALL FROM {name} WHERE hash({key}) % 7 = 0"
        )
        queries[name] = (
            f"SELECT * REPLACE ({null_exprs}) FROM (FROM {name} {duplicates_sql})"
        )
    for name, query in queries.items():
        connection.sql(f"COPY ({query}) TO '{folder}/{name}.parquet'")
    return str(folder)


@pytest.mark.parametrize(
    "job",
    [job for job in get_all_jobs().values() if get_reference_sql(job)],
    ids=lambda job: job.__name__,
)
def test_job_matches_reference_sql(spark, rough_tables, job):
    assert_matches_sql(job(spark, rough_tables), rough_tables, get_reference_sql(job))
