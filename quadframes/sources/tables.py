"""Batch and streaming readers for the jobs' input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from quadframes.session import apply_runtime_defaults
from quadframes.sources.storage import StoragePath
from quadframes.sources.versions import latest_version

# A directory containing <name>.parquet for each table, or a mapping from table name to location.
Tables = str | Mapping[str, str]

_STATEMENT = "s string, p string, o string, dt string, lang string, g string"

SCHEMAS = {
    "quads": _STATEMENT,
    "graph_dumps": _STATEMENT,
    "dump_lines": "file_id bigint, line_no bigint, line string",
    "ontology": "s string, p string, o string",
    "requests": (
        "request_id bigint, form string, a string, b string, c string, c_dt string, c_lang string"
    ),
    "responses": (
        "doc_id bigint, query_id bigint, form string, endpoint string, received_at timestamp, "
        "elapsed_ms int, status int, body string"
    ),
    "update_calls": "call_id bigint, called_at timestamp, op string, graphs array<string>",
    "call_statements": f"call_id bigint, pos int, {_STATEMENT}",
    "txn_log": (
        f"seq bigint, txn string, op string, {_STATEMENT}, n_changes int, ts timestamp, "
        "logged_at timestamp"
    ),
}

# Inputs stored as directories of text files instead of Parquet.
TEXT_TABLES = ("nquads",)

# Maximum input size per micro-batch, which also bounds the size of any hot key in the batch.
BATCH_BYTES_SETTING = "spark.quadframes.batchBytes"
DEFAULT_BATCH_BYTES = 16 * 2**30


def table_location(tables: Tables, name: str) -> str:
    """Return the storage location of a table."""
    if isinstance(tables, Mapping):
        return str(tables[name])
    return f"{tables}/{name}" if name in TEXT_TABLES else f"{tables}/{name}.parquet"


def read_table(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Read a table's latest published version, falling back to a Parquet file or directory."""
    apply_runtime_defaults(spark)
    location = table_location(tables, name)
    version = latest_version(spark, location)
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(*(version.folders(name) if version else [location]))


def stream_table(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Read a table's existing and newly arriving Parquet files as a stream."""
    apply_runtime_defaults(spark)
    location = table_location(tables, name)
    if not StoragePath(spark, location).is_folder():
        # The file source only accepts directories and globs, so match a single file with a glob.
        location = f"{location[:-1]}[{location[-1]}]"
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(location)
