"""Directories of SELECT result files, read one result at a time so no file has to fit in memory.

The read fails if a file is truncated within a result or contains a nested triple. Truncation
between results is not detected here; ``operators.replies`` validates whole documents. Each file is
read by a single task, so parallelism depends on the number of files.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadframes.functions.variables import optional_variable
from quadframes.sources import result_xml
from quadframes.sources.text_files import write_documents

_READ_OPTIONS = {**result_xml.XML_OPTIONS, "rowTag": "result", "mode": "FAILFAST"}

_SMALL_FILE_SETTINGS = {
    # The default open cost of 4 MB produces one task and one output file per 32 input files.
    "spark.sql.files.openCostInBytes": "32k",
    # Looking up each file's block locations costs more than reading it remotely.
    "spark.sql.sources.ignoreDataLocality": "true",
}


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune reads for small files, without overriding values already set on the session."""
    unset_keys = [
        key for key in _SMALL_FILE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _SMALL_FILE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def write_results_xml(responses: DataFrame, output_dir: str) -> int:
    """Write each response body unchanged to ``<doc_id>.xml`` and return the number written."""
    file_name = F.concat(F.col("doc_id").cast("string"), F.lit(".xml"))
    return write_documents(responses, file_name, F.col("body"), output_dir)


def read_results_xml(
    spark: SparkSession, input_dir: str, variables: Sequence[str]
) -> DataFrame:
    """Read one row per result, with the source file name in ``_file`` and a term per variable."""
    reader = spark.read.schema(result_xml.RESULT_SCHEMA).options(**_READ_OPTIONS)
    return _decode_solutions(reader.format("xml").load(input_dir), variables)


def stream_results_xml(
    spark: SparkSession,
    input_dir: str,
    variables: Sequence[str],
    max_files_per_trigger: int = 100_000,
) -> DataFrame:
    """Stream the same rows as ``read_results_xml``, processing new files as they arrive."""
    reader = spark.readStream.schema(result_xml.RESULT_SCHEMA).options(
        **_READ_OPTIONS, maxFilesPerTrigger=max_files_per_trigger
    )
    return _decode_solutions(reader.format("xml").load(input_dir), variables)


def _decode_solutions(results: DataFrame, variables: Sequence[str]) -> DataFrame:
    result = F.struct("binding")
    file_name = F.col("_metadata.file_name")
    nested_triple_error = F.raise_error(
        F.concat(F.lit("a binding holds a nested triple in "), file_name)
    )
    bindings = F.when(
        result_xml.has_nested_triple(result), nested_triple_error
    ).otherwise(result_xml.decode_result(result))
    terms = [
        optional_variable(
            result_xml.get_bound_term(F.col("bindings"), F.lit(name)), name
        )
        for name in variables
    ]
    decoded = results.select(file_name.alias("_file"), bindings.alias("bindings"))
    return decoded.select("_file", *terms)
