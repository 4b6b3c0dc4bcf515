"""Run user-defined Python handlers over results through start, row and end callbacks.

Spark may run a task more than once, so a handler's side effects must be idempotent.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quadframes.functions.terms import Term
from quadframes.functions.variables import as_term, variables
from quadframes.operators.replies import result_rows

_ROWS_PER_BATCH = 10_000

Output = Iterable[tuple] | None


class ResultHandler:
    """Base class with three optional callbacks. ``row`` and ``end`` may return rows as tuples."""

    def start(self, names: Sequence[str]) -> None:
        """Called first with the variable names, even if there are no results."""

    def row(self, values: Sequence[Term | None]) -> Output:
        """Called for each result with its terms in variable order. Unbound variables are None."""

    def end(self) -> Output:
        """Called last, even after ``start`` or ``row`` has raised."""


class FingerprintHandler(ResultHandler):
    """Counts callbacks and hashes their arguments to verify result completeness and order."""

    SCHEMA = "starts int, results int, ends int, digest string"

    def __init__(self) -> None:
        self._starts = self._results = self._ends = 0
        self._hash = hashlib.sha256()

    def start(self, names: Sequence[str]) -> None:
        self._starts += 1
        self._hash.update((",".join(names) + "\n").encode())

    def row(self, values: Sequence[Term | None]) -> None:
        self._results += 1
        texts = (value.text if value else "" for value in values)
        self._hash.update(("\t".join(texts) + "\n").encode())

    def end(self) -> Output:
        self._ends += 1
        return [(self._starts, self._results, self._ends, self._hash.hexdigest())]


def _iter_term_rows(rows: pa.ListArray) -> Iterator[list[Term | None]]:
    """Unpack arrays of terms column by column, which is much faster than cell by cell."""
    fields = (field.to_pylist() for field in rows.flatten().flatten())
    cells = (
        None if cell[0] is None else Term(*cell) for cell in zip(*fields, strict=True)
    )
    return (list(islice(cells, width)) for width in rows.value_lengths().to_pylist())


def _run_handler(
    handler: ResultHandler, names: Sequence[str], rows: Iterable[Sequence[Term | None]]
) -> Iterator[tuple]:
    try:
        handler.start(names)
        for values in rows:
            yield from handler.row(values) or ()
    finally:
        final_rows = list(handler.end() or ())
    yield from final_rows


def _map_rows(
    df: DataFrame,
    process_partition: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    schema: StructType,
) -> DataFrame:
    arrow_type = pa.struct(to_arrow_schema(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = process_partition(batches)
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, arrow_type))

    return df.mapInArrow(map_batches, schema)


def _as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def handle_replies(
    replies: DataFrame,
    handler_factory: Callable[[], ResultHandler],
    schema: StructType | str,
) -> DataFrame:
    """Run a new handler on each reply, returning ``doc_id`` followed by the ``schema`` columns.

    If a handler raises, its ``end`` is still called, and the job fails with the reply's ``doc_id``.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_pylist()
            headers = batch["variables"].to_pylist()
            for doc_id, names, rows in zip(
                doc_ids, headers, batch["rows"], strict=True
            ):
                try:
                    for output in _run_handler(
                        handler_factory(), names, _iter_term_rows(rows.values)
                    ):
                        yield doc_id, *output
                except Exception as error:
                    raise RuntimeError(
                        f"the handler failed on reply {doc_id}"
                    ) from error

    output_schema = StructType([replies.schema["doc_id"], *_as_schema(schema)])
    input_df = replies.select("doc_id", "variables", result_rows().alias("rows"))
    return _map_rows(input_df, process_partition, output_schema)


def handle_solutions(
    solutions: DataFrame,
    handler_factory: Callable[[], ResultHandler],
    schema: StructType | str,
) -> DataFrame:
    """Stream a table of solutions of any size through one handler per partition."""
    names = variables(solutions)

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = chain.from_iterable(_iter_term_rows(batch["row"]) for batch in batches)
        return _run_handler(handler_factory(), names, rows)

    row = F.array(*(as_term(solutions, name) for name in names))
    return _map_rows(
        solutions.select(row.alias("row")), process_partition, _as_schema(schema)
    )
