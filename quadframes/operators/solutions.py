"""Filtering, extending, grouping, sorting and decoding one table of solutions.

These work on values, where joins work on terms: build conditions and computed columns from the
readers in ``functions.literals``, whose null stands for a type error.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField

from quadframes.functions.literals import decode, encode
from quadframes.functions.variables import as_term, optional_variable
from quadframes.plans.lineage import materialize
from quadframes.plans.numbering import add_row_index
from quadframes.plans.skew import (
    concat_in_parts,
    merge_parts,
    find_large_groups,
    join_aggregate,
    prepare_for_skew_join,
)


class Descending(NamedTuple):
    """A sort key whose greatest value comes first."""

    value: Column


SortKeys = Sequence[Column | Descending]


def filter_values(solutions: DataFrame, condition: Column) -> DataFrame:
    """Keep the rows whose condition is true. A type error drops the row and never stops the job."""
    return solutions.filter(condition)


def _as_variables(solutions: DataFrame, names: Sequence[str]) -> DataFrame:
    """Mark computed columns as possibly unbound, and computed strings as literals."""

    def variable(field: StructField) -> Column:
        column = F.col(field.name)
        if field.name not in names:
            return column
        is_text = isinstance(field.dataType, StringType)
        return optional_variable(
            encode(column, field.dataType) if is_text else column, field.name
        )

    return solutions.select(*(variable(field) for field in solutions.schema))


def extend(solutions: DataFrame, /, **computed: Column) -> DataFrame:
    """Add computed variables, each unbound where its column is null."""
    return _as_variables(solutions.withColumns(computed), list(computed))


def distinct(solutions: DataFrame, *names: str) -> DataFrame:
    """Project to the named variables, or keep them all, and drop repeats by term identity."""
    return solutions.select(*(names or solutions.columns)).distinct()


def aggregate(
    solutions: DataFrame, keys: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Group by term. The results are variables, so they can be filtered, joined and exported."""
    grouped = solutions.groupBy(*keys).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return prepare_for_skew_join(_as_variables(grouped, list(aggregates)))


def group_concat(
    solutions: DataFrame, keys: Sequence[str], text: Column, separator: str, name: str
) -> DataFrame:
    """Each group's distinct texts, sorted and joined into one string."""
    texts = solutions.select(*keys, text.alias("text")).dropna(subset="text")
    pieces = materialize(texts.distinct())
    large = find_large_groups(pieces, keys, F.octet_length("text") + len(separator))
    return merge_parts(
        concat_in_parts(pieces, keys, [], large, separator), keys, name, separator
    )


def top_ranked_per_group(
    solutions: DataFrame, keys: Sequence[str], score: str
) -> DataFrame:
    """The rows with their group's highest score, ties included, found without sorting a group."""
    best = solutions.groupBy(*keys).agg(F.max(score).alias(score))
    return join_aggregate(solutions, best, [*keys, score], "semi")


def order_by(
    solutions: DataFrame, keys: SortKeys, limit: int | None = None, offset: int = 0
) -> DataFrame:
    """Sort the rows, or take one page of them, and give each its ``position`` in the whole order.

    ``functions.ordering`` has the keys of a term. With a limit, every task keeps only its best
    ``offset + limit`` rows and nothing is sorted in full.
    """
    columns, order = {}, []
    for index, key in enumerate(keys):
        name = f"_key_{index}"
        descending = isinstance(key, Descending)
        columns[name] = key.value if descending else key
        order.append(F.desc(name) if descending else F.asc(name))
    # The keys become columns first; a sort would otherwise decode a term at every comparison.
    ordered = solutions.withColumns(columns).orderBy(*order).select(*solutions.columns)
    leading = ordered if limit is None else ordered.limit(offset + limit)
    numbered, _ = add_row_index(leading, "position")
    return numbered.filter(F.col("position") >= offset)


def decode_literals(solutions: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Turn the named variables into columns of native types. A bad value becomes null."""
    return solutions.withColumns(
        {
            name: decode(as_term(solutions, name), target)
            for name, target in types.items()
        }
    )
