"""Convert between relational tables and RDF statements."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from quadframes.functions.iris import is_valid_iri, mint_iri
from quadframes.functions.literals import encode
from quadframes.functions.terms import is_whitespace, object_columns, object_term, term
from quadframes.functions.text import language_rank
from quadframes.plans.skew import prepare_for_skew_join


@dataclass(frozen=True)
class TableMapping:
    """Configuration for mapping table rows to RDF statements."""

    key: str
    """Name of the primary key column."""
    subject_prefix: str
    """Prefix prepended to the key to build each row's subject IRI."""
    predicates: Mapping[str, str]
    """Predicate IRI for each column to publish."""
    link_prefixes: Mapping[str, str] = field(default_factory=dict)
    """Subject prefix of the referenced table for each foreign key column."""
    graph: str | None = None
    """Target named graph, or None for the default graph."""

    def subject(self, df: DataFrame) -> Column:
        """Build the subject IRI column for the table."""
        return _key_iri(df, self.key, self.subject_prefix).alias("s")


class Property(NamedTuple):
    """An entity table column, defined by a predicate and an aggregate function over its terms."""

    predicate: str
    summarize: Callable[[Column], Column]


def _key_iri(df: DataFrame, column: str, prefix: str) -> Column:
    """Build an IRI from a key column, skipping the slow percent-encoding for integer keys."""
    if isinstance(df.schema[column].dataType, IntegralType):
        return F.concat(F.lit(prefix), F.col(column).cast("string"))
    return mint_iri(prefix, F.col(column))


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Partial aggregation keeps hot keys cheap."""
    latest = F.max_by(F.struct(*df.columns), F.struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select("_latest.*")


def table_to_quads(df: DataFrame, mapping: TableMapping) -> DataFrame:
    """Emit one statement per non-null mapped cell without a shuffle. Skip rows with a null key."""

    def encode_cell(column: str) -> Column:
        if column in mapping.link_prefixes:
            value = term(_key_iri(df, column, mapping.link_prefixes[column]))
        else:
            value = encode(F.col(column), df.schema[column].dataType)
        return F.struct(
            F.lit(mapping.predicates[column]).alias("p"), value.alias("value")
        )

    cells = df.select(
        mapping.subject(df), F.inline(F.array(*map(encode_cell, mapping.predicates)))
    )
    graph = F.lit(mapping.graph).cast("string").alias("g")
    return cells.select("s", "p", *object_columns(F.col("value")), graph).dropna(
        subset=["s", "o"]
    )


def quads_to_table(
    quads: DataFrame, is_member: Column, properties: Mapping[str, Property]
) -> DataFrame:
    """Pivot quads to one row per subject ``s`` and one column per property.

    Only subjects with a statement matching ``is_member`` are included. Statements are not
    deduplicated first, so the aggregates must be insensitive to duplicates.
    """
    members = quads.filter(is_member).select("s").distinct()
    is_mapped = F.col("p").isin([predicate for predicate, _ in properties.values()])
    member_quads = quads.filter(is_mapped | is_member).join(
        prepare_for_skew_join(members), "s", "semi"
    )
    values = member_quads.select(
        "s",
        *(
            F.when(F.col("p") == predicate, object_term()).alias(name)
            for name, (predicate, _) in properties.items()
        ),
    )
    return values.groupBy("s").agg(
        *(
            agg_func(F.col(name)).alias(name)
            for name, (_, agg_func) in properties.items()
        )
    )


def mint_iris(df: DataFrame, column: str, prefix: str | None = None) -> DataFrame:
    """Add ``<column>_iri`` and ``<column>_valid`` columns.

    With a prefix, values are treated as keys and percent-encoded. Without one, they are treated as
    full IRIs and only validated. Invalid IRIs would corrupt an export, so they are flagged and set
    to null.
    """
    iri = F.col(column) if prefix is None else mint_iri(prefix, F.col(column))
    is_valid = is_valid_iri(iri)
    return df.withColumns(
        {f"{column}_iri": F.when(is_valid, iri), f"{column}_valid": is_valid}
    )


def choose_labels(
    quads: DataFrame, predicate: str, languages: Sequence[str]
) -> DataFrame:
    """Select one ``label`` and its ``lang`` per subject by language preference.

    Ties are broken by the smallest language tag, then the smallest text.
    """
    is_label = (
        (F.col("p") == predicate) & F.col("dt").isNotNull() & ~is_whitespace(F.col("o"))
    )
    best_label = F.min(F.struct(language_rank(F.col("lang"), languages), "lang", "o"))
    return (
        quads.filter(is_label)
        .groupBy("s")
        .agg(best_label["o"].alias("label"), best_label["lang"].alias("lang"))
    )
