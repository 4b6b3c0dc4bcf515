"""Dictionary encoding of statements as integer ids.

All four quad positions share one ``(id, text, dt, lang)`` dictionary. A resource has the same id in
every position, while a literal with the same text gets a different id. Ids are contiguous and
stable: later loads only append to the dictionary.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadframes.functions.terms import object_columns, object_term, term
from quadframes.operators.statements import STATEMENT_COLUMNS
from quadframes.plans.lineage import materialize
from quadframes.plans.numbering import add_row_index
from quadframes.plans.pruning import split_by_hashes
from quadframes.plans.skew import measure_key_skew, salted_join, join_aggregate

TERM_FIELDS = ("text", "dt", "lang")
IDS = ("s_id", "p_id", "o_id", "g_id")


def _term_at(place: str) -> Column:
    return object_term() if place == "o" else term(F.col(place))


def build_new_entries(
    quads: DataFrame, dictionary: DataFrame | None = None
) -> DataFrame:
    """Build entries for terms missing from the dictionary, continuing from its last id."""
    terms = (
        quads.select(F.inline(F.array(*map(_term_at, "spog"))))
        .dropna(subset="text")
        .distinct()
    )
    if dictionary is None:
        return add_row_index(terms, "id")[0]
    terms = materialize(terms)
    existing_terms, _ = split_by_hashes(dictionary.drop("id"), terms, TERM_FIELDS)
    new_entries, _ = add_row_index(
        join_aggregate(terms, existing_terms, TERM_FIELDS, "anti"), "id"
    )
    return new_entries.withColumn("id", F.col("id") + dictionary.count())


def _join_dictionary(df: DataFrame, dictionary: DataFrame, key: str) -> DataFrame:
    """Join each quad position to the dictionary on ``<position>_<key>``, where key is term or id.

    Predicates and graphs are low-cardinality hot keys. Their entries are filtered and materialized
    first, so Spark knows their size and can avoid shuffling the statements. Subjects and objects
    have high cardinality, so they use a salted join to spread hot keys across tasks.
    """
    entries = dictionary.select(F.struct(*TERM_FIELDS), "id")
    joined = df
    for position in "pgos":
        lookup = entries.toDF(f"{position}_term", f"{position}_id")
        join_key = f"{position}_{key}"
        if position in "pg":
            lookup = materialize(
                lookup.join(
                    materialize(df.select(join_key).distinct()), join_key, "semi"
                )
            )
            joined = joined.join(lookup, join_key, "left")
        else:
            key_skew = measure_key_skew(df, join_key)
            joined = salted_join(joined, lookup, [join_key], key_skew, "left")
    return joined


def encode(quads: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Encode each distinct statement as four ids. The default graph's id is null."""
    terms = quads.select(
        *(_term_at(position).alias(f"{position}_term") for position in "spog")
    )
    return _join_dictionary(terms, dictionary, "term").select(*IDS).distinct()


def decode(encoded: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Decode ids into statement columns, keeping the id columns."""
    resources = (F.col(f"{position}_term.text").alias(position) for position in "spg")
    decoded = _join_dictionary(encoded, dictionary, "id").select(
        *resources, *object_columns(F.col("o_term")), *IDS
    )
    return decoded.select(*STATEMENT_COLUMNS, *IDS)
