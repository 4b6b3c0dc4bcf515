"""Reconcile claims from multiple endpoints about single-valued properties."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadframes.operators.statements import TRIPLE_COLUMNS
from quadframes.plans.lineage import materialize
from quadframes.vocabulary import OWL_FUNCTIONAL_PROPERTY, RDF_TYPE


def reconcile(claims: DataFrame, quads: DataFrame, ontology: DataFrame) -> DataFrame:
    """Select one term per claimed subject and functional predicate, and compare it with the store.

    ``claims`` are triples with their ``endpoint`` and ``received_at``. Terms are ranked by number
    of distinct endpoints, then most recent claim, then smallest value. The ``verdict`` is
    ``confirmed`` if the store has the top term, ``conflict`` if it has only others, else ``new``.

    Stored triples are unioned in as zero-vote claims. The comparison then needs only aggregations,
    each of which reduces a hot subject map-side before the shuffle.
    """
    is_functional = (F.col("p") == RDF_TYPE) & (F.col("o") == OWL_FUNCTIONAL_PROPERTY)
    functional_props = materialize(
        ontology.filter(is_functional).select(F.col("s").alias("p"))
    )
    all_claims = claims.unionByName(
        quads.select(*TRIPLE_COLUMNS), allowMissingColumns=True
    )
    term_votes = (
        all_claims.join(functional_props, "p", "semi")
        .groupBy(*TRIPLE_COLUMNS)
        .agg(
            F.count_distinct("endpoint").alias("votes"),
            F.max(F.unix_micros("received_at")).alias("last"),
            F.bool_or(F.col("endpoint").isNull()).alias("is_stored"),
        )
    )
    sort_key = F.struct(
        -F.col("votes"), -F.col("last"), "o", "dt", "lang", "votes", "is_stored"
    )
    reconciled = term_votes.groupBy("s", "p").agg(
        F.min(sort_key).alias("winner"),
        F.count_if(F.col("votes") > 0).alias("candidates"),
        F.bool_or("is_stored").alias("has_value"),
    )
    verdict = F.when(F.col("winner.is_stored"), "confirmed").when(
        F.col("has_value"), "conflict"
    )
    return reconciled.filter(F.col("candidates") > 0).select(
        *(
            "s",
            "p",
            "winner.o",
            "winner.dt",
            "winner.lang",
            "winner.votes",
            "candidates",
        ),
        verdict.otherwise("new").alias("verdict"),
    )
