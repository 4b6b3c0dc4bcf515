"""Inference and constraint validation against an ontology of ``(s, p, o)`` rules.

Only the rules are iterated to a fixed point. The store is then joined once with the closure of
each predicate and class, however deep or cyclic the hierarchies are.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadframes import vocabulary as V
from quadframes.functions.terms import is_blank
from quadframes.operators.components import connected_components
from quadframes.operators.paths import transitive_closure
from quadframes.operators.statements import (
    STATEMENT_COLUMNS,
    TRIPLE_COLUMNS,
    links,
    triples,
)
from quadframes.operators.updates import Update, adding, split_by_resource_reference
from quadframes.plans.lineage import materialize
from quadframes.plans.skew import prepare_for_skew_join

# Inversion state of a derived triple relative to its source. Inversion also drops the language tag.
_AS_STATED, _INVERTED, _INVERTED_BACK = range(3)


def _select_rules(ontology: DataFrame, predicate: str, *column_names: str) -> DataFrame:
    return ontology.filter(F.col("p") == predicate).select("s", "o").toDF(*column_names)


def _is_type_link() -> Column:
    return (F.col("p") == V.RDF_TYPE) & F.col("dt").isNull()


def _compute_ancestors(ontology: DataFrame, *predicates: str) -> list[DataFrame]:
    """Return a ``(name, above)`` ancestor table per hierarchy, using one transitive closure."""
    edges = ontology.filter(F.col("p").isin(*predicates))
    nodes = (F.struct("p", F.col(column).alias("name")) for column in "so")
    closure = transitive_closure(edges.select(*nodes))
    return [
        closure.filter(F.col("source.p") == predicate)
        .groupBy(F.col("source.name").alias("name"))
        .agg(F.collect_set("target.name").alias("above"))
        for predicate in predicates
    ]


def _expand_to_ancestors(
    df: DataFrame, column: str, ancestors: DataFrame, output_col: str
) -> DataFrame:
    """Explode each row's ``column`` value and all of its ancestors into ``output_col``."""
    joined = df.join(
        prepare_for_skew_join(ancestors.toDF(column, "above")), column, "left"
    )
    self_and_ancestors = F.array_union(F.array(column), F.coalesce("above", F.array()))
    return joined.withColumn(output_col, F.explode(self_and_ancestors)).drop("above")


def _build_type_rules(ontology: DataFrame, property_ancestors: DataFrame) -> DataFrame:
    """Collect the inherited ``domains`` and ``ranges`` of each predicate.

    ``types`` is true if the predicate is ``rdf:type`` or one of its sub-properties.
    """
    predicates = ontology.select(F.col("s").alias("predicate")).distinct()
    inherited = _expand_to_ancestors(
        predicates, "predicate", property_ancestors, "s"
    ).join(ontology, "s", "left")
    type_rules = inherited.groupBy("predicate").agg(
        F.collect_set(F.when(F.col("p") == V.RDFS_DOMAIN, F.col("o"))).alias("domains"),
        F.collect_set(F.when(F.col("p") == V.RDFS_RANGE, F.col("o"))).alias("ranges"),
        F.bool_or(F.col("s") == V.RDF_TYPE).alias("types"),
    )
    return materialize(type_rules.withColumnRenamed("predicate", "p"))


def entailed_types(quads: DataFrame, ontology: DataFrame) -> DataFrame:
    """Infer ``(s, class, stated)`` from type links, domains and ranges.

    Inference follows both the class and property hierarchies.
    """
    class_ancestors, property_ancestors = _compute_ancestors(
        ontology, V.RDFS_SUB_CLASS_OF, V.RDFS_SUB_PROPERTY_OF
    )
    is_link = F.col("dt").isNull()

    def build_assertion(
        resource_col: str, implied_classes: Column, is_stated: Column
    ) -> Column:
        subject = F.col(resource_col).alias("s")
        return F.struct(
            subject, implied_classes.alias("classes"), is_stated.alias("stated")
        )

    declared_class = F.when(_is_type_link() | (is_link & F.col("types")), F.array("o"))
    type_assertions = F.array(
        build_assertion("s", declared_class, _is_type_link()),
        build_assertion("s", F.col("domains"), F.lit(False)),
        build_assertion("o", F.when(is_link, F.col("ranges")), F.lit(False)),
    )
    direct_types = (
        quads.join(_build_type_rules(ontology, property_ancestors), "p", "left")
        .select(F.inline(type_assertions))
        .select("s", F.explode("classes").alias("direct"), "stated")
    )
    is_stated = F.bool_or(F.col("stated") & (F.col("class") == F.col("direct"))).alias(
        "stated"
    )
    return (
        _expand_to_ancestors(direct_types, "direct", class_ancestors, "class")
        .groupBy("s", "class")
        .agg(is_stated)
    )


def _build_property_rules(ontology: DataFrame) -> DataFrame:
    """Return ``(p, q, turn)`` where predicate ``p`` implies ``q`` with inversion state ``turn``."""

    def build_edge(source: str, from_state: int, target: str, to_state: int) -> Column:
        return F.struct(
            F.struct(
                F.col(source).alias("name"), F.lit(from_state).alias("turn")
            ).alias("source"),
            F.struct(F.col(target).alias("name"), F.lit(to_state).alias("turn")).alias(
                "target"
            ),
        )

    transitions = {
        _AS_STATED: _INVERTED,
        _INVERTED: _INVERTED_BACK,
        _INVERTED_BACK: _INVERTED,
    }
    sub_property_edges = [build_edge("s", state, "o", state) for state in transitions]
    inverse_edges = [
        build_edge(a, state, b, transitions[state])
        for a, b in ("so", "os")
        for state in transitions
    ]
    edges = F.when(
        F.col("p") == V.RDFS_SUB_PROPERTY_OF, F.array(*sub_property_edges)
    ).when(F.col("p") == V.OWL_INVERSE_OF, F.array(*inverse_edges))
    closure = transitive_closure(ontology.select(F.inline(edges)))
    from_stated = closure.filter(F.col("source.turn") == _AS_STATED)
    return from_stated.select("source.name", "target.name", "target.turn").toDF(
        "p", "q", "turn"
    )


def infer_triples(quads: DataFrame, ontology: DataFrame) -> DataFrame:
    """Return triples inferred from sub-property and inverse rules that are not already stored."""
    as_stated = F.col("turn") == _AS_STATED
    is_inverted = F.col("turn") == _INVERTED
    applicable = quads.join(_build_property_rules(ontology), "p").filter(
        as_stated | F.col("dt").isNull()
    )
    derived = applicable.select(
        F.when(is_inverted, F.col("o")).otherwise(F.col("s")),
        "q",
        F.when(is_inverted, F.col("s")).otherwise(F.col("o")),
        "dt",
        F.when(as_stated, F.col("lang")),
        F.lit(False),
    )
    all_triples = quads.select(*TRIPLE_COLUMNS, F.lit(True).alias("stated")).union(
        derived
    )
    deduplicated = all_triples.groupBy(*TRIPLE_COLUMNS).agg(
        F.bool_or("stated").alias("stated")
    )
    return deduplicated.filter(~F.col("stated")).select(*TRIPLE_COLUMNS)


def find_cardinality_violations(quads: DataFrame, ontology: DataFrame) -> DataFrame:
    """Return ``(s, p, terms)`` where a functional property has more than one value."""
    declarations = _select_rules(ontology, V.RDF_TYPE, "p", "kind")
    functional_props = declarations.filter(F.col("kind") == V.OWL_FUNCTIONAL_PROPERTY)
    values = triples(quads.join(functional_props, "p", "semi"))
    return (
        values.groupBy("s", "p")
        .agg(F.count("*").alias("terms"))
        .filter(F.col("terms") > 1)
    )


def find_range_violations(quads: DataFrame, ontology: DataFrame) -> DataFrame:
    """Return ``(s, p, terms)`` for links to typed resources that violate a predicate's range."""
    (class_ancestors,) = _compute_ancestors(ontology, V.RDFS_SUB_CLASS_OF)
    ranges = _select_rules(ontology, V.RDFS_RANGE, "p", "class")
    required = ranges.groupBy("p").agg(F.collect_set("class").alias("required"))
    types = quads.filter(_is_type_link()).select("s", "o").toDF("o", "direct")
    # Collect only classes used as a predicate's range, so the ontology bounds each set's size.
    range_classes = ranges.select("class", F.col("class").alias("range")).distinct()
    satisfied_ranges = (
        _expand_to_ancestors(types, "direct", class_ancestors, "class")
        .join(prepare_for_skew_join(range_classes), "class", "left")
        .groupBy("o")
        .agg(F.collect_set("range").alias("fits"))
    )
    candidates = links(quads.join(ranges, "p", "semi")).join(
        prepare_for_skew_join(required), "p"
    )
    violates_range = F.size(F.array_except("required", "fits")) > 0
    violations = candidates.join(prepare_for_skew_join(satisfied_ranges), "o").filter(
        violates_range
    )
    return violations.groupBy("s", "p").agg(F.count("*").alias("terms"))


def _is_same_as_link() -> Column:
    return (F.col("p") == V.OWL_SAME_AS) & F.col("dt").isNull()


def resolve_canonical_iris(quads: DataFrame) -> DataFrame:
    """Return ``(member, name)``, mapping each ``owl:sameAs`` component to its smallest IRI."""
    members = connected_components(quads.filter(_is_same_as_link()).select("s", "o"))
    canonical_iri = F.min(F.struct(is_blank(F.col("node")), "node"))["node"]
    component_iris = members.groupBy("component").agg(canonical_iri.alias("name"))
    mapping = members.join(prepare_for_skew_join(component_iris), "component")
    return mapping.select(F.col("node").alias("member"), "name")


def build_merge_resources_update(quads: DataFrame, mapping: DataFrame) -> Update:
    """Build an update that rewrites subjects and resource objects to their canonical ``name``.

    The update also drops the ``owl:sameAs`` links.
    """
    mapping = materialize(mapping.filter(F.col("member") != F.col("name")))

    def split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        outdated, unchanged = split_by_resource_reference(
            df.filter(~_is_same_as_link()), mapping.select("member")
        )
        return outdated.union(df.filter(_is_same_as_link())), unchanged

    def canonicalize(df: DataFrame, column: str) -> DataFrame:
        joined = df.join(mapping.toDF(column, "name"), column, "left")
        return joined.withColumn(column, F.coalesce("name", column)).select(
            *STATEMENT_COLUMNS
        )

    is_link = F.col("dt").isNull()
    affected = materialize(
        split(quads.select(*STATEMENT_COLUMNS))[0].filter(~_is_same_as_link())
    )
    with_new_objects = canonicalize(affected.filter(is_link), "o").union(
        affected.filter(~is_link)
    )
    return adding(canonicalize(with_new_objects, "s"))._replace(split=split)
