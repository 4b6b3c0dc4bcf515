"""Graph traversal jobs: paths, inference, resource descriptions, RDF lists and PageRank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadframes.jobs import names
from quadframes.operators import blank_nodes, paths, reasoning
from quadframes.operators.patterns import construct, match_links
from quadframes.operators.ranking import page_rank
from quadframes.sources.store import read_store, update_store
from quadframes.sources.tables import Tables, read_table
from quadframes.sources.versions import publish, publish_table
from quadframes.vocabulary import RDF_TYPE


def path_closure(
    spark: SparkSession, tables: Tables, *, predicate: str = names.WITHIN
) -> DataFrame:
    """Compute the transitive closure of a predicate, with the minimum hop count for each pair."""
    edges_df = match_links(read_table(spark, tables, "quads"), "?s", predicate, "?o")
    return paths.transitive_closure(edges_df).toDF("s", "ancestor", "hops")


def path_distance_to_target(
    spark: SparkSession,
    tables: Tables,
    *,
    predicate: str = names.LIKES,
    target: str = names.PERSON_PREFIX + "0",
) -> DataFrame:
    """Return the shortest distance (zero or more hops) and next hop from each node to a target."""
    edges_df = match_links(read_table(spark, tables, "quads"), "?s", predicate, "?o")
    return paths.distances_to(edges_df, target).withColumnRenamed("node", "s")


def infer_types(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Publish all class ``memberships`` entailed by the ontology, and new ones as ``inferred``."""
    quads_df = read_table(spark, tables, "quads")
    ontology_df = read_table(spark, tables, "ontology")
    with publish(spark, output) as draft:
        memberships_df = draft.write(
            "memberships", reasoning.entailed_types(quads_df, ontology_df)
        )
        inferred_df = memberships_df.filter(~F.col("stated"))
        draft.write("inferred", construct(inferred_df, "?s", RDF_TYPE, "?class"))
        return memberships_df


def infer_links(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Publish the ``inferred`` triples that sub-property and inverse rules add to the store."""
    quads_df = read_table(spark, tables, "quads")
    ontology_df = read_table(spark, tables, "ontology")
    return publish_table(
        output, "inferred", reasoning.infer_triples(quads_df, ontology_df)
    )


def merge_same_entities(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Merge ``owl:sameAs`` resources and publish the store with the canonical ``names`` mapping."""
    store = read_store(spark, tables)
    with publish(spark, output) as draft:
        canonical_iris_df = draft.write(
            "names", reasoning.resolve_canonical_iris(store.quads)
        )
        update = reasoning.build_merge_resources_update(store.quads, canonical_iris_df)
        return update_store(draft, store, update).drop("is_new")


def describe_resources(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the full description of each resource named in a subject-only request."""
    requests_df = read_table(spark, tables, "requests")
    roots_df = requests_df.filter("a IS NOT NULL AND b IS NULL AND c IS NULL").select(
        "a"
    )
    return blank_nodes.describe(read_table(spark, tables, "quads"), roots_df)


def unroll_lists(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    predicate: str = names.AUTHORS,
) -> DataFrame:
    """Publish valid RDF lists as ordered ``members`` and malformed ones as ``broken_lists``."""
    quads_df = read_table(spark, tables, "quads")
    owners_df = match_links(quads_df, "?work", predicate, "?head")
    members_df, malformed_df = blank_nodes.traverse_lists(
        quads_df, owners_df.select("head")
    )
    with publish(spark, output) as draft:
        draft.write(
            "broken_lists",
            owners_df.join(malformed_df, "head").select("work", "head", "fault"),
        )
        return draft.write(
            "members",
            owners_df.join(members_df, "head").select("work", *members_df.columns),
        )


def rank_resources(
    spark: SparkSession, tables: Tables, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each resource, excluding ``rdf:type`` edges and self-loops."""
    is_edge = (
        F.col("dt").isNull() & (F.col("p") != RDF_TYPE) & (F.col("s") != F.col("o"))
    )
    edges_df = (
        read_table(spark, tables, "quads").filter(is_edge).select("s", "o").distinct()
    )
    return page_rank(edges_df, iterations, damping).toDF("resource", "rank")
