"""Jobs that convert between relational tables and RDF statements."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from quadframes.functions.literals import FLOATING_TYPES, boolean, decode, instant
from quadframes.functions.terms import is_resource
from quadframes.jobs import names
from quadframes.operators import mapping as mappings
from quadframes.operators import updates
from quadframes.operators.mapping import Property, TableMapping, table_to_quads
from quadframes.plans.lineage import cached
from quadframes.sources.store import publish_store, publish_update, read_store
from quadframes.sources.tables import Tables, read_table
from quadframes.sources.versions import publish_table
from quadframes.vocabulary import RDF_TYPE, XSD_DOUBLE, XSD_FLOAT


def _build_predicate_map(*columns: str) -> dict[str, str]:
    return {column: names.PREDICATE_PREFIX + column for column in columns}


PERSON_RECORD_MAPPING = TableMapping(
    key="entity_id",
    subject_prefix=names.PERSON_PREFIX,
    predicates=_build_predicate_map(
        *("name", "employer", "grade", "room", "age", "visits"),
        *("rating", "score", "balance", "joined", "active"),
    ),
    link_prefixes={"employer": names.ORG_PREFIX},
)
PERSON_PROFILE_MAPPING = replace(
    PERSON_RECORD_MAPPING,
    predicates=_build_predicate_map("name", "employer", "age", "active"),
)

WAREHOUSE_TABLES = ("region", "nation", "customer", "orders")
FOREIGN_KEYS = {
    "n_regionkey": "region",
    "c_nationkey": "nation",
    "o_custkey": "customer",
}
MONEY_COLUMNS = ("c_acctbal", "o_totalprice")


def _read_latest_records(
    spark: SparkSession, tables: Tables, mapping: TableMapping
) -> DataFrame:
    order_by = ["updated_at", "record_id"]
    required_columns = dict.fromkeys([mapping.key, *order_by, *mapping.predicates])
    records = read_table(spark, tables, "entity_records").select(*required_columns)
    return mappings.get_latest_records(records, [mapping.key], order_by)


def records_to_statements(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    mapping: TableMapping = PERSON_RECORD_MAPPING,
) -> DataFrame:
    """Publish each entity's latest record as typed statements, one per non-null field.

    Floats and doubles have multiple valid lexical forms, so the returned rows hold their values in
    the ``number`` column, parsed from the stored text.
    """
    published_quads = publish_store(
        output, table_to_quads(_read_latest_records(spark, tables, mapping), mapping)
    )
    o, dt = F.col("o"), F.col("dt")
    number = F.when(dt == XSD_FLOAT, o.cast("float")).when(
        dt == XSD_DOUBLE, o.cast("double")
    )
    text = F.when(dt.isin(*FLOATING_TYPES), None).otherwise(o)
    return published_quads.select(
        "s", "p", text.alias("o"), "dt", number.alias("number")
    )


def _warehouse_table_to_quads(df: DataFrame, table_name: str) -> DataFrame:
    key_column, *value_columns = df.columns
    decimal_casts = {
        column: F.col(column).try_cast("decimal(18,2)")
        for column in MONEY_COLUMNS
        if column in value_columns
    }
    mapping = TableMapping(
        key=key_column,
        subject_prefix=f"{names.NAMESPACE}{table_name}:",
        predicates=_build_predicate_map(*value_columns),
        link_prefixes={
            column: f"{names.NAMESPACE}{referenced_table}:"
            for column, referenced_table in FOREIGN_KEYS.items()
        },
        graph=names.GRAPH + table_name,
    )
    return table_to_quads(df.withColumns(decimal_casts), mapping)


def tables_to_graph(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Publish the warehouse as an RDF dataset with a graph per table and foreign keys as links."""
    graphs = (
        _warehouse_table_to_quads(read_table(spark, tables, name), name)
        for name in WAREHOUSE_TABLES
    )
    return publish_table(output, "quads", reduce(DataFrame.union, graphs)).drop("lang")


def upsert_records(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    mapping: TableMapping = PERSON_PROFILE_MAPPING,
) -> DataFrame:
    """Upsert the mapped fields of each entity's latest record; nulls delete the stored values."""
    with cached(_read_latest_records(spark, tables, mapping)) as latest_records:
        update = updates.build_replace_values_update(
            latest_records.select(mapping.subject(latest_records)),
            list(mapping.predicates.values()),
            mapping.graph,
            table_to_quads(latest_records, mapping),
        )
        return publish_update(output, read_store(spark, tables), update).drop("is_new")


def mint_iris(spark: SparkSession, tables: Tables) -> DataFrame:
    """Convert each record's handle and homepage to IRIs, flagging invalid homepages."""
    records = read_table(spark, tables, "entity_records").select(
        "record_id", "handle", "homepage"
    )
    with_handle_iri = mappings.mint_iris(
        records.distinct(), "handle", names.HANDLE_PREFIX
    )
    with_homepage_iri = mappings.mint_iris(with_handle_iri, "homepage")
    return with_homepage_iri.select(
        "record_id", "handle_iri", "homepage_iri", "homepage_valid"
    )


def statements_to_table(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    classes: Sequence[str] = names.PERSON_CLASSES,
) -> DataFrame:
    """Publish one typed row per person, aggregating multiple values and ignoring invalid ones."""

    def decode_string(value: Column) -> Column:
        return decode(value, StringType())

    def collect_sorted_set(values: Column) -> Column:
        return F.sort_array(F.collect_set(values))

    properties = {
        "name": Property(names.NAME, lambda value: F.min(decode_string(value))),
        "age": Property(names.AGE, lambda value: F.max(decode(value, IntegerType()))),
        "joined": Property(names.JOINED, lambda value: F.min(instant(value))),
        "active": Property(names.ACTIVE, lambda value: F.bool_or(boolean(value))),
        "email": Property(
            names.EMAIL, lambda value: collect_sorted_set(decode_string(value))
        ),
        "employer": Property(
            names.EMPLOYER,
            lambda value: collect_sorted_set(F.when(is_resource(value), value["text"])),
        ),
    }
    is_person = (
        (F.col("p") == RDF_TYPE) & F.col("dt").isNull() & F.col("o").isin(list(classes))
    )
    people = mappings.quads_to_table(
        read_table(spark, tables, "quads"), is_person, properties
    )
    return publish_table(output, "people", people.withColumnRenamed("s", "person"))


def preferred_labels(
    spark: SparkSession, tables: Tables, *, languages: Sequence[str] = ("de", "en")
) -> DataFrame:
    """Choose one display label per resource by language preference, with fallbacks."""
    return mappings.choose_labels(
        read_table(spark, tables, "quads"), names.LABEL, languages
    )
