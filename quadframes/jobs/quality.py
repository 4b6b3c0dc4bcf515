"""Data quality jobs that validate, clean and profile the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    TimestampType,
)

from quadframes.functions.literals import decode
from quadframes.functions.terms import object_term
from quadframes.operators import profiling, reasoning, statements
from quadframes.operators.statements import STATEMENT_COLUMNS, TRIPLE_COLUMNS
from quadframes.sources.tables import Tables, read_table
from quadframes.sources.versions import publish, publish_table

NATIVE_TYPES = {
    "as_byte": ByteType(),
    "as_short": ShortType(),
    "as_int": IntegerType(),
    "as_long": LongType(),
    "as_integer": DecimalType(38, 0),
    "as_decimal": DecimalType(38, 6),
    "as_float": FloatType(),
    "as_double": DoubleType(),
    "as_time": TimestampType(),
    "as_boolean": BooleanType(),
}


def decode_literals(spark: SparkSession, tables: Tables) -> DataFrame:
    """Decode every literal in the store to each native Spark type, or null if incompatible."""
    literals = statements.triples(
        read_table(spark, tables, "quads").filter(F.col("dt").isNotNull())
    )
    decoded_columns = (
        decode(object_term(), data_type).alias(name)
        for name, data_type in NATIVE_TYPES.items()
    )
    return literals.select(*TRIPLE_COLUMNS, *decoded_columns)


def canonicalize_numbers(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each statement with the canonical lexical form of its object."""
    distinct_statements = statements.statements(read_table(spark, tables, "quads"))
    return statements.canonicalize_numbers(
        distinct_statements, {"canonical": object_term()}
    )


def skolemize_graphs(spark: SparkSession, tables: Tables) -> DataFrame:
    """Replace blank node graph names in ``call_statements`` with IRIs so they can be stored."""
    return statements.skolemize_graphs(
        read_table(spark, tables, "call_statements").distinct()
    )


def validate_statements(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Publish valid statements as a store, and those with invalid IRIs or values as ``faulty``."""
    validated = statements.with_validation_errors(
        statements.statements(read_table(spark, tables, "quads"))
    )
    destination = F.when(F.size("faults") == 0, "quads").otherwise("faulty")
    with publish(spark, output) as draft:
        _, invalid = draft.split(
            validated, destination, quads=STATEMENT_COLUMNS, faulty=validated.columns
        )
    return invalid.select(*STATEMENT_COLUMNS, F.explode("faults").alias("fault"))


def profile_predicates(spark: SparkSession, tables: Tables) -> DataFrame:
    """Profile the store with exact counts for each predicate."""
    return profiling.predicate_profile(read_table(spark, tables, "quads"))


def summarize_class_links(spark: SparkSession, tables: Tables) -> DataFrame:
    """Summarize the observed schema by counting the links between each pair of classes."""
    return profiling.count_class_links(read_table(spark, tables, "quads"))


def find_dangling_links(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find referenced resources that never appear as a subject and need fetching or repair."""
    return profiling.dangling_links(read_table(spark, tables, "quads"))


def check_ontology_rules(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Check the ontology's cardinality and range constraints and publish the ``violations``."""
    quads = read_table(spark, tables, "quads")
    ontology = read_table(spark, tables, "ontology")
    cardinality_violations = reasoning.find_cardinality_violations(
        quads, ontology
    ).withColumn("rule", F.lit("many_values"))
    range_violations = reasoning.find_range_violations(quads, ontology).withColumn(
        "rule", F.lit("wrong_class")
    )
    return publish_table(
        output,
        "violations",
        cardinality_violations.union(range_violations).select(
            "s", "p", "rule", "terms"
        ),
    )
