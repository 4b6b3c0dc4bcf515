"""Evaluate a batch of parameterized requests with a single join.

A request binds some variables and leaves the others null. The bound variables form its *binding
pattern* (``_shape``). Each solution is replicated once per binding pattern in use, with the unbound
variables set to null in its join key. Requests and solutions can then be equi-joined, which avoids
comparing a request with non-matching rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadframes.functions.formats import format_term
from quadframes.functions.iris import is_valid_iri
from quadframes.functions.literals import LANGUAGE_TAG_PATTERN, is_full_match
from quadframes.functions.terms import is_iri, is_literal, term
from quadframes.functions.variables import align_variable_types, as_term
from quadframes.plans.lineage import TempTableScope
from quadframes.plans.pruning import split_by_hashes
from quadframes.plans.skew import prepare_for_skew_join

# A join key that produces more output rows than this is salted into buckets (lanes) of this size.
ANSWERS_PER_LANE = 250_000
_LANES_PER_TASK = 8
_MOST_TASKS = 1_000_000


def select_triple_requests(requests: DataFrame, form: str) -> DataFrame:
    """Return the stored requests of the given form as parameters for the pattern ``?a ?b ?c``."""
    obj = F.when(
        F.col("c").isNotNull(), term(F.col("c"), F.col("c_dt"), F.col("c_lang"))
    )
    return requests.filter(F.col("form") == form).select(
        "request_id", "a", "b", obj.alias("c")
    )


def _parameter_names(solutions: DataFrame, parameters: DataFrame) -> list[str]:
    return [name for name in parameters.columns if name in solutions.columns]


def _shape(names: Sequence[str]) -> Column:
    """Encode a request's binding pattern as a bitmask with one bit set per bound variable."""
    bits = (
        F.col(name).isNotNull().cast("int") * 2**bit for bit, name in enumerate(names)
    )
    return sum(bits, F.lit(0))


def _key(names: Sequence[str], binding_mask: Column) -> Column:
    key_fields = (
        F.when(F.bit_get(binding_mask, F.lit(bit)) == 1, F.col(name)).alias(name)
        for bit, name in enumerate(names)
    )
    return F.struct(*key_fields).alias("_key")


def _key_solutions(
    solutions: DataFrame, parameters: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Emit each solution with a ``_key`` per binding pattern, pruning keys that cannot match."""
    (binding_masks,) = parameters.agg(
        F.sort_array(F.collect_set(_shape(names)))
    ).first()
    exploded = solutions.withColumn(
        "_shape", F.explode(F.lit(binding_masks).cast("array<int>"))
    )
    keyed = exploded.withColumn("_key", _key(names, F.col("_shape")))
    request_keys = parameters.select(
        _shape(names).alias("_shape"), F.struct(*names).alias("_key")
    )
    return split_by_hashes(keyed, request_keys, request_keys.columns)[0]


def _find_skewed_keys(solutions_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return ``(_digest, _lanes)`` for join keys that produce too many rows for one task.

    Adaptive query execution cannot detect this skew because it only measures join inputs.
    """
    solution_counts, request_counts = (
        df.groupBy("_digest").agg(F.count("*").alias(name))
        for df, name in ((solutions_df, "offers"), (requests_df, "requests"))
    )
    num_salts = F.least(
        "offers", F.ceil(F.col("offers") / ANSWERS_PER_LANE * F.col("requests"))
    )
    salt_counts = solution_counts.join(request_counts, "_digest").select(
        "_digest", num_salts.alias("_lanes")
    )
    return salt_counts.filter(F.col("_lanes") > 1)


def bind_each(solutions: DataFrame, parameters: DataFrame) -> DataFrame:
    """Return all matching solutions for each request.

    A column of ``parameters`` named after a variable binds that variable where it is not null.
    Other columns, such as a request ID, are passed through to each result row.
    """
    solutions, parameters = align_variable_types([solutions, parameters])
    names = _parameter_names(solutions, parameters)
    passthrough_cols = [name for name in parameters.columns if name not in names]
    key_hash = F.xxhash64("_key")
    num_salts = F.coalesce("_lanes", F.lit(1))
    requests_df = parameters.select(
        *passthrough_cols, F.struct(*names).alias("_key")
    ).withColumn("_digest", key_hash)
    solutions_df = _key_solutions(solutions, parameters, names).withColumn(
        "_digest", key_hash
    )
    with TempTableScope() as temp_tables:
        skewed_keys, total_salts = temp_tables.save_measured(
            _find_skewed_keys(solutions_df, requests_df), F.sum("_lanes")
        )
        temp_tables.keep(skewed_keys)
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    requests_df = requests_df.join(skewed_keys, "_digest", "left").withColumn(
        "_lane", exploded_salts
    )
    salt = F.pmod(F.xxhash64(*solutions.columns), num_salts)
    solutions_df = solutions_df.join(skewed_keys, "_digest", "left").withColumn(
        "_lane", salt
    )
    if total_salts:
        # An explicit partition count stops AQE from coalescing the salted partitions, whose input is small.
        shuffle_partitions = int(
            solutions.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_partitions = min(
            shuffle_partitions + total_salts // _LANES_PER_TASK, _MOST_TASKS
        )
        solutions_df = solutions_df.repartition(num_partitions, "_key", "_lane")
    return solutions_df.join(requests_df, ["_key", "_lane"]).select(
        *passthrough_cols, *solutions.columns
    )


def ask_each(solutions: DataFrame, parameters: DataFrame) -> DataFrame:
    """Add a boolean ``answer`` to each row of ``parameters`` without joining it to every match."""
    solutions, parameters = align_variable_types([solutions, parameters])
    names = _parameter_names(solutions, parameters)
    requests_df = parameters.withColumn("_key", F.struct(*names))
    solution_keys = (
        _key_solutions(solutions, parameters, names).select("_key").distinct()
    )
    lookup_df = prepare_for_skew_join(solution_keys.withColumn("_found", F.lit(True)))
    return requests_df.join(lookup_df, "_key", "left").select(
        *parameters.columns, F.col("_found").isNotNull().alias("answer")
    )


def render_request_queries(parameters: DataFrame, form: str) -> DataFrame:
    """Add ``query``: the SELECT or ASK for ``?a ?b ?c`` with the request's terms substituted.

    The query is null if the request binds a blank node, which would act as a variable, or an
    invalid IRI, which could allow query injection.
    """
    pattern = []
    projection = []
    is_renderable = F.lit(True)
    for name in "abc":
        value = as_term(parameters, name)
        variable = F.lit(f"?{name}")
        pattern.append(F.coalesce(format_term(value), variable))
        binding = F.concat(F.lit("("), format_term(value), F.lit(f" AS ?{name})"))
        projection.append(F.coalesce(binding, variable))
        is_valid_tag = value["lang"].isNull() | is_full_match(
            value["lang"], LANGUAGE_TAG_PATTERN
        )
        is_renderable &= (
            F.when(is_literal(value), is_valid_iri(value["dt"]) & is_valid_tag)
            .when(is_iri(value), is_valid_iri(value["text"]))
            .otherwise(value.isNull())
        )
    header = (
        [F.lit("ASK")]
        if form == "ask"
        else [F.lit("SELECT"), *projection, F.lit("WHERE")]
    )
    query = F.concat_ws(" ", *header, F.lit("{"), *pattern, F.lit("}"))
    return parameters.withColumn("query", F.when(is_renderable, query))
