"""SPARQL join, OPTIONAL, EXISTS, MINUS and UNION over DataFrames of solutions.

Two solutions are compatible when every variable bound in both has the same term, so an unbound
variable matches anything. Written as an ``OR`` condition, that rule forces a nested loop join.
Instead, each row is exploded into at most two *synthetic join keys* per nullable shared variable,
chosen so that compatible rows share exactly one. Every join is then an equi-join whose hot keys
Spark can split.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadframes.functions.variables import (
    align_variable_types,
    may_be_unbound,
    optional_variable,
    variables,
)
from quadframes.plans.skew import join_aggregate, prepare_for_skew_join

_BOTH_BOUND, _LEFT_UNBOUND, _ONLY_RIGHT_UNBOUND = range(3)


class _SharedVariables(NamedTuple):
    """Variables shared by two tables: always bound (``certain``) or nullable (``loose``)."""

    certain: list[str]
    loose: list[str]

    @property
    def names(self) -> list[str]:
        return [*self.certain, *self.loose]

    @property
    def points(self) -> list[str]:
        return [f"_point_{name}" for name in self.loose]

    @property
    def keys(self) -> list[str]:
        return [*self.certain, *self.points]


def _find_shared_variables(left: DataFrame, right: DataFrame) -> _SharedVariables:
    names = [name for name in variables(left) if name in right.columns]
    nullable = [
        name
        for name in names
        if may_be_unbound(left, name) or may_be_unbound(right, name)
    ]
    return _SharedVariables([name for name in names if name not in nullable], nullable)


def _compatibility_join_keys(value: Column, is_left: bool) -> Column:
    """Return a variable's synthetic join keys, one for each way the row can be compatible."""

    def make_key(case: int) -> Column:
        key_value = F.when(F.lit(case == _BOTH_BOUND), value)
        return F.struct(F.lit(case).alias("case"), key_value.alias("value"))

    if is_left:
        if_bound = [_BOTH_BOUND, _ONLY_RIGHT_UNBOUND]
        if_unbound = [_LEFT_UNBOUND]
    else:
        if_bound = [_BOTH_BOUND, _LEFT_UNBOUND]
        if_unbound = [_ONLY_RIGHT_UNBOUND, _LEFT_UNBOUND]
    bound_keys = F.array(*map(make_key, if_bound))
    unbound_keys = F.array(*map(make_key, if_unbound))
    return F.when(value.isNull(), unbound_keys).otherwise(bound_keys)


def _with_join_keys(
    table: DataFrame, shared: _SharedVariables, is_left: bool
) -> DataFrame:
    for name, key_col in zip(shared.loose, shared.points, strict=True):
        table = table.withColumn(
            key_col, F.explode(_compatibility_join_keys(F.col(name), is_left))
        )
    return table


def _join_compatible(left: DataFrame, right: DataFrame) -> DataFrame:
    left, right = align_variable_types([left, right])
    shared = _find_shared_variables(left, right)
    if not shared.names:
        raise ValueError(
            f"{variables(left)} and {variables(right)} have no variable in common"
        )
    right_aliases = {name: f"_right_{name}" for name in shared.loose}
    joined = _with_join_keys(left, shared, is_left=True).join(
        _with_join_keys(right, shared, is_left=False).withColumnsRenamed(right_aliases),
        shared.keys,
    )

    def merge_column(name: str) -> Column:
        if name not in right_aliases:
            return F.col(name)
        value = F.coalesce(name, right_aliases[name])
        is_nullable = may_be_unbound(left, name) and may_be_unbound(right, name)
        return optional_variable(value, name) if is_nullable else value.alias(name)

    return joined.select(
        *(merge_column(name) for name in dict.fromkeys(left.columns + right.columns))
    )


def join_patterns(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Join solutions from left to right on their shared variables.

    Raises ``ValueError`` for tables with no shared variable, since that would be a cross join.
    """
    return reduce(_join_compatible, others, first)


def union(*tables: DataFrame) -> DataFrame:
    """Union tables, keeping duplicates. Variables missing from a table are unbound in its rows."""
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        align_variable_types(tables),
    )
    nullable = {
        name
        for name in variables(combined)
        for table in tables
        if name not in table.columns or may_be_unbound(table, name)
    }
    columns = [
        optional_variable(F.col(name), name) if name in nullable else name
        for name in combined.columns
    ]
    return combined.select(*columns)


def _filter_by_match(
    left: DataFrame, right: DataFrame, how: str, overlap: bool
) -> DataFrame:
    """Semi or anti join on compatibility. ``overlap`` requires a variable bound on both sides."""
    left, right = align_variable_types([left, right])
    shared = _find_shared_variables(left, right)
    right_keys = (
        _with_join_keys(right, shared, is_left=False).select(*shared.keys).distinct()
    )
    if not shared.loose:
        return left.join(prepare_for_skew_join(right_keys), shared.keys, how).select(
            *left.columns
        )
    if overlap and not shared.certain:
        cases = F.array(*(F.col(key_col)["case"] for key_col in shared.points))
        right_keys = right_keys.filter(F.array_contains(cases, _BOTH_BOUND))
    left_keys = _with_join_keys(
        left.select(*shared.names).distinct(), shared, is_left=True
    )
    matched = (
        left_keys.join(prepare_for_skew_join(right_keys), shared.keys, "semi")
        .select(*shared.names)
        .distinct()
    )
    return join_aggregate(left, matched, shared.names, how)


def exists(left: DataFrame, right: DataFrame, negate: bool = False) -> DataFrame:
    """Keep left rows that have a compatible right row (or none, if ``negate``), without fan-out."""
    if not _find_shared_variables(left, right).names:
        return left.filter(~right.exists() if negate else right.exists())
    return _filter_by_match(left, right, "anti" if negate else "semi", overlap=False)


def minus(left: DataFrame, right: DataFrame) -> DataFrame:
    """Drop left rows that are compatible with a right row and share a bound variable with it."""
    if not _find_shared_variables(left, right).names:
        return left
    return _filter_by_match(left, right, "anti", overlap=True)


def optional(
    left: DataFrame, right: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Left outer join each row to the compatible right rows that satisfy ``condition``.

    Spark can split hot keys only on the left side of a left outer join. This instead uses an inner
    join, which handles skew on both sides, and unions the result with the unmatched left rows.
    """
    if condition is None:
        return union(_join_compatible(left, right), exists(left, right, negate=True))
    keyed_left = left.withColumn("_left_row", F.struct(*left.columns))
    matched = _join_compatible(keyed_left, right).filter(condition)
    unmatched = keyed_left.join(
        prepare_for_skew_join(matched.select("_left_row").distinct()),
        "_left_row",
        "anti",
    )
    return union(matched.drop("_left_row"), unmatched.drop("_left_row"))
