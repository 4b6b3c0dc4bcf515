"""Skew-resistant joins, windows and concatenations for data with hot keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadframes.plans.lineage import materialize

WHOLE_TEXT_BYTES = 64 * 2**20

# Target number of group members per salt bucket when generating pairs.
MEMBERS_PER_LANE = 2048
MEMBERS_PER_TASK = 200_000

_MOST_PARTITIONS = 2**31 - 1

# Target number of rows sorted by each task of a salted join.
ROWS_PER_TASK = 200_000
_LANES_PER_TASK = 20
_SLOTS = 2**16


def prepare_for_skew_join(agg_df: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined on its grouping keys to a potentially skewed DataFrame.

    AQE splits a skewed partition only when both join inputs come directly from a shuffle. An
    aggregate is already partitioned by its keys and is not reshuffled, so a hot key would stay in
    one task. This coalesce merges no partitions; it only discards the known output partitioning.
    """
    return agg_df.coalesce(_MOST_PARTITIONS)


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed or null, to an aggregate with one row per key.

    The join is null-safe, as required for the default graph and missing tags. Only the key columns
    of ``df`` are retained, so ``how`` must be ``inner``, ``left``, ``semi`` or ``anti``.
    """
    aliases = {key: f"_summary_{key}" for key in keys}
    condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    )
    joined = df.join(
        prepare_for_skew_join(agg_df).withColumnsRenamed(aliases), condition, how
    )
    return joined.drop(*aliases.values())


def repartition_by_workload(
    df: DataFrame, keys: Sequence[str], total_work: int, work_per_task: int
) -> DataFrame:
    """Repartition by ``keys``, deriving the partition count from workload rather than data size."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, total_work // work_per_task + 1), *keys)


def generate_group_pairs(
    df: DataFrame, group_col: str, member_col: str, *extra_cols: str
) -> DataFrame:
    """Generate every pair ``(a, b)`` of members within each group, with the smaller member first.

    Their ``extra_cols`` follow as ``x_<name>`` and ``y_<name>``, in either order. Groups are salted
    into buckets of bounded size, and each pair of buckets is cross-joined as one tile. Only members
    are shuffled: pairs are streamed, and can be counted or filtered without being materialized.
    """
    df = df.dropna(subset=group_col)
    fields = (member_col, *extra_cols)
    large_groups = (
        df.groupBy(group_col).count().filter(F.col("count") > MEMBERS_PER_LANE)
    )
    large_groups = materialize(
        large_groups.withColumn("_lanes", F.ceil(F.col("count") / MEMBERS_PER_LANE))
    )
    num_replicas = large_groups.agg(F.expr("sum(count * (_lanes - 1))")).first()[0] or 0
    num_salts = F.coalesce("_lanes", F.lit(1))
    own_salt = F.col("_own")
    other_salt = F.col("_other")
    salted = df.join(F.broadcast(large_groups.drop("count")), group_col, "left").select(
        group_col,
        F.struct(*fields).alias("_row"),
        F.pmod(F.xxhash64(member_col), num_salts).alias("_own"),
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_other"),
    )
    tile_keys = [group_col, "_low", "_high"]
    salted = salted.withColumns(
        {
            "_low": F.least(own_salt, other_salt),
            "_high": F.greatest(own_salt, other_salt),
        }
    )
    pairs = (
        repartition_by_workload(
            salted, tile_keys, df.count() + num_replicas, MEMBERS_PER_TASK
        )
        .groupBy(*tile_keys)
        .agg(
            F.collect_list(F.when(own_salt <= other_salt, F.col("_row"))).alias("x"),
            F.collect_list(F.when(own_salt >= other_salt, F.col("_row"))).alias("y"),
        )
    )
    for side in "xy":
        aliases = (f"{side}_{field}" for field in fields)
        pairs = pairs.select("*", F.inline(side).alias(*aliases)).drop(side)
    x = F.col(f"x_{member_col}")
    y = F.col(f"y_{member_col}")
    return pairs.filter((F.col("_low") < F.col("_high")) | (x < y)).select(
        F.least(x, y).alias("a"),
        F.greatest(x, y).alias("b"),
        *(f"{side}_{name}" for side in "xy" for name in extra_cols),
    )


class SkewStats(NamedTuple):
    """A table's row count (``rows``) and the salt counts needed for its hot keys (``lanes``)."""

    rows: int
    lanes: DataFrame | None


def measure_key_skew(df: DataFrame, key: str) -> SkewStats:
    """Compute the skew statistics of a join key for ``salted_join``.

    Rows are counted in a fixed number of hash slots, so the result is small for any input.
    """
    row_count = df.count()
    if row_count <= ROWS_PER_TASK:
        return SkewStats(row_count, None)
    slot_counts = df.groupBy(_slot(key).alias("_slot")).count()
    rows_per_salt = max(ROWS_PER_TASK // _LANES_PER_TASK, 4 * row_count // _SLOTS)
    num_salts = F.ceil(F.col("count") / rows_per_salt).alias("_lanes")
    return SkewStats(
        row_count,
        materialize(slot_counts.select("_slot", num_salts).filter("_lanes > 1")),
    )


def _slot(key: str) -> Column:
    return F.pmod(F.xxhash64(key), _SLOTS)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    skew_stats: SkewStats,
    how: str = "inner",
) -> DataFrame:
    """Perform an ``inner`` or ``left`` join with bounded task sizes despite skew in the first key.

    Rows with a hot key are salted, and matching lookup rows are replicated for each salt. AQE
    detects skew by compressed size, so it can leave millions of similar rows to sort in one task.
    """
    if skew_stats.lanes is None:
        return df.join(lookup, list(keys), how)
    num_salts = F.coalesce("_lanes", F.lit(1)).cast("bigint")
    salted_keys = [*keys, "_lane"]

    def salt_and_repartition(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.join(
            F.broadcast(skew_stats.lanes), _slot(keys[0]) == F.col("_slot"), "left"
        )
        salted = with_salt_counts.select(*side.columns, salt.alias("_lane"))
        return repartition_by_workload(
            salted, salted_keys, skew_stats.rows, ROWS_PER_TASK
        )

    left = salt_and_repartition(df, F.pmod(F.xxhash64(*df.columns), num_salts))
    right = salt_and_repartition(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return left.join(right, salted_keys, how).drop("_lane")


def _with_range_blocks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition rows into evenly sized blocks and add the partition ID as ``_block``."""
    return df.repartitionByRange(*columns).withColumn("_block", F.spark_partition_id())


def add_preceding_max(
    df: DataFrame, keys: Sequence[str], order: str, value: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the maximum ``value`` over the group's preceding rows, or null.

    ``order`` must be unique within a group. A plain window would sort a whole group in one task.
    Instead, the window runs within evenly sized range partitions, and a table with one row per
    partition propagates each group's running maximum across partition boundaries.
    """
    blocks = materialize(
        _with_range_blocks(df.withColumn("_value", value), [*keys, order])
    )
    last_groups = blocks.groupBy("_block").agg(
        F.max(F.struct(*keys, "_value")).alias("last")
    )
    carryover = last_groups.select("_block", "last.*").select(
        *keys,
        F.max("_value")
        .over(Window.partitionBy(*keys).orderBy("_block"))
        .alias("_carried"),
        (F.col("_block") + 1).alias("_block"),
    )
    preceding_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_local_max = blocks.withColumn(name, F.max("_value").over(preceding_window))
    return (
        join_aggregate(with_local_max, carryover, [*keys, "_block"], "left")
        .withColumn(name, F.greatest(name, "_carried"))
        .drop("_block", "_value", "_carried")
    )


def _concat_ordered(order: Sequence[str], separator: str) -> Column:
    if not order:
        return F.array_join(F.sort_array(F.collect_list("text")), separator)
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(*order, "text")))["text"], separator
    )


def find_large_groups(
    df: DataFrame, keys: Sequence[str], row_bytes: Column, most: int | None = None
) -> DataFrame:
    """Return the keys of groups whose text is too large to concatenate in a single task."""
    group_sizes = df.groupBy(*keys).agg(F.sum(row_bytes).alias("_bytes"))
    return group_sizes.filter(F.col("_bytes") > (most or WHOLE_TEXT_BYTES)).select(
        *keys
    )


def concat_in_parts(
    fragments: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    large_groups: DataFrame,
    separator: str = "",
) -> DataFrame:
    """Concatenate each group's ``text``, sorted by ``order`` then text, into ``(keys, part, text)``.

    A regular group produces a single row, part 0. A group in ``large_groups`` is sorted and
    concatenated in parallel, producing one part per task, numbered in ascending text order.
    """
    if large_groups.isEmpty():
        with_parts = fragments.withColumn("part", F.lit(0))
    else:
        large_groups = materialize(large_groups)
        single_part = join_aggregate(
            fragments, large_groups, large_groups.columns, "anti"
        ).withColumn("part", F.lit(0))
        multi_part = _with_range_blocks(
            join_aggregate(fragments, large_groups, large_groups.columns, "semi"),
            [*keys, *order, "text"],
        )
        with_parts = single_part.union(
            multi_part.select(*fragments.columns, F.col("_block") + 1)
        )
    return with_parts.groupBy(*keys, "part").agg(
        _concat_ordered(order, separator).alias("text")
    )


def merge_parts(
    parts: DataFrame, keys: Sequence[str], name: str, separator: str = ""
) -> DataFrame:
    """Concatenate each group's parts into a single value, subject to Spark's 2 GB limit.

    Single-part groups pass through without a shuffle.
    """
    is_single_part = F.col("part") == 0
    merged = (
        parts.filter(~is_single_part)
        .groupBy(*keys)
        .agg(_concat_ordered(["part"], separator))
    )
    return (
        parts.filter(is_single_part)
        .select(*keys, F.col("text").alias(name))
        .union(merged)
    )
