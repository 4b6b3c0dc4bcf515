"""Global row numbering without shuffling the table to a single partition.

Rows are numbered within each partition, and only one total per partition is collected to compute
the partition offsets.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadframes.plans.constants import constant
from quadframes.plans.lineage import materialize_preserving_partitions


def _with_partition_offsets(df: DataFrame, weight: Column) -> tuple[DataFrame, int]:
    """Add ``_partition``, ``_index`` (position in it) and ``_start`` (weight of prior partitions)."""
    # The lower 33 bits of this ID hold the row number within the partition.
    local_index = F.monotonically_increasing_id() % 2**33
    position_cols = {"_partition": F.spark_partition_id(), "_index": local_index}
    checkpointed = materialize_preserving_partitions(df.withColumns(position_cols))
    totals = dict(checkpointed.groupBy("_partition").agg(F.sum(weight)).collect())
    sizes = (
        totals.get(partition_id, 0)
        for partition_id in range(max(totals, default=0) + 1)
    )
    offsets = list(accumulate(sizes, initial=0))
    offset = constant(offsets, "array<long>")[F.col("_partition")]
    return checkpointed.withColumn("_start", offset), offsets[-1]


def add_row_index(df: DataFrame, output_col: str) -> tuple[DataFrame, int]:
    """Add a consecutive zero-based index in the current row order, and also return the row count."""
    with_offsets, row_count = _with_partition_offsets(df, F.lit(1))
    return (
        with_offsets.select(
            (F.col("_start") + F.col("_index")).alias(output_col), *df.columns
        ),
        row_count,
    )


def add_running_total(
    df: DataFrame, weight_col: str, output_col: str
) -> tuple[DataFrame, int]:
    """Add the sum of ``weight_col`` over all preceding rows, and also return the grand total."""
    with_offsets, total = _with_partition_offsets(df, F.col(weight_col))
    running_sum = F.sum(weight_col).over(
        Window.partitionBy("_partition").orderBy("_index")
    )
    preceding_sum = F.col("_start") + running_sum - F.col(weight_col)
    return with_offsets.select(*df.columns, preceding_sum.alias(output_col)), total
