"""Sequential IDs, ranks and exact medians without moving a table or group to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    get,
    monotonically_increasing_id,
    shiftright,
    when,
)

from tickerloom.operators.joins import join_skewed
from tickerloom.operators.rows import SortOrder
from tickerloom.sources.scratch import Scratch

# ``monotonically_increasing_id`` stores the row offset within a partition in this many low bits,
# and the partition ID in the upper bits.
_ROW_OFFSET_BITS = 33


def number_rows(
    df: DataFrame, order: SortOrder, output_col: str, scratch: Scratch | None = None
) -> DataFrame:
    """Add consecutive row numbers 1..n in the given order, which must have no ties.

    The sort range-partitions rows evenly, splitting a skewed leading key by the remaining keys.
    A row's number is its position in its partition plus the row count of all preceding partitions.
    The sorted data is materialized because a second sort would sample different range boundaries.
    """
    scratch = scratch or Scratch(df.sparkSession)
    sorted_df = scratch.table(
        df.orderBy(*order).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_OFFSET_BITS).cast("int")
    row_offset = col(output_col).bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)

    if len(sorted_df.inputFiles()) <= 1:
        return sorted_df.withColumn(output_col, row_offset + 1)
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    starts = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    partition_starts = expr(f"array({', '.join(f'{start}L' for start in starts)})")
    return sorted_df.withColumn(
        output_col, get(partition_starts, partition_id) + row_offset
    )


def number_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    Intended for a few large groups, where a window would sort each group in a single task.
    Group keys must not be null.
    """
    numbered = number_rows(df, [*group_cols, *order], "position", scratch)
    group_stats = numbered.groupBy(*group_cols).agg(
        F.min("position").alias("group_start"), count("*").alias("group_size")
    )
    return (
        join_skewed(numbered, group_stats, group_cols)
        .withColumn("position", col("position") - col("group_start") + 1)
        .drop("group_start")
    )


def exact_median(value_col: str) -> Column:
    """Return a median aggregate for groups that ``number_within_groups`` ordered by ``value_col``.

    Avoids the built-in ``median``, which buffers all of a group's values in one task's memory.
    """
    is_median_row = F.abs(col("position") * 2 - col("group_size") - 1) <= 1
    return avg(when(is_median_row, col(value_col)))


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    id_col: str,
    output_col: str,
) -> DataFrame:
    """Rank rows within each group by descending ``value_col``, with SQL ``RANK`` tie semantics.

    ``id_col`` must uniquely identify rows within a group.
    """
    numbered = number_within_groups(df, group_cols, [desc(value_col), id_col])
    ranks = numbered.groupBy(*group_cols, value_col).agg(
        F.min("position").alias(output_col)
    )
    return join_skewed(numbered, ranks, [*group_cols, value_col]).drop(
        "position", "group_size"
    )
