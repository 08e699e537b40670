"""Row operators for null filtering, deduplication and top-N selection."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
)

SortOrder = Sequence[Column | str]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def explode_named_values(values: Mapping[str, Column]) -> Column:
    """Explode a mapping into one row per entry, with ``name`` and ``value`` columns."""
    entries = [
        struct(lit(k).alias("name"), v.alias("value")) for k, v in values.items()
    ]
    return inline(array(*entries))


def repartition_by_row_count(
    rows: DataFrame, key: str, rows_per_task: int
) -> DataFrame:
    """Repartition materialized data by row count, not byte size, for expensive per-row work."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(parallelism, rows.count() // rows_per_task), key)


def prevent_filter_pushdown(rows: DataFrame) -> DataFrame:
    """Add an optimizer barrier that blocks pushdown of later filters, leaving the data unchanged.

    Catalyst pushes a filter through a projection by inlining the projected expressions into it.
    A filter on a parsed value cannot reach the scan anyway, and would parse every value again.
    The barrier also blocks column pruning, so select only the required columns first.
    """
    return rows.select(inline(array(struct("*"))))


def drop_missing(rows: DataFrame, *required: str) -> DataFrame:
    """Drop rows with a null in any required column, without re-evaluating parsing expressions."""
    all_non_null = reduce(lambda a, b: a & b, map(isnotnull, required))
    return prevent_filter_pushdown(rows).filter(all_non_null)


def _deduplicate_by_key(
    agg_fn: Callable[..., Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    grouped = rows.groupBy(*keys)
    if len(order) == 1:
        # Separate fixed-width buffers allow a hash aggregate; a struct forces a sort aggregate.
        return grouped.agg(*[agg_fn(name, order[0]).alias(name) for name in value_cols])
    selected_row = agg_fn(struct(*value_cols), struct(*order)).alias("winner")
    return grouped.agg(selected_row).select(*keys, "winner.*")


def last_per_key(rows: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Deduplicate by key, keeping the last row in sort order. Tied rows must be exact duplicates.

    Uses an aggregate instead of a window, so each task reduces a skewed key to one row before
    the shuffle.
    """
    return _deduplicate_by_key(max_by, rows, keys, order)


def first_per_key(rows: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order; see ``last_per_key``."""
    return _deduplicate_by_key(min_by, rows, keys, order)


def top_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based ``rank_no``.

    Spark applies limits of up to 1,000 in each task before the shuffle, so skewed groups are safe.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn("rank_no", rank).filter(col("rank_no") <= limit)


def filter_last_group(ranked_df: DataFrame, group_col: str) -> DataFrame:
    """Filter a ``top_per_group`` result to the group with the largest key, in a single pass."""
    rows_by_group = ranked_df.groupBy(group_col).agg(
        collect_list(struct("*")).alias("rows")
    )
    return rows_by_group.orderBy(desc(group_col)).limit(1).select(inline("rows"))
