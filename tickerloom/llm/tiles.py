"""Plan which blocks of the incidence matrix to multiply, and which of their rows to include.

A tile is a pair of blocks. For each row assigned to a tile, a plan holds its ``node``, its own
``block``, and the tile's ``left_block`` and ``right_block``. Rows are grouped by the lowest node
they share a rare shingle with, and large groups are split. This keeps most edges in diagonal tiles.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tickerloom.operators.joins import join_skewed
from tickerloom.sources.scratch import Scratch

# A row with more shingles than this counts as multiple rows when sizing blocks.
_ROW_SHINGLES = 512


def find_shared_entries(rows: DataFrame) -> DataFrame:
    """Return ``rarest`` entries whose ``column`` is shared, with its lowest node as ``leader``."""
    entries = rows.select("node", "n_shingles", explode("rarest").alias("column"))
    shared_columns = (
        entries.groupBy("column")
        .agg(F.min("node").alias("leader"), count("*").alias("holders"))
        .filter(col("holders") > 1)
        .drop("holders")
    )
    return join_skewed(entries, shared_columns, ["column"])


def split_groups(entries: DataFrame, block_rows: int) -> DataFrame:
    """The ``leader`` and the ``part`` of each ``node`` whose group takes several blocks."""
    return (
        _assign_blocks(entries, block_rows)
        .filter(col("parts") > 1)
        .select("node", "leader", "part")
    )


def plan_all_tiles(
    entries: DataFrame,
    cliques: DataFrame,
    threshold: Fraction,
    block_rows: int,
    scratch: Scratch,
) -> DataFrame:
    """Plan tiles that compare each candidate pair exactly once, unless both rows are in one clique.

    A column's ``host`` is the clique with the most rows in it; its other rows are outliers
    (``stray``). The plan identifies each row's ``clique`` by its root. Rows not in ``cliques`` are
    treated as singleton cliques.
    """
    members = cliques.select("node", "root")
    entries_with_roots = scratch.table(_with_roots(entries, members))
    dominant_cliques = scratch.table(
        entries_with_roots.filter(isnotnull("root"))
        .groupBy("column", "root")
        .count()
        .groupBy("column")
        .agg(F.max(struct("count", "root"))["root"].alias("host"))
    )
    is_outlier = coalesce(col("root") != col("host"), lit(True))
    group_key = struct(
        isnull("root").alias("alone"), coalesce("root", "leader").alias("node")
    )
    joined_entries = join_skewed(
        entries_with_roots, dominant_cliques, ["column"], "left"
    )
    flagged_entries = joined_entries.select(
        "node",
        "n_shingles",
        "column",
        is_outlier.alias("stray"),
        group_key.alias("leader"),
    )
    plan = _plan_outlier_tiles(flagged_entries, threshold, block_rows, scratch).join(
        members, "node", "left"
    )
    return plan.withColumn("clique", coalesce("root", "node")).drop("root")


def plan_adjacent_tiles(entries: DataFrame, block_rows: int) -> DataFrame:
    """Pair each block with itself and the next in its group, connecting most rows at linear cost."""
    part = col("part")
    adjacent_parts = sequence(
        greatest(part - 1, lit(0)), least(part + 1, col("parts") - 1)
    )
    candidates = _assign_blocks(entries, block_rows).withColumn(
        "other_part", explode(adjacent_parts)
    )
    return _assign_tiles(candidates, xxhash64("leader", "other_part"))


def plan_cross_component_tiles(
    entries: DataFrame,
    roots: DataFrame,
    threshold: Fraction,
    block_rows: int,
    scratch: Scratch,
) -> DataFrame:
    """Plan tiles that cover every candidate pair whose rows currently have different ``roots``.

    In each such pair, at least one row is an outlier: it is outside the largest component containing
    the shared column. Rows within that component need no further comparison, whatever its size. Its
    outliers are grouped together so that it is compared against few blocks.
    """
    members = roots.union(roots.select("root", "root").distinct())
    component_sizes = members.groupBy("root").agg(count("*").alias("size"))
    component = struct(
        (-coalesce("size", lit(1))).alias("rank"),
        coalesce("root", "node").alias("root"),
    )
    entries_with_roots = entries.join(
        join_skewed(members, component_sizes, ["root"]), "node", "left"
    )
    cross_component_columns = (
        entries_with_roots.groupBy("column")
        .agg(F.min(component).alias("largest"), F.max(component).alias("smallest"))
        .filter(col("largest") != col("smallest"))
    )
    is_outlier = component != col("largest")
    group_key = struct((~is_outlier).alias("belongs"), "largest")
    flagged_entries = join_skewed(
        entries_with_roots, cross_component_columns, ["column"]
    ).select(
        "node",
        "n_shingles",
        "column",
        is_outlier.alias("stray"),
        group_key.alias("leader"),
    )
    return _plan_outlier_tiles(
        scratch.table(flagged_entries), threshold, block_rows, scratch
    )


def _with_roots(entries: DataFrame, members: DataFrame) -> DataFrame:
    """Annotate entries with their row's ``root``, if any, and their row's minimum ``leader``.

    The root is joined once per row instead of once per entry. Each collected list is bounded by the
    size of a single text.
    """
    rows = entries.groupBy("node").agg(
        F.max("n_shingles").alias("n_shingles"),
        F.min("leader").alias("leader"),
        collect_list("column").alias("column"),
    )
    return rows.join(members, "node", "left").withColumn("column", explode("column"))


def _plan_outlier_tiles(
    entries: DataFrame, threshold: Fraction, block_rows: int, scratch: Scratch
) -> DataFrame:
    """Plan tiles for row pairs that share a column, include an outlier and pass the size filter."""
    blocks = _assign_blocks(entries, block_rows).select("node", "block")
    entries_with_blocks = scratch.table(entries.drop("leader").join(blocks, "node"))
    outlier_flags_to_match = when(bool_or("stray"), lit([True, False])).otherwise(
        lit([True])
    )
    block_stats = (
        entries_with_blocks.groupBy("column", col("block").alias("other_block"))
        .agg(
            F.min("n_shingles").alias("smallest"),
            F.max("n_shingles").alias("largest"),
            outlier_flags_to_match.alias("stray"),
        )
        .withColumn("stray", explode("stray"))
    )
    numerator, denominator = threshold.as_integer_ratio()
    candidates = (
        join_skewed(entries_with_blocks, block_stats, ["column", "stray"])
        .filter(col("largest") * denominator >= col("n_shingles") * numerator)
        .filter(col("n_shingles") * denominator >= col("smallest") * numerator)
    )
    return _assign_tiles(candidates, col("other_block")).distinct()


def _assign_blocks(entries: DataFrame, block_rows: int) -> DataFrame:
    """Assign each row a ``block`` by hash-partitioning its group into ``parts`` blocks."""
    members = entries.groupBy("node").agg(
        F.min("leader").alias("leader"),
        ceil(F.max("n_shingles") / _ROW_SHINGLES).alias("room"),
    )
    groups = members.groupBy("leader").agg(
        ceil(F.sum("room") / block_rows).alias("parts")
    )
    return (
        join_skewed(members, groups, ["leader"])
        .withColumn("part", pmod(xxhash64("node"), col("parts")))
        .withColumn("block", xxhash64("leader", "part"))
    )


def _assign_tiles(candidates: DataFrame, other_block: Column) -> DataFrame:
    left, right = (fn(col("block"), other_block) for fn in (least, greatest))
    return candidates.select(
        "node", "block", left.alias("left_block"), right.alias("right_block")
    )
