"""Detect cliques of similar incidence matrix rows from set sizes, without pairwise comparison.

Two rows that contain ``a`` and ``b`` columns of a core set of size ``c`` share at least
``a + b - c`` columns. Near-duplicates of a heavily copied page can therefore be compared once with
the core instead of with each other. Any core yields valid links; a poor one only leaves more rows
for the matrix multiplication.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, size

from tickerloom.llm.slabs import flatten_lists
from tickerloom.operators.joins import join_skewed
from tickerloom.sources.scratch import Scratch

_CORE_SCHEMA = "leader BIGINT, core ARRAY<BIGINT>"


def find_cliques(
    members: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Return each clique ``node``, its ``root`` (lowest node) and its in-clique ``links`` count.

    ``members`` holds matrix rows with their group's ``leader`` and their ``part`` of that group.
    Each group yields at most one clique, based on the core of its first part.
    """
    cores = (
        members.filter(col("part") == 0)
        .groupBy("leader")
        .applyInArrow(_compute_core_columns, _CORE_SCHEMA)
    )
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = 2 * size(array_intersect("columns", "core")).cast("long") - size(
        "core"
    )
    clique_members = scratch.table(
        join_skewed(members, scratch.table(cores), ["leader"])
        .filter(
            min_overlap * (denominator + numerator) >= 2 * col("n_shingles") * numerator
        )
        .select("node", "leader", "copies")
    )
    cliques = clique_members.groupBy("leader").agg(
        F.min("node").alias("root"), F.sum("copies").alias("all")
    )
    links = (col("all") - col("copies")).alias("links")
    return scratch.table(
        join_skewed(clique_members, cliques, ["leader"]).select("node", "root", links)
    )


def _compute_core_columns(block: pa.Table) -> pa.Table:
    """Return the columns present in more than half of a block's rows."""
    columns, row_counts = np.unique(
        flatten_lists(block["columns"])[0], return_counts=True
    )
    core = pa.array([columns[2 * row_counts > len(block)]], pa.list_(pa.int64()))
    return pa.table({"leader": block["leader"][:1], "core": core})
