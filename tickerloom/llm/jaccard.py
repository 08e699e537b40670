"""Exact Jaccard similarity join on word shingles, using a blocked incidence matrix product.

Documents with identical shingle sets are deduplicated into one matrix row. Rows that share rare
shingles go in the same block, and two blocks are multiplied only if they share a rare shingle and
pass the size filter. Each task reduces its product to link counts and a spanning forest, so a
cluster of near-duplicates is never expanded into all of its pairs. In a large group, rows whose
sizes already guarantee a link are not multiplied with each other at all.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    monotonically_increasing_id,
    size,
    struct,
    zeroifnull,
)

from tickerloom.llm.cliques import find_cliques
from tickerloom.llm.incidence import build_incidence_rows, text_digest
from tickerloom.llm.slabs import flatten_lists, temp_column_name
from tickerloom.llm.sparse_product import count_overlaps
from tickerloom.llm.tiles import (
    plan_all_tiles,
    plan_cross_component_tiles,
    plan_adjacent_tiles,
    find_shared_entries,
    split_groups,
)
from tickerloom.operators.components import connected_components, find_component_roots
from tickerloom.operators.joins import join_skewed
from tickerloom.sources.scratch import Scratch, materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
SHARD_BYTES = 4 << 20
BLOCK_ROWS = 1024
MAX_BROADCAST_ROWS = 500_000

_EDGE_SCHEMA = "node BIGINT, root BIGINT, links BIGINT"


def jaccard_join(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    shard_bytes: int = SHARD_BYTES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Returns each row's ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in its connected
    component) and ``n_links`` (the number of other rows it is similar to). There are no false
    negatives, and the threshold is inclusive. Shingles are compared by their 64-bit hashes.

    A text shorter than ``width`` words is one shingle, a null or blank text has no shingles or
    links, and long texts are not truncated. Rows with duplicate or null ids are treated as regular
    documents, and a component with only null ids has a null id. Other columns are ignored. Empty
    input returns an empty DataFrame.
    """
    with Scratch(docs.sparkSession) as scratch:
        matrix = _IncidenceMatrix(docs, width, threshold, shard_bytes, scratch)
        large_group_rows = matrix.rows_of(
            scratch.table(split_groups(matrix.entries, block_rows))
        )
        cliques = find_cliques(large_group_rows, matrix.threshold, scratch)
        plan = plan_all_tiles(
            matrix.entries, cliques, matrix.threshold, block_rows, scratch
        )
        links = matrix.multiply(plan).unionByName(cliques)
        link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
        shingle_sets = matrix.named_sets(_find_components(links)).join(
            link_counts, "node", "left"
        )
        n_links = zeroifnull(col("copies") - 1) + zeroifnull("links")
        component_id = col("first.doc_id").alias("component_id")
        result = matrix.documents_of(shingle_sets).withColumn("n_links", n_links)
        return materialize(
            result.select("doc_id", "n_shingles", component_id, "n_links")
        )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    shard_bytes: int = SHARD_BYTES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Keep the row with the lowest id in each ``jaccard_join`` component, with all its columns.

    Link counts are not needed here, so adjacent blocks are multiplied first, followed by only the
    rows still in different components. This takes linear time for any cluster of near-duplicates.

    Null ids sort last, and identical rows are kept once. Rows without words are always kept. The
    keys to drop are broadcast if there are at most ``MAX_BROADCAST_ROWS``; otherwise a regular join
    is used.
    """
    key_col = temp_column_name()
    is_first_col = temp_column_name()
    with Scratch(docs.sparkSession) as scratch:
        matrix = _IncidenceMatrix(docs, width, threshold, shard_bytes, scratch)
        initial_roots = _find_components(
            matrix.multiply(plan_adjacent_tiles(matrix.entries, block_rows))
        )
        plan = plan_cross_component_tiles(
            matrix.entries, initial_roots, matrix.threshold, block_rows, scratch
        )
        roots = _find_components(
            matrix.multiply(scratch.table(plan))
            .drop("links")
            .unionByName(initial_roots)
        )
        is_first = col("first") == _dedup_sort_key()
        duplicates = materialize(
            matrix.documents_of(matrix.named_sets(roots))
            .filter(col("n_shingles") > 0)
            .groupBy(
                struct("doc_id", "digest").alias(key_col), is_first.alias(is_first_col)
            )
            .count()
            .filter(~col(is_first_col) | (col("count") > 1))
        )
    if duplicates.count() <= MAX_BROADCAST_ROWS:
        duplicates = broadcast(duplicates)
    join_key = struct(
        col("doc_id").cast("long").alias("doc_id"), text_digest().alias("digest")
    )
    unique_docs = docs.join(
        duplicates.select(key_col), join_key == col(key_col), "left_anti"
    )
    if (repeated_keys := duplicates.filter(is_first_col).select(key_col)).isEmpty():
        return unique_docs
    return unique_docs.union(
        docs.join(repeated_keys, join_key == col(key_col))
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def _dedup_sort_key() -> Column:
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest")


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(
        links.filter(col("node") != col("root")).select("node", "root")
    )


class _IncidenceMatrix:
    """Materialized incidence matrix with one ``node`` per distinct shingle set."""

    def __init__(
        self,
        docs: DataFrame,
        width: int,
        threshold: float,
        shard_bytes: int,
        scratch: Scratch,
    ):
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, the width at least 1"
            )
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        rows = build_incidence_rows(docs, width, self.threshold, shard_bytes)
        self._scratch = scratch
        self._rows = scratch.table(
            rows.withColumn("node", monotonically_increasing_id())
        )
        self._sets = scratch.table(
            self._rows.filter(col("n_shingles") > 0)
            .groupBy("fingerprint")
            .agg(
                F.min("node").alias("node"),
                F.min(_dedup_sort_key()).alias("first_copy"),
                count("*").alias("copies"),
            )
        )
        distinct_rows = self._rows.join(self._sets, "node", "left_semi")
        self.entries = scratch.table(find_shared_entries(distinct_rows))

    def rows_of(self, nodes: DataFrame) -> DataFrame:
        """Join each ``node`` to its ``n_shingles``, ``columns`` and number of ``copies``."""
        nonempty = self._rows.filter(size("columns") > 0).select(
            "node", "n_shingles", "columns"
        )
        return nonempty.join(nodes, "node").join(
            self._sets.select("node", "copies"), "node"
        )

    def multiply(self, plan: DataFrame) -> DataFrame:
        """Return the ``links`` count and component ``root`` of each linked ``node``, per tile.

        If the plan has a ``clique`` column, links within a clique are excluded.
        """
        threshold = self.threshold
        return self._scratch.table(
            self.rows_of(plan)
            .groupBy("left_block", "right_block")
            .applyInArrow(lambda tile: _multiply_tile(tile, threshold), _EDGE_SCHEMA)
        )

    def named_sets(self, roots: DataFrame) -> DataFrame:
        """Return each shingle set with its ``copies`` and its component's ``first`` document."""
        with_roots = self._sets.join(roots, "node", "left")
        with_roots = with_roots.withColumn("root", coalesce("root", "node"))
        first_docs = with_roots.groupBy("root").agg(F.min("first_copy").alias("first"))
        return join_skewed(with_roots, first_docs, ["root"])

    def documents_of(self, shingle_sets: DataFrame) -> DataFrame:
        """Join documents to their shingle sets. A document without words is its own ``first``."""
        docs = self._rows.select("doc_id", "digest", "n_shingles", "fingerprint")
        joined = join_skewed(docs, shingle_sets, ["fingerprint"], "left")
        return joined.withColumn("first", coalesce("first", _dedup_sort_key()))


def _multiply_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    left = tile.filter(pc.equal(tile["block"], tile["left_block"]))
    right = tile.filter(pc.equal(tile["block"], tile["right_block"]))
    left_nodes = left["node"].to_numpy()
    right_nodes = right["node"].to_numpy()
    overlaps = count_overlaps(
        flatten_lists(left["columns"]), flatten_lists(right["columns"])
    )

    numerator, denominator = threshold.as_integer_ratio()
    size_sums = np.add.outer(
        left["n_shingles"].to_numpy(), right["n_shingles"].to_numpy()
    )
    is_linked = overlaps * (denominator + numerator) >= size_sums * numerator
    if "clique" in tile.column_names:
        is_linked &= np.not_equal.outer(
            left["clique"].to_numpy(), right["clique"].to_numpy()
        )
    on_diagonal = tile["left_block"][0] == tile["right_block"][0]
    i, j = np.nonzero(np.triu(is_linked, 1) if on_diagonal else is_linked)

    nodes, roots = find_component_roots(left_nodes[i], right_nodes[j])
    endpoints = np.searchsorted(nodes, np.concatenate([left_nodes[i], right_nodes[j]]))
    copies = np.concatenate(
        [right["copies"].to_numpy()[j], left["copies"].to_numpy()[i]]
    )
    link_counts = np.bincount(endpoints, copies, len(nodes)).astype(np.int64)
    return pa.table({"node": nodes, "root": roots, "links": link_counts})
