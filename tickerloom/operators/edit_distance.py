"""Fuzzy join that finds all string pairs within edit distance 2, without a cross join.

Each string is split into equal-width segments. Every way of deleting two segments produces a
signature: the hash of the remaining text. Deleting the segments that contain the edits makes two
similar strings equal, so they share a signature; strings that differ in more segments do not. An
equi-join on the signature generates candidates, which ``levenshtein`` verifies on the full strings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    concat,
    explode,
    greatest,
    left,
    levenshtein,
    lit,
    sequence,
    substr,
    when,
    xxhash64,
)

from tickerloom.operators.rows import repartition_by_row_count

MAX_DISTANCE = 2
# Maximum segments per string, which bounds the signature count regardless of string length.
SEGMENTS = 32
# A typical string expands to a few hundred signatures.
TEXTS_PER_TASK = 50_000


def _segment_width(length: Column) -> Column:
    return greatest(ceil(length / SEGMENTS), lit(1)).cast("int")


def _remove_one_segment(texts: DataFrame) -> DataFrame:
    """Generate every single-segment deletion from ``rest``, at or after the previous deletion.

    A deletion may also be one character shorter, to account for an insertion in the other string.
    """
    width = col("width")
    size = col("size")
    offset = col("place")
    # A zero-length deletion gives the same result at every offset, so generate it only once.
    max_offset = when(size > 0, greatest(F.length("rest"), offset)).otherwise(offset)
    return (
        texts.withColumn("size", explode(array(width - 1, width)))
        .withColumn("place", explode(sequence(offset, max_offset, width)))
        .withColumn(
            "rest", concat(left("rest", offset), substr("rest", offset + size + 1))
        )
    )


def _generate_signatures(texts: DataFrame, length_tolerance: int) -> DataFrame:
    """Generate signatures using the segment widths of all lengths within ``length_tolerance``."""
    widths = [
        _segment_width(F.length("text") + delta)
        for delta in (-length_tolerance, length_tolerance)
    ]
    originals = repartition_by_row_count(
        texts.toDF("text"), "text", TEXTS_PER_TASK
    ).select(
        "text",
        col("text").alias("rest"),
        lit(0).alias("place"),
        explode(array_distinct(array(*widths))).alias("width"),
    )
    variants = _remove_one_segment(_remove_one_segment(originals))
    return variants.select(
        "text", xxhash64("width", "rest").alias("signature")
    ).distinct()


def find_candidate_pairs(texts: DataFrame, targets: DataFrame) -> DataFrame:
    """Return candidate ``text`` and ``target`` pairs, with one row per shared signature."""
    # Force a sort-merge join: size estimates ignore the explode and could trigger a broadcast.
    target_index = (
        _generate_signatures(targets, 0)
        .withColumnRenamed("text", "target")
        .hint("merge")
    )
    return (
        _generate_signatures(texts, MAX_DISTANCE)
        .join(target_index, "signature")
        .drop("signature")
    )


def find_fuzzy_matches(texts: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``text``, ``target`` and ``distance`` for all pairs within ``MAX_DISTANCE``.

    Each input must be materialized and have a single column of distinct, non-null strings.
    """
    return (
        find_candidate_pairs(texts, targets)
        .withColumn("distance", levenshtein("text", "target", MAX_DISTANCE))
        .filter(col("distance") >= 0)
        .distinct()
    )
