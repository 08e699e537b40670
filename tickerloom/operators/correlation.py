"""Exact top-k correlation search for each series within its group.

All pairs are evaluated, but never materialized as rows. Each group is split into blocks of bounded
size, and each pair of blocks (a tile) is a matrix multiplication in one task that emits only the
top-k partners per series. A skewed group is therefore spread over many evenly sized tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from tickerloom.operators.joins import join_skewed
from tickerloom.operators.rows import top_per_group
from tickerloom.sources.scratch import materialize

BLOCK_SIZE = 1_000
# Correlations are ranked at this precision, with ties broken by partner name.
TIE_DECIMALS = 9
# Series and slots per matrix multiplication; these limits bound task memory.
_SERIES_CHUNK_SIZE = 128
_SLOT_CHUNK_SIZE = 1_024

_PARTNERS_SCHEMA = pa.schema(
    {
        "group": pa.string(),
        "series": pa.string(),
        "partner": pa.string(),
        "observations": pa.int64(),
        "correlation": pa.float64(),
    }
)


@dataclass
class _Chunk:
    """A batch of series sorted by name, stored sparsely with one array entry per observation."""

    names: np.ndarray
    owners: np.ndarray
    slots: np.ndarray
    centred: np.ndarray
    codes: np.ndarray

    def dense(self, slots: np.ndarray) -> np.ndarray:
        """Return series-by-slot matrices of presence flags, centred values and value codes."""
        slot_mask = np.isin(self.slots, slots)
        rows = self.owners[slot_mask]
        columns = np.searchsorted(slots, self.slots[slot_mask])
        matrices = np.zeros((3, len(self.names), len(slots)))
        matrices[0, rows, columns] = 1
        matrices[1, rows, columns] = self.centred[slot_mask]
        matrices[2, rows, columns] = self.codes[slot_mask]
        return matrices


def _split_into_chunks(block: pa.Table) -> list[_Chunk]:
    order = pc.sort_indices(block["series"])
    starts = range(0, len(block), _SERIES_CHUNK_SIZE)
    return [
        _unpack_chunk(block.take(order[start : start + _SERIES_CHUNK_SIZE]))
        for start in starts
    ]


def _unpack_chunk(table: pa.Table) -> _Chunk:
    lengths = pc.list_value_length(table["points"]).to_numpy()
    slots, values = (
        field.to_numpy() for field in pc.list_flatten(table["points"]).flatten()
    )
    series_arrays = np.split(values, np.cumsum(lengths)[:-1])
    return _Chunk(
        names=table["series"].to_numpy(),
        owners=np.repeat(np.arange(len(lengths)), lengths),
        slots=slots,
        centred=np.concatenate(
            [arr - np.sort(arr)[len(arr) // 2] for arr in series_arrays]
        ),
        codes=np.concatenate(
            [np.searchsorted(np.sort(arr), arr) for arr in series_arrays]
        ),
    )


def _correlate(
    left: _Chunk, right: _Chunk, min_overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return left-by-right matrices of overlap counts and correlations (NaN if ineligible).

    Series that are constant over the shared slots are detected using small integer codes of their
    values, whose variance can be computed without floating-point error.
    """
    shape = (len(left.names), len(right.names))
    count, sum_xy = np.zeros(shape), np.zeros(shape)
    left_sums = np.zeros((4, *shape))
    right_sums = np.zeros((4, *shape))
    shared_slots = np.intersect1d(left.slots, right.slots)
    for start in range(0, len(shared_slots), _SLOT_CHUNK_SIZE):
        slots = shared_slots[start : start + _SLOT_CHUNK_SIZE]
        (has_x, x, code_x), (has_y, y, code_y) = left.dense(slots), right.dense(slots)
        count += has_x @ has_y.T
        sum_xy += x @ y.T
        left_sums += np.stack([x, x * x, code_x, code_x * code_x]) @ has_y.T
        right_sums += has_x @ np.stack([y, y * y, code_y, code_y * code_y]).transpose(
            0, 2, 1
        )

    def scaled_variance(total: np.ndarray, sum_squares: np.ndarray) -> np.ndarray:
        return count * sum_squares - total * total

    var_product = scaled_variance(*left_sums[:2]) * scaled_variance(*right_sums[:2])
    both_vary = (scaled_variance(*left_sums[2:]) > 0) & (
        scaled_variance(*right_sums[2:]) > 0
    )
    var_product = np.where(
        (count >= min_overlap) & both_vary & (var_product > 0), var_product, np.nan
    )
    covariance = count * sum_xy - left_sums[0] * right_sums[0]
    return count, np.clip(covariance / np.sqrt(var_product), -1, 1)


def _correlate_blocks(
    left: list[_Chunk], right: list[_Chunk], min_overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run ``_correlate`` per chunk pair, so only the two outputs are allocated at tile size."""
    shape = [sum(len(chunk.names) for chunk in block) for block in (left, right)]
    count = np.empty(shape, np.int32)
    correlation = np.empty(shape)
    for i, left_chunk in enumerate(left):
        rows = slice(i * _SERIES_CHUNK_SIZE, (i + 1) * _SERIES_CHUNK_SIZE)
        for j, right_chunk in enumerate(right):
            columns = slice(j * _SERIES_CHUNK_SIZE, (j + 1) * _SERIES_CHUNK_SIZE)
            count[rows, columns], correlation[rows, columns] = _correlate(
                left_chunk, right_chunk, min_overlap
            )
    return count, correlation


def _top_partners_in_tile(
    tile: pa.Table, limit: int, min_overlap: int
) -> Iterator[list[np.ndarray]]:
    """Yield each series' top partners from the tile's other block (its own on the diagonal)."""
    blocks = [
        _split_into_chunks(tile.filter(pc.equal(tile["block"], b)))
        for b in pc.unique(tile["block"])
    ]
    on_diagonal = tile["low_block"][0] == tile["high_block"][0]
    if len(blocks) == 1 and not on_diagonal:
        return
    left, right = (
        np.concatenate([chunk.names for chunk in blocks[side]]) for side in (0, -1)
    )
    count, correlation = _correlate_blocks(blocks[0], blocks[-1], min_overlap)
    directions = [(left, right, count, correlation)]
    if on_diagonal:
        np.fill_diagonal(correlation, np.nan)
    else:
        directions.append((right, left, count.T, correlation.T))
    for series_names, partner_names, overlap, corr in directions:
        for start in range(0, len(series_names), _SERIES_CHUNK_SIZE):
            corr_chunk = corr[start : start + _SERIES_CHUNK_SIZE]
            scores = np.nan_to_num(corr_chunk.round(TIE_DECIMALS), nan=-np.inf)
            for _ in range(limit):
                rows = np.flatnonzero(scores.max(axis=1) > -np.inf)
                best = scores.argmax(axis=1)[rows]
                scores[rows, best] = -np.inf
                rows += start
                yield [
                    series_names[rows],
                    partner_names[best],
                    overlap[rows, best],
                    corr[rows, best],
                ]


def find_most_correlated(
    observations: DataFrame, limit: int, min_overlap: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the top ``limit`` partners of each series by Pearson correlation over shared slots.

    The input has the columns ``group``, ``series``, ``slot`` (bigint) and ``value``, with a
    bounded number of slots per series. A pair must share at least ``min_overlap`` slots, over
    which neither series is constant. The result has ``group``, ``series``, ``partner``,
    ``observations``, ``correlation`` and ``rank_no``.
    """

    def find_top_partners(tile: pa.Table) -> pa.Table:
        group = tile["group"][0]
        partner_tables = [
            pa.table(
                [pa.repeat(group, len(columns[0])), *columns], schema=_PARTNERS_SCHEMA
            )
            for columns in _top_partners_in_tile(tile, limit, min_overlap)
        ]
        return pa.concat_tables([_PARTNERS_SCHEMA.empty_table(), *partner_tables])

    series = materialize(
        observations.groupBy("group", "series")
        .agg(collect_list(struct("slot", "value")).alias("points"))
        .filter(size("points") >= min_overlap)
    )
    block_counts = series.groupBy("group").agg(
        ceil(F.count("*") / block_size).alias("blocks")
    )
    tiles = (
        join_skewed(series, block_counts, ["group"])
        .withColumn("block", pmod(xxhash64("series"), "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn("low_block", least("block", "other"))
        .withColumn("high_block", greatest("block", "other"))
        .drop("blocks", "other")
    )
    candidates = tiles.groupBy("group", "low_block", "high_block").applyInArrow(
        find_top_partners,
        "group STRING, series STRING, partner STRING, observations BIGINT, correlation DOUBLE",
    )
    order = [F.round("correlation", TIE_DECIMALS).desc(), "partner"]
    return top_per_group(candidates, ["series"], order, limit)
