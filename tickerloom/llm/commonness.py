"""Compute each shingle's corpus-wide frequency and return it to every shard that contains it.

Shards report shingle counts to column blocks, which sum them and respond. A report has one packed
row per block. When there are too many blocks to keep those rows full, reports pass through relays,
as in a butterfly network: each relay merges the reports of a few senders and forwards the result.
The fan-out bounds the senders per group, even for a hot key such as a line in every document.
"""

from itertools import count
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerloom.llm.slabs import flatten_lists, counts_to_offsets

# With 4 MB shards, this gives about 100 shingles per row, and two hops cover 256 TB.
MAX_FAN_OUT = 8192

_RESPONSE_SCHEMA = "sender BIGINT, block BIGINT, commonness ARRAY<TINYINT>"

# Shingles are keyed by their block and 32 bits of their hash. A key collision only overestimates
# frequency, which may add a comparison but never drops a link.
_KEY_BITS = 32
_INT8_MAX = np.iinfo(np.int8).max


class ShuffleRoute(NamedTuple):
    """Multi-hop route to a key's block, whose id has ``hops`` digits in base ``fan_out``.

    Each hop strips the key's leading digit and substitutes it into the sender's id.
    """

    fan_out: int
    hops: int

    @classmethod
    def among(cls, num_shards: int) -> Self:
        """Return the shortest route that reaches at least ``num_shards`` blocks."""
        hops = next(n for n in count(1) if MAX_FAN_OUT**n >= num_shards)
        return cls(next(n for n in count(1) if n**hops >= num_shards), hops)

    @property
    def schema(self) -> str:
        """The schema of the table returned by ``report``."""
        key_type = "INT" if self.hops == 1 else "BIGINT"
        return f"block BIGINT, sender BIGINT, keys ARRAY<{key_type}>, counts ARRAY<TINYINT>"

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        return (shingles % np.uint64(self.fan_out**self.hops << _KEY_BITS)).view(
            np.int64
        )

    def report(self, sender: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Pack sorted, distinct keys and their log-quantized counts into one row per receiver."""
        stride = self.fan_out ** (self.hops - 1)
        digits, remainders = np.divmod(keys, stride << _KEY_BITS)
        unique_digits, sizes = np.unique(digits, return_counts=True)
        offsets = counts_to_offsets(sizes).astype(np.int32)
        remainders = remainders.astype(np.int32) if self.hops == 1 else remainders
        return pa.table(
            {
                "block": sender
                + (unique_digits - sender // stride % self.fan_out) * stride,
                "sender": np.full(len(unique_digits), sender),
                "keys": pa.ListArray.from_arrays(offsets, remainders),
                "counts": pa.ListArray.from_arrays(offsets, _log_quantize(counts)),
            }
        )


def compute_frequency_responses(reports: DataFrame, route: ShuffleRoute) -> DataFrame:
    """Return one response per report row. ``lookup_frequencies`` combines each sender's rows."""
    by_block = reports.groupBy("block")
    if route.hops == 1:
        return by_block.applyInArrow(_respond_with_frequencies, _RESPONSE_SCHEMA)
    next_route = route._replace(hops=route.hops - 1)
    relayed = by_block.applyInArrow(
        lambda group: _forward_counts(group, next_route), next_route.schema
    )
    responses = compute_frequency_responses(relayed, next_route).groupBy("sender")
    return by_block.cogroup(responses).applyInArrow(
        _propagate_responses, _RESPONSE_SCHEMA
    )


def lookup_frequencies(answers: pa.Table, keys: np.ndarray) -> np.ndarray:
    """Return the quantized frequencies of a sender's reported keys, unsorted or repeated as given.

    A key's value is the same for all senders, grows with its count, and is 0 only for a count of 1.
    """
    key_indices = np.unique(keys, return_inverse=True)[1]
    return flatten_lists(answers.sort_by("block")["commonness"])[0][key_indices]


def _log_quantize(counts: np.ndarray) -> np.ndarray:
    """Quantize counts to one byte on a log scale, with four steps per doubling."""
    return np.minimum(np.rint(4 * np.log2(counts, dtype=np.float32)), _INT8_MAX).astype(
        np.int8
    )


def _aggregate_counts(reports: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, their summed counts, and each reported key's index into them."""
    keys, key_indices = np.unique(
        flatten_lists(reports["keys"])[0], return_inverse=True
    )
    counts = np.exp2(flatten_lists(reports["counts"])[0] / np.float32(4))
    return keys, np.bincount(key_indices, counts), key_indices


def _forward_counts(reports: pa.Table, next_route: ShuffleRoute) -> pa.Table:
    keys, counts, _ = _aggregate_counts(reports)
    return next_route.report(reports["block"][0].as_py(), keys, counts)


def _respond_with_frequencies(reports: pa.Table) -> pa.Table:
    _, counts, key_indices = _aggregate_counts(reports)
    return _build_response_table(reports, _log_quantize(counts)[key_indices])


def _propagate_responses(reports: pa.Table, answers: pa.Table) -> pa.Table:
    return _build_response_table(
        reports, lookup_frequencies(answers, flatten_lists(reports["keys"])[0])
    )


def _build_response_table(reports: pa.Table, commonness: np.ndarray) -> pa.Table:
    lists = pa.ListArray.from_arrays(
        flatten_lists(reports["counts"])[1].astype(np.int32), commonness
    )
    return pa.table(
        {"sender": reports["sender"], "block": reports["block"], "commonness": lists}
    )
