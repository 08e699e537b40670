"""Build the document-shingle incidence matrix, pruned to entries that can make two rows similar."""

import hashlib
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from tickerloom.llm.commonness import (
    ShuffleRoute,
    compute_frequency_responses,
    lookup_frequencies,
)
from tickerloom.llm.corpus import compute_num_shards, hash_shard_id
from tickerloom.llm.slabs import (
    normalize_text_array,
    build_list_array,
    counts_to_offsets,
    offsets_to_group_ids,
)
from tickerloom.llm.words import hash_shingles

_INCIDENCE_SCHEMA = (
    "doc_id BIGINT, digest BIGINT, n_shingles BIGINT, fingerprint BINARY, columns ARRAY<BIGINT>,"
    " rarest ARRAY<BIGINT>"
)


def build_incidence_rows(
    docs: DataFrame, width: int, threshold: Fraction, shard_bytes: int
) -> DataFrame:
    """Return each document's ``n_shingles``, shingle set ``fingerprint``, and two shingle lists.

    ``columns`` holds the shingles that may also occur in another document. ``rarest`` is the
    prefix filter: the first ``k + 1`` shingles in a corpus-wide order, where ``k`` is the number
    allowed to be missing. A similar document must share a ``threshold`` fraction of all shingles,
    and therefore at least one in this prefix (Bayardo et al., "Scaling Up All Pairs Similarity
    Search", 2007). Both lists are empty if the document shares too few shingles for any link.
    """
    num_shards = compute_num_shards(docs, shard_bytes)
    by_shard = (
        docs.select(col("doc_id").cast("long"), col("text").cast("string"))
        .withColumn("digest", text_digest())
        .withColumn("shard", hash_shard_id(num_shards, "doc_id", "digest"))
        .groupBy("shard")
    )
    route = ShuffleRoute.among(num_shards)
    reports = by_shard.applyInArrow(
        lambda shard: _report_shingle_counts(shard, width, route), route.schema
    )
    return by_shard.cogroup(
        compute_frequency_responses(reports, route).groupBy("sender")
    ).applyInArrow(
        lambda shard, responses: _rows(shard, responses, width, route, threshold),
        _INCIDENCE_SCHEMA,
    )


def text_digest() -> Column:
    """Hash ``text`` to a ``digest`` that distinguishes different texts with the same ``doc_id``."""
    return xxhash64(col("text").cast("string"))


def _build_shingle_sets(shard: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    hashes, offsets = hash_shingles(
        normalize_text_array(shard["text"].combine_chunks()), width
    )
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[offsets] = True
    return hashes[is_new[:-1]], counts_to_offsets(is_new[:-1])[offsets]


def _report_shingle_counts(
    shard: pa.Table, width: int, route: ShuffleRoute
) -> pa.Table:
    """Pre-aggregate shingle counts so that a shard reports each shingle only once."""
    keys = route.keys(_build_shingle_sets(shard, width)[0])
    return route.report(shard["shard"][0].as_py(), *np.unique(keys, return_counts=True))


def _rows(
    shard: pa.Table,
    responses: pa.Table,
    width: int,
    route: ShuffleRoute,
    threshold: Fraction,
) -> pa.Table:
    shingles, offsets = _build_shingle_sets(shard, width)
    frequencies = lookup_frequencies(responses, route.keys(shingles))

    row_ids = offsets_to_group_ids(offsets)
    sizes = np.diff(offsets)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    slack = np.bincount(row_ids[frequencies > 0], minlength=len(sizes)) - min_overlap
    candidates = np.flatnonzero((frequencies > 0) & (slack[row_ids] >= 0))
    candidates = candidates[
        np.argsort(row_ids[candidates] << 8 | frequencies[candidates], kind="stable")
    ]
    row_ids = row_ids[candidates]
    columns = shingles[candidates].view(np.int64)
    in_prefix = (
        np.arange(len(row_ids)) - np.searchsorted(row_ids, row_ids) <= slack[row_ids]
    )

    shingle_sets = (shingles[start:end] for start, end in pairwise(offsets.tolist()))
    return pa.table(
        {
            "doc_id": shard["doc_id"],
            "digest": shard["digest"],
            "n_shingles": sizes,
            "fingerprint": [
                hashlib.sha256(hashes).digest()[:16] for hashes in shingle_sets
            ],
            "columns": build_list_array(row_ids, columns, len(sizes)),
            "rarest": build_list_array(
                row_ids[in_prefix], columns[in_prefix], len(sizes)
            ),
        }
    )
