"""Test that all shards get the same frequency score for a shingle, regardless of the hop count."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tickerloom.llm.commonness import (
    MAX_FAN_OUT,
    ShuffleRoute,
    compute_frequency_responses,
    lookup_frequencies,
)
from tickerloom.llm.words import splitmix64_mix


def test_route_adds_hops_instead_of_exceeding_max_fan_out():
    shard_counts = [1, 100, MAX_FAN_OUT, MAX_FAN_OUT + 1, 25_000_000]
    assert list(map(ShuffleRoute.among, shard_counts)) == [
        (1, 1),
        (100, 1),
        (MAX_FAN_OUT, 1),
        (91, 2),
        (5000, 2),
    ]


def test_hot_key_reports_per_receiver_are_bounded_by_fan_out():
    route = ShuffleRoute(10, 3)
    key = route.keys(splitmix64_mix(np.array([7], np.uint64)))
    reports = pa.concat_tables(
        route.report(shard, key, np.ones(1)) for shard in range(1000)
    )
    assert set(Counter(reports["block"].to_pylist()).values()) == {10}


@pytest.mark.parametrize(
    "route", [ShuffleRoute(23, 1), ShuffleRoute(5, 2), ShuffleRoute(3, 3)], ids=str
)
def test_frequency_responses_agree_with_exact_counts(spark, route):
    rng = np.random.default_rng(3)
    shards = [
        route.keys(splitmix64_mix(rng.zipf(1.2, 1 + 40 * n).astype("u8")))
        for n in range(23)
    ]
    reports = pa.concat_tables(
        route.report(n, *np.unique(keys, return_counts=True))
        for n, keys in enumerate(shards)
    )
    responses = compute_frequency_responses(
        spark.createDataFrame(reports, route.schema), route
    ).toArrow()

    key_scores = set()
    for n, keys in enumerate(shards):
        shard_responses = responses.filter(pc.equal(responses["sender"], n))
        key_scores.update(
            zip(keys.tolist(), lookup_frequencies(shard_responses, keys).tolist())
        )
    counts = Counter(np.concatenate(shards).tolist())
    assert len(key_scores) == len(counts)
    for key, frequency_score in key_scores:
        assert (frequency_score == 0) == (counts[key] == 1)
        assert abs(frequency_score - 4 * np.log2(counts[key])) <= (route.hops + 1) / 2
