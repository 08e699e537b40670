"""Tests comparing the operators with brute-force results on data spread over many partitions."""

import itertools
import random
import statistics
import tracemalloc
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import desc, input_file_name

from tests import plain
from tests.support import assert_rows
from tickerloom.operators import correlation, edit_distance, joins, numbering, windows
from tickerloom.operators.components import connected_components
from tickerloom.operators.rows import first_per_key, last_per_key

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def chance():
    return random.Random(3)


@pytest.fixture
def scores(chance):
    """Return skewed (group, id, value) rows with a hot key, a single-row group and many ties."""
    groups = ["hot"] * 600 + ["é", "z", "\U0001f4c8", "\uffee"] * 50 + ["single"]
    return [
        (group, n, float(chance.randrange(-40, 40))) for n, group in enumerate(groups)
    ]


@pytest.fixture
def score_frame(spark, scores):
    return spark.createDataFrame(scores, "name STRING, id BIGINT, value DOUBLE")


def test_row_numbers_are_consecutive_and_hot_key_is_split(scores, score_frame):
    numbered_df = numbering.number_rows(score_frame, ["name", desc("id")], "n")
    sorted_rows = sorted(scores, key=lambda row: (row[0], -row[1]))
    assert_rows(numbered_df, [(*row, n) for n, row in enumerate(sorted_rows, 1)])
    rows_per_file_df = numbered_df.groupBy(input_file_name()).count()
    assert max(row["count"] for row in rows_per_file_df.collect()) < len(scores) / 4


def test_tied_values_get_same_rank(scores, score_frame):
    ranked_df = numbering.rank_within_groups(
        score_frame, ["name"], "value", "id", "rank"
    )
    expected = [
        (
            n,
            1
            + sum(
                group == name and other_value > value
                for group, _, other_value in scores
            ),
        )
        for name, n, value in scores
    ]
    assert_rows(ranked_df.select("id", "rank"), expected)


def test_medians_are_exact(scores, score_frame):
    numbered_df = numbering.number_within_groups(score_frame, ["name"], ["value", "id"])
    expected = [
        (name, statistics.median(value for group, _, value in scores if group == name))
        for name in {row[0] for row in scores}
    ]
    assert_rows(
        numbered_df.groupBy("name").agg(numbering.exact_median("value")), expected
    )


def test_deduplication_preserves_nulls_in_selected_row(spark):
    df = spark.createDataFrame(
        [("k", 1, 5.0), ("k", 2, None)], "key STRING, n INT, x DOUBLE"
    )
    assert_rows(last_per_key(df, ["key"], ["n"]), [("k", 2, None)])
    assert_rows(last_per_key(df, ["key"], ["n", "x"]), [("k", 2, None)])
    assert_rows(first_per_key(df, ["key"], ["n"]), [("k", 1, 5.0)])


def test_interval_join_handles_open_ended_reversed_and_extreme_intervals(spark):
    days = [date(1850, 1, 1), date(2020, 1, 31), date(2020, 2, 1), date(2500, 6, 1)]
    intervals = list(itertools.product(days, [*days, None]))
    joined_df = joins.join_intervals(
        spark.createDataFrame(zip(days), "day DATE"),
        "day",
        spark.createDataFrame(intervals, "start DATE, end DATE"),
        "start",
        "end",
    )
    assert_rows(
        joined_df, [(d, a, b) for d in days for a, b in intervals if a <= d <= (b or d)]
    )


def test_outlier_does_not_affect_moving_means_outside_its_window(spark):
    values = [1e300, *map(float, range(30))]
    points = [
        ("s", date(2020, 1, 1) + timedelta(n), value) for n, value in enumerate(values)
    ]
    df = spark.createDataFrame(points, "series STRING, date DATE, value DOUBLE")
    means_df = windows.with_moving_means(df, "series", "value", prime=7, composite=12)
    expected = [
        (
            value,
            *(statistics.mean(values[n - k : n]) if n >= k else None for k in (7, 12)),
        )
        for n, value in enumerate(values, 1)
    ]
    assert_rows(means_df.select("value", "prime", "composite"), expected)


def test_connected_components_handles_long_chains_and_large_stars(spark, chance):
    nodes = chance.sample(range(-500, 5_000), 900)
    chain = nodes[:400]
    star = nodes[400:898]
    pair = nodes[898:]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], n) for n in star),
        tuple(pair),
        tuple(pair),
    ]
    chance.shuffle(edges)
    assert_rows(
        connected_components(spark.createDataFrame(edges, "a BIGINT, b BIGINT")),
        [
            (n, min(group))
            for group in (chain, star, pair)
            for n in group
            if n != min(group)
        ],
    )


def test_fuzzy_matching_finds_all_pairs_across_string_lengths(spark, chance):
    def apply_random_edits(word):
        for _ in range(chance.randrange(4)):
            pos = chance.choice([0, len(word), chance.randrange(len(word) + 1)])
            word = (
                word[:pos]
                + chance.choice(["", "a", "📈"])
                + word[pos + chance.randrange(2) :]
            )
        return word

    lengths = [1, 2, 3, 6, 7, 20, 31, 32, 33, 34, 62, 63, 64, 65, 66, 67, 150]
    targets = {"".join(chance.choices("abé📈", k=length)) for length in lengths}
    texts = {apply_random_edits(target) for target in sorted(targets) * 8}
    distances = [(a, b, plain.edit_distance(a, b)) for a in texts for b in targets]
    dfs = [spark.createDataFrame(zip(side), "text STRING") for side in (texts, targets)]
    assert_rows(
        edit_distance.find_fuzzy_matches(*dfs),
        [row for row in distances if row[2] <= 2],
    )


def test_fuzzy_matching_finds_two_edits_at_any_position_with_wide_segments(
    spark, monkeypatch
):
    def generate_edits(word):
        operations = itertools.product(range(len(word) + 1), ("", "#"), (0, 1))
        return {
            word[:pos] + inserted + word[pos + removed :]
            for pos, inserted, removed in operations
        }

    monkeypatch.setattr(edit_distance, "SEGMENTS", 4)
    target = "abcdefghijklm"
    texts = sorted(
        {edit2 for edit1 in generate_edits(target) for edit2 in generate_edits(edit1)}
    )
    dfs = [
        spark.createDataFrame(zip(side), "text STRING") for side in (texts, [target])
    ]
    assert_rows(edit_distance.find_fuzzy_matches(*dfs).select("text"), list(zip(texts)))


def test_long_common_prefix_adds_no_extra_candidate_pairs(spark, chance):
    def count_candidates(num_names):
        prefix = "the consolidated international holding company of "
        names = [
            prefix + "".join(chance.choices("abcdefgh", k=40)) for _ in range(num_names)
        ]
        dfs = [spark.createDataFrame(zip(names), "text STRING") for _ in range(2)]
        return edit_distance.find_candidate_pairs(*dfs).distinct().count()

    assert (count_candidates(1_000), count_candidates(2_000)) == (1_000, 2_000)


def test_top_correlations_are_independent_of_block_size(spark, chance):
    series = {
        f"s{n:02}": {slot: chance.gauss(0, 1) for slot in chance.sample(range(30), 20)}
        for n in range(24)
    }
    series |= {"copy": series["s00"], "flat": dict.fromkeys(range(30), 0.1) | {99: 7.0}}
    expected = []
    for name, left in series.items():
        partners = []
        for partner, right in series.items():
            x, y = (
                [side[slot] for slot in sorted(left.keys() & right)]
                for side in (left, right)
            )
            if partner != name and len(x) >= 13 and len(set(x)) > 1 and len(set(y)) > 1:
                partners.append((partner, len(x), statistics.correlation(x, y)))
        partners.sort(key=lambda row: (-round(row[2], 9), row[0]))
        expected += [
            ("g", name, *row, rank) for rank, row in enumerate(partners[:3], 1)
        ]
    observations_df = spark.createDataFrame(
        [
            ("g", name, *point)
            for name, points in series.items()
            for point in points.items()
        ],
        "group STRING, series STRING, slot BIGINT, value DOUBLE",
    )
    for block_size in (2, 100):
        assert_rows(
            correlation.find_most_correlated(observations_df, 3, 13, block_size),
            expected,
        )
    assert "flat" not in {name for row in expected for name in row[1:3]}


def test_full_tile_correlation_is_exact_and_within_memory_limit():
    block_size = correlation.BLOCK_SIZE
    num_slots = 250
    values = np.random.default_rng(3).normal(size=(2 * block_size, num_slots))
    fields = [np.tile(np.arange(num_slots), len(values)), values.ravel()]
    points = pa.StructArray.from_arrays(fields, ["slot", "value"])
    tile = pa.table(
        {
            "series": [f"{n:04}" for n in range(len(values))],
            "points": pa.ListArray.from_arrays(
                np.arange(0, values.size + 1, num_slots), points
            ),
            "block": np.repeat([0, 1], block_size),
            "low_block": [0] * len(values),
            "high_block": [1] * len(values),
        }
    )
    tracemalloc.start()
    try:
        batches = list(correlation._top_partners_in_tile(tile, 3, 40))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    corr_matrix = np.corrcoef(values)
    corr_matrix[:block_size, :block_size] = corr_matrix[block_size:, block_size:] = (
        -np.inf
    )
    expected_pairs = [
        (i, j) for i, row in enumerate(corr_matrix) for j in np.argsort(row)[-3:]
    ]
    actual_pairs = [
        (int(i), int(j)) for columns in batches for i, j in zip(*columns[:2])
    ]
    assert sorted(actual_pairs) == sorted(expected_pairs)
    assert peak_bytes < 50e6
