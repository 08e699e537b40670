"""Test that the blocked Jaccard join finds exactly the same links as an all-pairs comparison."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    collect_sorted_by_id,
    generate_prose,
    split_on_whitespace,
)
from tests.support import assert_rows
from tickerloom.llm import commonness, jaccard
from tickerloom.llm.jaccard import drop_near_duplicates, jaccard_join
from tickerloom.llm.slabs import counts_to_offsets
from tickerloom.llm.sparse_product import count_overlaps
from tickerloom.llm.tiles import plan_all_tiles
from tickerloom.sources.scratch import Scratch


def brute_force_components(texts, width, percent):
    """Return the expected ``n_shingles``, ``component_id`` and ``n_links`` for each text."""
    shingle_sets = []
    for words in (split_on_whitespace(ascii_lower(text)) for text in texts):
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    component_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and 100 * overlap >= percent * (
            len(a) + len(b) - overlap
        ):
            link_counts[i] += 1
            link_counts[j] += 1
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [low if label == high else label for label in component_ids]
    return list(zip(map(len, shingle_sets), component_ids, link_counts))


def generate_duplicate_clusters():
    """Generate edit chains, a large near-duplicate cluster, exact duplicates and shared boilerplate."""
    rng = random.Random(4)
    texts = list(EDGE_CASE_TEXTS)
    footer = generate_prose(rng, 40)

    def apply_random_edit(text):
        words = text.split(" ")
        pos = rng.randrange(len(text.split(" ")))
        words[pos : pos + rng.randint(0, 2)] = generate_prose(
            rng, rng.randint(0, 2)
        ).split()
        return " ".join(words)

    for size in [2, 5, 12, 30, 60, 60, 90, 150, 3000]:
        texts.append(generate_prose(rng, size))
        for _ in range(8):
            texts.append(apply_random_edit(texts[-1]))
    original = generate_prose(rng, 90)
    texts += [apply_random_edit(original) for _ in range(60)] + [original.upper()] * 30
    texts += [f"{generate_prose(rng, rng.randint(0, 12))} {footer}" for _ in range(60)]
    rng.shuffle(texts)
    return texts


def test_overlaps_equal_set_intersections_for_rare_and_common_columns():
    rng = random.Random(1)
    left, right = (
        [
            {int(rng.paretovariate(0.4)) % 9999 for _ in range(i % 40)}
            for i in range(n_rows)
        ]
        for n_rows in (90, 70)
    )
    matrices = [
        (
            np.array(list(itertools.chain(*rows))),
            counts_to_offsets(list(map(len, rows))),
        )
        for rows in (left, right)
    ]
    assert count_overlaps(*matrices).tolist() == [
        [len(a & b) for b in right] for a in left
    ]


@pytest.mark.parametrize(
    ("width", "percent", "layout"),
    [(4, 85, {"shard_bytes": 20_000, "block_rows": 16}), (5, 80, {})],
    ids=["many blocks", "one block"],
)
def test_join_matches_brute_force(spark, width, percent, layout):
    texts = generate_duplicate_clusters()
    joined = jaccard_join(make_documents(spark, texts), width, percent / 100, **layout)
    actual = collect_sorted_by_id(joined, "n_shingles", "component_id", "n_links")
    assert actual == brute_force_components(texts, width, percent)


def test_join_matches_brute_force_with_multi_hop_shingle_counts(spark, monkeypatch):
    monkeypatch.setattr(commonness, "MAX_FAN_OUT", 4)
    texts = generate_duplicate_clusters()
    joined = jaccard_join(make_documents(spark, texts), 4, 0.85, shard_bytes=10_000)
    assert collect_sorted_by_id(
        joined, "n_shingles", "component_id", "n_links"
    ) == brute_force_components(texts, 4, 85)


def test_deduplication_without_link_counts_finds_same_components(spark):
    texts = generate_duplicate_clusters()
    deduplicated = drop_near_duplicates(
        make_documents(spark, texts), 4, 0.85, block_rows=4
    )
    expected_ids = {
        component_id for _, component_id, _ in brute_force_components(texts, 4, 85)
    }
    assert_rows(deduplicated.select("doc_id"), zip(expected_ids))


@pytest.fixture
def visits(monkeypatch):
    """Record the total number of row-to-tile assignments in each matrix multiplication."""
    counts = []
    original_multiply = jaccard._IncidenceMatrix.multiply

    def multiply_spy(matrix, plan):
        counts.append(plan.count())
        return original_multiply(matrix, plan)

    monkeypatch.setattr(jaccard._IncidenceMatrix, "multiply", multiply_spy)
    return counts


def test_link_counting_scales_linearly_for_large_near_duplicate_cluster(spark, visits):
    rng = random.Random(8)
    original = generate_prose(rng, 150).split()

    def make_near_duplicate(n_edits):
        words = list(original)
        for pos in rng.sample(range(len(words)), n_edits):
            words[pos] = rng.choice("abcdef")
        return " ".join(words)

    texts = [make_near_duplicate(n_edits) for n_edits in [3, 2, 2, 3, 4, 9] + [1] * 700]
    joined = jaccard_join(make_documents(spark, texts), 4, 0.85, block_rows=10)
    actual = collect_sorted_by_id(joined, "n_shingles", "component_id", "n_links")
    assert actual == brute_force_components(texts, 4, 85)
    assert sum(visits) < 3 * len(texts)


def test_cliques_are_joined_per_row_not_per_shingle(spark, monkeypatch):
    n_rows, n_columns = 30, 20
    entries = spark.range(n_rows * n_columns).selectExpr(
        f"id % {n_rows} AS node",
        "100L AS n_shingles",
        f"id DIV {n_rows} AS column",
        "0L AS leader",
    )
    cliques = spark.range(n_rows - 1).selectExpr("id AS node", "0L AS root")
    lookups, original_join = [], type(entries).join

    def join_spy(left, right, *args):
        joined = original_join(left, right, *args)
        if right.columns == cliques.columns:
            lookups.append(joined)
        return joined

    monkeypatch.setattr(type(entries), "join", join_spy)
    plan = plan_all_tiles(entries, cliques, Fraction(85, 100), 1_000, Scratch(spark))
    # The non-clique row is assigned to two tiles: its own block's and the one shared with the clique.
    expected = [(node, 0) for node in range(n_rows - 1)] + [
        (n_rows - 1, n_rows - 1)
    ] * 2
    assert_rows(plan.select("node", "clique"), expected)
    assert [lookup.count() for lookup in lookups] == [n_rows, len(expected)]


def test_deduplication_scales_linearly_for_large_near_duplicate_cluster(spark, visits):
    rng = random.Random(6)
    original = generate_prose(rng, 100)
    texts = [f"{original} copy{n}" for n in range(2000)]
    texts += [f"{original[:-60]} {generate_prose(rng, 16)}" for _ in range(5)]
    deduplicated = drop_near_duplicates(make_documents(spark, texts), block_rows=20)
    assert_rows(deduplicated.select("doc_id"), zip([0, *range(2000, 2005)]))
    assert sum(visits) < 5 * len(texts)


def test_threshold_is_inclusive_and_ids_may_be_duplicate_or_null(spark):
    def make_text(prefix, n_words):
        return " ".join(f"{prefix}{n}" for n in range(n_words))

    texts = [
        make_text("a", 20),
        make_text("a", 17),
        make_text("b", 20),
        make_text("b", 16),
        "c",
        "c",
        "d",
        "d",
    ]
    docs = make_documents(
        spark, texts, doc_id=[9, -3, 5, 4, None, 9, None, None], node=texts
    )
    assert_rows(
        jaccard_join(docs, width=1, threshold=0.85).select("doc_id", "component_id"),
        [
            (9, -3),
            (-3, -3),
            (5, 5),
            (4, 4),
            (None, 9),
            (9, 9),
            (None, None),
            (None, None),
        ],
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_keeps_one_row_per_duplicate_cluster(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(jaccard, "MAX_BROADCAST_ROWS", broadcast_rows)
    expected = [
        (1, "same text"),
        (2, "other"),
        (4, ""),
        (5, ""),
        (None, None),
        (None, "no id"),
    ]
    duplicates = [
        (1, "same text"),
        (2, "SAME  text"),
        (None, "same text"),
        (None, "no id"),
    ]
    ids, texts = zip(*expected, *duplicates)
    deduplicated = drop_near_duplicates(
        make_documents(spark, texts, doc_id=ids, count=texts, digest=texts)
    )
    assert_rows(deduplicated, [(doc_id, text, text, text) for doc_id, text in expected])
