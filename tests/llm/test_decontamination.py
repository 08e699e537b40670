"""Test the FM-index and benchmark decontamination against brute-force search."""

import random
import re

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    collect_sorted_by_id,
    generate_random_texts,
    span_tuples,
)
from tickerloom.llm.decontamination import find_contamination, remove_contamination
from tickerloom.llm.fm_index import FMIndex, suffix_array

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id BIGINT, text STRING").coalesce(1)


def brute_force_contamination(text, items, window):
    """Return ``n_words``, ``n_hit``, the matched item ids and the start offsets of matched words."""
    matches = list(re.finditer(WORD_PATTERN, ascii_lower(text)))
    words = [match.group() for match in matches]
    hit_indices = set()
    item_ids = set()
    for item_id, item in items:
        item_words = re.findall(WORD_PATTERN, ascii_lower(item))
        size = min(window, len(item_words))
        windows = {
            tuple(item_words[i : i + size])
            for i in range(len(item_words) - size + 1)
            if item_words
        }
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit_indices.update(range(i, i + size))
                item_ids.add(item_id)
    hit_starts = {matches[i].start() for i in hit_indices}
    return len(words), len(hit_indices), sorted(map(str, item_ids - {None})), hit_starts


@pytest.mark.parametrize(
    ("alphabet", "size"), [(1, 127), (2, 63), (3, 500), (40, 1000), (5, 1)]
)
def test_fm_index_locates_every_occurrence(alphabet, size):
    rng = random.Random(size)
    text = [rng.randint(1, alphabet) for _ in range(size)]
    assert suffix_array(np.array([*text, 0])).tolist() == sorted(
        range(size + 1), key=lambda i: text[i:]
    )
    index = FMIndex(np.array(text), sample_rate=5)
    for _ in range(60):
        phrase = [rng.randint(0, alphabet + 1) for _ in range(rng.randint(1, 3))]
        (start,), (end,) = index.search(
            np.array(phrase), np.array([0]), np.array([len(phrase)])
        )
        expected = [i for i in range(size) if text[i : i + len(phrase)] == phrase]
        assert sorted(index.locate(np.arange(start, end))) == expected


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 700], ids=["one block", "several blocks"]
)
def test_contamination_matches_brute_force(spark, block_bytes):
    parts = ["a", "A,", "b", "é", "É", "c-d", "😀", "7", "_"]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(parts, 150, 25, 1, " "),
        "a b é 7 " * 5000,
    ]
    items = list(enumerate(generate_random_texts(parts, 12, 9, 2, " ")))
    items += [
        (3, "a b é 7"),
        (3, "a b é 7"),
        (None, "7 7"),
        (20, None),
        (21, "..."),
        (22, "ONE"),
    ]
    tables = make_documents(spark, texts), make_benchmark(spark, items)
    result = find_contamination(
        *tables, window=4, shard_bytes=2000, block_bytes=block_bytes
    )
    for text, row in zip(
        texts, collect_sorted_by_id(result, "n_words", "n_hit", "item_ids", "spans")
    ):
        *expected, hit_starts = brute_force_contamination(text, items, 4)
        assert list(row[:3]) == expected
        covered = {i for start, end in span_tuples(row[3]) for i in range(start, end)}
        assert {
            m.start() for m in re.finditer(WORD_PATTERN, ascii_lower(text))
        } & covered == hit_starts


def test_no_hits_across_document_boundaries_or_with_empty_benchmark(spark):
    docs = make_documents(spark, ["red green", "blue black"]).coalesce(1)
    for items in ([(1, "green blue")], []):
        assert (
            collect_sorted_by_id(
                find_contamination(docs, make_benchmark(spark, items)), "n_hit"
            )
            == [(0,)] * 2
        )


def test_removes_contaminated_passages_and_keeps_remaining_text(spark):
    texts = [
        "\ufeff😀 kept: One, two three four! \ufeffend",
        "one two three",
        "one two",
        None,
    ]
    items = make_benchmark(spark, [(1, "one two three four")])
    cleaned = remove_contamination(
        make_documents(spark, texts, spans=list("abcd")), items, window=3
    )
    assert collect_sorted_by_id(cleaned, "text", "spans") == [
        ("\ufeff😀 kept: \n[REMOVED]\n! \ufeffend", "a"),
        ("one two", "c"),
        (None, "d"),
    ]


def test_removal_does_not_create_new_benchmark_matches(spark):
    items = make_benchmark(spark, [(1, "north east south west"), (2, "one two three")])
    cleaned = remove_contamination(
        make_documents(spark, ["north east one two three south west"]), items
    )
    assert collect_sorted_by_id(
        find_contamination(cleaned, items), "n_words", "n_hit"
    ) == [(5, 0)]
