"""Test the linear-chain CRF against path enumeration, and quality counts against plain Python."""

import itertools
import random
import re
from collections import Counter

import numpy as np

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    generate_random_texts,
    generate_prose,
    split_on_whitespace,
)
from tickerloom.llm.crf import LinearChainCRF, crf_loss, viterbi
from tickerloom.llm.quality import fit_line_model, classify_quality

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
OFFSETS = np.array([0, 1, 6, 8, 12])


def brute_force(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def make_random_crf_inputs():
    rng = np.random.default_rng(0)
    model = LinearChainCRF(rng.normal(size=(4, 3)), 2 * rng.normal(size=(3, 3)))
    return model, rng.normal(size=(12, 4)), rng.integers(3, size=12)


def test_viterbi_and_loss_match_path_enumeration():
    model, features, labels = make_random_crf_inputs()
    best_labels, loss = [], 0
    for start, end in itertools.pairwise(OFFSETS):
        emissions = features[start:end] @ model.emission
        scores = {
            path: emissions[range(len(path)), path].sum()
            + sum(model.transition[pair] for pair in itertools.pairwise(path))
            for path in itertools.product(range(3), repeat=end - start)
        }
        best_labels += max(scores, key=scores.get)
        loss += (
            np.logaddexp.reduce(list(scores.values()))
            - scores[tuple(labels[start:end])]
        )
    assert viterbi(model, features, OFFSETS).tolist() == best_labels
    assert np.isclose(crf_loss(model, features, labels, OFFSETS)[0], loss)


def test_gradient_matches_finite_differences():
    model, features, labels = make_random_crf_inputs()
    loss, gradient = crf_loss(model, features, labels, OFFSETS)
    for weights, weight_grads in zip(model, gradient):
        for idx in np.ndindex(weights.shape):
            weights[idx] += 1e-6
            perturbed_loss, _ = crf_loss(model, features, labels, OFFSETS)
            weights[idx] -= 1e-6
            assert np.isclose(
                (perturbed_loss - loss) / 1e-6, weight_grads[idx], atol=1e-4
            )


def test_counts_match_python_reference(spark):
    def make_unique_words(count):
        return " ".join(map(str, range(count)))

    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts([*"aAé#| \n\n\r\t\xa0", " a ", "a b c\n"], 500, 120),
    ]
    texts += [
        make_unique_words(49),
        make_unique_words(50),
        "a " * 30 + make_unique_words(30),
        "a " * 31 + make_unique_words(30),
        "x\n" * 9000,
    ]
    classified_df = classify_quality(make_documents(spark, texts))
    assert collect_sorted_by_id(classified_df, *COUNT_COLUMNS) == list(
        map(brute_force, texts)
    )


def test_content_ratio_determines_whether_document_is_kept(spark):
    article = generate_prose(random.Random(1), 80).replace("\n", " ")
    menus = [" | ".join(f"Page{row}x{n}" for n in range(8)) for row in range(12)]
    texts = [
        "\n".join([*menus[:count], "", article, "All rights reserved."])
        for count in (1, 12)
    ]
    assert collect_sorted_by_id(
        classify_quality(make_documents(spark, texts)), "is_content", "kept"
    ) == [
        ([False, True, False], True),
        ([False] * 12 + [True, False], False),
    ]


def test_training_on_labelled_lines_overrides_prior(spark):
    rng = random.Random(2)

    def make_labelled_page():
        labels = [rng.random() < 0.5 for _ in range(80)]
        lines = [generate_prose(rng, 9).replace("\n", " ") for _ in labels]
        return (
            "\n".join(
                s.upper() if is_content else s for s, is_content in zip(lines, labels)
            ),
            labels,
        )

    pages = [make_labelled_page() for _ in range(8)]
    train_df = spark.createDataFrame(
        pages[1:], "text STRING, is_content ARRAY<BOOLEAN>"
    )
    model = fit_line_model(train_df)
    text, labels = pages[0]
    assert collect_sorted_by_id(
        classify_quality(make_documents(spark, [text]), model), "is_content"
    ) == [(labels,)]
