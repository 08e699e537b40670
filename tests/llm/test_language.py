"""Test language ID codewords, decoding, and accuracy on unseen texts in synthetic languages."""

import itertools
import random

import numpy as np
import pytest

from tests.llm.support import (
    make_documents,
    collect_sorted_by_id,
    generate_prose,
    make_text_batch,
)
from tickerloom.llm import language


@pytest.mark.parametrize("count", [2, 3, 4, 5, 8, 9, 40])
def test_codewords_differ_in_most_bits(count):
    codewords = language.build_codewords(count)
    assert all((a != b).mean() > 0.5 for a, b in itertools.combinations(codewords, 2))
    assert (np.abs(codewords.sum(axis=0)) < count).all()


def test_decode_corrects_single_bit_errors_and_scores_ties_equally():
    codewords = language.build_codewords(4)
    uniform_weights = np.full((4, 7), 1 / 7)
    for true_label, flipped_bit in itertools.product(range(4), range(7)):
        margins = 3.0 * codewords[[true_label]]
        margins[0, flipped_bit] *= -1
        assert (
            language.decode(margins, codewords, uniform_weights).argmax() == true_label
        )
    (probabilities,) = language.decode(
        3.0 * (codewords[[0]] + codewords[[1]]), codewords, uniform_weights
    )
    assert np.isclose(probabilities[0], probabilities[1]) and probabilities[0] > 0.45


def test_features_are_independent_of_batching_and_slab_size(monkeypatch):
    texts = ["Één tekst", "", "x", generate_prose(random.Random(0), 200), "42"]
    expected = np.vstack(
        [language.ngram_features(make_text_batch([text])) for text in texts]
    )
    monkeypatch.setattr(language, "_SLAB_BYTES", 3)
    assert np.array_equal(language.ngram_features(make_text_batch(texts)), expected)


def test_identifies_language_of_unseen_texts(spark):
    rng = random.Random(5)
    syllables = ["".join(pair) for pair in itertools.product("ptkmnsrlжß", "aeiouä")]
    lang_syllables = {f"l{n}": rng.sample(syllables, 14) for n in range(6)}
    labels = [*lang_syllables] * 20 + ["l0"] * 200
    texts = [
        generate_prose(rng, rng.randint(20, 120), lang_syllables[label])
        for label in labels
    ]
    train_docs = make_documents(
        spark, [*texts, None, "123", "abc"], lang=[*labels, "x", "y", None]
    )
    model = language.fit_language_model(train_docs, max_examples=120)
    assert model.languages == [*lang_syllables]

    unseen = [generate_prose(rng, 15, lang_syllables[label]) for label in labels[:60]]
    long_text = f"{generate_prose(rng, 500, lang_syllables['l1'])} {generate_prose(rng, 60_000, lang_syllables['l2'])}"
    predictions = language.identify_language(
        make_documents(spark, [*unseen, long_text, None, "12 ?"]), model
    )
    assert collect_sorted_by_id(predictions, "lang_pred", "ambiguous") == [
        *((label, False) for label in [*labels[:60], "l2"]),
        *[("und", True)] * 2,
    ]


@pytest.mark.parametrize("count", [1, 2], ids=["one language", "two languages"])
def test_flags_unknown_scripts_but_not_quotations_or_single_words(spark, count):
    rng = random.Random(2)
    lang_syllables = {
        "kk": ("ka", "lo", "mi", "ren", "tu", "sha"),
        "zz": ("zä", "qui", "vy", "ix", "wo"),
    }
    labels = [*lang_syllables][:count] * 30
    train_docs = make_documents(
        spark,
        [generate_prose(rng, 60, lang_syllables[label]) for label in labels],
        lang=labels,
    )
    unknown_texts = [
        generate_prose(rng, 40, script)
        for script in ("لغةمختف", "γλώσαεντ", "языкдр", "日本語")
    ]
    known_texts = [
        f"{generate_prose(rng, 60, lang_syllables['kk'])} {unknown_texts[1][:40]}",
        "Kalo.",
    ]
    model = language.fit_language_model(train_docs)
    predictions = language.identify_language(
        make_documents(spark, [*unknown_texts, None, *known_texts]), model
    )
    assert (
        collect_sorted_by_id(predictions, "unfamiliar")
        == [(True,)] * 5 + [(False,)] * 2
    )


@pytest.mark.parametrize(
    ("lang", "expected"), [("eo", ("eo", 1.0)), (None, ("und", 0.0))]
)
def test_handles_single_language_or_unlabeled_corpus(spark, lang, expected):
    docs = make_documents(spark, ["saluton mondo"], lang=[lang])
    predictions = language.identify_language(docs, language.fit_language_model(docs))
    assert collect_sorted_by_id(predictions, "lang_pred", "score") == [expected]
