"""Test label model parameter recovery and toxicity scoring. The abusive texts are synthetic."""

import random

import numpy as np

from tests.llm.support import (
    make_documents,
    collect_sorted_by_id,
    generate_prose,
    make_text_batch,
)
from tickerloom.llm.label_model import fit_label_model, posterior
from tickerloom.llm.toxicity import fit_toxicity_model, score_toxicity
from tickerloom.llm.voters import Lexicon, LabellingFunctions, apply_labelling_functions


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, toxic INT").coalesce(1)


def generate_toxic_text(rng, toxic_terms, n_words=80):
    words = generate_prose(rng, n_words).split()
    for term in toxic_terms:
        words.insert(rng.randrange(len(words)), term)
    return " ".join(words)


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    true_labels = rng.random(60_000) < 0.2
    rates = np.where(
        true_labels[:, None], [0.8, 0.6, 0.7, 0.5], [0.02, 0.05, 0.03, 0.15]
    )
    votes = rng.random(rates.shape) < rates
    votes = np.column_stack(
        [votes, votes[:, 3] ^ (rng.random(len(true_labels)) < 0.02)]
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))

    assert np.allclose(
        model.accuracies,
        [true_labels[vote_mask].mean() for vote_mask in votes.T],
        atol=0.03,
    )
    assert model.parents[4] == 3 and model.correlations[3, 4] > 0.85
    assert np.abs(model.correlations[:3, 3]).max() < 0.05
    assert posterior(model, np.array([[0, 0, 0, 1, 1]])) < 0.1
    assert ((posterior(model, votes) > 0.5) == true_labels).mean() > 0.93


def test_lexicons_vote_on_whole_words_stems_and_density():
    lexicons = {
        "word": Lexicon(["oaf"]),
        "stem": Lexicon(["grö*"]),
        "many": Lexicon(["oaf"], 1.5),
    }
    texts = ["“OAF”!", "loaf oafs", "GRÖBER", "oaf, oaf", "", "go  away"]
    assert apply_labelling_functions(
        make_text_batch(texts), LabellingFunctions(lexicons, {"go": "go +away"})
    ).astype(int).tolist() == [
        [1, 0, 0, 0],
        [0, 0, 0, 0],
        [0, 1, 0, 0],
        [1, 0, 1, 0],
        [0, 0, 0, 0],
        [0, 0, 0, 1],
    ]


def test_weak_supervision_learns_term_missing_from_seed_lexicons(spark):
    rng = random.Random(2)
    toxic_terms = ["idiot", "scum", "damn", "shut up"]
    texts = [
        generate_toxic_text(rng, [*rng.sample(toxic_terms, 3), "zorg", "zorg"])
        for _ in range(60)
    ]
    texts += [generate_prose(rng, 80) for _ in range(300)]
    model = fit_toxicity_model(make_documents(spark, texts), make_labels(spark, []))
    holdout_texts = [
        generate_toxic_text(rng, toxic_terms),
        generate_toxic_text(rng, ["zorg"] * 5),
        generate_prose(rng, 80),
        None,
    ]
    scores = collect_sorted_by_id(
        score_toxicity(make_documents(spark, holdout_texts), model), "score"
    )
    known, learned, clean, empty = (score for (score,) in scores)
    # The new term never appears alone in training, so it raises the score but may not flag the text.
    assert known > 0.9 and learned > 10 * clean and clean < 0.01 and empty == 0


def test_learns_stem_from_labels_without_overfitting_to_near_duplicates(spark):
    rng = random.Random(3)

    def make_toxic_example(n_words=80):
        toxic_terms = [f"grux{rng.randrange(999)}" for _ in range(n_words // 25)]
        return generate_toxic_text(rng, toxic_terms, n_words)

    duplicated_text = f"{make_toxic_example(200)} harmless harmless"
    texts = [make_toxic_example() for _ in range(40)] + [
        f"{duplicated_text} {n}" for n in range(50)
    ]
    texts += [generate_prose(rng, 80) for _ in range(300)]
    labels = [(n, int(n < 90)) for n in range(0, len(texts), 2)] + [
        (1, None),
        (None, 1),
        (2, 0),
    ]
    model = fit_toxicity_model(make_documents(spark, texts), make_labels(spark, labels))
    assert "grux*" in model.terms and "harmless" not in model.terms

    holdout_texts = [
        make_toxic_example(),
        f"{generate_prose(rng, 3000)} {make_toxic_example(30_000)}",
        generate_prose(rng, 30_000),
        "harmless",
    ]
    scores = collect_sorted_by_id(
        score_toxicity(make_documents(spark, holdout_texts), model), "score"
    )
    assert [score >= 0.7 for (score,) in scores] == [True, True, False, False]
