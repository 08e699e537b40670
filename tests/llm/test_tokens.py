"""Test that token counts and IDs match the tokenizer libraries' output for unsplit texts."""

from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    generate_random_texts,
    make_text_batch,
)
from tickerloom.llm.encoders import Encoder, split_at_safe_boundaries, tokenizer_file
from tickerloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tickerloom.llm.slabs import split_balanced_ranges
from tickerloom.llm.tokens import count_tokens

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\u180e\u200b\u0301\u0338'.,!#?\"<|>=aZé9Σßİ😀日",
    *("  ", "\n\n", "'s", "'ll", "the", " the", "<|endoftext|>", "<|startoftext|>"),
]


def reference_token_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_fragment_encoding_matches_full_text_encoding_when_cache_overflows(name):
    path = tokenizer_file(name)
    encoder = Encoder(Path(path).read_bytes(), ".json", 20_000)
    tokenizer = Tokenizer.from_file(path)
    for texts in [
        EDGE_CASE_TEXTS,
        [""],
        *(generate_random_texts(TEXT_FRAGMENTS, 2000, 14, seed) for seed in range(4)),
    ]:
        expected = reference_token_ids(tokenizer, texts)
        ids, offsets = encoder.ids(make_text_batch(texts))
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == expected
        assert encoder.lengths(make_text_batch(texts)).tolist() == list(
            map(len, expected)
        )


def test_splits_text_before_spaces_and_punctuation():
    fragments, offsets = split_at_safe_boundaries(
        make_text_batch(["it's  so, 3.5", "", "a\xa0 b"])
    )
    assert fragments.to_pylist() == ["it's", "  so", ",", " 3.5", "a\xa0 b"]
    assert offsets.tolist() == [0, 4, 4, 5]


def test_text_is_not_split_when_tokenizer_adds_prefix_space():
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    ids, _ = Encoder(tokenizer.to_str().encode(), ".json").ids(
        make_text_batch(["one, two.\nthree"])
    )
    assert [ids.tolist()] == reference_token_ids(tokenizer, ["one, two.\nthree"])


def test_batches_are_balanced_by_bytes():
    assert list(split_balanced_ranges(np.array([60, *[10] * 12]), 70)) == [
        (0, 1),
        (1, 7),
        (7, 13),
    ]
    assert list(split_balanced_ranges(np.array([], int), 70)) == []


def test_counts_tokens_in_text_larger_than_batch(spark):
    texts = [*EDGE_CASE_TEXTS, "word " * 1_000_000, "last"]
    path = tokenizer_file(BYTE_TOKENIZER)
    expected_counts = list(
        map(len, reference_token_ids(Tokenizer.from_file(path), EDGE_CASE_TEXTS))
    ) + [1_000_001, 1]
    actual = collect_sorted_by_id(
        count_tokens(make_documents(spark, texts), path), "n_bytes", "n_tokens"
    )
    assert actual == [
        (len((text or "").encode()), n) for text, n in zip(texts, expected_counts)
    ]


def test_counts_tokens_with_sentencepiece_model(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    tokenizer = SentencePieceProcessor(model_file=path)
    actual = collect_sorted_by_id(
        count_tokens(make_documents(spark, EDGE_CASE_TEXTS), path), "n_tokens"
    )
    assert actual == [(len(tokenizer.encode(text or "")),) for text in EDGE_CASE_TEXTS]
