"""End-to-end pipeline tests: each stage is applied, and clean documents pass through unchanged."""

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import generate_prose
from tests.llm.tables import CONFLICTING_COLUMN_NAMES, write_corpus
from tests.support import assert_rows, collect_tuples
from tickerloom.llm.corpus import read_documents
from tickerloom.llm.encoders import tokenizer_file
from tickerloom.llm.queries import WORD_TOKENIZER


def test_pipeline_drops_or_redacts_bad_documents_and_packs_clean_ones_intact(
    spark, tmp_path
):
    rng = random.Random(7)
    clean, other, prefix, benchmark_text, long_text = (
        generate_prose(rng, n) for n in (200, 90, 40, 25, 9000)
    )
    foreign = generate_prose(rng, 100, ("zä", "qui", "vy", "ix"))
    # The token is fake.
    input_texts = {
        1: clean,
        2: f"{clean} one more",
        3: foreign,
        4: f"{prefix} {benchmark_text}",
        5: f"{other} token=abcd1234efgh",
        6: "12345 !!!",
        7: None,
        8: benchmark_text,
        9: long_text,
    }
    expected = {1: clean, 3: foreign, 9: long_text}
    expected |= {4: f"{prefix} \n[REMOVED]\n.", 5: f"{other} [REDACTED]"}
    ids = [*input_texts, 3]
    languages = ["zz" if doc_id == 3 else "kk" for doc_id in ids]
    columns = {"doc_id": ids, "text": [input_texts[n] for n in ids], "lang": languages}
    corpus = write_corpus(
        tmp_path, columns, benchmark={"item_id": [1], "text": [benchmark_text]}
    )

    packed = {}
    for row in corpus_pipeline.run(spark, corpus).orderBy("doc_id", "piece").collect():
        packed.setdefault(row.doc_id, []).extend(np.frombuffer(row.ids, "<u4"))
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    assert packed == {
        n: [*tokenizer.encode(text).ids, 0] for n, text in expected.items()
    }


def test_stages_preserve_extra_columns_and_handle_null_or_empty_values(spark, tmp_path):
    texts = ["plain words", "other text", "", None]
    columns = {"doc_id": [1, None, 3, 4], "text": texts, "n_chars": [11, None, 0, 7]}
    columns |= {
        "lang": ["en", None, None, None],
        **dict.fromkeys(CONFLICTING_COLUMN_NAMES, list("abcd")),
    }
    corpus = write_corpus(tmp_path, columns)
    docs = read_documents(spark, corpus)
    (_, first_stage), *middle_stages, (_, last_stage) = corpus_pipeline.STAGES
    assert_rows(first_stage(spark, docs, corpus), collect_tuples(docs)[:2])
    for _, stage in middle_stages:
        result = stage(spark, docs, corpus)
        assert result.dtypes == docs.dtypes
        assert_rows(result, collect_tuples(docs))
    assert_rows(
        last_stage(spark, docs, corpus).select("length"), [(3,), (3,), (1,), (1,)]
    )


def test_redaction_recomputes_n_chars(spark, tmp_path):
    # The secret is fake.
    corpus = write_corpus(
        tmp_path, {"doc_id": [1], "text": ["é secret=12345678"], "n_chars": [17]}
    )
    masked_df = corpus_pipeline.mask_secrets(
        spark, read_documents(spark, corpus), corpus
    )
    assert_rows(masked_df.select("text", "n_chars"), [("é [REDACTED]", 12)])


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, {})).collect() == []
