"""Queries that run each operator on a stored corpus and return one summary row per document.

A third of the corpus is held out for evaluation. Models train only on the remaining labels.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from tickerloom.llm.corpus import (
    compute_num_shards,
    is_held_out,
    read_benchmark,
    read_documents,
    read_labels,
)
from tickerloom.llm.decontamination import find_contamination
from tickerloom.llm.encoders import tokenizer_file
from tickerloom.llm.jaccard import jaccard_join
from tickerloom.llm.language import fit_language_model, identify_language
from tickerloom.llm.packing import POOL_BYTES, pack_chunks
from tickerloom.llm.personal_data import BASIC_PII_TYPES, find_personal_data
from tickerloom.llm.quality import fit_on_document_labels, classify_quality
from tickerloom.llm.secret_scan import STRONG_KINDS, find_secrets
from tickerloom.llm.spans import format_spans
from tickerloom.llm.token_shards import write_token_shards
from tickerloom.llm.tokens import count_tokens, tokenize_into_pieces
from tickerloom.llm.toxicity import fit_toxicity_model, score_toxicity
from tickerloom.sources.scratch import resolve_output_folder

TOXICITY_THRESHOLD = 0.7
TOKEN_LIMIT = 512

# Tokenizer files and their end-of-document token IDs.
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 50256
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity ``score`` and ``predicted`` label."""
    docs = read_documents(spark, data_dir)
    model = fit_toxicity_model(
        docs, read_labels(spark, data_dir).filter(~is_held_out())
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans: email and network addresses, card numbers, accounts, etc."""
    return _summarize_spans(
        find_personal_data(read_documents(spark, data_dir)), BASIC_PII_TYPES
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of keys, tokens and login credentials in each document."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return _summarize_spans(find_secrets(docs), STRONG_KINDS)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 0.85 Jaccard similarity over four-word shingles."""
    return jaccard_join(read_documents(spark, data_dir), width=4, threshold=0.85)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte count, token count and ``over_limit`` flag."""
    tokenizer = tokenizer_file(BYTE_TOKENIZER, tokenizer_dir)
    return count_tokens(read_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that match benchmark items, and hash the matched item IDs."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum."""
    docs = read_documents(spark, data_dir)
    chunks = tokenize_into_pieces(
        docs, tokenizer_file(WORD_TOKENIZER, tokenizer_dir), WORD_END_ID
    )
    chunk_checksums = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_chunks(chunk_checksums, compute_num_shards(docs, POOL_BYTES))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its quality filter result."""
    docs = read_documents(spark, data_dir)
    model = fit_on_document_labels(
        docs, read_labels(spark, data_dir).filter(~is_held_out())
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return classify_quality(docs, model).select(
        "doc_id", *count_cols, "base_failed", "kept", "content_share"
    )


def token_shard_index(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as packed token ID matrices to ``token_shards`` and return their index."""
    return write_token_shards(
        read_documents(spark, data_dir),
        tokenizer_file(BYTE_TOKENIZER, tokenizer_dir),
        BYTE_END_ID,
        f"{resolve_output_folder(spark, output_root)}/token_shards",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its ``score`` and two low-confidence flags."""
    docs = read_documents(spark, data_dir)
    model = fit_language_model(docs.filter(~is_held_out()))
    return identify_language(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "ambiguous",
        "unfamiliar",
    )


def _summarize_spans(docs: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return per-kind counts and a hash of the spans in ``kinds``, plus all spans as a string."""

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    return docs.select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
