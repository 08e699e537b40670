"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. Every
stage except the last preserves its input columns, including extra columns of any name. Empty input
produces empty output, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, struct, when

from tickerloom.llm.corpus import read_benchmark, read_documents
from tickerloom.llm.decontamination import remove_contamination
from tickerloom.llm.encoders import tokenizer_file
from tickerloom.llm.jaccard import drop_near_duplicates
from tickerloom.llm.language import fit_language_model, identify_language
from tickerloom.llm.packing import pack_documents
from tickerloom.llm.queries import WORD_END_ID, WORD_TOKENIZER
from tickerloom.llm.secret_scan import redact_secrets
from tickerloom.sources.scratch import Scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the ``lang`` column.

    Drops texts that are null, empty, without letters, tied between languages or in an unknown
    script. A document's own ``lang`` may be null or wrong, and duplicate rows get the same result.
    If no document has a ``lang``, classification is skipped and all texts with a letter are kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions = identify_language(
        docs.select(struct("*").alias("document"), "text"), model
    )
    return predictions.filter(~col("ambiguous") & ~col("unfamiliar")).select(
        "document.*"
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping each group's lowest id.

    Duplicate rows collapse to one. All texts without words and rows without an id are kept.
    """
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove word 10-grams that match a benchmark item, and drop documents with no other words.

    Null and empty texts pass through unchanged, and duplicate rows are cleaned identically.
    """
    return _refresh_char_count(
        remove_contamination(docs, read_benchmark(spark, sf_dir))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask keys, tokens and logins. Keeps all rows, including duplicates and rows without text."""
    return _refresh_char_count(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids`` in chunks, with their positions in 2,048-token sequences.

    A null or empty text yields only the end token. Rows with a null or duplicate id are all packed.
    """
    packed = pack_documents(docs, tokenizer_file(WORD_TOKENIZER), WORD_END_ID)
    return packed.withColumn("ids_crc32", crc32("ids"))


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute non-null ``n_chars`` values from the text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    length = coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", when(col("n_chars").isNotNull(), length))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", cut_benchmark_passages),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the stored documents.

    Each stage's output is checkpointed to shared storage, so losing an executor only recomputes
    part of one stage. A checkpoint is deleted once the next one is written.
    """
    docs = read_documents(spark, sf_dir)
    previous_scratch = Scratch(spark)
    for _, stage in STAGES:
        scratch = Scratch(spark)
        with previous_scratch:
            docs = scratch.table(stage(spark, docs, sf_dir))
        previous_scratch = scratch
    return docs
