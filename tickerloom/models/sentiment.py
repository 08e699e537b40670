"""Headline sentiment classifier trained on editor-assigned labels.

The model is a logistic regression on title unigrams, bigrams and trigrams; the longer n-grams
capture negations such as "no mejora". Feature hashing retains every term while keeping the model
size fixed, and scoring needs no shuffle.
"""

from datetime import date
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    concat,
    get,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from tickerloom.functions.dates import utc_day
from tickerloom.functions.signals import NEUTRAL, SENTIMENTS
from tickerloom.functions.text import lower_key
from tickerloom.operators.rows import drop_missing
from tickerloom.sources.published import TableSet
from tickerloom.sources.scratch import Scratch, materialize, resolve_output_folder
from tickerloom.sources.tables import read_table

TEST_START_DATE = date(2024, 10, 1)
FEATURE_BUCKETS = 1 << 17
REG_PARAM = 0.002
MAX_ITERATIONS = 15
# Matches a word or number, or any other single non-whitespace character.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]++|\S"


def _model_store(spark: SparkSession, root: str) -> TableSet:
    return TableSet(spark, f"{root}/models/headline_sentiment")


def _with_ngrams(headlines: DataFrame) -> DataFrame:
    df = headlines.withColumn(
        "words", regexp_extract_all(lower("title"), lit(_TOKEN_PATTERN), 0)
    )
    for n, output_col in enumerate(("pairs", "triples"), 2):
        df = NGram(n=n, inputCol="words", outputCol=output_col).transform(df)
    return df.withColumn("terms", concat("words", "pairs", "triples"))


def _build_pipeline() -> Pipeline:
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=FEATURE_BUCKETS, binary=True
    )
    # Standardization would effectively exempt rare terms, such as tickers, from regularization.
    classifier = LogisticRegression(
        regParam=REG_PARAM, maxIter=MAX_ITERATIONS, standardization=False
    )
    return Pipeline(stages=[hashing_tf, classifier])


def train_sentiment(train_df: DataFrame, output_root: str) -> None:
    """Train on the ``title`` and ``label`` columns and publish the model under ``output_root``."""
    labels = sorted(row.label for row in train_df.select("label").distinct().collect())
    with _model_store(train_df.sparkSession, output_root).update() as draft:
        draft.notes.update(labels=labels, model=None)
        if len(labels) > 1:
            label_index = array_position(lit(labels), col("label")) - 1
            with Scratch(draft.spark) as scratch:
                terms = _with_ngrams(train_df).select(
                    "terms", label_index.alias("label")
                )
                model = _build_pipeline().fit(scratch.table(terms))
            draft.notes["model"] = f"model/{uuid4().hex}"
            model.save(draft.folder / draft.notes["model"])


def score_sentiment(headlines: DataFrame, output_root: str) -> DataFrame:
    """Score each ``title`` with the published model, adding ``predicted`` and ``confidence``.

    If the training set had only one label, always predict it. If it was empty, predict neutral.
    """
    store = _model_store(headlines.sparkSession, output_root)
    if not store.version:
        raise FileNotFoundError(
            f"No sentiment model has been trained under {output_root}"
        )
    labels = store.notes["labels"] or [NEUTRAL]
    if store.notes["model"] is None:
        return headlines.withColumns(
            {"predicted": lit(labels[0]), "confidence": lit(0.0)}
        )
    model = PipelineModel.load(store.folder / store.notes["model"])
    return model.transform(_with_ngrams(headlines)).select(
        *headlines.columns,
        get(lit(labels), col("prediction").cast("int")).alias("predicted"),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )


def headline_sentiment_classifier(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    test_from: date = TEST_START_DATE,
) -> DataFrame:
    """Train on labelled headlines before ``test_from``, save the model and score all headlines."""
    is_labelled = col("label").isin(*SENTIMENTS)
    time_split = when(utc_day("published_at") < test_from, "train").otherwise("test")
    parsed = read_table(spark, data_dir, "news_headlines").select(
        "headline_id",
        when(is_labelled, time_split).otherwise("unlabelled").alias("split"),
        when(is_labelled, col("label")).alias("label"),
        lower_key("title").alias("title"),
    )
    headlines = materialize(drop_missing(parsed, "title").distinct())
    root = resolve_output_folder(spark, output_root)
    train_sentiment(headlines.filter(col("split") == "train"), root)
    return score_sentiment(headlines, root).drop("title")
