"""Tables for the report's news panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, desc

from tickerloom.functions.signals import NEGATIVE, NEUTRAL, POSITIVE, sentiment_color
from tickerloom.functions.text import clean_text, upper_key
from tickerloom.operators.rows import drop_missing, top_per_group
from tickerloom.plans.cleaning.feeds import get_distinct_labelled_headlines
from tickerloom.sources.tables import read_table

SENTIMENT_SHARE_LABELS = {
    "positive_pct": POSITIVE,
    "negative_pct": NEGATIVE,
    "neutral_pct": NEUTRAL,
}


def recent_headlines(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the latest ``limit`` headlines per ticker, with their sentiment colour."""
    normalized = read_table(spark, data_dir, "news_headlines").select(
        upper_key("ticker").alias("ticker"),
        "headline_id",
        "published_at",
        clean_text("title").alias("title"),
        "label",
    )
    headlines = drop_missing(normalized, "ticker", "title").distinct()
    newest_first = [desc("published_at"), desc("headline_id")]
    return top_per_group(headlines, ["ticker"], newest_first, limit).select(
        "ticker",
        "rank_no",
        "headline_id",
        "published_at",
        "title",
        "label",
        sentiment_color(col("label")).alias("color"),
    )


def sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of positive, negative and neutral labelled headlines per ticker."""
    percentage_cols = [
        (100 * count_if(col("label") == label) / count("*")).alias(name)
        for name, label in SENTIMENT_SHARE_LABELS.items()
    ]
    headlines = get_distinct_labelled_headlines(
        read_table(spark, data_dir, "news_headlines")
    )
    return headlines.groupBy("ticker").agg(
        count("*").alias("headlines"), *percentage_cols
    )
