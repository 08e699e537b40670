"""Merge the three price sources into a single daily price history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit, min_by

from tickerloom.operators.rows import union_all
from tickerloom.plans.cleaning.feeds import CANDLE_FIELDS, clean_quotes, daily_quotes
from tickerloom.plans.cleaning.prices import OHLCV, read_bars, read_history_days
from tickerloom.sources.published import TableSet
from tickerloom.sources.scratch import resolve_output_folder
from tickerloom.sources.tables import read_table


def unified_price_history(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish one bar per symbol and date from the highest-priority source with a positive close.

    Precedence is the price table, then the packed history, then the quote feed. All OHLCV values
    in a bar come from one source, because mixing sources could produce a bar that never existed.
    """
    quotes = clean_quotes(
        read_table(spark, data_dir, "market_quotes"), [*CANDLE_FIELDS, "volume"]
    )
    sources = {
        "stocks": read_bars(spark, data_dir, *OHLCV),
        "historical": read_history_days(spark, data_dir, *OHLCV),
        "quotes": daily_quotes(quotes).withColumnRenamed("ticker", "symbol"),
    }
    candidate_bars = union_all(
        df.select("symbol", "date", lit(precedence).alias("precedence"), *OHLCV)
        for precedence, df in enumerate(sources.values())
    )
    unified_bars = (
        candidate_bars.filter(col("close") > 0)
        .groupBy("symbol", "date")
        .agg(
            get(lit(list(sources)), F.min("precedence")).alias("source"),
            count("*").cast("int").alias("source_count"),
            *[min_by(field, "precedence").alias(field) for field in OHLCV],
        )
    )
    target = TableSet(
        spark, f"{resolve_output_folder(spark, output_root)}/silver/unified_prices"
    )
    with target.update() as draft:
        return draft.replace("unified_price_history", unified_bars)
