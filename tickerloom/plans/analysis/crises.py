"""Crisis impact on the index and individual stocks. Overlapping crises are analysed separately."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    isnotnull,
    lag,
    log,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from tickerloom.functions.numbers import percent_change
from tickerloom.functions.statistics import sample_stddev
from tickerloom.functions.text import title_or_unknown
from tickerloom.operators.joins import join_intervals
from tickerloom.operators.windows import series_window
from tickerloom.plans.cleaning.companies import read_companies
from tickerloom.plans.cleaning.prices import read_series
from tickerloom.sources.tables import read_table

# Pre-crisis lookback windows for the baseline volatility and the base level, respectively.
PRE_CRISIS_DAYS = 365
BASE_LOOKBACK_DAYS = 30


def _join_crisis_windows(
    points: DataFrame, crises: DataFrame, lookback_days: int
) -> DataFrame:
    """Join points to each crisis and its lookback, adding ``crisis_name`` and ``in_crisis``."""
    periods = crises.withColumn("first_date", date_sub("start_date", lookback_days))
    joined = join_intervals(points, "date", periods, "first_date", "end_date")
    return joined.withColumn("in_crisis", col("date") >= col("start_date"))


def crisis_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the volatility of daily log returns during each crisis with the preceding year."""
    log_return = log(col("value") / lag("value").over(series_window("series")))
    returns = read_series(spark, data_dir).withColumn("log_return", log_return)
    crisis_return = when(col("in_crisis"), col("log_return"))
    pre_crisis_return = when(~col("in_crisis"), col("log_return"))
    return (
        _join_crisis_windows(
            returns, read_table(spark, data_dir, "crisis_periods"), PRE_CRISIS_DAYS
        )
        .groupBy("crisis_name", "series")
        .agg(
            count(crisis_return).alias("crisis_returns"),
            sample_stddev(crisis_return).alias("volatility"),
            count(pre_crisis_return).alias("before_returns"),
            sample_stddev(pre_crisis_return).alias("before_volatility"),
        )
        .filter(col("crisis_returns") >= 2)
        .withColumn("ratio", try_divide("volatility", "before_volatility"))
    )


def _compute_crisis_drawdowns(points: DataFrame, crises: DataFrame) -> DataFrame:
    """Compute the change from the last pre-crisis level to the trough, per crisis and series."""
    pre_crisis_date = when(~col("in_crisis"), col("date"))
    trough = F.min(when(col("in_crisis"), struct("value", "date")))
    return (
        _join_crisis_windows(points, crises, BASE_LOOKBACK_DAYS)
        .groupBy("crisis_name", "series")
        .agg(
            max_by("value", pre_crisis_date).alias("base_value"),
            trough["date"].alias("trough_date"),
            trough["value"].alias("trough_value"),
        )
        .filter(isnotnull("base_value") & isnotnull("trough_value"))
        .withColumn("change_pct", percent_change("base_value", "trough_value"))
    )


def crisis_fall_and_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' drawdown per crisis and the date it regained its pre-crisis level."""
    # Repartition once so both passes over the points reuse the same shuffle.
    points = (
        read_series(spark, data_dir).filter(isnotnull("value")).repartition("series")
    )
    drawdowns = _compute_crisis_drawdowns(
        points, read_table(spark, data_dir, "crisis_periods")
    )
    recovery_condition = (
        (col("later_series") == col("series"))
        & (col("trough_value") < col("base_value"))
        & (col("date") > col("trough_date"))
        & (col("value") >= col("base_value"))
    )
    # Force a sort-merge join: the points are the larger side, whatever the planner estimates.
    recovery_candidates = points.withColumnRenamed("series", "later_series").hint(
        "merge"
    )
    return (
        drawdowns.join(recovery_candidates, recovery_condition, "left")
        .groupBy(*drawdowns.columns)
        .agg(F.min("date").alias("recovery_date"))
        .withColumn("recovery_days", datediff("recovery_date", "trough_date"))
    )


def sector_crisis_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stock drawdowns and recoveries by crisis and sector."""
    sectors = read_companies(spark, data_dir, "sector").select(
        col("symbol").alias("series"), title_or_unknown("sector").alias("sector")
    )
    return (
        crisis_fall_and_recovery(spark, data_dir)
        .join(sectors, "series")
        .groupBy("crisis_name", "sector")
        .agg(
            count("*").alias("companies"),
            avg("change_pct").alias("mean_change_pct"),
            min_by("series", struct("change_pct", "series")).alias("worst_symbol"),
            count_if(col("trough_value") < col("base_value")).alias("fallen"),
            count("recovery_date").alias("recovered"),
            avg("recovery_days").alias("mean_recovery_days"),
        )
    )
