"""Cluster stocks by risk and return profile using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    log,
    stddev_pop,
    struct,
    when,
)

from tickerloom.functions.statistics import sample_stddev, has_multiple_values
from tickerloom.models.features import feature_vector
from tickerloom.plans.cleaning.prices import compute_daily_growth, read_bars
from tickerloom.sources.scratch import materialize

MIN_RETURNS = 40
# K-means has converged once centroids move by less than this many standard deviations.
TOLERANCE = 0.01
SEED = 1

_FEATURES = ("mean_return", "volatility")


def _standardize_features(stocks: DataFrame) -> DataFrame | None:
    """Add a zero-mean, unit-variance ``features`` vector. Return None if all features are constant."""
    moments = [
        struct(avg(name), when(has_multiple_values(col(name)), stddev_pop(name)))
        for name in _FEATURES
    ]
    scaled_cols = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_FEATURES, stocks.agg(*moments).first())
        if stddev
    ]
    return (
        stocks.withColumn("features", feature_vector(*scaled_cols))
        if scaled_cols
        else None
    )


def _summarize_clusters(clustered_df: DataFrame) -> list[Row]:
    """Return one summary row per cluster, ordered by ascending mean volatility.

    ``outlier`` is the cluster's maximum point, or null if all of its points are identical.
    """
    point = struct(*_FEATURES)
    summary_df = clustered_df.groupBy("group").agg(
        struct(avg("volatility"), avg("mean_return")).alias("profile"),
        when(has_multiple_values(point), F.max(point)).alias("outlier"),
    )
    return sorted(summary_df.collect(), key=lambda row: row.profile)


def assign_clusters(stocks: DataFrame, clusters: int) -> DataFrame:
    """Add ``cluster``, numbered from 1 by ascending mean volatility. ``stocks`` is read repeatedly.

    If k-means leaves a cluster empty, it is reseeded with an outlier from another cluster. The
    result has fewer clusters than requested only if there are too few distinct points.
    """
    features_df = _standardize_features(stocks)
    if features_df is None:
        return stocks.withColumn("cluster", lit(1))
    kmeans = KMeans(k=clusters, seed=SEED, tol=TOLERANCE, predictionCol="group")
    clustered_df = kmeans.fit(features_df).transform(features_df)
    summaries = _summarize_clusters(clustered_df)
    for empty_cluster in sorted(
        set(range(clusters)) - {row.group for row in summaries}
    ):
        if outlier := next((row.outlier for row in summaries if row.outlier), None):
            is_outlier = array(*_FEATURES) == lit(list(outlier))
            clustered_df = clustered_df.withColumn(
                "group", when(is_outlier, empty_cluster).otherwise(col("group"))
            )
            summaries = _summarize_clusters(clustered_df)
    cluster_rank = array_position(lit([row.group for row in summaries]), col("group"))
    return clustered_df.select(
        *stocks.columns, cluster_rank.cast("int").alias("cluster")
    )


def stock_behaviour_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster stocks by the mean and standard deviation of their daily log returns."""
    log_return = log("growth")
    stocks = (
        compute_daily_growth(read_bars(spark, data_dir))
        .groupBy("symbol")
        .agg(
            count("*").alias("returns"),
            avg(log_return).alias("mean_return"),
            sample_stddev(log_return).alias("volatility"),
        )
        .filter(col("returns") >= MIN_RETURNS)
        .drop("returns")
    )
    return assign_clusters(materialize(stocks), clusters)
