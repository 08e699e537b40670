"""Estimate ESG risk scores for unscored companies.

The model is a ridge regression on hashed features, so its size is independent of the number of
industries, it handles unseen categories, and it is fitted in a single pass.
"""

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, isnotnull, isnull, lit, log1p, when

from tickerloom.functions.numbers import lenient_number, number
from tickerloom.functions.text import lower_key, upper_key
from tickerloom.models.features import (
    clip_feature,
    missing_indicator,
    clip_non_negative,
)
from tickerloom.operators.numbering import number_rows
from tickerloom.operators.rows import drop_missing, last_per_key
from tickerloom.sources.tables import read_table

# Every Nth scored symbol, in alphabetical order, is held out for testing.
TEST_SPLIT_MODULUS = 5
FEATURE_BUCKETS = 512
REG_PARAM = 0.1

_CATEGORIES = ("sector", "industry", "controversy_level")


def _select_preferred_assessments(raw_df: DataFrame) -> DataFrame:
    """Return each symbol's latest scored assessment, falling back to its latest unscored one."""
    typed_df = raw_df.select(
        upper_key("symbol").alias("symbol"),
        number("total_esg_risk_score").alias("esg_risk_score"),
        "loaded_at",
        "row_id",
        lenient_number("full_time_employees").alias("employees"),
        number("controversy_score").alias("controversy"),
        *[lower_key(name).alias(name) for name in _CATEGORIES],
    )
    order_by = [isnotnull("esg_risk_score"), "loaded_at", bitwise_not("row_id")]
    return last_per_key(drop_missing(typed_df, "symbol"), ["symbol"], order_by)


def _with_features(companies: DataFrame) -> DataFrame:
    numeric_features = {
        "size": clip_feature(log1p("employees"), 0, 20),
        "size_absent": missing_indicator("employees"),
        "controversy": clip_feature("controversy", 0, 5),
        "controversy_absent": missing_indicator("controversy"),
    }
    hasher = FeatureHasher(
        inputCols=[*_CATEGORIES, *numeric_features],
        outputCol="features",
        numFeatures=FEATURE_BUCKETS,
    )
    return hasher.transform(companies.withColumns(numeric_features))


def esg_score_estimation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every symbol's ESG risk score from its sector, industry, size and controversies."""
    companies = _select_preferred_assessments(
        read_table(spark, data_dir, "company_risk_analysis")
    )
    is_unscored = isnull("esg_risk_score")
    split = when(is_unscored, "unscored").when(
        col("place") % TEST_SPLIT_MODULUS == 0, "test"
    )
    df = _with_features(
        number_rows(companies, [is_unscored, "symbol"], "place")
    ).withColumns({"split": split.otherwise("train"), "label": col("esg_risk_score")})
    train_df = df.filter(col("split") == "train")
    estimate = lit(None).cast("double")
    if not train_df.isEmpty():
        df = (
            LinearRegression(solver="normal", regParam=REG_PARAM)
            .fit(train_df)
            .transform(df)
        )
        estimate = clip_non_negative("prediction")
    return df.select("symbol", "split", "esg_risk_score", estimate.alias("estimate"))
