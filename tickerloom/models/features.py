"""Column helpers for building MLlib feature vectors."""

import sys

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, greatest, isnull, least, lit, nanvl


def clip_feature(
    column: Column | str, lower: float, upper: float, default: float = 0.0
) -> Column:
    """Fill null and NaN with ``default``, then clip to the bounds so outliers cannot skew a fit."""
    imputed = coalesce(nanvl(column, lit(None)), lit(default))
    return greatest(least(imputed, lit(upper)), lit(lower))


def clip_non_negative(column: Column | str) -> Column:
    """Clip an estimate to a finite, non-negative value."""
    return clip_feature(column, 0, sys.float_info.max)


def missing_indicator(column: Column | str) -> Column:
    """Return 1 for null, else 0. Paired with an imputed feature, it lets a model use missingness."""
    return isnull(column).cast("double")


def feature_vector(*features: Column | str) -> Column:
    """Assemble features into a dense vector. The features must be non-null."""
    return array_to_vector(array(*features))
