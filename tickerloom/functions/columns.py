"""Helpers for accepting either a Column or a column name."""

from collections.abc import Callable
from functools import cache, wraps

from pyspark.sql import Column
from pyspark.sql.functions import col


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def column_rule(rule: Callable[[Column], Column]) -> Callable[[Column | str], Column]:
    """Decorate a single-column function so that it also accepts a column name.

    Expressions are cached by column name, because building one requires a JVM call for each
    subexpression.
    """
    cached_rule = cache(lambda name: rule(col(name)))

    @wraps(rule)
    def wrapper(value: Column | str) -> Column:
        return cached_rule(value) if isinstance(value, str) else rule(value)

    return wrapper
