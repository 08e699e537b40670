"""Sort-based array deduplication helpers that avoid comparing all pairs of elements."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, sort_array, struct, transform


def deduplicate_sorted_array(array_col: str, field: str) -> Column:
    """Keep the first element for each value of ``field``. The array must be sorted by it."""
    return F.filter(
        array_col, lambda item, i: ~item[field].eqNullSafe(get(array_col, i - 1)[field])
    )


def sort_with_index(names: Column | str) -> Column:
    """Return sorted ``(name, index)`` structs, where ``index`` is the original 0-based position."""
    return sort_array(
        transform(names, lambda name, i: struct(name.alias("name"), i.alias("index")))
    )
