"""Join keys for matching employer names from a review site to listed companies."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, replace, translate

from tickerloom.functions.columns import as_column, column_rule

Replacements = tuple[tuple[str, str], ...]

# Conjunctions, filler words, punctuation and legal suffixes in employer names. Replacements are
# case-sensitive, are applied in this order, and can match partial words.
REVIEW_NAME_REPLACEMENTS: Replacements = (
    (" and ", ""),
    (" & ", "and"),
    (" services", ""),
    (" stores", ""),
    (" solutions", ""),
    (" global", ""),
    (" technologies", ""),
    (",", ""),
    (".", ""),
    (" inc", ""),
    (" corp", ""),
    (" co", ""),
)


def replace_in_order(text: Column | str, replacements: Replacements) -> Column:
    """Apply literal string replacements in order."""
    result = as_column(text)
    for old, new in replacements:
        result = replace(result, lit(old), lit(new))
    return result


@column_rule
def review_name_key(name: Column) -> Column:
    """Normalize an employer name from the review site into a join key."""
    return lower(replace_in_order(name, REVIEW_NAME_REPLACEMENTS))


def short_name_key(shortname: Column | str) -> Column:
    """Normalize a listed company's short name into a join key."""
    return lower(translate(shortname, ",.", ""))
