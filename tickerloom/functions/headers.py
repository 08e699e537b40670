"""Normalize source file headers to column names.

Each file has its own header, so headers are treated as data and normalized with column
expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lower, translate, when

from tickerloom.functions.names import Replacements, replace_in_order
from tickerloom.functions.text import trim

# Source header variants for the index level.
INDEX_LEVEL_HEADERS = ("A&Z 500", "A&Z500")

# Maps company listing source columns to their warehouse names.
COMPANY_RENAMES = {"company_ticker": "symbol", "id": "company_id"}

# Long names in the ESG source and their short forms, replaced as substrings in this order.
RISK_RENAMES: Replacements = (
    ("total_esg_risk_score", "esg_risk_score"),
    ("environment_risk_score", "env_risk_score"),
    ("governance_risk_score", "gov_risk_score"),
    ("social_risk_score", "soc_risk_score"),
    ("esg_risk_percentile", "esg_percentile"),
    ("esg_risk_level", "esg_level"),
)


def snake_case(header: Column) -> Column:
    """Lowercase a header, replace spaces and hyphens with underscores, and remove dots."""
    return translate(lower(header), " -.", "__")


def index_column(header: Column) -> Column:
    """Map an index file header to its column name. Dots become underscores for this source."""
    normalized = translate(lower(header), " .-&", "___")
    return when(header.isin(*INDEX_LEVEL_HEADERS), "index_value").otherwise(normalized)


def company_column(header: Column) -> Column:
    """Map a company file header to its warehouse column name."""
    normalized = renamed = snake_case(header)
    for old, new in COMPANY_RENAMES.items():
        renamed = when(normalized == old, new).otherwise(renamed)
    return renamed


def risk_column(header: Column) -> Column:
    """Map an ESG file header to its warehouse column name."""
    return replace_in_order(snake_case(header), RISK_RENAMES)


def report_column(header: Column) -> Column:
    """Map a header to the column name used by report clients."""
    return translate(trim(lower(header)), " ", "_")
