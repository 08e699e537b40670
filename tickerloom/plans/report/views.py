"""Publish the report tables as files and SQL views, and look up rows by key."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, lit

from tickerloom.functions.text import lower_key, upper_key
from tickerloom.operators.integrity import KeyViolation, unsound_keys
from tickerloom.operators.rows import union_all
from tickerloom.plans.cleaning.companies import read_companies
from tickerloom.plans.report import fundamentals
from tickerloom.plans.report.rankings import GROUP_LEVELS, build_yearly_rankings
from tickerloom.sources.published import Draft, TableSet
from tickerloom.sources.scratch import Scratch, resolve_output_folder
from tickerloom.sources.sql_names import create_sql_views
from tickerloom.steps import run_concurrently

# Primary key columns of each view. The first column identifies the entity the view describes.
VIEW_KEYS = {
    "v_company_overview": ["symbol"],
    "v_company_reviews": ["company_name_key"],
    "v_company_risk": ["symbol"],
    "v_company_value_year": ["symbol", "year"],
    "v_top5_actions": ["symbol", "year"],
    "v_top5_actions_industry": ["industry", "year"],
    "v_top5_actions_sector": ["sector", "year"],
}
RANKING_LEVELS = {
    "v_top5_actions": "stock",
    "v_top5_actions_industry": "industry",
    "v_top5_actions_sector": "sector",
}
# Column aliases that report clients use in their queries.
COLUMN_ALIASES = {
    "symbol": ("symbol_key", "action_name"),
    "annual_return": ("action_return", "annual_return_value_key"),
}


class ReportTables(NamedTuple):
    """Source tables for the views. ``groups`` maps ``symbol`` to ``sector`` and ``industry``."""

    overview: DataFrame
    ratings: DataFrame
    risk: DataFrame
    years: DataFrame
    groups: DataFrame


def with_aliases(rows: DataFrame) -> DataFrame:
    """Add the alias columns from ``COLUMN_ALIASES`` for each source column present in ``rows``."""
    source_columns = [name for name in COLUMN_ALIASES if name in rows.columns]
    return rows.select(
        "*",
        *[col(c).alias(alias) for c in source_columns for alias in COLUMN_ALIASES[c]],
    )


def _export_view(draft: Draft, view: str, rows: DataFrame) -> DataFrame:
    exported = draft.replace(view, with_aliases(rows))
    if not unsound_keys(exported, VIEW_KEYS[view]).isEmpty():
        raise KeyViolation(f"{view} has an empty or repeated key")
    return exported


def _export_views(tables: ReportTables, draft: Draft, scratch: Scratch) -> None:
    def export_ranking(rankings: DataFrame, view: str) -> None:
        level_ranking = rankings.filter(col("level") == RANKING_LEVELS[view]).drop(
            "level"
        )
        _export_view(
            draft, view, level_ranking.withColumnRenamed("name", VIEW_KEYS[view][0])
        )

    def export_yearly_metrics_and_rankings() -> None:
        yearly_metrics = _export_view(draft, "v_company_value_year", tables.years)
        rankings = scratch.table(build_yearly_rankings(yearly_metrics, tables.groups))
        run_concurrently(
            draft.spark,
            {v: partial(export_ranking, rankings, v) for v in RANKING_LEVELS},
        )

    steps = {
        "years": export_yearly_metrics_and_rankings,
        "overview": partial(_export_view, draft, "v_company_overview", tables.overview),
        "reviews": partial(_export_view, draft, "v_company_reviews", tables.ratings),
        "risk": partial(_export_view, draft, "v_company_risk", tables.risk),
    }
    run_concurrently(draft.spark, steps)


def register_views(
    spark: SparkSession, output_root: str, database: str | None = None
) -> None:
    """Register the latest export as SQL views in ``database``, or as temporary views if omitted."""
    create_sql_views(TableSet(spark, f"{output_root}/report/views"), database)


def _compute_view_stats(
    spark: SparkSession, view: str, database: str | None
) -> DataFrame:
    key_columns = VIEW_KEYS[view]
    return spark.table(f"{database}.{view}" if database else view).agg(
        lit(view).alias("view_name"),
        count("*").alias("row_count"),
        count_distinct(key_columns[0]).alias("subjects"),
        (F.max("year") if "year" in key_columns else lit(None).cast("int")).alias(
            "latest_year"
        ),
    )


def publish_views(
    tables: ReportTables, output_root: str, database: str | None = None
) -> DataFrame:
    """Export and register the seven views, then query each by name and return its statistics."""
    spark = tables.overview.sparkSession
    with Scratch(spark) as scratch, TableSet(
        spark, f"{output_root}/report/views"
    ).update() as draft:
        _export_views(tables, draft, scratch)
    register_views(spark, output_root, database)
    return union_all(_compute_view_stats(spark, view, database) for view in VIEW_KEYS)


def publish_report_views(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Export the seven report tables, publish them as SQL views, and return their statistics.

    The views read the exported files, so dashboard queries do not rerun the cleaning steps. The
    previous export is replaced only after every view's key passes not-null and uniqueness checks.
    """
    tables = ReportTables(
        overview=fundamentals.company_overview(spark, data_dir),
        ratings=fundamentals.company_rating(spark, data_dir),
        risk=fundamentals.company_esg_risk(spark, data_dir),
        years=fundamentals.company_value_year(spark, data_dir),
        groups=read_companies(spark, data_dir, *GROUP_LEVELS),
    )
    return publish_views(tables, resolve_output_folder(spark, output_root), database)


def look_up(view: DataFrame, lookup_key: str) -> DataFrame:
    """Return at most one row by ticker, or by company name if the view has no ``symbol`` column.

    Ignores case and padding in ``lookup_key``. If several years match, returns the latest.
    """
    if "symbol" in view.columns:
        matches = view.filter(col("symbol") == upper_key(lit(lookup_key)))
    else:
        matches = view.filter(col("company_name_key") == lower_key(lit(lookup_key)))
    return (matches.orderBy(desc("year")) if "year" in view.columns else matches).limit(
        1
    )
