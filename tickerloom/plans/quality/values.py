"""Quarantine of rejected raw rows and profiling of values that cleaning cannot parse."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tickerloom.functions.numbers import NOT_AVAILABLE, lenient_number, number
from tickerloom.functions.text import upper_key
from tickerloom.operators.joins import join_skewed
from tickerloom.operators.rows import drop_missing, explode_named_values, union_all
from tickerloom.plans.cleaning.companies import (
    required_assessment_fields,
    count_companies_per_key,
    reviews_with_name_key,
)
from tickerloom.plans.cleaning.prices import (
    PRICE_FIELDS,
    required_index_fields,
    required_price_fields,
)
from tickerloom.sources.published import TableSet
from tickerloom.sources.scratch import resolve_output_folder
from tickerloom.sources.tables import SCHEMAS, read_table
from tickerloom.steps import run_concurrently

NUMERIC_TEXT_COLUMNS = {
    "company_stocks": ["adj_close", *PRICE_FIELDS],
    "company_info": ["founded", "employees", "marketcap"],
    "company_reviews": ["rating", "ceo_approval"],
    "company_risk_analysis": [
        "full_time_employees",
        "total_esg_risk_score",
        "esg_risk_percentile",
    ],
}
VALUE_CLASSES = ("missing", "strict", "lenient", "unreadable")


def _find_rejected_rows(
    table: str, raw: DataFrame, required_fields: Mapping[str, Column]
) -> DataFrame:
    """Return raw rows missing a required field, with ``reason`` naming the first missing field."""
    reason = coalesce(
        *[when(value.isNull(), f"no_{name}") for name, value in required_fields.items()]
    )
    return drop_missing(
        raw.select(*SCHEMAS[table].names, reason.alias("reason")), "reason"
    )


def rejected_rows(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Quarantine the raw rows that cleaning drops, unchanged, and list them with their reason."""
    read_raw = partial(read_table, spark, data_dir)
    reviews = reviews_with_name_key(read_raw("company_reviews"), "*")
    checks = {
        "company_stocks": (read_raw("company_stocks"), required_price_fields()),
        "company_index": (read_raw("company_index"), required_index_fields()),
        "company_risk_analysis": (
            read_raw("company_risk_analysis"),
            required_assessment_fields(),
        ),
        "company_reviews": (
            join_skewed(
                reviews,
                count_companies_per_key(read_raw("company_info")),
                ["name_key"],
                "left",
            ),
            {"company": col("company_id"), "rating": number("rating")},
        ),
    }
    with TableSet(
        spark, f"{resolve_output_folder(spark, output_root)}/quarantine"
    ).update() as draft:
        steps = {
            table: partial(draft.replace, table, _find_rejected_rows(table, *check))
            for table, check in checks.items()
        }
        quarantine_tables = run_concurrently(spark, steps)
    return union_all(
        df.select(lit(table).alias("table_name"), "row_id", "reason")
        for table, df in quarantine_tables.items()
    )


def numeric_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, strict, lenient and unparseable values in each numeric text column.

    A lenient value parses only after its commas and percent signs are removed. The cleaning jobs
    parse it as null, so a high lenient count indicates data loss.
    """
    parsed_values = union_all(
        read_table(spark, data_dir, table)
        .select(
            explode_named_values({name: col(name) for name in columns}).alias(
                "column_name", "text"
            )
        )
        .select(lit(table).alias("table_name"), "*", number("text").alias("strict"))
        for table, columns in NUMERIC_TEXT_COLUMNS.items()
    ).withColumn("value", coalesce("strict", lenient_number("text")))
    value_class = (
        when(isnotnull("strict"), "strict")
        .when(isnotnull("value"), "lenient")
        .when(upper_key("text") != NOT_AVAILABLE, "unreadable")
        .otherwise("missing")
    )
    # Add a placeholder row with a null class per column so empty tables still appear in the result.
    placeholders = spark.range(1).select(
        inline(
            array(
                *[
                    struct(
                        lit(table).alias("table_name"), lit(column).alias("column_name")
                    )
                    for table, columns in NUMERIC_TEXT_COLUMNS.items()
                    for column in columns
                ]
            )
        )
    )
    return (
        parsed_values.select(
            "table_name", "column_name", "value", value_class.alias("class")
        )
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("table_name", "column_name")
        .agg(
            *[
                count_if(col("class") == name).alias(f"{name}_count")
                for name in VALUE_CLASSES
            ],
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
