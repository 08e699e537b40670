"""Load CSV files into raw tables without casting values or dropping records.

A record with more fields than its header cannot be mapped to columns. It is quarantined in
``<name>_set_aside``, which is written in the same pass and published together with the raw table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from tickerloom.operators.rows import union_all
from tickerloom.plans.ingest.deliveries import (
    RAW_TABLES,
    read_current_files,
    raw_columns,
    read_records,
)
from tickerloom.plans.ingest.landing import land, read_landed_files
from tickerloom.sources.published import TableSet
from tickerloom.sources.scratch import resolve_output_folder
from tickerloom.sources.tables import read_table
from tickerloom.steps import retry_once, run_concurrently


def quarantine_table_name(kind: str) -> str:
    """Return the name of the quarantine table for malformed records of the given file kind."""
    return f"{RAW_TABLES[kind]}_set_aside"


def load_raw_table(files: DataFrame, kind: str, root: str) -> TableSet:
    """Overwrite the raw table for ``kind`` with the files' records, tagged by file and line."""
    table = RAW_TABLES[kind]
    quarantine_table = quarantine_table_name(kind)
    target = TableSet(files.sparkSession, f"{root}/bronze/{table}")
    records = read_records(files, kind).select(
        "file_id",
        "line_no",
        *raw_columns(kind),
        when(col("too_long"), col("record")).alias("record"),
    )
    with target.update() as transaction:
        transaction.route(
            records,
            when(isnull("record"), table).otherwise(quarantine_table),
            {
                table: ["file_id", "line_no", *raw_columns(kind)],
                quarantine_table: ["file_id", "line_no", "record"],
            },
        )
    return target


def _load(
    spark: SparkSession, data_dir: str, kind: str, output_root: str | None
) -> DataFrame:
    files = read_current_files(spark, data_dir, kind)
    tables = load_raw_table(files, kind, resolve_output_folder(spark, output_root))
    return tables.read(RAW_TABLES[kind]).drop("line_no")


def bronze_load_company_info(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Rebuild the raw company listings table from the current files and return it."""
    return _load(spark, data_dir, "companies", output_root)


def bronze_load_index(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Rebuild the raw index levels table from the current files and return it."""
    return _load(spark, data_dir, "index", output_root)


def bronze_load_stocks(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Rebuild the raw daily prices table from the current files and return it."""
    return _load(spark, data_dir, "stocks", output_root)


def bronze_load_reviews(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Rebuild the raw employer reviews table from the current files and return it."""
    return _load(spark, data_dir, "reviews", output_root)


def bronze_load_risk(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Rebuild the raw ESG assessments table from the current files and return it."""
    return _load(spark, data_dir, "risk", output_root)


def bronze_load_historical_json(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Rebuild the raw price history with one JSON document per record of the wide-format files."""
    return _load(spark, data_dir, "historical", output_root)


def load_all(
    manifest: DataFrame, root: str, retry_delay_seconds: float = 0
) -> dict[str, TableSet]:
    """Load all raw tables concurrently from the landed files, retrying each failed load once."""

    def load_with_retry(kind: str) -> TableSet:
        files = read_landed_files(manifest, root, kind)
        return retry_once(
            lambda: load_raw_table(files, kind, root), retry_delay_seconds
        )

    return run_concurrently(
        manifest.sparkSession,
        {kind: partial(load_with_retry, kind) for kind in RAW_TABLES},
    )


def bronze_refresh_all(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    retry_delay_seconds: float = 0,
) -> DataFrame:
    """Land all files, rebuild the six raw tables, and return file and row counts per table.

    Every step overwrites its output, so an interrupted job is safe to rerun.
    """
    root = resolve_output_folder(spark, output_root)
    deliveries = read_table(spark, data_dir, "source_files")
    manifest = retry_once(partial(land, deliveries, root), retry_delay_seconds)
    counts = [
        df.agg(lit(RAW_TABLES[kind]).alias("table_name"), lit(metric), F.count("*"))
        for kind, tables in load_all(manifest, root, retry_delay_seconds).items()
        for metric, df in {
            "files": manifest.filter(col("kind") == kind),
            "rows_loaded": tables.read(RAW_TABLES[kind]),
            "rows_set_aside": tables.read(quarantine_table_name(kind)),
        }.items()
    ]
    return (
        union_all(count.toDF("table_name", "measure", "count") for count in counts)
        .groupBy("table_name")
        .pivot("measure", ["files", "rows_loaded", "rows_set_aside"])
        .sum("count")
    )
