"""Import files from a folder into the raw tables that all jobs read. All writes are append-only."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    input_file_name,
    isnotnull,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    substring_index,
    timestamp_seconds,
    to_json,
    transform,
    unix_date,
)
from pyspark.sql.types import LongType

from tickerloom.functions.dates import SECONDS_PER_DAY
from tickerloom.plans.ingest.deliveries import get_header_normalizer
from tickerloom.plans.ingest.reshaping import wide_prices_to_long
from tickerloom.sources.csv_files import split_fields
from tickerloom.sources.folders import Folder
from tickerloom.sources.raw_zone import read_files
from tickerloom.sources.scratch import Scratch
from tickerloom.sources.tables import SCHEMAS, read_table, source_columns

log = logging.getLogger(__name__)

# The column where Spark's CSV reader stores records with too many or too few fields.
_CORRUPT_RECORD_COLUMN = "_misfit_record"
# Tables whose fields may contain line breaks.
FREE_TEXT_TABLES = (
    "company_info",
    "company_reviews",
    "company_risk_analysis",
    "news_headlines",
)


def _with_ids(df: DataFrame, data_dir: str, table: str) -> DataFrame:
    """Assign increasing ids above the table's current maximum, unless any row already has an id."""
    spark = df.sparkSession
    id_column = SCHEMAS[table].names[0]
    max_id = None
    if id_column in df.columns and not df.filter(isnotnull(id_column)).isEmpty():
        return df
    if Folder(spark, data_dir).names(f"{table}.parquet"):
        max_id = read_table(spark, data_dir, table).agg(F.max(id_column)).first()[0]
    return df.withColumn(id_column, monotonically_increasing_id() + (max_id or 0) + 1)


def _append_to_raw_table(df: DataFrame, data_dir: str, table: str) -> None:
    """Append rows to a raw table with the current timestamp. Missing columns are set to null."""
    schema = SCHEMAS[table]
    if schema[0].dataType == LongType():
        df = _with_ids(df, data_dir, table)
    exprs = dict.fromkeys(
        ("loaded_at", "delivered_at", "received_at"), current_timestamp()
    )
    exprs |= {name: col(name) for name in df.columns}
    columns = [
        exprs.get(f.name, lit(None)).cast(f.dataType).alias(f.name) for f in schema
    ]
    df.select(*columns).write.parquet(f"{data_dir}/{table}.parquet", mode="append")


def receive_files(
    spark: SparkSession, path: str, dataset: str, kind: str, data_dir: str
) -> None:
    """Append each file at ``path`` to ``source_files`` as a delivery, with its content unchanged.

    Suited to many moderately sized files whose headers may differ. All files are included, even
    those Spark would skip: empty files and names starting with a dot or an underscore.
    """
    source_dir = Folder(spark, path)
    file_sizes = sorted(source_dir.files().items())
    manifest = spark.createDataFrame(
        [
            (i, uri.removeprefix(source_dir.top), size, None)
            for i, (uri, size) in enumerate(file_sizes)
        ],
        "file_id BIGINT, path STRING, size_bytes BIGINT, sha256 STRING",
    )
    deliveries = read_files(manifest, source_dir.top).join(manifest, "file_id")
    metadata = [lit(dataset).alias("dataset"), lit(kind).alias("kind")]
    file_name = substring_index("path", "/", -1).alias("file_name")
    _append_to_raw_table(
        deliveries.select(*metadata, file_name, "content"), data_dir, "source_files"
    )


def _quarantine_long_records(
    records: DataFrame, num_columns: int, path: str
) -> DataFrame:
    """Quarantine records that have more fields than the header, and return the rest."""
    has_extra_fields = coalesce(
        F.size(split_fields(_CORRUPT_RECORD_COLUMN)) > num_columns, lit(False)
    )
    quarantined = records.filter(has_extra_fields).select(
        "source_file",
        col(_CORRUPT_RECORD_COLUMN).alias("record"),
        current_timestamp().alias("loaded_at"),
    )
    if count := quarantined.count():
        quarantined.write.parquet(path, mode="append")
        log.warning(
            "%d records have too many fields and were set aside in %s", count, path
        )
    return records.filter(~has_extra_fields)


def _map_header_to_fields(names: list[str]) -> dict[str, Column]:
    return {name: col(f"field_{names.index(name)}") for name in names}


def import_csv(
    spark: SparkSession,
    path: str,
    table: str,
    data_dir: str,
    renames: Mapping[str, str] | None = None,
) -> None:
    """Append CSV files of any size that share the same header to a raw table.

    Spark splits a large file across tasks, unless the table contains free text. ``renames`` maps
    headers that the default normalization would not recognize to column names. A record with
    more fields than the header cannot be mapped to columns and is quarantined in
    ``<table>_set_aside.parquet``.
    """
    reader = spark.read.options(
        header=True,
        escape='"',
        multiLine=table in FREE_TEXT_TABLES,
        enforceSchema=False,
    )
    schema = reader.csv(path).schema
    headers = [(renames or {}).get(header, header) for header in schema.names]
    records = (
        reader.csv(
            path,
            schema.add(_CORRUPT_RECORD_COLUMN, "string"),
            columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        )
        .toDF(*[f"field_{i}" for i in range(len(headers))], _CORRUPT_RECORD_COLUMN)
        .withColumn("source_file", input_file_name())
    )
    if table == "company_historical_stocks":
        fields = _map_header_to_fields(headers)
        document = map_from_arrays(lit(list(fields)), array(*fields.values()))
        columns = [to_json(document).alias("data")]
    else:
        names = (
            spark.range(1)
            .select(transform(lit(headers), get_header_normalizer(table)))
            .first()[0]
        )
        fields = _map_header_to_fields(names)
        columns = [
            fields[name].alias(name) for name in source_columns(table) if name in fields
        ]
    if not columns:
        raise ValueError(f"None of the headers {headers} names a column of {table}")
    with Scratch(spark) as scratch:
        # Spark only detects records that do not match the header when all columns are read.
        quarantine_path = f"{data_dir}/{table}_set_aside.parquet"
        valid_records = _quarantine_long_records(
            scratch.table(records), len(headers), quarantine_path
        )
        _append_to_raw_table(valid_records.select(*columns), data_dir, table)


def import_downloads(spark: SparkSession, data_dir: str) -> None:
    """Append downloaded daily prices to the quotes table, for charts without a live feed.

    Rows are timestamped at midnight UTC, so any live quote from the same day takes precedence.
    """
    daily_prices = wide_prices_to_long(spark, data_dir).orderBy("file_id")
    midnight = timestamp_seconds(unix_date("date").cast("bigint") * SECONDS_PER_DAY)
    _append_to_raw_table(
        daily_prices.withColumn("quote_time", midnight), data_dir, "market_quotes"
    )
