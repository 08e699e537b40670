"""Jobs that normalize headers, assign ids and unpivot wide layouts in delivered files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    get,
    inline,
    map_from_arrays,
    row_number,
    struct,
    transform,
    when,
    zip_with,
)

from tickerloom.functions import headers
from tickerloom.functions.arrays import deduplicate_sorted_array, sort_with_index
from tickerloom.functions.dates import parse_date
from tickerloom.functions.numbers import integer, number
from tickerloom.functions.text import upper_key
from tickerloom.operators.rows import drop_missing, prevent_filter_pushdown
from tickerloom.plans.cleaning.prices import OHLCV
from tickerloom.plans.ingest.deliveries import read_current_files, read_records
from tickerloom.sources.csv_files import explode_records, split_fields, with_header


def header_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current files' raw headers and their normalized names to detect schema drift."""
    files = read_current_files(
        spark, data_dir, "companies", "index", "stocks", "reviews", "risk"
    )
    kind, header = col("kind"), col("raw_header")
    clean_name = (
        when(kind == "companies", headers.company_column(header))
        .when(kind == "index", headers.index_column(header))
        .when(kind == "risk", headers.risk_column(header))
        .otherwise(headers.snake_case(header))
    )
    return (
        with_header(files)
        .select(kind, explode(array_distinct("header")).alias("raw_header"))
        .filter(header != "")
        .groupBy(kind, header)
        .agg(
            clean_name.alias("clean_name"),
            headers.report_column(header).alias("report_name"),
            count("*").alias("files"),
        )
    )


def company_id_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate sequential company ids for files with no ids; otherwise keep the source ids.

    Nulls in a partially populated id column remain, as a generated id could collide with a real one.
    """
    records = read_records(
        read_current_files(spark, data_dir, "companies"), "companies"
    )
    # Each window partition is one file, which was loaded as a single value and so fits in one task.
    file_window = Window.partitionBy("file_id")
    record_no = row_number().over(file_window.orderBy("line_no")).cast("bigint")
    is_generated = count("id").over(file_window) == 0
    return (
        records.filter(~col("too_long"))
        .withColumns({"record_no": record_no, "is_generated": is_generated})
        .select(
            "file_id",
            "record_no",
            when(col("is_generated"), col("record_no"))
            .otherwise(integer("id"))
            .alias("company_id"),
            "is_generated",
            upper_key("company_ticker").alias("symbol"),
        )
    )


def _with_ticker_layouts(files: DataFrame) -> DataFrame:
    """Add ``layouts``, which maps each ticker's price fields to their column indexes in the file."""

    def build_label(field: Column, ticker: Column) -> Column:
        return struct(upper_key(ticker).alias("ticker"), field.alias("field"))

    def to_price_column(indexed_label: Column) -> Column:
        label = indexed_label["name"]
        is_price = (
            label["field"].isin(*map(str.title, OHLCV)) & label["ticker"].isNotNull()
        )
        return when(is_price, label.withField("index", indexed_label["index"]))

    def build_layout(column: Column, pos: Column) -> Column:
        ticker_cols = F.filter(
            F.slice("columns", pos + 1, len(OHLCV)), lambda c: c.ticker == column.ticker
        )
        indexes = map_from_arrays(ticker_cols["field"], ticker_cols["index"])
        return struct(column.ticker.alias("ticker"), indexes.alias("indexes"))

    labels = zip_with("header", split_fields(get("lines", 1)), build_label)
    distinct_labels = deduplicate_sorted_array("places", "name")
    # Sorting makes a ticker's columns contiguous, so the slice from its first column covers them all.
    return (
        files.withColumn("places", sort_with_index(labels))
        .withColumn(
            "columns", array_compact(transform(distinct_labels, to_price_column))
        )
        .withColumn("layouts", transform("columns", build_layout))
        .withColumn("layouts", deduplicate_sorted_array("layouts", "ticker"))
    )


def wide_prices_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot downloads with one column per field and ticker into one row per ticker and day."""
    return unpivot_ticker_prices(
        with_header(read_current_files(spark, data_dir, "download"))
    ).drop("line_no")


def unpivot_ticker_prices(files: DataFrame) -> DataFrame:
    """Unpivot wide files returned by ``with_header`` into one price row per record and ticker.

    Each file's two header lines are parsed once, so the cells need no aggregation.
    """
    lineage_cols = ["file_id", "line_no"]
    records = explode_records(_with_ticker_layouts(files), header_lines=2).select(
        *lineage_cols,
        when(~col("too_long"), parse_date(get("fields", 0))).alias("date"),
        "fields",
        "layouts",
    )
    ticker_rows = drop_missing(records, "date").select(
        *lineage_cols, "date", "fields", inline("layouts")
    )
    prices = ticker_rows.select(
        *lineage_cols,
        "date",
        "ticker",
        *[
            number(get("fields", col("indexes")[name.title()])).alias(name)
            for name in OHLCV
        ],
    )
    return prevent_filter_pushdown(prices).filter(coalesce(*OHLCV).isNotNull())
