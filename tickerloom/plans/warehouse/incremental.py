"""Incremental tables, updated by merging each new load instead of running a full refresh."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    year,
)

from tickerloom.functions.dates import year_month_key
from tickerloom.functions.text import title_case
from tickerloom.operators.joins import join_skewed
from tickerloom.operators.loads import PendingLoads, get_load_timestamp
from tickerloom.operators.numbering import number_rows
from tickerloom.operators.rows import first_per_key
from tickerloom.plans.cleaning.companies import clean_assessments
from tickerloom.plans.cleaning.prices import PRICE_FIELDS, loaded_prices
from tickerloom.sources.published import Draft, Snapshot, TableSet
from tickerloom.sources.scratch import Scratch, resolve_output_folder
from tickerloom.sources.stored import PRICES, key_bucket, price_store
from tickerloom.sources.tables import read_table
from tickerloom.steps import run_concurrently

SYMBOL_DIM_TABLE = "dim_symbol"
ESG_HISTORY_TABLE = "esg_score_history"
PRICE_KEY = ("symbol", "date")

# Raw rows per symbol bucket, used to choose the bucket count of a new price table.
ROWS_PER_SYMBOL_BUCKET = 1_000_000_000

_PRICE_VALUE_COLUMNS = ("symbol_id", "adj_close", *PRICE_FIELDS, "row_id", "loaded_at")
_TRACKED_ESG_COLUMNS = ("esg_risk_score", "esg_level")
_OPEN_VERSIONS_PARTITION = 0


def price_partition(draft: Draft, period: Column, raw_rows: int) -> Column:
    """Build a partition ID from period and symbol bucket. The bucket count is fixed at creation."""
    num_buckets = draft.notes.setdefault(
        "symbol_buckets", raw_rows // ROWS_PER_SYMBOL_BUCKET + 1
    )
    return period.cast("bigint") * num_buckets + key_bucket(num_buckets, "symbol")


def price_period(draft: Draft, partition_id: int) -> int:
    """Return the period encoded in a ``price_partition`` ID."""
    return partition_id // draft.notes["symbol_buckets"]


def _assign_symbol_ids(
    prices: DataFrame, target: Snapshot, scratch: Scratch
) -> DataFrame:
    """Return each symbol's ``symbol_id``, with ``introduced_at`` if it is new to the dimension.

    New symbols are numbered after existing ones in order of first load, so the IDs do not depend
    on how loads are batched across runs.
    """
    first_loads = prices.groupBy("symbol").agg(
        F.min("loaded_at").alias("introduced_at")
    )
    order_by = ["introduced_at", "symbol"]
    if SYMBOL_DIM_TABLE not in target:
        return number_rows(first_loads, order_by, "symbol_id", scratch)
    existing_symbols = target.read(SYMBOL_DIM_TABLE)
    new_symbols = number_rows(
        first_loads.join(existing_symbols, "symbol", "left_anti"),
        order_by,
        "symbol_id",
        scratch,
    )
    new_symbols = new_symbols.withColumn(
        "symbol_id", col("symbol_id") + existing_symbols.count()
    )
    return new_symbols.unionByName(existing_symbols, allowMissingColumns=True)


def _as_changes(load: DataFrame) -> DataFrame:
    return load.withColumn("first_loaded_at", col("loaded_at"))


def _as_stored_prices(prices: DataFrame, symbol_ids: DataFrame) -> DataFrame:
    return join_skewed(prices.drop("symbol_id"), symbol_ids, ["symbol"]).select(
        "symbol", "date", *_PRICE_VALUE_COLUMNS, "first_loaded_at"
    )


def _deduplicate_prices(prices: DataFrame) -> DataFrame:
    """Keep the last row to arrive per symbol and date, with the earliest ``first_loaded_at``."""
    return prices.groupBy(*PRICE_KEY).agg(
        *[max_by(name, "row_id").alias(name) for name in _PRICE_VALUE_COLUMNS],
        F.min("first_loaded_at").alias("first_loaded_at"),
    )


def merge_prices(
    symbol_ids: DataFrame, raw_rows: int, load: DataFrame, draft: Draft
) -> None:
    """Upsert a load's daily prices and append its new symbols to the dimension."""

    def merge_rows(prices: DataFrame) -> DataFrame:
        # Defer the ID join until here, so counting and broadcasting the changed keys need no join.
        return _deduplicate_prices(_as_stored_prices(prices, symbol_ids))

    partition_id = price_partition(draft, year_month_key("date"), raw_rows)
    is_new = col("introduced_at") == get_load_timestamp(draft)
    new_symbols = symbol_ids.filter(is_new).select("symbol_id", "symbol")
    write_tasks = {
        PRICES: partial(
            draft.upsert, PRICES, _as_changes(load), PRICE_KEY, partition_id, merge_rows
        ),
        SYMBOL_DIM_TABLE: partial(draft.append, SYMBOL_DIM_TABLE, new_symbols),
    }
    run_concurrently(draft.spark, write_tasks)


def stock_prices_upsert(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Upsert pending loads into the price table and return the updated table.

    For each symbol and date, all values come from the last row to arrive. Rows without a positive
    adjusted close never overwrite existing data, and symbol IDs are stable. Each load leaves the
    table complete and rewrites only the affected month and symbol bucket partitions.
    """
    target = price_store(spark, resolve_output_folder(spark, output_root))
    raw = read_table(spark, data_dir, "company_stocks")
    with Scratch(spark) as scratch:
        pending_loads = PendingLoads(
            raw, partial(loaded_prices, fields=PRICE_FIELDS), target, scratch
        )
        symbol_ids = _assign_symbol_ids(pending_loads.rows, target, scratch)
        pending_loads.apply(partial(merge_prices, symbol_ids, pending_loads.raw_rows))
        template = _as_stored_prices(_as_changes(pending_loads.rows), symbol_ids)
        return target.read_or_empty(PRICES, template)


def merge_esg_versions(open_versions: DataFrame, observations: DataFrame) -> DataFrame:
    """Apply newer observations as SCD Type 2: each change closes a version and opens a new one."""
    symbol_window = Window.partitionBy("symbol").orderBy("valid_from")
    tracked_values = struct(*_TRACKED_ESG_COLUMNS)
    version_offset = coalesce(first("version_no").over(symbol_window) - 1, lit(0))
    return (
        open_versions.unionByName(observations)
        .withColumn(
            "changed",
            ~tracked_values.eqNullSafe(lag(tracked_values).over(symbol_window)),
        )
        .filter("changed")
        .withColumns(
            {
                "version_no": version_offset + row_number().over(symbol_window),
                "valid_to": lead("valid_from").over(symbol_window),
            }
        )
        .withColumn("is_current", isnull("valid_to"))
        .drop("changed")
    )


def _as_observations(load: DataFrame) -> DataFrame:
    return load.select(
        "symbol",
        lit(None).cast("int").alias("version_no"),
        *_TRACKED_ESG_COLUMNS,
        col("loaded_at").alias("valid_from"),
        lit(None).cast("timestamp").alias("valid_to"),
        lit(True).alias("is_current"),
    )


def merge_esg_scores(load: DataFrame, draft: Draft) -> None:
    """Merge a load into the ESG history. The load must be newer than all applied loads.

    Only open versions are rewritten. Closed versions are appended to yearly partitions.
    """
    observations = _as_observations(load)
    open_versions = draft.read_or_empty(
        ESG_HISTORY_TABLE, observations, [_OPEN_VERSIONS_PARTITION]
    )
    partition_id = coalesce(year("valid_to"), lit(_OPEN_VERSIONS_PARTITION))
    versions = merge_esg_versions(open_versions, observations)
    draft.replace_partitions(
        ESG_HISTORY_TABLE, versions, partition_id, [_OPEN_VERSIONS_PARTITION]
    )


def _prepare_esg_loads(raw: DataFrame) -> DataFrame:
    valid_assessments = clean_assessments(
        raw, "loaded_at", title_case("esg_risk_level").alias("esg_level")
    )
    scores = valid_assessments.select(
        "symbol", "loaded_at", "row_id", *_TRACKED_ESG_COLUMNS
    )
    return first_per_key(scores, ["symbol", "loaded_at"], ["row_id"])


def esg_score_history(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Merge pending ESG loads into the SCD Type 2 score history and return it.

    A version stays open until the score or level changes, even if a load omits the symbol. A load
    that gains rows or arrives out of order can split existing versions, so it triggers a rebuild.
    """
    target = TableSet(
        spark, f"{resolve_output_folder(spark, output_root)}/silver/esg_history"
    )
    raw = read_table(spark, data_dir, "company_risk_analysis")
    with Scratch(spark) as scratch:
        pending_loads = PendingLoads(
            raw, _prepare_esg_loads, target, scratch, in_order=True
        )
        pending_loads.apply(merge_esg_scores)
        return target.read_or_empty(
            ESG_HISTORY_TABLE, like=_as_observations(pending_loads.rows)
        )
