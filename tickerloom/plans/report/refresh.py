"""Incrementally refresh the yearly metrics and stock ranking, logging each load's changes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, isnull, struct, when, year
from pyspark.sql.types import StructType

from tickerloom.operators.loads import (
    PendingLoads,
    get_load_row_count,
    get_load_timestamp,
)
from tickerloom.operators.rows import top_per_group
from tickerloom.plans.cleaning.prices import bars_of, loaded_prices
from tickerloom.plans.report.fundamentals import build_company_value_year
from tickerloom.plans.report.rankings import TOP_N
from tickerloom.plans.report.views import with_aliases
from tickerloom.plans.warehouse.incremental import (
    PRICE_KEY,
    price_partition,
    price_period,
)
from tickerloom.sources.published import (
    MAX_BROADCAST_KEYS,
    Draft,
    TableSet,
    empty_table,
)
from tickerloom.sources.scratch import Scratch, resolve_output_folder
from tickerloom.sources.tables import read_table

BARS = "bars"
YEARS = "v_company_value_year"
RANKING = "v_top5_actions"
CHANGE_LOG = "change_log"

_KEY = ["symbol", "year"]
_METRIC_COLUMNS = ("days", "year_high", "year_low", "annual_return", "top_rank")
_LOG_COLUMNS = (
    "loaded_at TIMESTAMP, symbol STRING, year INT, change STRING, days BIGINT, year_high DOUBLE,"
    " year_low DOUBLE, annual_return DOUBLE, top_rank INT, previous_return DOUBLE,"
    " previous_rank INT"
)


def _build_metrics_struct(
    yearly_metrics: DataFrame, ranking: DataFrame, name: str
) -> DataFrame:
    ranks = ranking.select(*_KEY, col("rank_no").alias("top_rank"))
    return yearly_metrics.join(ranks, _KEY, "left").select(
        *_KEY, struct(*_METRIC_COLUMNS).alias(name)
    )


def _get_symbol_years(load: DataFrame, draft: Draft) -> DataFrame:
    """Return a load's distinct (symbol, year) keys. Only large loads trigger a key count."""
    affected_keys = load.select("symbol", year("date").alias("year")).distinct()
    if (
        get_load_row_count(draft) <= MAX_BROADCAST_KEYS
        or affected_keys.count() <= MAX_BROADCAST_KEYS
    ):
        # Without the broadcast hint, Spark shuffles all stored bars of these years for the join.
        return broadcast(affected_keys)
    return affected_keys


def refresh_report(raw_rows: int, load: DataFrame, draft: Draft) -> None:
    """Upsert a load's bars, recompute the affected yearly metrics and rankings, and log changes."""
    partition_expr = price_partition(draft, year("date"), raw_rows)
    partitions = draft.upsert(
        BARS, load.drop("loaded_at"), PRICE_KEY, partition_expr, bars_of
    )
    years = {price_period(draft, partition) for partition in partitions}

    bars = draft.read(BARS, partitions).withColumn("year", year("date"))
    if YEARS in draft:
        affected_keys = _get_symbol_years(load, draft)
        recomputed = with_aliases(
            build_company_value_year(bars.join(affected_keys, _KEY, "left_semi"))
        )
        yearly_metrics = recomputed.unionByName(
            draft.read(YEARS, years).join(affected_keys, _KEY, "left_anti")
        )
    else:
        # Initial load: all stored bars belong to this load, so no filtering is needed.
        yearly_metrics = with_aliases(build_company_value_year(bars))
    old_metrics = draft.read_or_empty(YEARS, yearly_metrics, years)
    draft.replace_partitions(YEARS, yearly_metrics, col("year"), years)

    new_metrics = draft.read(YEARS, years)
    top_stocks = top_per_group(
        new_metrics, ["year"], [desc("annual_return"), "symbol"], TOP_N
    )
    ranking = with_aliases(
        top_stocks.select("year", "rank_no", "symbol", "annual_return")
    )
    old_ranking = draft.read_or_empty(RANKING, ranking, years)
    draft.replace_partitions(RANKING, ranking, col("year"), years)

    changes = (
        _build_metrics_struct(new_metrics, draft.read(RANKING, years), "after")
        .join(_build_metrics_struct(old_metrics, old_ranking, "before"), _KEY, "left")
        .filter(~col("after").eqNullSafe(col("before")))
        .select(
            get_load_timestamp(draft).alias("loaded_at"),
            *_KEY,
            when(isnull("before"), "added").otherwise("restated").alias("change"),
            "after.*",
            col("before.annual_return").alias("previous_return"),
            col("before.top_rank").alias("previous_rank"),
        )
    )
    draft.append(CHANGE_LOG, changes)


def report_refresh_by_load(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Apply each pending price load to the yearly metrics and top five; return the change log.

    The log has one row per load, symbol and year whose metrics were added or restated.
    Late-arriving rows restate past years, and a symbol's rank can change even if the load has no
    rows for it. Both views and the log are published together, once per load.
    """
    target = TableSet(
        spark, f"{resolve_output_folder(spark, output_root)}/report/by_load"
    )
    raw_prices = read_table(spark, data_dir, "company_stocks")
    with Scratch(spark) as scratch:
        clean_fn = partial(loaded_prices, fields=["high", "low"])
        pending_loads = PendingLoads(
            raw_prices, clean_fn, target, scratch, in_order=True
        )
        pending_loads.apply(partial(refresh_report, pending_loads.raw_rows))
    return target.read_or_empty(
        CHANGE_LOG, empty_table(spark, StructType.fromDDL(_LOG_COLUMNS))
    )
