"""Job registry, grouped by area.

Each job takes a SparkSession and the raw table directory, and returns a DataFrame.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tickerloom.models import clusters, direction, esg, patterns, sentiment, volatility
from tickerloom.plans.analysis import (
    backtest,
    crises,
    cycles,
    growth,
    influences,
    market,
    sectors,
    sketches,
)
from tickerloom.plans.ingest import bronze, landing, reshaping
from tickerloom.plans.quality import keys, matching, prices, values
from tickerloom.plans.report import (
    charts,
    fundamentals,
    news,
    pages,
    rankings,
    refresh,
    sheets,
    views,
)
from tickerloom.plans.warehouse import (
    downloads,
    from_files,
    incremental,
    mart,
    silver,
    sql_database,
    unified,
)
from tickerloom.streaming import headlines, price_files, quotes

Job = Callable[..., DataFrame]

AREAS: dict[str, tuple[Job, ...]] = {
    "ingest": (
        landing.land_source_files,
        bronze.bronze_load_company_info,
        bronze.bronze_load_index,
        bronze.bronze_load_stocks,
        bronze.bronze_load_reviews,
        bronze.bronze_load_risk,
        bronze.bronze_load_historical_json,
        bronze.bronze_refresh_all,
        reshaping.header_normalization,
        reshaping.company_id_assignment,
        reshaping.wide_prices_to_long,
    ),
    "warehouse": (
        from_files.price_files_to_report,
        silver.silver_company_info_star,
        silver.silver_index_clean,
        silver.silver_stock_price_star,
        silver.silver_historical_star,
        silver.silver_reviews_star,
        silver.silver_risk_star,
        silver.silver_refresh_all,
        sql_database.warehouse_database_load,
        silver.stock_date_dimension,
        incremental.stock_prices_upsert,
        incremental.esg_score_history,
        unified.unified_price_history,
        from_files.files_to_warehouse,
        from_files.files_to_report_views,
        downloads.price_downloads_refresh,
        mart.company_month_mart,
    ),
    "quality": (
        keys.primary_key_violations,
        keys.foreign_key_violations,
        values.rejected_rows,
        values.numeric_text_profile,
        matching.review_name_match_audit,
        prices.price_bar_anomalies,
        prices.trading_gaps,
        prices.price_source_reconciliation,
        matching.review_fuzzy_name_match,
        matching.company_entity_resolution,
        prices.price_load_audit,
        prices.stock_splits,
    ),
    "report": (
        views.publish_report_views,
        refresh.report_refresh_by_load,
        pages.ticker_page_lookup,
        rankings.top_five_stocks_latest_year,
        rankings.top_five_industries_latest_year,
        rankings.top_five_sectors_latest_year,
        charts.index_history_series,
        sheets.stock_fact_sheet,
        charts.last_year_price_series,
        sheets.signal_sheet,
        charts.candlestick_series,
        news.recent_headlines,
        fundamentals.company_value_year,
        fundamentals.company_overview,
        fundamentals.company_rating,
        fundamentals.company_esg_risk,
        rankings.sector_industry_returns,
        rankings.top_five_per_year,
        charts.price_universe,
        charts.aligned_closes,
        sheets.full_data_tickers,
        charts.price_trend,
        sheets.stock_recommendation,
        news.sentiment_share,
    ),
    "analysis": (
        cycles.index_best_worst_periods,
        cycles.drawdown_episodes,
        cycles.trend_regimes,
        cycles.moving_average_crosses,
        crises.crisis_volatility,
        crises.crisis_fall_and_recovery,
        growth.sustained_growth_companies,
        growth.top_growth_last_years,
        influences.commodity_sensitivity,
        backtest.recommendation_history,
        backtest.recommendation_backtest,
        cycles.rolling_52_week_range,
        sectors.stock_vs_index_and_sector,
        sectors.sector_cap_weighted_index,
        sectors.esg_level_returns,
        sectors.review_category_scores,
        influences.headline_price_reaction,
        sectors.correlated_peers,
        sketches.approx_return_quantiles,
        sketches.approx_active_symbols,
        sketches.approx_most_mentioned_tickers,
        cycles.bull_bear_phases,
        market.index_valuation,
        market.market_breadth,
        crises.sector_crisis_impact,
    ),
    "streaming": (
        price_files.stream_stock_file_ingest,
        quotes.stream_daily_bars,
        quotes.stream_hourly_quote_stats,
        headlines.stream_sentiment_windows,
        quotes.stream_price_alerts,
        quotes.stream_live_trend,
        headlines.stream_headline_next_quote,
    ),
    "models": (
        sentiment.headline_sentiment_classifier,
        esg.esg_score_estimation,
        clusters.stock_behaviour_clusters,
        volatility.volatility_forecast,
        direction.price_direction_forecast,
        patterns.trend_pattern_discovery,
    ),
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in AREAS.values() for job in jobs}
