"""DuckDB reference queries over the raw tables, used to verify the warehouse in tests."""

from collections.abc import Callable

from tickerloom.functions import values_sql as v
from tickerloom.plans.cleaning.cleaned_sql import (
    ASSESSMENTS_CTE,
    BARS_CTE,
    COMPANIES_CTE,
    HEADLINES_CTE,
    HISTORY_CTE,
    INDEX_LEVELS_CTE,
    PRICES_CTE,
    QUOTES_CTE,
    REVIEWS_CTE,
)


def _apply_rule_sql(rule: Callable[[str], str], columns: str) -> str:
    return ", ".join(f"{rule(f'r.{column}')} AS {column}" for column in columns.split())


def _dimension_columns_sql(attribute: str, key: str = "") -> str:
    return f"""CASE WHEN {attribute} IS NOT NULL THEN dense_rank() OVER (ORDER BY {attribute}) END
        AS {key or f"{attribute}_id"}, {attribute}"""


def _date_parts_sql(day: str) -> str:
    return (
        f"year({day})::INT AS year, month({day})::INT AS month, day({day})::INT AS day"
    )


SILVER_COMPANY_INFO_STAR_SQL = f"""
SELECT id AS company_id, company_ticker AS symbol, company_name, ceo, founded, employees,
       description, isin, {_dimension_columns_sql("sector")}, {_dimension_columns_sql("industry")},
       {_dimension_columns_sql("location")}, {_dimension_columns_sql("exchange")}
FROM (SELECT * REPLACE ({_apply_rule_sql(v.count_or_zero, "founded employees")},
                        {_apply_rule_sql(v.category, "sector industry location exchange")})
      FROM company_info r)"""

SILVER_INDEX_CLEAN_SQL = f"""WITH {INDEX_LEVELS_CTE}
SELECT date, index_value, dividend, earnings FROM typed_index
WHERE date IS NOT NULL AND index_value IS NOT NULL"""

SILVER_STOCK_PRICE_STAR_SQL = f"""WITH {PRICES_CTE}
SELECT row_number() OVER (ORDER BY symbol, date, row_id) AS stock_price_id,
       {_dimension_columns_sql("date")}, {_dimension_columns_sql("symbol")}, adj_close, close, high, low, open, volume
FROM prices"""

SILVER_HISTORICAL_STAR_SQL = f"""WITH {HISTORY_CTE}
SELECT stock_id, {_dimension_columns_sql("trade_date", "date_id")}, {_date_parts_sql("trade_date")},
       {_dimension_columns_sql("ticker")}, open, high, low, close, volume
FROM history"""

SILVER_REVIEWS_STAR_SQL = f"""WITH {COMPANIES_CTE}, {REVIEWS_CTE},
matched AS (
    SELECT row_id, company_id, rating,
           {_apply_rule_sql(v.text, "reviews ceo_count interview_count salary description happiness")},
           {_apply_rule_sql(v.text, "ratings locations roles interview_experience interview_difficulty")},
           {_apply_rule_sql(v.text, "interview_duration employees")}, {_apply_rule_sql(v.title, "revenue")},
           {_apply_rule_sql(v.text, "website")}, {_apply_rule_sql(v.title, "industry headquarters ceo_approval")}
    FROM review_pages r JOIN listings USING (name_key) WHERE rating IS NOT NULL)
SELECT row_number() OVER (ORDER BY rating DESC, company_id, row_id) AS review_id,
       * EXCLUDE (row_id, industry, headquarters, ceo_approval),
       {_dimension_columns_sql("industry", "review_industry_id")}, {_dimension_columns_sql("headquarters")},
       {_dimension_columns_sql("ceo_approval")}
FROM matched"""

SILVER_RISK_STAR_SQL = f"""WITH {ASSESSMENTS_CTE},
scored AS (
    SELECT row_id, a.symbol, {_apply_rule_sql(v.title, "name")}, {_apply_rule_sql(v.number, "full_time_employees")},
           esg_risk_score, {v.number("environment_risk_score")} AS env_risk_score,
           {v.number("governance_risk_score")} AS gov_risk_score,
           {v.number("social_risk_score")} AS soc_risk_score,
           {_apply_rule_sql(v.number, "controversy_score")},
           {v.number("esg_risk_percentile")} AS esg_percentile,
           a.sector, a.industry, esg_level, {_apply_rule_sql(v.title, "controversy_level")}
    FROM assessments a JOIN company_risk_analysis r USING (row_id))
SELECT row_number() OVER (ORDER BY symbol, row_id) AS risk_id,
       * EXCLUDE (row_id, sector, industry, esg_level, controversy_level),
       {_dimension_columns_sql("sector")}, {_dimension_columns_sql("industry")}, {_dimension_columns_sql("esg_level")},
       {_dimension_columns_sql("controversy_level")}
FROM scored"""


def _row_counts_sql(rows: str, fact_table: str, **dimensions: str) -> str:
    count_exprs = ", ".join(
        ["count(*)", *(f"count(DISTINCT {c})" for c in dimensions.values())]
    )
    return f"""SELECT unnest({[fact_table, *dimensions]}) AS table_name, unnest([{count_exprs}]) AS row_count,
        0::BIGINT AS key_violations FROM ({rows})"""


SILVER_REFRESH_ALL_SQL = " UNION ALL ".join(
    [
        _row_counts_sql(
            SILVER_COMPANY_INFO_STAR_SQL,
            "fact_company_info",
            dim_sector="sector",
            dim_industry="industry",
            dim_location="location",
            dim_exchange="exchange",
        ),
        _row_counts_sql(SILVER_INDEX_CLEAN_SQL, "index_silver"),
        _row_counts_sql(
            SILVER_STOCK_PRICE_STAR_SQL,
            "fact_stock_prices",
            dim_date="date",
            dim_symbol="symbol",
        ),
        _row_counts_sql(
            SILVER_HISTORICAL_STAR_SQL,
            "fact_historical_stocks",
            dim_stock_date="trade_date",
            dim_stock_ticker="ticker",
        ),
        _row_counts_sql(
            SILVER_REVIEWS_STAR_SQL,
            "fact_company_reviews",
            dim_review_industry="industry",
            dim_headquarters="headquarters",
            dim_ceo_approval="ceo_approval",
        ),
        _row_counts_sql(
            SILVER_RISK_STAR_SQL,
            "fact_company_risk",
            dim_sector_risk="sector",
            dim_industry_risk="industry",
            dim_esg_level="esg_level",
            dim_controversy_level="controversy_level",
        ),
    ]
)

STOCK_DATE_DIMENSION_SQL = f"""WITH {PRICES_CTE}
SELECT date, row_number() OVER (ORDER BY date) AS date_id, {_date_parts_sql("date")},
       (isodow(date) - 1)::INT AS day_of_week, quarter(date)::INT AS quarter,
       isodow(date) > 5 AS is_weekend, count(*) AS price_rows, count(DISTINCT symbol) AS symbols
FROM prices GROUP BY date"""

STOCK_PRICES_UPSERT_SQL = f"""WITH {BARS_CTE},
first_loads AS (
    SELECT symbol, date, min(loaded_at) AS first_loaded_at,
           min(min(loaded_at)) OVER (PARTITION BY symbol) AS introduced_at
    FROM prices WHERE adj_close > 0 GROUP BY 1, 2)
SELECT symbol, date, dense_rank() OVER (ORDER BY introduced_at, symbol) AS symbol_id,
       adj_close, close, high, low, open, volume, row_id, loaded_at, first_loaded_at
FROM bars JOIN first_loads USING (symbol, date)"""

ESG_SCORE_HISTORY_SQL = f"""WITH {ASSESSMENTS_CTE},
observed AS (
    SELECT * FROM assessments QUALIFY row_id = min(row_id) OVER (PARTITION BY symbol, loaded_at)),
changed AS (
    SELECT * FROM observed WINDOW w AS (PARTITION BY symbol ORDER BY loaded_at)
    QUALIFY esg_risk_score IS DISTINCT FROM lag(esg_risk_score) OVER w
         OR esg_level IS DISTINCT FROM lag(esg_level) OVER w)
SELECT symbol, (row_number() OVER w)::INT AS version_no, esg_risk_score, esg_level,
       loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM changed WINDOW w AS (PARTITION BY symbol ORDER BY loaded_at)"""

UNIFIED_PRICE_HISTORY_SQL = f"""WITH {BARS_CTE}, {HISTORY_CTE}, {QUOTES_CTE},
offers AS (
    SELECT symbol, date, 1 AS place, 'stocks' AS source, open, high, low, close, volume FROM bars
    UNION ALL SELECT symbol, date, 2, 'historical', open, high, low, close, volume FROM history_days
    UNION ALL SELECT ticker, date, 3, 'quotes', open, high, low, close, volume FROM daily_quotes)
SELECT symbol, date, source, (count(*) OVER w)::INT AS source_count, open, high, low, close, volume
FROM offers WHERE close > 0
WINDOW w AS (PARTITION BY symbol, date) QUALIFY place = min(place) OVER w"""

COMPANY_MONTH_MART_SQL = f"""WITH {BARS_CTE}, {INDEX_LEVELS_CTE}, {COMPANIES_CTE}, {ASSESSMENTS_CTE}, {HEADLINES_CTE},
months AS (
    SELECT symbol, date_trunc('month', date)::DATE AS month_start, count(*) AS days,
           arg_max(adj_close, date) AS adj_close, max(high) FILTER (high > 0) AS month_high,
           min(low) FILTER (low > 0) AS month_low, sum(volume) FILTER (volume >= 0) AS volume
    FROM bars GROUP BY 1, 2),
index_months AS (
    SELECT date_trunc('month', date)::DATE AS month_start, arg_max(index_value, date) AS level
    FROM levels GROUP BY 1),
news AS (
    SELECT ticker, date_trunc('month', date)::DATE AS month_start, count(*) AS total,
           count(*) FILTER (label = 'Positivo') AS positive
    FROM labelled GROUP BY 1, 2)
SELECT m.symbol, m.month_start, company_id, coalesce(c.sector, 'Unknown') AS sector_name,
       coalesce(c.industry, 'Unknown') AS industry_name, m.* EXCLUDE (symbol, month_start),
       (m.adj_close / p.adj_close - 1) * 100 AS return_pct,
       (i.level / j.level - 1) * 100 AS index_return_pct,
       (SELECT first(esg_risk_score ORDER BY loaded_at DESC, row_id) FROM assessments a
        WHERE a.symbol = m.symbol AND {v.utc_day("loaded_at")} <= last_day(m.month_start))
       AS esg_risk_score,
       coalesce(total, 0) AS headlines, coalesce(positive, 0) AS positive_headlines
FROM months m
LEFT JOIN months p ON p.symbol = m.symbol AND p.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN index_months i ON i.month_start = m.month_start
LEFT JOIN index_months j ON j.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN companies c ON c.symbol = m.symbol
LEFT JOIN news n ON n.ticker = m.symbol AND n.month_start = m.month_start"""
