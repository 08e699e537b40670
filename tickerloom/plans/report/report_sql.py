"""DuckDB reference queries over the raw tables, used by the tests to verify the report tables."""

from tickerloom.functions import values_sql as v
from tickerloom.plans.cleaning.cleaned_sql import (
    ASSESSMENTS_CTE,
    BARS_CTE,
    COMPANIES_CTE,
    HEADLINES_CTE,
    PRICES_CTE,
    QUOTES_CTE,
    REVIEWS_CTE,
)

_RATINGS_CTES = f"""{COMPANIES_CTE}, {REVIEWS_CTE},
mean_ratings AS (
    SELECT lower(company_name) AS company_name_key, count(*) AS review_count,
           round(avg(rating), 6) AS rating
    FROM review_pages JOIN listings USING (name_key)
    WHERE rating IS NOT NULL AND company_name IS NOT NULL GROUP BY 1),
ratings AS (
    SELECT *, if(rating >= 4.5, 'Compra Fuerte', if(rating >= 3, 'Mantener', 'Venta'))
              AS rating_band
    FROM mean_ratings)"""

_RANKINGS_CTES = f"""{BARS_CTE}, {COMPANIES_CTE},
group_returns AS (
    SELECT level, year, if(level = 'sector', sector, industry) AS name, count(*) AS companies,
           count(*) FILTER (annual_return > 0) AS gainers, avg(annual_return) AS annual_return,
           first(symbol ORDER BY annual_return DESC, symbol) AS best_symbol
    FROM yearly JOIN (SELECT *, unnest(['sector', 'industry']) AS level FROM companies)
        USING (symbol)
    GROUP BY 1, 2, 3),
rankings AS (
    SELECT *, row_number() OVER (PARTITION BY level, year ORDER BY annual_return DESC, name)::INT
              AS rank_no,
           year = max(year) OVER (PARTITION BY level) AS is_latest
    FROM (SELECT * FROM group_returns UNION ALL BY NAME
          SELECT 'stock' AS level, year, symbol AS name, annual_return FROM yearly)
    QUALIFY rank_no <= 5)"""

_CHARTS_CTES = f"""{QUOTES_CTE},
members AS (
    SELECT * FROM (SELECT DISTINCT {v.ticker("r.symbol")} AS symbol FROM index_members r)
    WHERE symbol NOT IN ('BRK.B', 'BF.B', '^GSPC')),
followed AS (
    SELECT ticker AS symbol, date, open, high, low, close FROM daily_quotes
    WHERE ticker = '^GSPC' OR ticker IN (SELECT symbol FROM members)),
universe AS (
    SELECT symbol, count(*) AS days, min(date) AS first_date, max(date) AS last_date,
           count(open) > 0 AND count(high) > 0 AND count(low) > 0 AS ohlc_complete
    FROM followed WHERE symbol <> '^GSPC' GROUP BY symbol),
complete_days AS (
    SELECT date, row_number() OVER (ORDER BY date DESC) AS age FROM followed GROUP BY date
    HAVING count(*) = (SELECT count(DISTINCT symbol) FROM followed)),
aligned AS (SELECT symbol, date, close, age FROM followed JOIN complete_days USING (date)),
changes AS (
    SELECT symbol, count(date)::INT AS days, arg_min(close, date) AS first_close,
           arg_max(close, date) AS last_close,
           if(count(date) > 1, (last_close / nullif(first_close, 0) - 1) * 100, NULL) AS trend_pct
    FROM universe LEFT JOIN (SELECT * FROM aligned WHERE age <= 60) USING (symbol)
    GROUP BY symbol),
trends AS (SELECT *, {v.trend("trend_pct")} AS trend FROM changes)"""

_SENTIMENT_SHARES_CTES = f"""{HEADLINES_CTE},
shares AS (
    SELECT ticker, count(*) AS headlines,
           100 * count(*) FILTER (label = 'Positivo') / count(*) AS positive_pct,
           100 * count(*) FILTER (label = 'Negativo') / count(*) AS negative_pct,
           100 * count(*) FILTER (label = 'Neutro') / count(*) AS neutral_pct
    FROM labelled GROUP BY ticker)"""

_SHEETS_CTES = f"""{BARS_CTE}, {ASSESSMENTS_CTE}, {_RATINGS_CTES}, {_CHARTS_CTES},
latest_years AS (SELECT * FROM yearly QUALIFY year = max(year) OVER (PARTITION BY symbol)),
recommended AS (
    SELECT symbol, trend, year, annual_return, year_high, year_low, esg_risk_score, esg_band,
           {v.recommendation("trend", "annual_return", "esg_risk_score")} AS recommendation
    FROM trends LEFT JOIN latest_years USING (symbol) LEFT JOIN current_risk USING (symbol)),
sheets AS (
    SELECT * FROM recommended JOIN companies USING (symbol) JOIN universe USING (symbol)
    JOIN ratings ON company_name_key = lower(company_name)
    WHERE ohlc_complete AND year IS NOT NULL AND esg_risk_score IS NOT NULL)"""

_COLOR_EXPR = """CASE WHEN recommendation LIKE 'COMPRA%' THEN 'green'
    WHEN recommendation = 'MANTENER' THEN 'orange'
    WHEN recommendation = 'NEUTRA' THEN 'black' ELSE 'red' END AS color"""


def _format_decimal_sql(expr: str, places: int) -> str:
    return f"round({expr}::VARCHAR::DECIMAL(38, 18), {places})::VARCHAR"


COMPANY_OVERVIEW_SQL = f"""WITH {COMPANIES_CTE}
SELECT symbol, company_id, company_name, lower(company_name) AS company_name_key,
       sector AS sector_name, industry AS industry_name, employees,
       description AS company_description
FROM companies"""

COMPANY_RATING_SQL = f"WITH {_RATINGS_CTES} SELECT * FROM ratings"

COMPANY_ESG_RISK_SQL = f"""WITH {ASSESSMENTS_CTE}
SELECT symbol, sector, esg_risk_score, esg_level, esg_band, loaded_at FROM current_risk"""

COMPANY_VALUE_YEAR_SQL = f"WITH {BARS_CTE} SELECT * FROM yearly"

SECTOR_INDUSTRY_RETURNS_SQL = f"WITH {_RANKINGS_CTES} SELECT * FROM group_returns"

TOP_FIVE_PER_YEAR_SQL = f"""WITH {_RANKINGS_CTES}
SELECT level, year, rank_no, name, annual_return FROM rankings"""

TOP_FIVE_STOCKS_LATEST_YEAR_SQL = f"""WITH {_RANKINGS_CTES}
SELECT rank_no, year, name AS symbol, annual_return
FROM rankings WHERE level = 'stock' AND is_latest"""

TOP_FIVE_INDUSTRIES_LATEST_YEAR_SQL = f"""WITH {_RANKINGS_CTES}
SELECT rank_no, year, name AS industry, companies, annual_return,
       if(annual_return > 0, annual_return, NULL) / sum(greatest(annual_return, 0)) OVER () * 100
       AS share_pct
FROM rankings WHERE level = 'industry' AND is_latest"""

TOP_FIVE_SECTORS_LATEST_YEAR_SQL = f"""WITH {_RANKINGS_CTES}
SELECT rank_no, year, name AS sector, companies, annual_return
FROM rankings WHERE level = 'sector' AND is_latest"""

PRICE_UNIVERSE_SQL = f"WITH {_CHARTS_CTES} SELECT * FROM universe"

ALIGNED_CLOSES_SQL = f"WITH {_CHARTS_CTES} SELECT symbol, date, close FROM aligned"

INDEX_HISTORY_SERIES_SQL = (
    f"WITH {_CHARTS_CTES} SELECT date, close FROM aligned WHERE symbol = '^GSPC'"
)

LAST_YEAR_PRICE_SERIES_SQL = f"""WITH {_CHARTS_CTES}
SELECT symbol, date, dense_rank() OVER (ORDER BY date)::INT AS day_no, close
FROM aligned WHERE age <= 252 AND symbol <> '^GSPC'"""

CANDLESTICK_SERIES_SQL = f"""WITH {_CHARTS_CTES}
SELECT *, CASE WHEN close > open THEN 'up' WHEN close < open THEN 'down'
               WHEN close = open THEN 'flat' END AS direction
FROM followed
WHERE symbol IN (SELECT symbol FROM universe WHERE ohlc_complete)
  AND date IN (SELECT DISTINCT date FROM followed ORDER BY date DESC LIMIT 30)"""

PRICE_TREND_SQL = f"WITH {_CHARTS_CTES} SELECT * FROM trends"

RECENT_HEADLINES_SQL = f"""WITH {HEADLINES_CTE}
SELECT ticker,
       row_number() OVER (PARTITION BY ticker ORDER BY published_at DESC, headline_id DESC)::INT
       AS rank_no,
       headline_id, published_at, title, label,
       CASE label WHEN 'Positivo' THEN 'green' WHEN 'Negativo' THEN 'red' ELSE 'orange' END AS color
FROM headlines WHERE title IS NOT NULL QUALIFY rank_no <= 5"""

SENTIMENT_SHARE_SQL = f"WITH {_SENTIMENT_SHARES_CTES} SELECT * FROM shares"

FULL_DATA_TICKERS_SQL = f"""WITH {_SHEETS_CTES}
SELECT symbol, row_number() OVER (ORDER BY symbol) AS list_no, company_name, annual_return,
       esg_risk_score, rating
FROM sheets"""

# The next three queries omit the free-text ``advice`` column.
STOCK_RECOMMENDATION_SQL = f"""WITH {_SHEETS_CTES}
SELECT symbol, trend, annual_return, esg_risk_score, recommendation, {_COLOR_EXPR} FROM recommended"""

STOCK_FACT_SHEET_SQL = f"""WITH {_SHEETS_CTES}
SELECT symbol, company_name, sector AS sector_name, industry AS industry_name, employees,
       description AS company_description, rating, {_format_decimal_sql("rating", 1)} AS rating_text,
       rating_band, esg_risk_score, {_format_decimal_sql("esg_risk_score", 1)} AS esg_text, esg_band,
       year, annual_return, year_high, year_low,
       '$' || coalesce({_format_decimal_sql("year_high", 2)}, 'N/A') AS year_high_text,
       '$' || coalesce({_format_decimal_sql("year_low", 2)}, 'N/A') AS year_low_text,
       trend, recommendation, {_COLOR_EXPR}
FROM sheets"""

SIGNAL_SHEET_SQL = f"""WITH {_SHEETS_CTES}, {_SENTIMENT_SHARES_CTES},
adjusted AS (
    SELECT symbol, trend, annual_return, {_format_decimal_sql("annual_return", 2)} || '%' AS return_text,
           CASE sign(annual_return) WHEN 1 THEN 'Crecimiento' WHEN -1 THEN 'Caída' END
           AS return_band,
           esg_risk_score, esg_band, positive_pct, negative_pct, neutral_pct,
           base AS base_recommendation,
           CASE WHEN positive_pct >= 75 AND base IN ('COMPRA', 'MANTENER') THEN 'COMPRA FUERTE'
                WHEN positive_pct >= 75 AND base = 'NEUTRA' THEN 'COMPRA'
                WHEN positive_pct > 60 AND base = 'MANTENER' THEN 'COMPRA MODERADA'
                WHEN positive_pct <= 25 AND base = 'MANTENER' THEN 'VENTA / EVITAR'
                WHEN positive_pct < 40 AND base = 'COMPRA FUERTE' THEN 'MANTENER'
                ELSE base END AS recommendation
    FROM (SELECT * RENAME (recommendation AS base) FROM sheets)
    LEFT JOIN shares ON ticker = symbol)
SELECT *, {_COLOR_EXPR} FROM adjusted"""

PUBLISH_REPORT_VIEWS_SQL = f"""WITH top_five AS ({TOP_FIVE_PER_YEAR_SQL})
SELECT 'v_company_value_year' AS view_name, count(*) AS row_count,
       count(DISTINCT symbol) AS subjects, max(year) AS latest_year
FROM ({COMPANY_VALUE_YEAR_SQL})
UNION ALL SELECT 'v_company_overview', count(*), count(DISTINCT symbol), NULL
FROM ({COMPANY_OVERVIEW_SQL})
UNION ALL SELECT 'v_company_reviews', count(*), count(DISTINCT company_name_key), NULL
FROM ({COMPANY_RATING_SQL})
UNION ALL SELECT 'v_company_risk', count(*), count(DISTINCT symbol), NULL
FROM ({COMPANY_ESG_RISK_SQL})
UNION ALL SELECT 'v_top5_actions', count(*), count(DISTINCT name), max(year)
FROM top_five WHERE level = 'stock'
UNION ALL SELECT 'v_top5_actions_industry', count(*), count(DISTINCT name), max(year)
FROM top_five WHERE level = 'industry'
UNION ALL SELECT 'v_top5_actions_sector', count(*), count(DISTINCT name), max(year)
FROM top_five WHERE level = 'sector'"""

REPORT_REFRESH_BY_LOAD_SQL = f"""WITH {PRICES_CTE},
known AS (
    SELECT l.loaded_at, p.* EXCLUDE (loaded_at)
    FROM (SELECT DISTINCT loaded_at FROM company_stocks) l
    JOIN prices p ON p.loaded_at <= l.loaded_at WHERE adj_close > 0
    QUALIFY row_id = max(row_id) OVER (PARTITION BY l.loaded_at, symbol, date)),
reports AS (
    SELECT loaded_at, symbol, year(date)::INT AS year, count(*) AS days,
           max(high) FILTER (high > 0) AS year_high, min(low) FILTER (low > 0) AS year_low,
           (arg_max(adj_close, date) / arg_min(adj_close, date) - 1) * 100 AS annual_return
    FROM known GROUP BY 1, 2, 3),
ranked AS (
    SELECT *, nullif(least(6, row_number() OVER (
        PARTITION BY loaded_at, year ORDER BY annual_return DESC, symbol)), 6)::INT AS top_rank
    FROM reports)
SELECT loaded_at, symbol, year, if(lag(days) OVER w IS NULL, 'added', 'restated') AS change,
       days, year_high, year_low, annual_return, top_rank,
       lag(annual_return) OVER w AS previous_return, lag(top_rank) OVER w AS previous_rank
FROM (SELECT *, [days, year_high, year_low, annual_return, top_rank] AS figures FROM ranked)
WINDOW w AS (PARTITION BY symbol, year ORDER BY loaded_at)
QUALIFY figures IS DISTINCT FROM lag(figures) OVER w"""

TICKER_PAGE_LOOKUP_SQL = f"""WITH requests AS (
    SELECT DISTINCT r.symbol AS request, {v.ticker("r.symbol")} AS symbol
    FROM index_members r WHERE r.symbol IS NOT NULL),
pages AS (
    SELECT symbol, company_name, rating, f.esg_risk_score, f.annual_return, year_high, year_low,
           base_recommendation, s.recommendation, coalesce(days, 0)::INT AS chart_days,
           coalesce(sticks, 0)::INT AS candles, coalesce(titles, 0)::INT AS headlines,
           last_close, latest_headline_id
    FROM ({STOCK_FACT_SHEET_SQL}) f JOIN ({SIGNAL_SHEET_SQL}) s USING (symbol)
    LEFT JOIN (SELECT symbol, count(*) AS days, arg_max(close, date) AS last_close
               FROM ({LAST_YEAR_PRICE_SERIES_SQL}) GROUP BY 1) USING (symbol)
    LEFT JOIN (SELECT symbol, count(*) AS sticks FROM ({CANDLESTICK_SERIES_SQL}) GROUP BY 1)
        USING (symbol)
    LEFT JOIN (SELECT ticker AS symbol, count(*) AS titles,
                      arg_min(headline_id, rank_no) AS latest_headline_id
               FROM ({RECENT_HEADLINES_SQL}) GROUP BY 1) USING (symbol))
SELECT request, requests.symbol, pages.symbol IS NOT NULL AS found, pages.* EXCLUDE (symbol)
FROM requests LEFT JOIN pages ON pages.symbol = requests.symbol"""
