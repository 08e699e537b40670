"""The cleaned tables as DuckDB common table expressions, shared by the jobs' SQL statements."""

from tickerloom.functions import values_sql as v


def _parse_numbers_sql(*names: str) -> str:
    return ", ".join(f"{v.number(f'r.{name}')} AS {name}" for name in names)


PRICES_CTE = f"""
typed_prices AS (
    SELECT row_id, loaded_at, {v.date("r.date")} AS date, {v.ticker("r.symbol")} AS symbol,
           {_parse_numbers_sql("adj_close", "close", "high", "low", "open", "volume")}
    FROM company_stocks r),
prices AS (
    SELECT * FROM typed_prices
    WHERE date IS NOT NULL AND symbol IS NOT NULL AND adj_close IS NOT NULL)"""

BARS_CTE = f"""{PRICES_CTE},
bars AS (
    SELECT * FROM prices WHERE adj_close > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY row_id DESC) = 1),
steps AS (
    SELECT *, lag(date) OVER w AS previous_date, adj_close / lag(adj_close) OVER w AS growth
    FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date)),
yearly AS (
    SELECT symbol, year(date)::INT AS year, count(*) AS days,
           min(date) AS first_date, max(date) AS last_date,
           max(high) FILTER (high > 0) AS year_high, min(low) FILTER (low > 0) AS year_low,
           (arg_max(adj_close, date) / arg_min(adj_close, date) - 1) * 100 AS annual_return
    FROM bars GROUP BY 1, 2)"""

INDEX_LEVELS_CTE = f"""
typed_index AS (
    SELECT row_id, {v.date("r.date")} AS date, {_parse_numbers_sql("index_value", "dividend", "earnings")}
    FROM company_index r),
levels AS (
    SELECT * FROM typed_index WHERE date IS NOT NULL AND index_value > 0
    QUALIFY row_number() OVER (PARTITION BY date ORDER BY row_id DESC) = 1)"""

POINTS_CTE = f"""{BARS_CTE}, {INDEX_LEVELS_CTE},
points AS (
    SELECT symbol AS series, date, adj_close AS value FROM bars
    UNION ALL SELECT 'index', date, index_value FROM levels)"""

COMMODITIES_CTE = """
commodities AS (
    SELECT commodity, price_date AS date, price FROM commodity_prices
    WHERE price > 0 AND isfinite(price)
    QUALIFY row_number() OVER (PARTITION BY commodity, price_date ORDER BY row_id DESC) = 1)"""

HISTORY_CTE = f"""
objects AS MATERIALIZED (
    SELECT row_id, data FROM company_historical_stocks
    WHERE CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' END),
entries AS MATERIALIZED (
    SELECT row_id, e.key, CASE WHEN e.type = 'VARCHAR' THEN e.value ->> '$' END AS packed
    FROM objects, json_each(data) e
    QUALIFY row_number() OVER (PARTITION BY row_id, e.key ORDER BY e.id DESC) = 1),
unpacked AS (
    SELECT row_id, key, trade_date, {v.ticker("key")} AS ticker,
           {v.number("p[1]")} AS open, {v.number("p[2]")} AS high, {v.number("p[3]")} AS low,
           {v.number("p[4]")} AS close, {v.number("p[5]")} AS volume
    FROM (SELECT row_id, key, string_split(packed, '//') AS p FROM entries WHERE key <> 'Date')
    JOIN (SELECT row_id, {v.date("packed")} AS trade_date FROM entries WHERE key = 'Date')
        USING (row_id)
    WHERE length(key) >= 2 AND len(p) >= 4),
history AS (
    SELECT *, row_number() OVER (ORDER BY ticker, trade_date, row_id, key) AS stock_id
    FROM unpacked WHERE ticker IS NOT NULL AND trade_date IS NOT NULL AND close IS NOT NULL),
history_days AS (
    SELECT ticker AS symbol, trade_date AS date, open, high, low, close, volume
    FROM history WHERE close > 0
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY stock_id DESC) = 1)"""

COMPANIES_CTE = f"""
listings AS (
    SELECT id AS company_id, {v.ticker("company_ticker")} AS symbol,
           {v.text("r.company_name")} AS company_name, {v.company_key("shortname")} AS name_key,
           {v.category("r.sector")} AS sector, {v.category("r.industry")} AS industry,
           {v.title("r.industry")} AS known_industry, {_parse_numbers_sql("marketcap")},
           {v.count_or_zero("r.employees")} AS employees, {v.text("r.description")} AS description
    FROM company_info r),
companies AS (
    SELECT * FROM listings WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY company_id) = 1)"""

REVIEWS_CTE = f"""
review_pages AS (
    SELECT * REPLACE ({_parse_numbers_sql("rating")}), {v.review_key("name")} AS name_key
    FROM company_reviews r)"""

ASSESSMENTS_CTE = f"""
typed_assessments AS (
    SELECT row_id, loaded_at, {v.ticker("r.symbol")} AS symbol,
           {v.number("total_esg_risk_score")} AS esg_risk_score, {v.title("r.sector")} AS sector,
           {v.title("r.industry")} AS industry, {v.title("esg_risk_level")} AS esg_level
    FROM company_risk_analysis r),
assessments AS (
    SELECT * FROM typed_assessments
    WHERE symbol IS NOT NULL AND esg_risk_score IS NOT NULL
      AND sector IS NOT NULL AND industry IS NOT NULL),
current_risk AS (
    SELECT *, if(esg_risk_score > 30, 'Riesgo Alto', 'Riesgo Moderado') AS esg_band
    FROM assessments
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY loaded_at DESC, row_id) = 1)"""

QUOTES_CTE = f"""
quotes AS (
    SELECT * FROM (
        SELECT DISTINCT {v.ticker("r.ticker")} AS ticker, {v.utc_day("quote_time")} AS date,
               quote_id, quote_time, {v.finite_or_null("r.open")} AS open, {v.finite_or_null("r.high")} AS high,
               {v.finite_or_null("r.low")} AS low, {v.finite_or_null("r.close")} AS close, volume, received_at
        FROM market_quotes r)
    WHERE ticker IS NOT NULL AND close IS NOT NULL),
daily_quotes AS (
    SELECT * FROM quotes
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date ORDER BY quote_time DESC, quote_id DESC) = 1)"""

HEADLINES_CTE = f"""
headlines AS (
    SELECT * FROM (
        SELECT DISTINCT headline_id, {v.ticker("r.ticker")} AS ticker, published_at,
               {v.utc_day("published_at")} AS date, {v.text("r.title")} AS title, label
        FROM news_headlines r)
    WHERE ticker IS NOT NULL),
labelled AS (SELECT * FROM headlines WHERE label IN ('Positivo', 'Negativo', 'Neutro'))"""
