"""DuckDB reference queries over the raw tables, used by the tests to verify the quality checks."""

from tickerloom.functions import values_sql as v
from tickerloom.plans.cleaning.cleaned_sql import (
    ASSESSMENTS_CTE,
    BARS_CTE,
    COMPANIES_CTE,
    HISTORY_CTE,
    INDEX_LEVELS_CTE,
    PRICES_CTE,
    REVIEWS_CTE,
)

PRIMARY_KEY_VIOLATIONS_SQL = f"""WITH keyed(table_name, parts) AS (
    SELECT 'company_info', [{v.ticker("company_ticker")}] FROM company_info
    UNION ALL SELECT 'company_index', [({v.date("date")})::VARCHAR] FROM company_index
    UNION ALL SELECT 'company_stocks', [{v.ticker("symbol")}, ({v.date("date")})::VARCHAR]
              FROM company_stocks
    UNION ALL SELECT 'company_risk_analysis', [{v.ticker("symbol")}] FROM company_risk_analysis
    UNION ALL SELECT 'index_members', [{v.ticker("symbol")}] FROM index_members
    UNION ALL SELECT 'market_quotes', [quote_id::VARCHAR] FROM market_quotes)
SELECT table_name,
       array_to_string(list_transform(parts, lambda part: coalesce(part, '')), '|') AS key_value,
       if(list_count(parts) < len(parts), 'null', 'duplicate') AS problem, count(*) AS row_count
FROM keyed GROUP BY table_name, parts HAVING problem = 'null' OR row_count > 1"""

FOREIGN_KEY_VIOLATIONS_SQL = f"""WITH {PRICES_CTE}, {INDEX_LEVELS_CTE}, {COMPANIES_CTE},
tickers(table_name, column_name, symbol) AS (
    SELECT 'company_stocks', 'symbol', symbol FROM typed_prices
    UNION ALL SELECT 'company_risk_analysis', 'symbol', {v.ticker("symbol")}
              FROM company_risk_analysis
    UNION ALL SELECT 'index_members', 'symbol', {v.ticker("symbol")} FROM index_members
    UNION ALL SELECT 'market_quotes', 'ticker', {v.ticker("ticker")} FROM market_quotes
    UNION ALL SELECT 'news_headlines', 'ticker', {v.ticker("ticker")} FROM news_headlines)
SELECT table_name, column_name, symbol AS orphan_value, count(*) AS row_count
FROM tickers ANTI JOIN listings USING (symbol) WHERE symbol <> '^GSPC' GROUP BY 1, 2, 3
UNION ALL SELECT 'company_stocks', 'date', date::VARCHAR, count(*)
FROM typed_prices ANTI JOIN typed_index USING (date) WHERE date IS NOT NULL GROUP BY date"""

REJECTED_ROWS_SQL = f"""WITH {PRICES_CTE}, {INDEX_LEVELS_CTE}, {ASSESSMENTS_CTE}, {COMPANIES_CTE}, {REVIEWS_CTE},
judged(table_name, row_id, reason) AS (
    SELECT 'company_stocks', row_id, CASE WHEN date IS NULL THEN 'no_date'
        WHEN symbol IS NULL THEN 'no_symbol' WHEN adj_close IS NULL THEN 'no_adj_close' END
    FROM typed_prices
    UNION ALL SELECT 'company_index', row_id, CASE WHEN date IS NULL THEN 'no_date'
        WHEN index_value IS NULL THEN 'no_index_value' END
    FROM typed_index
    UNION ALL SELECT 'company_risk_analysis', row_id, CASE WHEN symbol IS NULL THEN 'no_symbol'
        WHEN esg_risk_score IS NULL THEN 'no_score' WHEN sector IS NULL THEN 'no_sector'
        WHEN industry IS NULL THEN 'no_industry' END
    FROM typed_assessments
    UNION ALL SELECT 'company_reviews', row_id, CASE
        WHEN NOT EXISTS (SELECT 1 FROM listings l WHERE l.name_key = p.name_key) THEN 'no_company'
        WHEN rating IS NULL THEN 'no_rating' END
    FROM review_pages p)
SELECT * FROM judged WHERE reason IS NOT NULL"""


def _profile_column_sql(table: str, column: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
        count(*) FILTER (absent) AS missing_count, count(exact) AS strict_count,
        count(loose) - count(exact) AS lenient_count,
        count(*) FILTER (NOT absent AND loose IS NULL) AS unreadable_count,
        min(loose) AS min_value, max(loose) AS max_value
    FROM (SELECT coalesce({v.ticker(column)}, 'N/A') = 'N/A' AS absent, {v.number(column)} AS exact,
                 {v.number(f"translate({column}, ',%', '')")} AS loose
          FROM {table})"""


NUMERIC_TEXT_PROFILE_SQL = " UNION ALL ".join(
    _profile_column_sql(table, column)
    for table, columns in {
        "company_stocks": "adj_close close high low open volume",
        "company_info": "founded employees marketcap",
        "company_reviews": "rating ceo_approval",
        "company_risk_analysis": "full_time_employees total_esg_risk_score esg_risk_percentile",
    }.items()
    for column in columns.split()
)

REVIEW_NAME_MATCH_AUDIT_SQL = f"""WITH {COMPANIES_CTE}, {REVIEWS_CTE}
SELECT row_id, name_key, count(company_id) AS matches, min(company_id) AS company_id,
       CASE matches WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS status
FROM review_pages LEFT JOIN listings USING (name_key) GROUP BY 1, 2"""

COMPANY_ENTITY_RESOLUTION_SQL = f"""WITH RECURSIVE
nodes AS (
    SELECT id, {v.ticker("company_ticker")} AS symbol, {v.ticker("r.isin")} AS isin,
           lower({v.text("company_name")}) AS name
    FROM company_info r),
links AS (
    SELECT a.id AS one, b.id AS other
    FROM nodes a JOIN nodes b ON a.symbol = b.symbol OR a.isin = b.isin OR a.name = b.name),
reached(id, reaches) AS (
    SELECT id, id FROM nodes
    UNION SELECT id, other FROM reached JOIN links ON reaches = one)
SELECT id AS company_id, symbol, entity_id, count(*) OVER entity AS entity_size,
       count(DISTINCT symbol) OVER entity AS entity_tickers
FROM nodes JOIN (SELECT id, min(reaches) AS entity_id FROM reached GROUP BY id) USING (id)
WINDOW entity AS (PARTITION BY entity_id)"""

PRICE_BAR_ANOMALIES_SQL = f"""WITH {BARS_CTE}
SELECT * FROM (
    SELECT symbol, date, unnest([
        if(list_count([open, high, low, close, volume]) < 5, 'missing_field', NULL),
        if(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR volume < 0, 'not_positive', NULL),
        if(high < low, 'high_below_low', NULL),
        if(high >= low AND (open < low OR open > high OR close < low OR close > high),
           'outside_range', NULL),
        if(date - previous_date <= 7 AND (growth > 1.25 OR growth < 0.8), 'jump', NULL)
    ]) AS problem, row_id FROM steps)
WHERE problem IS NOT NULL"""

TRADING_GAPS_SQL = f"""WITH {BARS_CTE}, {INDEX_LEVELS_CTE}
SELECT symbol, min(l.date) AS gap_start, max(l.date) AS gap_end, count(*) AS missing_days,
       previous_date AS last_seen, s.date AS next_seen
FROM steps s JOIN levels l ON l.date > previous_date AND l.date < s.date
GROUP BY symbol, previous_date, s.date"""

PRICE_SOURCE_RECONCILIATION_SQL = f"""WITH {BARS_CTE}, {HISTORY_CTE},
compared AS (
    SELECT symbol, date, b.close AS own, h.close AS other, abs(b.close - h.close) AS difference
    FROM (SELECT * FROM bars WHERE close > 0) b FULL JOIN history_days h USING (symbol, date))
SELECT symbol, count(difference) AS both_days, count(*) - count(other) AS only_stocks_days,
       count(*) - count(own) AS only_historical_days,
       count(*) FILTER (difference > 0.005) AS mismatch_days, max(difference) AS max_difference,
       min(date) FILTER (difference > 0.005) AS first_mismatch
FROM compared GROUP BY symbol"""

PRICE_LOAD_AUDIT_SQL = f"""WITH {PRICES_CTE},
sent AS (
    SELECT *, [adj_close, close, high, low, open, volume] AS numbers,
           row_id < max(row_id) OVER (PARTITION BY symbol, date, loaded_at) AS superseded
    FROM prices WHERE adj_close > 0),
compared AS (
    SELECT a.row_id, a.date AS day,
           CASE WHEN a.superseded THEN 'superseded' WHEN b.row_id IS NULL THEN 'new'
                WHEN a.numbers IS DISTINCT FROM b.numbers THEN 'corrected' ELSE 'repeated' END
           AS outcome
    FROM sent a ASOF LEFT JOIN (FROM sent WHERE NOT superseded) b
        ON a.symbol = b.symbol AND a.date = b.date AND a.loaded_at > b.loaded_at)
SELECT loaded_at, count(*) AS raw_rows, count(*) - count(outcome) AS unusable_rows,
       count(*) FILTER (outcome = 'superseded') AS superseded_rows,
       count(*) FILTER (outcome = 'new') AS new_days,
       count(*) FILTER (outcome = 'corrected') AS corrected_days,
       count(*) FILTER (outcome = 'repeated') AS repeated_days,
       min(day) AS oldest_date, max(day) AS newest_date
FROM typed_prices LEFT JOIN compared USING (row_id) GROUP BY loaded_at"""

STOCK_SPLITS_SQL = f"""WITH {BARS_CTE}
SELECT symbol, date, split_ratio, close,
       coalesce(abs(lag(split_ratio) OVER w - 1) <= 0.03
                AND abs(lead(split_ratio) OVER w - 1) <= 0.03, false) AS confirmed
FROM (SELECT *, lag(close / adj_close) OVER (PARTITION BY symbol ORDER BY date)
                / (close / adj_close) AS split_ratio
      FROM bars WHERE close > 0)
WINDOW w AS (PARTITION BY symbol ORDER BY date)
QUALIFY split_ratio NOT BETWEEN 1 / 1.15 AND 1.15
    AND least(1, abs(split_ratio * lag(split_ratio) OVER w - 1),
                 abs(split_ratio * lead(split_ratio) OVER w - 1)) > 0.03"""
