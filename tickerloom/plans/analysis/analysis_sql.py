"""DuckDB reference queries over the raw tables, used by tests to validate the analyses."""

from tickerloom.functions import values_sql as v
from tickerloom.plans.cleaning.cleaned_sql import (
    ASSESSMENTS_CTE,
    BARS_CTE,
    COMMODITIES_CTE,
    COMPANIES_CTE,
    HEADLINES_CTE,
    INDEX_LEVELS_CTE,
    POINTS_CTE,
    QUOTES_CTE,
    REVIEWS_CTE,
)

_SERIES_WINDOW = "WINDOW w AS (PARTITION BY series ORDER BY date)"


def _stddev_sql(column: str) -> str:
    return f"if(count({column}) > 1 AND min({column}) = max({column}), 0, stddev_samp({column}))"


INDEX_BEST_WORST_PERIODS_SQL = f"""WITH {INDEX_LEVELS_CTE},
periods AS (
    SELECT grain, date_trunc(grain, date)::DATE AS period_start,
           arg_min(index_value, date) AS first_value, arg_max(index_value, date) AS last_value,
           (last_value / first_value - 1) * 100 AS return_pct
    FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM levels)
    GROUP BY 1, 2 HAVING count(*) > 1)
SELECT grain, side, row_number() OVER (
           PARTITION BY grain, side
           ORDER BY if(side = 'best', -return_pct, return_pct), period_start)::INT AS rank_no,
       period_start, first_value, last_value, return_pct
FROM (SELECT *, unnest(['best', 'worst']) AS side FROM periods) QUALIFY rank_no <= 5"""

DRAWDOWN_EPISODES_SQL = f"""WITH {POINTS_CTE},
peaks AS (SELECT * FROM points {_SERIES_WINDOW} QUALIFY value = max(value) OVER w),
spells AS (
    SELECT series, date AS peak_date, value AS peak_value, lead(date) OVER w AS recovery_date
    FROM peaks {_SERIES_WINDOW})
SELECT s.series, peak_date, peak_value, first(date ORDER BY value, date) AS trough_date,
       min(value) AS trough_value, (trough_value / peak_value - 1) * 100 AS depth_pct,
       count(*) AS points, recovery_date
FROM points p ASOF JOIN spells s ON p.series = s.series AND date >= peak_date
WHERE date > peak_date
GROUP BY s.series, peak_date, peak_value, recovery_date HAVING depth_pct <= -10"""

TREND_REGIMES_SQL = f"""WITH {POINTS_CTE},
changes AS (
    SELECT *, (value / first(value) OVER (w ROWS 59 PRECEDING) - 1) * 100 AS change
    FROM points {_SERIES_WINDOW} QUALIFY row_number() OVER w > 1),
runs AS (
    SELECT *, row_number() OVER w - row_number() OVER (PARTITION BY series, trend ORDER BY date)
              AS run
    FROM (SELECT *, {v.trend("change")} AS trend FROM changes) {_SERIES_WINDOW})
SELECT series, min(date) AS start_date, max(date) AS end_date, trend, count(*) AS points,
       arg_min(value, date) AS start_value, arg_max(value, date) AS end_value
FROM runs GROUP BY series, trend, run"""

MOVING_AVERAGE_CROSSES_SQL = f"""WITH {POINTS_CTE},
means AS (
    SELECT *, avg(value) OVER (w ROWS 49 PRECEDING) AS short_mean,
           avg(value) OVER (w ROWS 199 PRECEDING) AS long_mean,
           if(short_mean > long_mean * (1 + 1e-9), 'ALCISTA', 'BAJISTA') AS signal
    FROM points {_SERIES_WINDOW} QUALIFY row_number() OVER w >= 200)
SELECT series, date, signal, value, short_mean, long_mean
FROM means {_SERIES_WINDOW} QUALIFY signal <> lag(signal) OVER w"""

ROLLING_52_WEEK_RANGE_SQL = f"""WITH {BARS_CTE}
SELECT symbol, date, (count(*) OVER whole)::INT AS window_days,
       max(top) OVER whole AS high_52w, min(bottom) OVER whole AS low_52w,
       coalesce(top > max(top) OVER earlier, false) AS new_high,
       coalesce(bottom < min(bottom) OVER earlier, false) AS new_low
FROM (SELECT *, date - DATE '1970-01-01' AS day_no, if(high > 0, high, NULL) AS top,
             if(low > 0, low, NULL) AS bottom FROM bars)
WINDOW whole AS (PARTITION BY symbol ORDER BY day_no RANGE 363 PRECEDING),
       earlier AS (PARTITION BY symbol ORDER BY day_no
                   RANGE BETWEEN 363 PRECEDING AND 1 PRECEDING)"""

CRISIS_VOLATILITY_SQL = f"""WITH {POINTS_CTE},
moves AS (SELECT *, ln(value / lag(value) OVER w) AS move FROM points {_SERIES_WINDOW}),
sorted AS (
    SELECT crisis_name, series, if(date >= start_date, move, NULL) AS during,
           if(date < start_date, move, NULL) AS earlier
    FROM moves JOIN crisis_periods ON date BETWEEN start_date - 365 AND coalesce(end_date, date))
SELECT crisis_name, series, count(during) AS crisis_returns, {_stddev_sql("during")} AS volatility,
       count(earlier) AS before_returns, {_stddev_sql("earlier")} AS before_volatility,
       volatility / nullif(before_volatility, 0) AS ratio
FROM sorted GROUP BY 1, 2 HAVING crisis_returns > 1"""

CRISIS_FALL_AND_RECOVERY_SQL = f"""WITH {POINTS_CTE},
bases AS (
    SELECT crisis_name, series, arg_max(value, date) AS base_value
    FROM points JOIN crisis_periods ON date BETWEEN start_date - 30 AND start_date - 1
    GROUP BY 1, 2),
troughs AS (
    SELECT crisis_name, series, first(date ORDER BY value, date) AS trough_date,
           min(value) AS trough_value
    FROM points JOIN crisis_periods ON date BETWEEN start_date AND coalesce(end_date, date)
    GROUP BY 1, 2)
SELECT *, (recovery_date - trough_date)::INT AS recovery_days FROM (
    SELECT *, (trough_value / base_value - 1) * 100 AS change_pct,
           (SELECT min(date) FROM points p
            WHERE p.series = bases.series AND date > trough_date AND value >= base_value
              AND trough_value < base_value) AS recovery_date
    FROM bases JOIN troughs USING (crisis_name, series))"""

SECTOR_CRISIS_IMPACT_SQL = f"""WITH {COMPANIES_CTE}
SELECT crisis_name, sector, count(*) AS companies, avg(change_pct) AS mean_change_pct,
       first(symbol ORDER BY change_pct, symbol) AS worst_symbol,
       count(*) FILTER (trough_value < base_value) AS fallen, count(recovery_date) AS recovered,
       avg(recovery_days) AS mean_recovery_days
FROM ({CRISIS_FALL_AND_RECOVERY_SQL}) JOIN companies ON symbol = series GROUP BY 1, 2"""

INDEX_VALUATION_SQL = f"""WITH {BARS_CTE}, {INDEX_LEVELS_CTE},
outcomes AS (
    SELECT year AS later, avg(annual_return) AS mean, 100 * avg((annual_return > 0)::INT) AS gainers
    FROM yearly GROUP BY year)
SELECT year(date)::INT AS year, count(*) AS days, arg_max(index_value, date) AS last_level,
       (last_level / arg_min(index_value, date) - 1) * 100 AS return_pct,
       avg(100 * dividend / index_value) FILTER (dividend > 0) AS dividend_yield_pct,
       avg(index_value / nullif(earnings, 0)) FILTER (earnings > 0) AS price_earnings,
       min(mean) AS next_mean_return, min(gainers) AS next_gainers_pct
FROM levels LEFT JOIN outcomes ON later = year(date) + 1 GROUP BY 1"""

MARKET_BREADTH_SQL = f"""WITH {BARS_CTE}, {INDEX_LEVELS_CTE},
changes AS (
    SELECT *, (adj_close / first(adj_close) OVER w - 1) * 100 AS change
    FROM steps WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS 59 PRECEDING))
SELECT date, count(*) AS stocks, count(*) FILTER (growth > 1) AS advancers,
       count(*) FILTER (growth < 1) AS decliners, 100 * avg((change >= 5)::INT) AS rising_pct,
       100 * avg((change <= -5)::INT) AS falling_pct, min(index_value) AS index_value
FROM changes LEFT JOIN levels USING (date) WHERE date - previous_date <= 7 GROUP BY date"""

SUSTAINED_GROWTH_COMPANIES_SQL = f"""WITH {BARS_CTE}, {COMPANIES_CTE},
steady AS (
    SELECT symbol, min(annual_return) AS worst_return, avg(annual_return) AS mean_return
    FROM yearly WHERE year > (SELECT max(year) - 3 FROM yearly)
    GROUP BY symbol HAVING count(*) = 3 AND worst_return > 0),
totals AS (
    SELECT symbol, (arg_max(adj_close, date) / arg_min(adj_close, date) - 1) * 100 AS total_return
    FROM bars WHERE year(date) > (SELECT max(year) - 3 FROM yearly) GROUP BY symbol)
SELECT symbol, company_name, worst_return, mean_return, total_return
FROM steady JOIN totals USING (symbol) LEFT JOIN companies USING (symbol)"""

TOP_GROWTH_LAST_YEARS_SQL = f"""WITH {BARS_CTE}, {COMPANIES_CTE},
grown AS (
    SELECT span, symbol, min(date) AS first_date, max(date) AS last_date,
           (arg_max(adj_close, date) / arg_min(adj_close, date) - 1) * 100 AS growth_pct
    FROM (SELECT *, max(year(date)) OVER () - year(date) AS age, unnest([1, 3, 5]) AS span
          FROM bars)
    WHERE age < span GROUP BY 1, 2 HAVING count(*) > 1 AND min(age) = 0 AND max(age) = span - 1)
SELECT span AS years,
       row_number() OVER (PARTITION BY span ORDER BY growth_pct DESC, symbol)::INT AS rank_no,
       symbol, company_name, first_date, last_date, growth_pct
FROM grown LEFT JOIN companies USING (symbol) QUALIFY rank_no <= 5"""

_SIGNALS_CTE = f"""{BARS_CTE}, {ASSESSMENTS_CTE},
month_ends AS (
    SELECT symbol, date,
           if(row_number() OVER w > 1,
              (adj_close / first(adj_close) OVER (w ROWS 59 PRECEDING) - 1) * 100, NULL) AS change,
           (adj_close / first(adj_close) OVER (PARTITION BY symbol, year(date) ORDER BY date) - 1)
           * 100 AS annual_return,
           (lead(adj_close, 20) OVER w / adj_close - 1) * 100 AS forward_return
    FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date)
    QUALIFY date = max(date) OVER (PARTITION BY symbol, year(date), month(date))),
informed AS (
    SELECT *, {v.trend("change")} AS trend,
           (SELECT first(esg_risk_score ORDER BY loaded_at DESC, row_id) FROM assessments a
            WHERE a.symbol = m.symbol AND {v.utc_day("loaded_at")} <= m.date) AS esg_risk_score
    FROM month_ends m),
signals AS (
    SELECT *, {v.recommendation("trend", "annual_return", "esg_risk_score")} AS recommendation
    FROM informed)"""

RECOMMENDATION_HISTORY_SQL = f"""WITH {_SIGNALS_CTE}
SELECT symbol, date, trend, annual_return, esg_risk_score, recommendation FROM signals"""

RECOMMENDATION_BACKTEST_SQL = f"""WITH {_SIGNALS_CTE}
SELECT year(date)::INT AS year, recommendation, count(*) AS signals,
       count(DISTINCT symbol) AS symbols, count(*) FILTER (forward_return > 0) AS gains,
       avg(forward_return) AS mean_return, median(forward_return) AS median_return
FROM signals WHERE forward_return IS NOT NULL GROUP BY 1, 2"""

STOCK_VS_INDEX_AND_SECTOR_SQL = f"""WITH {BARS_CTE}, {INDEX_LEVELS_CTE}, {COMPANIES_CTE},
betas AS (
    SELECT symbol, year, regr_slope(y, x) AS beta
    FROM (SELECT symbol, year(s.date) AS year, growth - 1 AS y,
                 b.index_value / a.index_value - 1 AS x
          FROM steps s JOIN levels a ON a.date = previous_date JOIN levels b ON b.date = s.date
          WHERE year(previous_date) = year(s.date))
    GROUP BY 1, 2 HAVING count(*) >= 20 AND min(x) < max(x))
SELECT symbol, year::INT AS year, sector AS sector_name, annual_return,
       (b.index_value / a.index_value - 1) * 100 AS index_return,
       avg(annual_return) OVER peers AS sector_return,
       rank() OVER (peers ORDER BY annual_return DESC) AS sector_rank, beta
FROM yearly JOIN companies USING (symbol) LEFT JOIN betas USING (symbol, year)
ASOF LEFT JOIN levels a ON first_date >= a.date ASOF LEFT JOIN levels b ON last_date >= b.date
WINDOW peers AS (PARTITION BY sector, year)"""

SECTOR_CAP_WEIGHTED_INDEX_SQL = f"""WITH {BARS_CTE}, {COMPANIES_CTE}
SELECT *, 100 * product(1 + return_pct / 100) OVER (PARTITION BY sector ORDER BY date)
          AS index_level
FROM (SELECT sector, date, count(*) AS companies,
             100 * sum((growth - 1) * marketcap) / sum(marketcap) AS return_pct
      FROM steps JOIN companies USING (symbol)
      WHERE marketcap > 0 AND date - previous_date <= 7 GROUP BY 1, 2)"""

ESG_LEVEL_RETURNS_SQL = f"""WITH {BARS_CTE}, {ASSESSMENTS_CTE}
SELECT coalesce(branch, 'ALL') AS sector, coalesce(level, 'ALL') AS esg_level,
       count(*) AS companies, count(*) FILTER (esg_risk_score > 30) AS high_risk,
       avg(esg_risk_score) AS mean_esg, avg(annual_return) AS mean_return,
       median(annual_return) AS median_return
FROM (SELECT sector AS branch, coalesce(esg_level, 'Unknown') AS level, esg_risk_score,
             annual_return
      FROM current_risk JOIN yearly USING (symbol) WHERE year = (SELECT max(year) FROM yearly))
GROUP BY CUBE (branch, level) HAVING count(*) > 0"""

REVIEW_CATEGORY_SCORES_SQL = f"""WITH {COMPANIES_CTE}, {REVIEWS_CTE},
found AS (
    SELECT company_id, sector,
           unnest(regexp_extract_all(ratings, $$'([^']*)': '([^']*)'$$, 1)) AS heading,
           unnest(regexp_extract_all(ratings, $$'([^']*)': '([^']*)'$$, 2)) AS mark
    FROM review_pages JOIN listings USING (name_key) WHERE rating IS NOT NULL)
SELECT company_id, category, sector, count(*) AS entries, avg(score) AS mean_score,
       avg(avg(score)) OVER (PARTITION BY sector, category) AS sector_score
FROM (SELECT *, {v.title("heading")} AS category, {v.number("mark")} AS score FROM found)
WHERE category IS NOT NULL AND score IS NOT NULL GROUP BY 1, 2, 3"""

CORRELATED_PEERS_SQL = f"""WITH {BARS_CTE}, {COMPANIES_CTE},
moves AS (
    SELECT symbol, known_industry AS industry, previous_date, date, growth - 1 AS move
    FROM steps JOIN companies USING (symbol)
    WHERE year(previous_date) = (SELECT max(year) FROM yearly)),
candidates AS (
    SELECT a.symbol, b.symbol AS peer, industry, count(*) AS observations,
           corr(a.move, b.move) AS correlation
    FROM moves a JOIN moves b USING (industry, previous_date, date) WHERE a.symbol <> b.symbol
    GROUP BY 1, 2, 3
    HAVING observations >= 40 AND min(a.move) < max(a.move) AND min(b.move) < max(b.move))
SELECT symbol, row_number() OVER (
           PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer)::INT AS rank_no,
       peer, industry, observations, correlation
FROM candidates QUALIFY rank_no <= 3"""

COMMODITY_SENSITIVITY_SQL = f"""WITH {BARS_CTE}, {COMMODITIES_CTE}
SELECT symbol, commodity, count(*) AS observations,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope
FROM (SELECT symbol, a.commodity, growth - 1 AS y, b.price / a.price - 1 AS x
      FROM steps s JOIN commodities a ON a.date = previous_date
      JOIN commodities b ON b.date = s.date AND b.commodity = a.commodity)
GROUP BY 1, 2 HAVING observations >= 30"""

HEADLINE_PRICE_REACTION_SQL = f"""WITH {HEADLINES_CTE}, {QUOTES_CTE},
reactions AS (
    SELECT headline_id, ticker, label,
           (arg_min(close, q.date) FILTER (q.date > h.date)
            / arg_max(close, q.date) FILTER (q.date < h.date) - 1) * 100 AS reaction
    FROM labelled h JOIN daily_quotes q USING (ticker)
    WHERE close > 0 AND abs(q.date - h.date) <= 5 GROUP BY 1, 2, 3)
SELECT ticker, label, count(*) AS headlines, count(*) FILTER (reaction > 0) AS rises,
       avg(reaction) AS mean_reaction
FROM reactions WHERE reaction IS NOT NULL GROUP BY 1, 2"""

# Input rows for the sketches. Tests use these to compute the exact expected results.
DAILY_SECTOR_RETURNS_SQL = f"""WITH {BARS_CTE}, {COMPANIES_CTE}
SELECT coalesce(sector, 'Unknown') AS sector, year(date) AS year, (growth - 1) * 100 AS daily_return
FROM steps LEFT JOIN companies USING (symbol) WHERE date - previous_date <= 7"""

PRICE_OBSERVATIONS_SQL = f"""WITH {BARS_CTE}
SELECT symbol, date FROM prices WHERE adj_close > 0
UNION ALL SELECT {v.ticker("ticker")} AS symbol, {v.utc_day("quote_time")} FROM market_quotes
WHERE symbol IS NOT NULL AND close > 0 AND isfinite(close)"""

MONTHLY_MENTIONS_SQL = f"""
SELECT date_trunc('month', {v.utc_day("published_at")})::DATE AS month_start,
       {v.ticker("ticker")} AS symbol, count(*) AS mentions
FROM news_headlines WHERE symbol IS NOT NULL GROUP BY 1, 2"""
