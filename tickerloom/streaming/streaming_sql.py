"""DuckDB reference queries used by the tests to verify the final state of the live tables."""

from tickerloom.functions import values_sql as v
from tickerloom.plans.cleaning.cleaned_sql import BARS_CTE, HEADLINES_CTE, QUOTES_CTE

STREAM_DAILY_BARS_SQL = (
    f"WITH {QUOTES_CTE} SELECT * EXCLUDE (received_at) FROM daily_quotes"
)

STREAM_HOURLY_QUOTE_STATS_SQL = f"""WITH {QUOTES_CTE}
SELECT ticker, to_timestamp(floor(epoch(quote_time) / 3600) * 3600) AS hour_start,
       count(*) AS quotes,
       count(*) FILTER (received_at > quote_time + INTERVAL 600 SECOND) AS late_quotes,
       first(close ORDER BY quote_time, quote_id) AS first_price, max(close) AS high_price,
       min(close) AS low_price, last(close ORDER BY quote_time, quote_id) AS last_price
FROM quotes WHERE close > 0 GROUP BY 1, 2"""

STREAM_LIVE_TREND_SQL = f"""WITH {QUOTES_CTE}
SELECT *, {v.trend("trend_pct")} AS trend FROM (
    SELECT ticker, count(*)::INT AS days, min(date) AS first_date,
           arg_min(close, date) AS first_close, max(date) AS last_date,
           arg_max(close, date) AS last_close,
           if(count(*) > 1, (last_close / nullif(first_close, 0) - 1) * 100, NULL) AS trend_pct
    FROM (SELECT * FROM daily_quotes
          QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) <= 60)
    GROUP BY ticker)"""

STREAM_PRICE_ALERTS_SQL = f"""WITH {QUOTES_CTE}, {BARS_CTE},
moves AS (
    SELECT ticker, q.date, quote_id, quote_time, q.close, b.close AS previous_close,
           (q.close / b.close - 1) * 100 AS move_pct
    FROM quotes q ASOF JOIN (SELECT * FROM bars WHERE close > 0) b
        ON ticker = symbol AND q.date > b.date
    WHERE q.close > 0 AND q.date - b.date <= 7)
SELECT ticker, date, if(move_pct > 0, 'up', 'down') AS direction, quote_id, quote_time, close,
       previous_close, move_pct
FROM moves WHERE abs(move_pct) >= 5
QUALIFY row_number() OVER (
    PARTITION BY ticker, date, direction ORDER BY quote_time, quote_id) = 1"""

STREAM_SENTIMENT_WINDOWS_SQL = f"""WITH {HEADLINES_CTE}
SELECT ticker, window_start, count(*) AS headlines,
       count(*) FILTER (label = 'Positivo') AS positive,
       count(*) FILTER (label = 'Negativo') AS negative, 100 * positive / count(*) AS positive_pct,
       CASE WHEN positive_pct >= 75 THEN 'very_positive'
            WHEN positive_pct <= 25 THEN 'very_negative' END AS alert
FROM (SELECT *, date - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start FROM labelled)
GROUP BY 1, 2"""

STREAM_HEADLINE_NEXT_QUOTE_SQL = f"""WITH {HEADLINES_CTE}, {QUOTES_CTE}
SELECT headline_id, h.ticker, published_at, label, quote_id, quote_time, close
FROM headlines h LEFT JOIN (SELECT * FROM quotes WHERE close > 0) q
    ON q.ticker = h.ticker
    AND quote_time BETWEEN published_at AND published_at + INTERVAL 3600 SECOND
QUALIFY row_number() OVER (PARTITION BY headline_id ORDER BY quote_time, quote_id) = 1"""
