"""DuckDB reference queries for the models' training and scoring rows, used by the tests."""

from tickerloom.functions import values_sql as v
from tickerloom.plans.cleaning.cleaned_sql import ASSESSMENTS_CTE, BARS_CTE

HEADLINE_SPLITS_SQL = f"""
SELECT DISTINCT headline_id,
       CASE WHEN verdict IS NULL THEN 'unlabelled'
            WHEN {v.utc_day("published_at")} < '2024-10-01' THEN 'train' ELSE 'test' END AS split,
       verdict AS label
FROM (SELECT *, if(label IN ('Positivo', 'Negativo', 'Neutro'), label, NULL) AS verdict
      FROM news_headlines)
WHERE {v.text("title")} IS NOT NULL"""

ESG_SPLITS_SQL = f"""WITH {ASSESSMENTS_CTE}
SELECT symbol,
       CASE WHEN esg_risk_score IS NULL THEN 'unscored'
            WHEN count(esg_risk_score) OVER (ORDER BY symbol) % 5 = 0 THEN 'test'
            ELSE 'train' END AS split,
       esg_risk_score
FROM (SELECT * FROM typed_assessments WHERE symbol IS NOT NULL
      QUALIFY row_number() OVER (
          PARTITION BY symbol ORDER BY esg_risk_score IS NULL, loaded_at DESC, row_id) = 1)"""

STOCK_PROFILES_SQL = f"""WITH {BARS_CTE}
SELECT symbol, avg(ln(growth)) AS mean_return, stddev_samp(ln(growth)) AS volatility
FROM steps WHERE date - previous_date <= 7 GROUP BY symbol HAVING count(*) >= 40"""

MONTHLY_VOLATILITY_SQL = f"""WITH {BARS_CTE},
monthly AS (
    SELECT symbol, date_trunc('month', date)::DATE AS month_start,
           stddev_samp(ln(growth)) AS volatility
    FROM steps WHERE date - previous_date <= 7 GROUP BY 1, 2 HAVING count(*) >= 10)
SELECT a.symbol, a.month_start,
       CASE WHEN b.volatility IS NULL THEN 'open'
            WHEN a.month_start < '2023-12-01' THEN 'train' ELSE 'test' END AS split,
       a.volatility, b.volatility AS next_volatility
FROM monthly a
LEFT JOIN monthly b ON a.symbol = b.symbol AND b.month_start = a.month_start + INTERVAL 1 MONTH"""

MONTHLY_DIRECTION_SQL = f"""WITH {BARS_CTE},
monthly AS (
    SELECT symbol, date_trunc('month', date)::DATE AS month_start, arg_max(adj_close, date) AS close
    FROM bars GROUP BY 1, 2)
SELECT a.symbol, a.month_start, b.close > a.close AS rose
FROM monthly a
LEFT JOIN monthly b ON a.symbol = b.symbol AND b.month_start = a.month_start + INTERVAL 1 MONTH"""
