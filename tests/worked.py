"""Builders for the raw input rows used in small hand-computed test cases."""

from datetime import date, timedelta

from tests.support import utc_timestamp, price_rows


def day_of_2024(day):
    """Return the date for a 1-based day of the year 2024."""
    return date(2024, 1, 1) + timedelta(day - 1)


def make_daily_prices(**series):
    """Build daily price rows from each symbol's closes, starting January 1. None skips a day."""
    rows = (
        (symbol, day_of_2024(day), close)
        for symbol in series
        for day, close in enumerate(series[symbol], 1)
    )
    return price_rows(row for row in rows if row[2] is not None)


def with_column_values(rows, **columns):
    return [
        row | dict(zip(columns, map(str, values)))
        for row, *values in zip(rows, *columns.values())
    ]


def make_index_rows(*values):
    return [
        {"row_id": i, "date": str(day_of_2024(i)), "index_value": str(value)}
        for i, value in enumerate(values, 1)
    ]


def make_company_rows(column, **values):
    return [
        {"id": i, "company_ticker": symbol, column: value}
        for i, (symbol, value) in enumerate(values.items())
    ]


def make_constituent_rows(*symbols):
    return [{"symbol": symbol} for symbol in symbols]


def make_closing_quotes(**series):
    """Build daily quotes from each ticker's closes, starting January 1. None skips a day."""
    closes = (
        (ticker, day, close)
        for ticker in series
        for day, close in enumerate(series[ticker], 1)
    )
    return [
        {
            "quote_id": i,
            "ticker": ticker,
            "quote_time": utc_timestamp(str(day_of_2024(day))),
            "close": close,
        }
        for i, (ticker, day, close) in enumerate(closes)
        if close is not None
    ]


def make_esg_rows(loaded_at="2023-01-01", **scores):
    """Build ESG score rows that share a load timestamp and sector."""
    common_fields = {
        "sector": "x",
        "industry": "y",
        "loaded_at": utc_timestamp(loaded_at),
    }
    return [
        {
            "row_id": i,
            "symbol": symbol,
            "total_esg_risk_score": str(score),
            **common_fields,
        }
        for i, (symbol, score) in enumerate(scores.items())
    ]
