"""Small raw test tables containing ties, duplicates, gaps and invalid values.

All names, prices and malformed strings are synthetic.
"""

import json
import random
from datetime import date, timedelta

from tests.support import utc_timestamp, weekdays

MISSING_VALUES = [None, "", " \t", "nan", " None ", "NAN"]
BAD_NUMBERS = [
    *MISSING_VALUES,
    "1,204.50",
    "12%",
    "2f",
    "1.0d",
    "0x10",
    "1_000",
    "inf",
    "1e999",
    "N/A",
]
BAD_DATES = [
    *MISSING_VALUES,
    "2023-02-30",
    "13/01/2023",
    "2023-1-5",
    "20230105",
    "2023-01-05 25:00:00",
]
SYMBOLS = [
    "AAA",
    "BBB",
    "CCC",
    "DDD",
    "EEE",
    "F",
    "BRK.B",
    "FLAT",
    "TWIN",
    "ÑU",
    "LATE",
    "GONE",
]
SECTORS = ["tech", " TECH\xa0", "o'neil 3d—LABS", "energy", "all", None]
LABELS = [
    "Positivo",
    "Positivo",
    "Negativo",
    "Neutro",
    "positivo",
    " Neutro",
    "pendiente",
    None,
]
TRADING_DAYS = weekdays("2019-11-01", 1_340)
LOAD_TIMESTAMPS = [
    utc_timestamp(day) for day in ("2022-03-31T23:30", "2023-06-01", "2024-07-01T03:00")
]


class _DirtyDataGenerator(random.Random):
    def sometimes(self, value, replacements, rate=0.05):
        return self.choice(replacements) if self.random() < rate else value

    def symbol(self, symbol):
        return self.sometimes(
            symbol, [symbol.lower(), f"\u2003{symbol}\n", f" {symbol}", *MISSING_VALUES]
        )

    def number(self, value):
        variants = [f" {value}\xa0", f"+{value}", f"{value:e}", "0", "-3"]
        return self.sometimes(self.sometimes(str(value), variants), BAD_NUMBERS, 0.03)

    def day(self, day):
        variants = [
            f"{day:%m/%d/%Y}",
            f" {day}T00:00:00Z\t",
            f"{day} 23:59:59",
            f"{day - timedelta(1)} 21:30:00-05:00",
            f"{day + timedelta(1)}T02:00:00+05:30",
        ]
        return self.sometimes(self.sometimes(str(day), variants, 0.1), BAD_DATES, 0.02)

    def stamped(self, rows, id_column="row_id"):
        """Shuffle the rows and assign non-contiguous ids, starting from a negative value."""
        rows = self.sample(rows, len(rows))
        return [{id_column: 3 * i - 10, **row} for i, row in enumerate(rows)]

    def walk(self, days, volatility):
        """Yield a random walk of closes, truncated to whole numbers so highs and lows often tie."""
        value = 60.0
        for day in days:
            value = max(5.0, value * (1 + self.gauss(0.001, volatility)))
            yield day, float(int(value))


def _generate_closes(rng):
    closes = {symbol: dict(rng.walk(TRADING_DAYS, 0.03)) for symbol in SYMBOLS[:5]}
    return closes | {
        "F": dict(rng.walk(TRADING_DAYS[:200] + TRADING_DAYS[700:], 0.12)),
        "BRK.B": dict(rng.walk(TRADING_DAYS[::9], 0.05)),
        "FLAT": dict.fromkeys(TRADING_DAYS[600:], 0.1),
        "TWIN": closes["AAA"],
        "ÑU": {day: 10.0 + i for i, day in enumerate(TRADING_DAYS)},
        "LATE": {TRADING_DAYS[-1]: 7.0},
        "GONE": dict(
            rng.walk([date(1969, 12, 30), date(1970, 1, 2), *TRADING_DAYS[:300]], 0.02)
        ),
        "ORPHAN": dict(rng.walk(TRADING_DAYS[-90:], 0.04)),
    }


def _generate_stock_rows(rng, closes):
    prices = [
        (symbol, day, close)
        for symbol in closes
        for day, close in closes[symbol].items()
    ]
    corrections = [
        (symbol, day, close + 1)
        for symbol, day, close in rng.sample(prices[:6000], 400)
    ]
    return rng.stamped(
        [
            {
                "date": rng.day(day),
                "symbol": rng.symbol(symbol),
                "adj_close": rng.number(close),
                "close": rng.number(
                    close * (3 if symbol == "BBB" and day.year < 2022 else 1)
                ),
                "high": rng.number(close + rng.choice([2, 1, 0, -2])),
                "low": rng.number(close - 1),
                "open": rng.number(close + rng.choice([1, 0, -3])),
                "volume": rng.number(rng.randrange(9_000)),
                "loaded_at": rng.choice(LOAD_TIMESTAMPS),
            }
            for symbol, day, close in prices + corrections + prices[:1] * 300
        ]
    )


def _generate_index_rows(rng):
    days = [
        day
        for day in TRADING_DAYS[30:-10]
        if day.year != 2021 and (day.month, day.day) > (1, 6)
    ]
    levels = list(rng.walk(days, 0.02))
    return rng.stamped(
        [
            {
                "date": rng.day(day),
                "index_value": rng.number(level),
                "dividend": rng.number(1.5),
                "earnings": rng.number(rng.randint(3, 6)),
            }
            for day, level in levels + [(day, level + 2) for day, level in levels[::20]]
        ]
    )


def _generate_history_rows(rng, closes):
    def pack_prices(close):
        fields = [
            rng.number(close + rng.choice([0, 0, 0.004, 1])) or "" for _ in range(8)
        ]
        return rng.sometimes(
            "//".join(fields[: rng.randint(3, 8)]), [0.0, "0", "", None]
        )

    documents = [
        json.dumps(
            {"Date": rng.day(day)}
            | {
                key: pack_prices(closes["AAA"][day])
                for key in ("AAA", "aaa", "F", " F", "nan", "ZZ")
            }
        )
        for day in TRADING_DAYS[100:160] + TRADING_DAYS[100:110]
    ]
    documents += [
        None,
        "{}",
        "[1]",
        '{"Date": "2020-01-02", "AAA": "1//2',
        '{"date": "2020-01-02", "AAA": "1//2//3//4"}',
        '{"Date": "2020-01-02", "AAA": "1//2//3//4"} and more',
        '{"Date": "bad", "QQ": "1//2//3//4", "QQ": "5//6//7//8", "Date": "2020-01-03"}',
        '{"Date": "2020-01-06", "QQ": "1//2//3//4", "QQ": null, "RR": ["1//2//3//4//5"]}',
        '{"Date": "2020-01-07", "\\u00d1U": "1\\/\\/2//3//4", "RR": {"a": "1//2//3//4//5"}}',
    ]
    return rng.stamped([{"data": document} for document in documents])


def _generate_company_rows(rng):
    listings = [
        {
            "company_ticker": rng.symbol(symbol),
            "company_name": rng.sometimes(
                f" {symbol.title()} Works", ["Same", *MISSING_VALUES], 0.2
            ),
            "shortname": rng.sometimes(
                f"{symbol.title()}. Works,", [None, "", "nan"], 0.1
            ),
            "ceo": rng.choice([" A. Chief ", None]),
            "founded": rng.choice(
                ["1999.9", "-3.9", "1e30", "9223372036854775808", None]
            ),
            "employees": rng.number(rng.randrange(5_000)),
            "description": rng.choice(
                ['Says "hi",\r\nthen \\ leaves ', *MISSING_VALUES]
            ),
            "isin": rng.choice(
                [f"xs{rng.randrange(12)} ", f"XS{rng.randrange(12)}", "nan"]
            ),
            "sector": rng.choice(SECTORS),
            "industry": rng.sometimes("chips—LOGIC", SECTORS, 0.3),
            "location": rng.choice(["são joão", "SÃO JOÃO", "u.s.a", ""]),
            "exchange": rng.choice(["nyq", "NMS", "none"]),
            "marketcap": rng.number(rng.randrange(1, 99) * 1e9),
        }
        for symbol in SYMBOLS + SYMBOLS[:4] + ["UNTRADED"] * 3
    ]
    return rng.stamped([*listings, {}], "id")


def _generate_review_rows(rng):
    suffixes = ["", ", inc.", " co", " global services", " Inc.", "x", " & sons", "  "]
    categories = [
        "{'Balance': '4.1', 'pay & PERKS': '3.8', 'Balance': '2'}",
        "{' balance ': 'n/a', '': '3', 'Culture': '5', 'Cut': '4",
        "{'Men's Wear': '3.5','nan': '1', 'Tight':'2'}",
        "{}",
        None,
    ]
    reviews = [
        {
            "name": rng.sometimes(
                f"{symbol.lower()} works{rng.choice(suffixes)}", MISSING_VALUES
            ),
            "rating": rng.number(rng.choice([1, 2.5, 3, 4.25, 4.5, 5])),
            "ratings": rng.choice(categories),
            "salary": rng.choice([" {'Clerk': '$9'} ", *MISSING_VALUES]),
            "revenue": rng.choice(["$1B to $5B (USD)", None]),
            "industry": rng.choice(SECTORS),
            "headquarters": rng.choice(["port ELM, tx", "nan"]),
            "ceo_approval": rng.choice(["87%", " 87% ", "9%", None]),
        }
        for symbol in SYMBOLS * 6
    ]
    return rng.stamped(reviews + reviews[:10])


def _generate_risk_rows(rng):
    return rng.stamped(
        [
            {
                "symbol": rng.symbol(symbol),
                "name": f"{symbol} works",
                "sector": rng.choice(SECTORS),
                "industry": rng.sometimes("chips", MISSING_VALUES),
                "full_time_employees": rng.choice(
                    ["9,246", "120", "-5", "1e300", None]
                ),
                "total_esg_risk_score": rng.number(
                    rng.choice([19.95, 20, 30, 30, 35, 35.5])
                ),
                "environment_risk_score": rng.number(4.5),
                "esg_risk_percentile": rng.choice(["86%", "12", "rank 51"]),
                "esg_risk_level": rng.choice(["low\t", "LOW", "High", None]),
                "controversy_score": rng.number(rng.randrange(6)),
                "controversy_level": rng.choice(["None", "slight"]),
                "loaded_at": rng.choice(LOAD_TIMESTAMPS),
            }
            for symbol in (SYMBOLS[1:] + ["UNLISTED"]) * 6
        ]
    )


def _random_timestamp_near_hour(rng, day):
    offset = rng.choice([0, 0, 1e-6, -1e-6, 600, 1_800])
    return utc_timestamp(str(day)) + timedelta(
        hours=rng.choice([1, 14, 15, 23, 24]), seconds=offset
    )


def _generate_quote_rows(rng, closes):
    def maybe_corrupt(value):
        return rng.sometimes(value, [None, float("nan"), float("inf"), 0.0, -1.0], 0.02)

    def make_quote(ticker, day):
        close = closes.get(ticker, {}).get(day, 50.0) + rng.choice([0, 0, 1, -4])
        quote_time = _random_timestamp_near_hour(rng, day)
        return {
            "ticker": rng.symbol(ticker),
            "quote_time": quote_time,
            "open": (
                None
                if ticker == "CCC"
                else maybe_corrupt(close + rng.choice([-1, 0, 1]))
            ),
            "high": maybe_corrupt(close + 1),
            "low": maybe_corrupt(close - 1),
            "close": maybe_corrupt(close),
            "volume": rng.choice([0, 700, None]),
            "received_at": quote_time
            + timedelta(seconds=rng.choice([1, 600, 600.001, 250_000])),
        }

    tickers = ["^GSPC", "UNLISTED", *SYMBOLS[:9]]
    quotes = [
        make_quote(ticker, day) for day in TRADING_DAYS[-110:] for ticker in tickers * 4
    ]
    quotes = rng.stamped([*quotes, make_quote("LONE", date(1969, 12, 30))], "quote_id")
    return quotes + rng.sample(quotes, 300)


def _generate_headline_rows(rng):
    titles = [
        "Sube el beneficio 📈",
        " SUBE EL BENEFICIO 📈 ",
        "No sube",
        "Cae ",
        "¿…?",
        *MISSING_VALUES,
    ]
    headlines = [
        {
            "ticker": rng.symbol(
                rng.choice(["^GSPC", "NOBODY", *SYMBOLS[:4]] * 9 + SYMBOLS)
            ),
            "published_at": _random_timestamp_near_hour(
                rng, rng.choice(TRADING_DAYS[-120:])
            ),
            "title": rng.choice(titles),
            "label": rng.choice(LABELS),
            "received_at": LOAD_TIMESTAMPS[-1],
        }
        for _ in range(700)
    ]
    headlines = rng.stamped(headlines, "headline_id")
    return headlines + headlines[:50] + headlines[:1] * 20


def _generate_commodity_rows(rng):
    prices = [
        ("oil", *point) for point in rng.walk(TRADING_DAYS, 0.02) if rng.random() < 0.9
    ]
    prices += [("oil", day, 44.0) for day in TRADING_DAYS[::25]]
    prices += [("Oil ", day, 3.0) for day in TRADING_DAYS[-200:]]
    prices += [("rare", *point) for point in rng.walk(TRADING_DAYS[:20], 0.1)]
    invalid_prices = [None, 0.0, -2.0, float("nan"), float("inf")]
    return rng.stamped(
        [
            {
                "commodity": name,
                "price_date": day,
                "price": rng.sometimes(price, invalid_prices),
            }
            for name, day, price in prices
        ]
    )


def _generate_crisis_rows():
    periods = {
        "before all prices": (date(1873, 5, 9), date(1879, 3, 1)),
        "long": (date(2020, 2, 20), date(2021, 4, 7)),
        "overlapping": (date(2021, 1, 1), date(2022, 6, 30)),
        "weekend": (date(2023, 3, 4), date(2023, 3, 5)),
        "reversed": (date(2023, 9, 1), date(2023, 8, 1)),
        "open": (date(2024, 6, 3), None),
        "without end in sight": (date(2024, 1, 1), date(9999, 12, 31)),
    }
    return [
        {"crisis_name": name, "start_date": start, "end_date": end}
        for name, (start, end) in periods.items()
    ]


_PRICE_HEADER = "Date,Symbol,Adj Close,Close,High,Low,Open,Volume"
# (dataset, file_name, kind, content) tuples, in delivery order.
SOURCE_FILES = [
    (
        "a/prices",
        "replaced.csv",
        "stocks",
        f"{_PRICE_HEADER}\n2025-01-02,OLD,1,1,1,1,1,1\n",
    ),
    (
        "a/prices",
        "emptied.csv",
        "stocks",
        f"{_PRICE_HEADER}\n2025-01-02,OLD,2,2,2,2,2,2\nbad\n",
    ),
    (
        "a/prices",
        "other kind.csv",
        "stocks",
        f"{_PRICE_HEADER}\n2025-01-02,OLD,3,3,3,3,3,3\n",
    ),
    (
        "a/prices",
        "_día [1] 100%.csv",
        "stocks",
        f"\ufeff{_PRICE_HEADER}\r\n2025-01-02,aaa,10,10,11,9,10,5\r\n\r\n01/03/2025,AAA,12\r\n"
        '2025-01-03,AAA,13,"1,3","",-1, 7 ,\r\n2025-01-06,AAA,9,9,9,9,9,9,\r\n,,,,,,,\r\n \r\n'
        "2025-01-07,AAA,0\r\n2024-12-31,BBB,5\r\n2025-01-08,nan,5\r\n2025-01-08,BBB,x",
    ),
    (
        "a/prices",
        "replaced.csv",
        "stocks",
        '\n"adj-close",extra,SYMBOL,date,Adj. Close\n4,x,BBB,2025-01-02,99\n'
        "4,x,BBB,2025-01-02,99\n5,x,BBB,2025-02-03,99\n11,x,AAA,2025-01-02,99\n",
    ),
    ("a/prices", "emptied.csv", "stocks", ""),
    ("a/prices", "other kind.csv", "notes", "no table at all"),
    ("b/deep/prices", "header.csv.gz", "stocks", f"{_PRICE_HEADER}\n"),
    (
        "a/firms",
        "own ids.csv",
        "companies",
        'ID,Company Ticker,Description,ShortName\n7, aaa ,"Says ""hi"",\r\n\nthen C:\\",Aaa Works\n'
        ',BBB,5" disk,\n 9007199254740993 ,nan,,\n1.0,CCC,,\n3,too,many,fields,here\n7,DDD,,Ddd\n',
    ),
    (
        "a/firms",
        "no ids.csv",
        "companies",
        "company_ticker,,sector\nEEE,,tech\nx,y,z,extra\nF\n",
    ),
    ("a/firms", "empty ids.csv", "companies", 'id,company-ticker\n,GGG\n"",HHH\n'),
    (
        "a/index",
        "levels.csv",
        "index",
        "Date,A&Z 500,Divi.dend, Earnings\n2025-01-02,5.5,1,2\n",
    ),
    (
        "a/index",
        "b.csv",
        "index",
        "A&Z500,DATE,a&z 500,Earn&ings\n6,2025-01-03,7,8\n1,2,3,4,5\n",
    ),
    (
        "a/work",
        "a.csv",
        "reviews",
        "Name,Rating,Ratings\nddd co,4.5,\"{'A': '1', 'B': '2'}\"\n",
    ),
    (
        "a/esg",
        "scores.csv",
        "risk",
        "Symbol,Total ESG Risk score,ESG Risk Level,Sector,Industry\nAAA,21.5,Low,tech,chips\nB\n",
    ),
    (
        "a/history",
        "wide.csv",
        "historical",
        'AAA,Date,b.b,AAA,"q""x"\n1//2//3//4,2025-01-02,,9,\\\n5//6//7//8\n1,2,3,4,5,6\n',
    ),
    ("a/history", "undated.csv", "historical", "date,AAA\n2025-01-02,1//2//3//4\n"),
    (
        "a/feed",
        "download.csv",
        "download",
        "Price,Close,Close,Close,High,close,Adj Close,Volume,Open\n"
        "Ticker,AAA,bbb ,AAA,AAA,CCC,AAA,BBB,nan\nDate,,,,,,,,\n2025-01-02,1,2,3,4,5,6,7,8\n"
        "2025-01-02,1,2,3,4,5,6,7,8\n01/03/2025,x,2\n2025-01-06,1,2,3,4,5,6,7,8,9\n2025-01-07\n",
    ),
    ("a/feed", "one line.csv", "download", "Price,Close\n"),
]


def make_source_file_rows(files, first_id=1):
    """Build ``source_files`` rows with delivery timestamps three days apart."""
    return [
        dict(zip(("dataset", "file_name", "kind", "content"), file))
        | {
            "file_id": file_id,
            "delivered_at": utc_timestamp("2025-01-01") + timedelta(3 * file_id),
        }
        for file_id, file in enumerate(files, first_id)
    ]


def generate_dirty_tables(seed=1):
    """Generate rows for every raw table, keyed by table name."""
    rng = _DirtyDataGenerator(seed)
    closes = _generate_closes(rng)
    members = [*SYMBOLS[:9], " aaa", "AAA", "bf.b", "^GSPC", "UNQUOTED", None, "nan"]
    return {
        "company_info": _generate_company_rows(rng),
        "company_index": _generate_index_rows(rng),
        "company_stocks": _generate_stock_rows(rng, closes),
        "company_historical_stocks": _generate_history_rows(rng, closes),
        "company_reviews": _generate_review_rows(rng),
        "company_risk_analysis": _generate_risk_rows(rng),
        "index_members": [{"symbol": symbol} for symbol in members],
        "market_quotes": _generate_quote_rows(rng, closes),
        "news_headlines": _generate_headline_rows(rng),
        "crisis_periods": _generate_crisis_rows(),
        "commodity_prices": _generate_commodity_rows(rng),
        "source_files": make_source_file_rows(SOURCE_FILES),
    }
