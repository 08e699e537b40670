"""Tests for the column-level transformations. All malformed inputs are synthetic."""

import itertools
import random
from datetime import date

import pytest
from pyspark.sql.functions import col

from tests import plain
from tickerloom.functions import dates, headers, names, numbers, signals, text

CASES = {
    text.trim: {
        "\u3000a b\xa0\n": "a b",
        "\u200bx": "\u200bx",
        "é ": "é",
        "": "",
        None: None,
    },
    text.clean_text: {
        " NaN\t": None,
        "none": None,
        " ": None,
        "n/a": "n/a",
        "nano": "nano",
    },
    text.upper_key: {" brk.b ": "BRK.B", "None": None, "^gspc": "^GSPC", "ñu": "ÑU"},
    text.title_case: {
        " o'neil 3d—LABS": "O'Neil 3D—Labs",
        "McDONALD's": "Mcdonald'S",
        "u.s.a": "U.S.A",
        "a1b éclair": "A1B Éclair",
        "📈up": "📈Up",
        "nan": None,
    },
    text.title_or_unknown: {None: "Unknown", "NONE": "Unknown", " tech ": "Tech"},
    numbers.number: {
        **{
            " 12\xa0": 12.0,
            "+12": 12.0,
            ".5": 0.5,
            "5.": 5.0,
            "1.2e+03": 1200.0,
            "007": 7.0,
        },
        **dict.fromkeys(
            ["1,204.50", "12%", "2f", "1.0d", "0x10", "0x1p3", "1_000", "1 2", "１２"]
        ),
        **dict.fromkeys(
            ["NaN", "inf", "Infinity", "1e999", "1e", ".", "-", "\x011", "", None]
        ),
    },
    numbers.lenient_number: {
        "1,234.5": 1234.5,
        " 12.5 % ": 12.5,
        "N/A": None,
        "%": None,
    },
    numbers.count_or_zero: {
        "-3.9": -3,
        "1e3": 1000,
        "9223372036854775808": 0,
        "x": 0,
        None: 0,
    },
    numbers.integer: {
        " +7 ": 7,
        "9007199254740993": 2**53 + 1,
        "1.0": None,
        "9" * 19: None,
    },
    dates.parse_date: {
        "2020-02-29": date(2020, 2, 29),
        " 01/02/2020\n": date(2020, 1, 2),
        "2020-01-02T23:30:00-05:00": date(2020, 1, 3),
        "2020-01-01 00:30:00+01:00": date(2019, 12, 31),
        "1969-12-31T23:59:59+00:00": date(1969, 12, 31),
        "2020-01-02 23:59:59Z": date(2020, 1, 2),
        **dict.fromkeys(["2021-02-29", "2020-1-2", "2020-01", "2020-01-02x"]),
        "2020-01-02 24:00:00": None,
    },
    names.review_name_key: {
        "Tarvo Inc.": "tarvo inc",
        "tarvo, inc.": "tarvo",
        "Elm & Oak": "elmandoak",
        "Elm and Oak": "elmoak",
        "tarvo consulting co": "tarvonsulting",
        " nan": " nan",
    },
    names.short_name_key: {"Tarvo, Inc. ": "tarvo inc "},
    headers.snake_case: {"Adj. Close-2": "adj_close_2", " Date": "_date"},
    headers.index_column: {
        "Adj. Close-2": "adj__close_2",
        "A&Z500": "index_value",
        "a&z": "az",
    },
    headers.company_column: {
        "Company Ticker": "symbol",
        "ID": "company_id",
        "Valid": "valid",
    },
    headers.risk_column: {
        "Total ESG Risk score": "esg_risk_score",
        "ESG Risk Level": "esg_level",
    },
    headers.report_column: {" Annual Return-1 ": "annual_return-1"},
}

NUMBER_CASES = {
    numbers.score_text: {4.0: "4.0", 4.25: "4.3", 0.15: "0.2", None: "N/A"},
    numbers.price_text: {1204.5: "$1204.50", 1.005: "$1.01", None: "$N/A"},
    numbers.percent_text: {-12.3: "-12.30%", None: "N/A"},
    signals.rating_band: {
        4.5: "Compra Fuerte",
        4.49: "Mantener",
        3.0: "Mantener",
        2.99: "Venta",
    },
    signals.esg_band: {30.0: "Riesgo Moderado", 30.1: "Riesgo Alto", None: None},
    signals.return_band: {0.1: "Crecimiento", 0.0: None, -0.1: "Caída"},
    signals.trend_label: {5.0: "ALCISTA", 4.99: "NEUTRA", -5.0: "BAJISTA", None: None},
}


def apply(spark, rule, rows, schema="value STRING"):
    df = spark.createDataFrame(rows, schema)
    return [row[0] for row in df.select(rule(*map(col, df.columns))).collect()]


@pytest.mark.parametrize("rule", CASES, ids=lambda rule: rule.__name__)
def test_text_rule(spark, rule):
    assert (
        dict(zip(CASES[rule], apply(spark, rule, list(zip(CASES[rule])))))
        == CASES[rule]
    )


@pytest.mark.parametrize("rule", NUMBER_CASES, ids=lambda rule: rule.__name__)
def test_number_rule(spark, rule):
    cases = NUMBER_CASES[rule]
    assert (
        dict(zip(cases, apply(spark, rule, list(zip(cases)), "value DOUBLE"))) == cases
    )


@pytest.mark.parametrize(
    ("rule", "expected", "samples"),
    [
        (numbers.number, plain.number, ["12.5", "-1.5e+3", "7", " .25 "]),
        (
            dates.parse_date,
            plain.day,
            ["2024-02-28", "12/31/1999", "2024-03-01T01:02:03-04:30"],
        ),
        (text.upper_key, plain.ticker, ["nan", "None", "ab", " x "]),
    ],
)
def test_parsing_matches_python_reference_on_fuzzed_input(
    spark, rule, expected, samples
):
    rng = random.Random(7)

    def mutate(value):
        pos = rng.randrange(len(value) + 1)
        inserted = rng.choice([*"0123456789+-.,eEfdxT/:Z \t\xa0é", ""])
        return value[:pos] + inserted + value[pos + rng.randrange(2) :]

    values = [mutate(sample) for sample in samples * 800]
    values += [mutate(value) for value in values]
    results = zip(values, apply(spark, rule, list(zip(values))))
    assert [
        (value, parsed) for value, parsed in results if parsed != expected(value)
    ] == []


def test_recommendation_threshold_boundaries(spark):
    cases = {
        ("ALCISTA", 21.0, 29.0): "COMPRA FUERTE",
        ("ALCISTA", 21.0, None): "COMPRA FUERTE",
        ("ALCISTA", 20.0, 10.0): "MANTENER",
        ("ALCISTA", 21.0, 30.0): "MANTENER",
        ("ALCISTA", None, None): "MANTENER",
        ("BAJISTA", -1.0, 31.0): "VENTA / EVITAR",
        ("BAJISTA", None, 31.0): "VENTA / EVITAR",
        ("BAJISTA", 0.0, 31.0): "MANTENER",
        ("BAJISTA", -1.0, 30.0): "MANTENER",
        ("BAJISTA", -1.0, None): "MANTENER",
        ("NEUTRA", 11.0, 19.0): "COMPRA",
        (None, 11.0, None): "COMPRA",
        ("NEUTRA", 10.0, 19.0): "NEUTRA",
        ("NEUTRA", 11.0, 20.0): "NEUTRA",
        ("NEUTRA", 0.0, 35.0): "NEUTRA",
        ("NEUTRA", 50.0, 36.0): "EVITAR",
        (None, -1.0, None): "EVITAR",
        (None, None, None): "NEUTRA",
    }
    actual = apply(
        spark, signals.recommendation, list(cases), "t STRING, a DOUBLE, e DOUBLE"
    )
    assert dict(zip(cases, actual)) == cases


def test_news_adjustment_changes_only_expected_recommendations(spark):
    changes = {
        ("COMPRA", 75.0): "COMPRA FUERTE",
        ("MANTENER", 75.0): "COMPRA FUERTE",
        ("NEUTRA", 75.0): "COMPRA",
        ("MANTENER", 74.0): "COMPRA MODERADA",
        ("MANTENER", 61.0): "COMPRA MODERADA",
        ("COMPRA FUERTE", 39.0): "MANTENER",
        ("COMPRA FUERTE", 26.0): "MANTENER",
        ("COMPRA FUERTE", 25.0): "MANTENER",
        ("MANTENER", 25.0): "VENTA / EVITAR",
    }
    shares = [None, 25.0, 26.0, 39.0, 40.0, 60.0, 61.0, 74.0, 75.0]
    grid = list(itertools.product(signals.REASONS, shares))
    actual = apply(spark, signals.adjusted_for_news, grid, "base STRING, share DOUBLE")
    assert {
        case: label for case, label in zip(grid, actual) if label != case[0]
    } == changes


def test_every_recommendation_has_advice(spark):
    grid = list(itertools.product(signals.REASONS, [None, -7.5]))
    assert all(apply(spark, signals.advice, grid, "label STRING, change DOUBLE"))
