"""Tests for the models: holdout accuracy, no data leakage, and valid output on edge cases."""

import math
import random
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from tests import plain
from tests.support import (
    assert_rows,
    utc_timestamp,
    price_rows,
    raw_rows,
    run_sql,
    collect_tuples,
    weekdays,
    write_tables,
)
from tickerloom.models import (
    clusters,
    direction,
    esg,
    models_sql,
    patterns,
    sentiment,
    volatility,
)

LABELS = {"Positivo", "Negativo", "Neutro"}


def to_pandas(df):
    return df.toArrow().to_pandas()


def split_train_test(df):
    pdf = to_pandas(df)
    return pdf[pdf.split == "train"], pdf[pdf.split == "test"]


def assert_leading_columns(result, data_dir, statement):
    expected = run_sql(data_dir, statement)
    assert_rows(result.select(expected.column_names), collect_tuples(expected))


def test_every_headline_gets_one_label(spark, data_dir):
    result = sentiment.headline_sentiment_classifier(spark, data_dir).toArrow()
    assert_leading_columns(result, data_dir, models_sql.HEADLINE_SPLITS_SQL)
    titles = {
        row["headline_id"]: row["title"] for row in raw_rows(data_dir, "news_headlines")
    }
    predictions = defaultdict(set)
    for headline_id, _, _, predicted, confidence in collect_tuples(result):
        assert predicted in LABELS and 0 <= confidence <= 1
        predictions[titles[headline_id].strip().lower()].add(predicted)
    assert all(len(labels) == 1 for labels in predictions.values())


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_sentiment_is_accurate_and_saved_model_scores_new_titles(
    spark, request, tables, root
):
    data_dir = request.getfixturevalue(tables)
    _, test = split_train_test(
        sentiment.headline_sentiment_classifier(spark, data_dir, root)
    )
    assert (test.predicted == test.label).mean() >= 0.8
    # Synthetic headlines.
    expected = [
        ("QQQ mejora sus márgenes", "Positivo"),
        ("QQQ no mejora sus márgenes", "Negativo"),
    ]
    new_titles_df = spark.createDataFrame([row[:1] for row in expected], "title STRING")
    assert_rows(
        sentiment.score_sentiment(new_titles_df, root).drop("confidence"), expected
    )


@pytest.mark.parametrize(
    ("known", "expected"), [(["Negativo"], "Negativo"), ([], "Neutro")]
)
def test_sentiment_does_not_train_on_test_labels(spark, tmp_path, known, expected):
    labelled = [(label, "2024-09-30T23:59:59") for label in known]
    labelled += [("Positivo", "2024-10-01")] * 9
    headlines = [
        {
            "headline_id": n,
            "title": "sube",
            "label": label,
            "published_at": utc_timestamp(time),
        }
        for n, (label, time) in enumerate(labelled)
    ]
    data_dir = write_tables(tmp_path, news_headlines=headlines)
    result = to_pandas(sentiment.headline_sentiment_classifier(spark, data_dir))
    assert set(result.predicted) == {expected}


def test_every_symbol_gets_a_finite_esg_estimate(spark, data_dir):
    result = esg.esg_score_estimation(spark, data_dir).toArrow()
    assert_leading_columns(result, data_dir, models_sql.ESG_SPLITS_SQL)
    assert all(0 <= estimate < math.inf for estimate in result["estimate"].to_pylist())


def test_esg_estimates_beat_mean_baseline_without_leakage(
    spark, large_sample_dir, tmp_path
):
    result = esg.esg_score_estimation(spark, large_sample_dir)
    train, test = split_train_test(result)
    error = np.linalg.norm(test.estimate - test.esg_risk_score)
    assert error <= 0.75 * np.linalg.norm(
        train.esg_risk_score.mean() - test.esg_risk_score
    )

    rows = raw_rows(large_sample_dir, "company_risk_analysis")
    test_symbols = set(test.symbol)
    for row in rows:
        is_scored = plain.number(row["total_esg_risk_score"]) is not None
        if is_scored and plain.ticker(row["symbol"]) in test_symbols:
            row["total_esg_risk_score"] = "99"
    altered_result = esg.esg_score_estimation(
        spark, write_tables(tmp_path, company_risk_analysis=rows)
    )
    assert_rows(
        altered_result.select("symbol", "estimate"),
        collect_tuples(result.select("symbol", "estimate")),
    )


@pytest.mark.parametrize("score", [None, 0.0, 12.5, 640.0])
def test_esg_estimation_with_at_most_one_known_score(spark, tmp_path, score):
    rows = [
        {"row_id": n, "symbol": symbol, "total_esg_risk_score": str(total)}
        for n, (symbol, total) in enumerate([("AAA", score), ("BBB", None)])
    ]
    result = esg.esg_score_estimation(
        spark, write_tables(tmp_path, company_risk_analysis=rows)
    )
    assert_rows(result.select("estimate"), [(score,), (score,)])


def test_clusters_are_numbered_by_volatility(spark, data_dir):
    result = clusters.stock_behaviour_clusters(spark, data_dir).toArrow()
    assert_leading_columns(result, data_dir, models_sql.STOCK_PROFILES_SQL)
    means = result.to_pandas().groupby("cluster").volatility.mean()
    assert list(means.index) == [1, 2, 3, 4][: len(result)]
    assert means.is_monotonic_increasing


def test_clusters_explain_most_of_the_variance(spark, large_sample_dir):
    stocks = to_pandas(clusters.stock_behaviour_clusters(spark, large_sample_dir))
    features = stocks[["mean_return", "volatility"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(stocks.cluster).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.5 * (scaled**2).to_numpy().sum()


@pytest.mark.parametrize(
    "spreads", [[0.1], [0.1, 0.3], [0.1, 0.1 + 1e-13, 0.1 + 2e-13, 50.0]]
)
def test_cluster_count_matches_distinct_points_up_to_k(spark, spreads):
    stocks_df = spark.createDataFrame(
        [(0.0, spread) for spread in spreads + spreads[:1] * 40],
        "mean_return DOUBLE, volatility DOUBLE",
    )
    assignments_df = (
        clusters.assign_clusters(stocks_df, 4)
        .select("cluster", "volatility")
        .distinct()
    )
    assert sorted(collect_tuples(assignments_df)) == list(enumerate(spreads, 1))


def test_every_month_gets_a_finite_volatility_forecast(spark, data_dir):
    result = volatility.volatility_forecast(spark, data_dir).toArrow()
    assert_leading_columns(result, data_dir, models_sql.MONTHLY_VOLATILITY_SQL)
    assert all(0 <= forecast < math.inf for forecast in result["forecast"].to_pylist())


def test_volatility_forecasts_beat_mean_baseline(spark, large_sample_dir):
    train, test = split_train_test(
        volatility.volatility_forecast(spark, large_sample_dir)
    )
    mae = (test.forecast - test.next_volatility).abs().mean()
    assert (
        mae <= 0.7 * (train.next_volatility.mean() - test.next_volatility).abs().mean()
    )


def test_volatility_is_carried_forward_without_training_rows(spark, awkward_dir):
    forecasts = to_pandas(
        volatility.volatility_forecast(spark, awkward_dir, test_from=date(1900, 1, 1))
    )
    assert (forecasts.forecast == forecasts.volatility).all()


@pytest.mark.parametrize(
    ("job", "forecast"),
    [
        (volatility.volatility_forecast, "forecast"),
        (direction.price_direction_forecast, "rise_probability"),
    ],
)
def test_forecasts_have_no_lookahead_bias(spark, awkward_dir, tmp_path, job, forecast):
    cutoff = date(2024, 9, 1)
    table_names = (
        "company_stocks",
        "company_risk_analysis",
        "news_headlines",
        "commodity_prices",
    )
    tables = {name: raw_rows(awkward_dir, name) for name in table_names}
    tables["company_stocks"] = [
        row
        for row in tables["company_stocks"]
        if (plain.day(row["date"]) or cutoff) < cutoff
    ]
    columns = ["symbol", "month_start", forecast]
    full_history_rows = collect_tuples(job(spark, awkward_dir).select(columns))
    truncated_df = job(spark, write_tables(tmp_path, **tables)).select(columns)
    assert_rows(truncated_df, [row for row in full_history_rows if row[1] < cutoff])


def test_every_month_gets_a_valid_rise_probability(spark, data_dir):
    result = direction.price_direction_forecast(spark, data_dir).toArrow()
    assert_leading_columns(result, data_dir, models_sql.MONTHLY_DIRECTION_SQL)
    assert all(
        0 <= probability <= 1 for probability in result["rise_probability"].to_pylist()
    )


def test_direction_forecast_is_no_worse_than_base_rate_on_holdout(
    spark, large_sample_dir
):
    train, test = split_train_test(
        direction.price_direction_forecast(spark, large_sample_dir)
    )
    brier = ((test.rise_probability - test.rose) ** 2).mean()
    assert brier <= ((train.rose.mean() - test.rose) ** 2).mean() + 0.002


@pytest.mark.parametrize("cause", ["news", "commodity"])
def test_direction_model_learns_from_predictive_feature(spark, tmp_path, cause):
    rng = random.Random(2)
    months = [
        date(year, month, 1) for year in range(2019, 2026) for month in range(1, 13)
    ]
    oil_moves = {month: rng.choice([-1, 1]) for month in months}
    closes, headlines = [], []
    for n in range(12):
        close, signal = 100.0, 0
        for month in months:
            exposure = oil_moves[month] * (-1) ** n if cause == "commodity" else 0
            close *= 1 + 0.05 * signal + 0.04 * exposure + rng.gauss(0, 0.005)
            closes.append((f"S{n}", month.replace(day=28), close))
            signal = exposure or rng.choice([-1, 1])
            label = (
                {1: "Positivo", -1: "Negativo"}[signal] if cause == "news" else "Neutro"
            )
            published_at = utc_timestamp(str(month))
            headlines.append(
                {"ticker": f"S{n}", "published_at": published_at, "label": label}
            )
    oil_prices = [
        {"commodity": "oil", "price_date": month.replace(day=day), "price": price}
        for month in months
        for day, price in ((1, 50.0), (26, 50.0 + 5 * oil_moves[month]))
    ]
    data_dir = write_tables(
        tmp_path,
        company_stocks=price_rows(closes),
        news_headlines=[{"headline_id": n, **row} for n, row in enumerate(headlines)],
        commodity_prices=[{"row_id": n, **row} for n, row in enumerate(oil_prices)],
    )
    _, test = split_train_test(direction.price_direction_forecast(spark, data_dir))
    feature = test.news_balance if cause == "news" else test.commodity_push
    assert ((feature > 0) == test.rose).mean() > 0.9
    assert ((test.rise_probability > 0.5) == test.rose).mean() > 0.9


def test_pattern_percentages_are_in_valid_range(spark, data_dir):
    result = to_pandas(patterns.trend_pattern_discovery(spark, data_dir))
    assert not result.duplicated(["scope", "shape"]).any()
    assert (result.rising_pct + result.falling_pct).between(0, 100 + 1e-9).all()
    assert np.isfinite(result.z_score).all()


def test_synthetic_patterns_are_discovered_and_generalize_to_holdout(spark, tmp_path):
    trough = [110, 100, 90, 100, 110]
    peak = [90, 100, 110, 100, 90]
    closes = []
    for n in range(160):
        levels, final_multiplier = (trough, 1.2) if n % 2 else (peak, 0.8)
        values = [level for level in levels for _ in range(5)] + [
            levels[-1] * final_multiplier
        ] * 59
        days = weekdays("2020-01-01" if n < 100 else "2024-01-01", len(values))
        closes += [(f"S{n}", day, value * (n + 1)) for day, value in zip(days, values)]
    data_dir = write_tables(tmp_path, company_stocks=price_rows(closes))
    patterns_df = patterns.trend_pattern_discovery(spark, data_dir).select(
        "shape",
        "signal",
        "occurrences",
        "test_occurrences",
        "test_rising_pct",
        "test_falling_pct",
    )
    assert_rows(
        patterns_df,
        [
            ("cbabc", "ALCISTA", 50, 30, 100.0, 0.0),
            ("abcba", "BAJISTA", 50, 30, 0.0, 100.0),
        ],
    )
