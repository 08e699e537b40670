"""Investment signal rules: trend labels, display bands and buy/hold/avoid recommendations.

Returns and sentiment shares are percentages. A comparison with a null input is never true.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    create_map,
    format_string,
    lit,
    try_element_at,
    when,
)

from tickerloom.functions.numbers import percent_change

# Spanish display labels used in the report.
RISING = "ALCISTA"
FALLING = "BAJISTA"
SIDEWAYS = "NEUTRA"
POSITIVE = "Positivo"
NEGATIVE = "Negativo"
NEUTRAL = "Neutro"
STRONG_BUY = "COMPRA FUERTE"
BUY = "COMPRA"
MODERATE_BUY = "COMPRA MODERADA"
HOLD = "MANTENER"
UNDECIDED = "NEUTRA"
AVOID = "EVITAR"
SELL = "VENTA / EVITAR"

SENTIMENTS = (POSITIVE, NEGATIVE, NEUTRAL)

# Number of closes in the trend window, and the minimum change to count as rising or falling.
TREND_WINDOW_SIZE = 60
TREND_THRESHOLD_PCT = 5.0
# ESG scores above this are high risk.
HIGH_RISK_SCORE = 30
# Inclusive alert thresholds on the percentage of positive headlines.
VERY_POSITIVE_PCT = 75
VERY_NEGATIVE_PCT = 25

# Recommendation overrides by news sentiment. Unlisted recommendations are unchanged.
NEWS_ADJUSTMENTS = {
    "very_positive": {BUY: STRONG_BUY, HOLD: STRONG_BUY, UNDECIDED: BUY},
    "positive": {HOLD: MODERATE_BUY},
    "negative": {STRONG_BUY: HOLD},
    "very_negative": {HOLD: SELL, STRONG_BUY: HOLD},
}

COLORS = {
    STRONG_BUY: "green",
    BUY: "green",
    MODERATE_BUY: "green",
    HOLD: "orange",
    UNDECIDED: "black",
    AVOID: "red",
    SELL: "red",
}

REASONS = {
    STRONG_BUY: "El precio sube, el año va muy bien y no consta un riesgo ESG elevado.",
    BUY: "El precio no marca dirección, pero el año va bien y no consta un riesgo ESG notable.",
    HOLD: "Ni el resultado del año ni el riesgo ESG confirman el movimiento del precio.",
    UNDECIDED: "Ningún indicador destaca en un sentido u otro.",
    AVOID: "El valor pierde en el año o su riesgo ESG es excesivo.",
    SELL: "El precio baja, el riesgo ESG es elevado y el año no lo compensa.",
}


def _map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    return try_element_at(
        create_map(*[lit(x) for pair in mapping.items() for x in pair]), key
    )


def trend_label(trend_pct: Column) -> Column:
    """Classify a percent change as rising, falling or sideways. Null input returns null."""
    return (
        when(trend_pct >= TREND_THRESHOLD_PCT, RISING)
        .when(trend_pct <= -TREND_THRESHOLD_PCT, FALLING)
        .when(trend_pct.isNotNull(), SIDEWAYS)
    )


def trend_columns(
    day_count: Column, first_close: Column, last_close: Column
) -> dict[str, Column]:
    """``trend_pct`` and ``trend`` of a run of closes; null for one day or a start at zero."""
    trend_pct = when(day_count >= 2, percent_change(first_close, last_close))
    return {"trend_pct": trend_pct, "trend": trend_label(trend_pct)}


def recommendation(trend: Column, annual_return: Column, esg_score: Column) -> Column:
    """Return the recommendation label. A null ESG score does not prevent a buy."""

    def is_risk_null_or_below(threshold: float) -> Column:
        return esg_score.isNull() | (esg_score < threshold)

    is_return_null_or_negative = annual_return.isNull() | (annual_return < 0)
    return (
        when(
            (trend == RISING)
            & (annual_return > 20)
            & is_risk_null_or_below(HIGH_RISK_SCORE),
            STRONG_BUY,
        )
        .when(
            (trend == FALLING)
            & (esg_score > HIGH_RISK_SCORE)
            & is_return_null_or_negative,
            SELL,
        )
        .when(trend.isin(RISING, FALLING), HOLD)
        .when((annual_return > 10) & is_risk_null_or_below(20), BUY)
        .when((annual_return < 0) | (esg_score > 35), AVOID)
        .otherwise(UNDECIDED)
    )


def news_alert(positive_pct: Column) -> Column:
    """Return ``very_positive`` or ``very_negative`` if a threshold is reached, otherwise null."""
    return when(positive_pct >= VERY_POSITIVE_PCT, "very_positive").when(
        positive_pct <= VERY_NEGATIVE_PCT, "very_negative"
    )


def news_mood(positive_pct: Column) -> Column:
    """Return the sentiment key for ``NEWS_ADJUSTMENTS``, or null for balanced or missing news."""
    sentiment = when(positive_pct > 60, "positive").when(positive_pct < 40, "negative")
    return coalesce(news_alert(positive_pct), sentiment)


def adjusted_for_news(base: Column, positive_pct: Column) -> Column:
    """Adjust the base recommendation for the percentage of positive headlines."""
    overrides = {
        f"{sentiment}:{base_label}": adjusted_label
        for sentiment, adjustments in NEWS_ADJUSTMENTS.items()
        for base_label, adjusted_label in adjustments.items()
    }
    lookup_key = concat(news_mood(positive_pct), lit(":"), base)
    return coalesce(_map_lookup(lookup_key, overrides), base)


def recommendation_color(label: Column) -> Column:
    """Return the display color for a recommendation."""
    return _map_lookup(label, COLORS)


def advice(label: Column, trend_pct: Column) -> Column:
    """Return the explanation for a recommendation, with the recent price change if available."""
    change_text = format_string("Variación reciente: %+.2f%%.", trend_pct)
    return concat_ws(
        " ", _map_lookup(label, REASONS), when(trend_pct.isNotNull(), change_text)
    )


def news_advice(
    is_adjusted: Column, positive_pct: Column, base_advice: Column
) -> Column:
    """Prepend a note to the base advice if news sentiment changed the recommendation."""
    note = format_string("Ajustada por las noticias (%.1f%% favorables).", positive_pct)
    return concat_ws(" ", when(is_adjusted, note), base_advice)


def sentiment_color(label: Column) -> Column:
    """Return the display color for a headline's sentiment label."""
    return (
        when(label == POSITIVE, "green")
        .when(label == NEGATIVE, "red")
        .otherwise("orange")
    )


def rating_band(rating: Column) -> Column:
    """Map an average employer rating to its display band."""
    return (
        when(rating >= 4.5, "Compra Fuerte")
        .when(rating >= 3.0, "Mantener")
        .when(rating.isNotNull(), "Venta")
    )


def esg_band(score: Column) -> Column:
    """Classify an ESG risk score as high or moderate risk."""
    return when(score > HIGH_RISK_SCORE, "Riesgo Alto").when(
        score.isNotNull(), "Riesgo Moderado"
    )


def return_band(annual_return: Column) -> Column:
    """Classify an annual return as growth or decline, returning null if it is zero or null."""
    return when(annual_return > 0, "Crecimiento").when(annual_return < 0, "Caída")
