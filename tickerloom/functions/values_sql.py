"""DuckDB equivalents of this package's column expressions, for the reference SQL used in tests."""

from tickerloom.functions.names import REVIEW_NAME_REPLACEMENTS

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def trim(value: str) -> str:
    return f"regexp_replace({value}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def text(value: str) -> str:
    return f"CASE WHEN lower({trim(value)}) NOT IN ('', 'nan', 'none') THEN {trim(value)} END"


def ticker(value: str) -> str:
    return f"upper({text(value)})"


def title(value: str) -> str:
    return rf"""array_to_string(list_transform(
        regexp_extract_all({text(value)}, '\p{{L}}+|\P{{L}}+'),
        lambda run: CASE WHEN regexp_matches(run, '\p{{L}}')
                         THEN upper(run[1]) || lower(run[2:]) ELSE run END), '')"""


def category(value: str) -> str:
    return f"coalesce({title(value)}, 'Unknown')"


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def number(value: str) -> str:
    return rf"""CASE WHEN regexp_full_match({trim(value)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN {finite_or_null(f"try_cast({trim(value)} AS DOUBLE)")} END"""


def count_or_zero(value: str) -> str:
    return f"coalesce(try_cast(trunc({number(value)}) AS BIGINT), 0)"


def date(value: str) -> str:
    trimmed = trim(value)
    return rf"""CASE
        WHEN regexp_matches({trimmed}, '^0000|/0000$') THEN NULL
        WHEN regexp_full_match({trimmed}, '\d{{4}}-\d\d-\d\d') THEN try_cast({trimmed} AS DATE)
        WHEN regexp_full_match({trimmed}, '\d\d/\d\d/\d{{4}}')
            THEN try_strptime({trimmed}, '%m/%d/%Y')::DATE
        WHEN regexp_full_match({trimmed},
            '\d{{4}}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:[0-5]\d)?')
            THEN (try_cast({trimmed}[1:19] AS TIMESTAMP) - to_minutes(coalesce(
                try_cast({trimmed}[20:22] AS INT) * 60
                + try_cast({trimmed}[20] || {trimmed}[24:25] AS INT), 0)))::DATE
        END"""


def utc_day(instant: str) -> str:
    return f"make_timestamp(epoch_us({instant}))::DATE"


def review_key(name: str) -> str:
    for old, new in REVIEW_NAME_REPLACEMENTS:
        name = f"replace({name}, '{old}', '{new}')"
    return f"lower({name})"


def company_key(shortname: str) -> str:
    return f"lower(regexp_replace({shortname}, '[,.]', '', 'g'))"


def trend(trend_pct: str) -> str:
    return f"""CASE WHEN {trend_pct} >= 5 THEN 'ALCISTA' WHEN {trend_pct} <= -5 THEN 'BAJISTA'
        WHEN {trend_pct} IS NOT NULL THEN 'NEUTRA' END"""


def recommendation(trend_label: str, annual_return: str, esg_score: str) -> str:
    return f"""CASE coalesce({trend_label}, 'NEUTRA')
        WHEN 'ALCISTA' THEN
            if({annual_return} > 20 AND coalesce({esg_score} < 30, true), 'COMPRA FUERTE', 'MANTENER')
        WHEN 'BAJISTA' THEN
            if({esg_score} > 30 AND coalesce({annual_return} < 0, true), 'VENTA / EVITAR', 'MANTENER')
        ELSE if({annual_return} > 10 AND coalesce({esg_score} < 20, true), 'COMPRA',
                if({annual_return} < 0 OR {esg_score} > 35, 'EVITAR', 'NEUTRA'))
        END"""
