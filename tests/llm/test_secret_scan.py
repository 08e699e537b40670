"""Test strong matches against reference regexes, and weak match linking. All secrets are fake."""

import re

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    generate_random_texts,
    span_tuples,
)
from tests.support import get_physical_plan
from tickerloom.llm.secret_scan import (
    MAX_LINK_DISTANCE,
    STRONG_KINDS,
    find_secrets,
    redact_secrets,
)

FAKE_ACCESS_KEY_ID = "AKIA" + "EXAMPLE0" * 2
FAKE_SECRET_KEY = "madeUp/K3y" * 4

ASSIGNMENT_PATTERN = (
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
SECRET_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 8),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}


def brute_force_secret_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in SECRET_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match.group(1)) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, texts):
    rows = collect_sorted_by_id(find_secrets(make_documents(spark, texts)), "spans")
    return [span_tuples(spans) for (spans,) in rows]


def test_strong_kinds_match_reference_regexes(spark):
    fragments = [
        *"=:\"' \n😀é-",
        "Token",
        "toKen",
        "api_key=",
        "passwd: ",
        "AKIA",
        "ABC123",
        "abcd",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts([*fragments, "0123456789abcdef"], 3000, 14),
    ]
    texts.append(f"é {'f' * 32} user=ann " * 5000)
    seen_kinds = set()
    for text, spans in zip(texts, collect_secret_spans(spark, texts)):
        assert [
            span for span in spans if span[0] in STRONG_KINDS
        ] == brute_force_secret_spans(text), text
        seen_kinds.update(span[0] for span in spans)
    assert seen_kinds >= set(STRONG_KINDS)


def test_weak_matches_require_nearby_complementary_match_in_same_scope(spark):
    cases = {
        "user=ann pwd=hunt3r": ["user=ann", "pwd=hunt3r"],
        "Host: db.example.org\npass: 'opensesame'": [
            "Host: db.example.org",
            "pass: 'opensesame",
        ],
        f"{FAKE_ACCESS_KEY_ID},{FAKE_SECRET_KEY}": [
            FAKE_ACCESS_KEY_ID,
            FAKE_SECRET_KEY,
        ],
        "user=ann password=longenough": ["user=ann", "password=longenough"],
        f"user=ann{' ' * MAX_LINK_DISTANCE}pwd=hunt3r": ["user=ann", "pwd=hunt3r"],
        f"user=ann{' ' * (MAX_LINK_DISTANCE + 1)}pwd=hunt3r": [],
        "user=ann\n \npwd=hunt3r": [],
        "user=ann\n[other]\npwd=hunt3r": [],
        "user=ann https://example.org": [],
        f"pwd=hunt3r {FAKE_SECRET_KEY}": [],
        "user=ann pwd=${FROM_ENV}": [],
        "compass: north, see https://example.org": [],
    }
    for (text, expected), spans in zip(
        cases.items(), collect_secret_spans(spark, list(cases))
    ):
        assert [text[start:end] for _, start, end in spans] == expected


def test_redaction_preserves_rows_and_columns_without_python_udfs(spark, written_plans):
    texts = [f'😀 token = "{"0a" * 20}" end', "nothing", None]
    redacted_df = redact_secrets(
        make_documents(spark, texts, spans=list("abc"), row=list("def"))
    )
    assert collect_sorted_by_id(redacted_df, "text", "spans", "row") == [
        ('😀 [REDACTED]" end', "a", "d"),
        ("nothing", "b", "e"),
        (None, "c", "f"),
    ]
    plans = "".join([*written_plans, get_physical_plan(redacted_df)])
    assert written_plans and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", plans
    )


def test_url_credentials_are_linked_to_their_endpoint(spark):
    # The credentials are fake.
    leaks = [
        "at postgres://ann:s3same@db.example/app now",
        "at redis://:s3same@cache.example now",
    ]
    harmless = [
        "https://example.org:8443/people/@ann",
        "ssh://git@example.org:22/tools",
        "postgres://ann:${PASS}@db.example/app",
    ]
    docs = make_documents(spark, leaks + harmless)
    redacted = collect_sorted_by_id(redact_secrets(docs), "text")
    assert redacted == list(zip(["at [REDACTED] now"] * 2 + harmless))
    (spans,), *_ = collect_sorted_by_id(find_secrets(docs), "spans")
    assert span_tuples(spans) == [("linked_endpoint", 3, 39), ("linked_login", 14, 24)]
