"""Helpers for small test corpora. All texts, addresses and credentials in these tests are synthetic."""

import random
import re

import pyarrow as pa

from tests.support import collect_tuples
from tickerloom.llm.slabs import normalize_text_array

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "one",
    "Ünï cödé 😀 日本語\xa0no\u2003break \x00 İstanbul ΟΔΟΣ.",
    "\ufeffstarts with a mark\n\nline\nline\n",
    "x" * 70_000,
]


def make_documents(spark, texts, **columns):
    """Build a DataFrame with one row per text. ``doc_id`` defaults to sequential ids from 0."""
    ids = pa.array(columns.pop("doc_id", range(len(texts))), pa.int64())
    extra_columns = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    table = pa.table(
        {"doc_id": ids, "text": pa.array(texts, pa.string()), **extra_columns}
    )
    return spark.createDataFrame(table).coalesce(2)


def make_text_batch(texts):
    return normalize_text_array(pa.array(texts, pa.string()))


def collect_sorted_by_id(df, *columns):
    rows = collect_tuples(df.select("doc_id", *columns))
    return [row[1:] for row in sorted(rows, key=lambda row: row[0])]


def generate_random_texts(parts, count, max_parts, seed=0, separator=""):
    """Generate ``count`` texts, each joining up to ``max_parts`` randomly chosen parts."""
    rng = random.Random(seed)
    return [
        separator.join(rng.choices(parts, k=rng.randint(0, max_parts)))
        for _ in range(count)
    ]


def generate_prose(
    rng, n_words, syllables=("ka", "lo", "mi", "ren", "tu", "sha", "be", "ol")
):
    """Generate a text of synthetic words with punctuation and line breaks."""
    separators = [" "] * 30 + [", ", ", ", ". ", ".\n"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return (
        "".join(word + rng.choice(separators) for word in words).rstrip(",. \n") + "."
    )


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match.group().lower(), text or "")


def span_tuples(spans):
    return [tuple(span.values()) for span in spans]
