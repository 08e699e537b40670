"""Test span merging and masking, and passing masked text to a downstream operator."""

from pyspark.sql.functions import col, lit

from tests.llm.support import make_documents, collect_sorted_by_id, span_tuples
from tickerloom.llm.personal_data import find_personal_data
from tickerloom.llm.quality import classify_quality
from tickerloom.llm.spans import merge_spans, replace_spans


def test_merges_nested_overlapping_and_adjacent_spans(spark):
    input_spans = [
        [],
        [(0, 8)],
        [(5, 6), (0, 2), (2, 3)],
        [(1, 7), (2, 3), (6, 8), (2, 3)],
    ]
    df = spark.createDataFrame(
        list(enumerate(input_spans)),
        "doc_id BIGINT, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>",
    ).withColumns(
        {
            "merged": merge_spans(col("spans")),
            "masked": replace_spans(lit("😀bcdefgh"), col("spans"), "_"),
        }
    )
    merged, masked = zip(*collect_sorted_by_id(df, "merged", "masked"))
    assert list(map(span_tuples, merged)) == [[], [(0, 8)], [(0, 3), (5, 6)], [(1, 8)]]
    assert masked == ("😀bcdefgh", "_", "_de_gh", "😀_")


def test_long_text_with_many_spans_is_masked_and_usable_downstream(spark):
    # The email address is fake.
    pii_df = find_personal_data(
        make_documents(spark, ["write to ann@example.org " * 50_000, None])
    )
    masked_df = pii_df.withColumn("text", replace_spans(col("text"), col("spans"), "#"))
    counts = collect_sorted_by_id(classify_quality(masked_df), "n_words", "n_symbols")
    assert counts == [(150_000, 50_000), (0, 0)]
