"""Native Spark expressions on arrays of spans: zero-based, end-exclusive code point ranges.

Lambdas here avoid capturing variables from an enclosing lambda. Spark can fail to plan a Python UDF
whose argument contains such a capture, and redacted text is often passed to UDFs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

LABELLED_SPANS = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def _make_span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _find_gaps(spans: Column) -> Column:
    """Return the ranges not covered by any span. The first has a null start, the last a null end.

    With starts and ends sorted independently, a gap occurs wherever a start exceeds the previous end.
    """
    null_bound = array(lit(None).cast("long"))
    gap_starts = concat(null_bound, sort_array(spans["end"]))
    gap_ends = concat(sort_array(spans["start"]), null_bound)
    return F.filter(
        zip_with(gap_starts, gap_ends, _make_span),
        lambda gap: coalesce(gap["start"] < gap["end"], lit(True)),
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    gaps = _find_gaps(spans)
    next_gaps = F.slice(gaps, 2, size(spans))
    merged = zip_with(
        gaps, next_gaps, lambda gap, next_gap: _make_span(gap["end"], next_gap["start"])
    )
    return F.filter(merged, lambda span: span["start"].isNotNull())


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each merged span in ``text``. Text without spans is returned unchanged, even if null."""

    # UTF-32 supports constant-time indexing, whereas each substring of a string scans from its start.
    def extract_gap_text(utf32_bytes: Column, gap: Column) -> Column:
        start = coalesce(gap["start"] * 4, lit(0))
        end = coalesce(gap["end"] * 4, length(utf32_bytes))
        gap_bytes = substring(
            utf32_bytes, (start + 1).cast("int"), (end - start).cast("int")
        )
        return decode(concat(lit(_UTF32_BYTE_ORDER_MARK), gap_bytes), "UTF-32")

    # The text is encoded once; all array_repeat elements reference the same bytes.
    gaps = _find_gaps(spans)
    gap_texts = zip_with(
        array_repeat(encode(text, "UTF-32"), size(gaps)), gaps, extract_gap_text
    )
    return when(size(spans) > 0, array_join(gap_texts, replacement)).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format labelled spans as comma-separated ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")
