"""Parse source CSV files into records using each file's own header.

Spark's CSV reader assumes one column order for all files and cannot distinguish an empty trailing
field from a missing one. Here column order varies by file and the field count determines whether
a record is valid, so files are parsed with Spark's regex functions instead.

Dialect: comma delimiter; LF or CRLF line endings; double-quoted fields may contain commas, line
breaks and doubled quotes; backslash is not an escape character; blank lines are skipped.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    col,
    concat,
    get,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tickerloom.functions.arrays import deduplicate_sorted_array, sort_with_index
from tickerloom.functions.columns import column_rule

RECORDS_PER_PIECE = 10_000

# Possessive quantifiers never backtrack, so matching takes linear time and long fields cannot
# overflow the stack. An unclosed quote consumes the rest of the file.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = (
    rf"(?:\A\x{{FEFF}})?+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
)
_QUOTED_FIELD_PATTERN = rf'\A"({_QUOTED_TEXT_PATTERN})"?+'


def _unquote(field: Column) -> Column:
    unescaped = replace(
        regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    suffix = regexp_replace(field, _QUOTED_FIELD_PATTERN, "")
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)


@column_rule
def split_fields(record: Column) -> Column:
    """Split a record into an array of fields, keeping empty fields as empty strings."""
    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def field_at(index: Column) -> Column:
    """Return the field at a zero-based index, or null if it is empty or missing."""
    field = get("fields", index.cast("int"))
    return when(field != "", field)


def with_header(files: DataFrame) -> DataFrame:
    """Replace ``content`` with ``lines`` and a parsed ``header`` (null for an empty file)."""
    lines = array_remove(regexp_extract_all("content", lit(_RECORD_PATTERN), 1), "")
    return (
        files.withColumn("lines", lines)
        .drop("content")
        .withColumn("header", split_fields(get("lines", 0)))
    )


def _split_into_chunks(files: DataFrame, header_lines: int) -> DataFrame:
    """Split each file's records into chunks and rebalance them to avoid skew from large files."""

    def build_chunk(offset: Column) -> Column:
        records = F.slice("lines", offset + header_lines + 1, RECORDS_PER_PIECE)
        return struct(offset.alias("records_before"), records.alias("records"))

    chunks = transform(
        sequence(lit(0), size("lines"), lit(RECORDS_PER_PIECE)), build_chunk
    )
    chunked_files = files.select("*", inline(chunks)).drop("lines")
    return chunked_files.hint("rebalance", "file_id", "records_before")


def explode_records(files: DataFrame, header_lines: int = 1) -> DataFrame:
    """Explode the output of ``with_header`` into one row per record. Requires a ``file_id``.

    Adds ``line_no`` (starting at 1 after the header), the raw ``record``, its parsed ``fields``,
    and ``too_long``, which is true if the record has more fields than the header.
    """
    return (
        _split_into_chunks(files.withColumn("width", size("header")), header_lines)
        .select("*", posexplode("records").alias("place", "record"))
        .withColumn("line_no", col("records_before") + col("place") + 1)
        .withColumn("fields", split_fields("record"))
        .withColumn("too_long", size("fields") > col("width"))
        .drop("records", "records_before", "place", "width")
    )


def read_columns(
    files: DataFrame, schema: StructType, column_name: Callable[[Column], Column]
) -> DataFrame:
    """Parse files into records and add the schema's columns, matched by each file's header.

    ``column_name`` normalizes a header name. Duplicate names resolve to the first occurrence,
    and missing columns are null.
    """
    indexed_files = (
        with_header(files)
        .withColumn("names", transform("header", column_name))
        .withColumn(
            "indexes",
            transform(
                lit(schema.names), lambda name: array_position("names", name) - 1
            ),
        )
    )
    return explode_records(indexed_files).withColumns(
        {name: field_at(col("indexes")[i]) for i, name in enumerate(schema.names)}
    )


def read_documents(files: DataFrame) -> DataFrame:
    """Parse files into records and add a ``document`` map from header name to field value."""
    indexed_files = (
        with_header(files)
        .withColumn("places", sort_with_index("header"))
        .withColumn(
            "indexes", sort_array(deduplicate_sorted_array("places", "name")["index"])
        )
        .withColumn("names", array_distinct("header"))
    )
    return explode_records(indexed_files).withColumn(
        "document", map_from_arrays("names", transform("indexes", field_at))
    )
