"""Helpers for writing a small test corpus as Parquet tables."""

import pyarrow as pa
import pyarrow.parquet as pq

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score spans label draw row shard node votes ids length offset piece start n_words n_tokens"
    " component_id held_out lang_pred ambiguous kept item_ids document source_row toxic quality"
).split()

_TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}


def write_corpus(output_dir, documents, labels=None, benchmark=None):
    """Write each table from a dict of columns and return the directory. Missing columns are null."""
    for (table, schema), data in zip(
        _TABLE_SCHEMAS.items(), (documents, labels or {}, benchmark or {})
    ):
        nulls = [None] * len(next(iter(data.values()), []))
        columns = dict.fromkeys(schema, nulls) | data
        arrays = {
            name: pa.array(values, schema.get(name)) for name, values in columns.items()
        }
        pq.write_table(pa.table(arrays), f"{output_dir}/{table}.parquet")
    return str(output_dir)
