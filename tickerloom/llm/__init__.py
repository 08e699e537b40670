"""Text preprocessing for language models: filtering, deduplication, scrubbing and packing.

Operators take a DataFrame with a ``text`` column; cross-document operators also require
``doc_id``. Row-level operators return the input rows with additional columns, overwriting any
of the same name. ``queries`` applies each operator to the stored corpus.
"""
