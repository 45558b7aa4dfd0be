"""Text and embedding preprocessing for language model training: filtering, deduplication, scoring and packing.

Operators take DataFrames of documents (``doc_id``, ``text``) or vectors (``vec_id``, ``embedding``). They read only
the columns they require, so other columns can have any name. :mod:`tidymart.llm.jobs` runs each operator on
a data directory. Nothing else in the library depends on this package.
"""
