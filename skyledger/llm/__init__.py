"""Text preprocessing for language-model training: scoring, filtering, deduplication, mixing, sharding and tokenization.

Operators take and return DataFrames. Unless documented otherwise, each reads ``doc_id`` and ``text``, returns one row
per input row, passes other columns through, and overwrites any column with the same name as an output column.
The rest of the library does not depend on this package.
"""
