"""Text corpus preparation for language model training: filtering, deduplication, search, mixing and tokenized output.

Documents have an integer `doc_id` and a `text` column; embeddings have an integer `vec_id` and an `embedding` column.
Operators select only the columns they need, so extra columns may have any name. No other part of the library
imports this package.
"""
