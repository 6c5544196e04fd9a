"""Text corpus preparation for language model training: filtering, deduplication, scoring, mixing and packing.

Nothing else in the library depends on this package. Documents have the columns ``doc_id`` and ``text``; vectors have
``vec_id`` and ``embedding``. Operators that add columns overwrite existing columns with the same names, and all others
read only the columns they specify. Every operator returns an empty DataFrame for empty input.
"""
