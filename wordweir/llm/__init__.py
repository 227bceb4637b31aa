"""Text preparation for language-model training: filtering, deduplication, scrubbing and packing.

Unless documented otherwise, operators read the ``doc_id`` and ``text`` columns. Operators that add
result columns preserve the input columns, overwriting any with the same name. Operators that return
a new table ignore extra input columns. Empty input produces an empty result.
"""
