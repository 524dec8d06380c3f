"""Text corpus preprocessing for language-model training. Nothing else in the library imports this package.

Operators read ``doc_id``, ``text``, ``lang`` and ``source`` from documents, or ``vec_id``, ``embedding``
and ``label`` from vectors. Other columns may have any name. Each operator documents how it handles
nulls, empty and very long texts, ties and duplicate rows. Empty input produces an empty result.
"""
