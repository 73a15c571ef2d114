"""DataFrame-to-DataFrame transformations.

Most take a *corpus*: one row per document with its ``text`` and ``category``. Operators that return
per-document results also require a unique ``doc_id``.
"""
