"""Text corpus preparation for language model training: filtering, deduplication, mixing, tokenization and sharding.

Operators take ``docs``, a DataFrame with an integer ``doc_id`` and a string ``text``. Other columns are read only
when explicitly specified, so they can have any name. Nothing else in the library depends on this
subpackage.
"""
