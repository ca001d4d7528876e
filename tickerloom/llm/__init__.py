"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, operators read only the `doc_id` and `text` columns, so other
columns may have any name. Empty input produces an empty result with the usual schema.
"""
