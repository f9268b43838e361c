"""Operators that prepare a text corpus for training language models.

They take DataFrames with ``doc_id`` and ``text``, or ``page_id``, ``url`` and ``html``, and treat
null text as an empty string. Nothing else in the library depends on this subpackage.
"""
