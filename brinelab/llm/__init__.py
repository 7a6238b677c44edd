"""Operators that turn a text corpus into training data. The rest of the library does not depend on them.

A documents table has the columns ``doc_id``, ``text``, ``lang`` and ``source``; each operator reads only
those it needs. All operators treat null text as empty, process text without truncation, and return an empty
result for empty input. A column added by an operator replaces any input column with the same name.
"""
