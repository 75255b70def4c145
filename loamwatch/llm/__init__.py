"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` (long) and ``text`` columns. Unless documented otherwise, null
text is treated as empty, null is a valid id, duplicate rows produce duplicate results, empty input
produces empty output, and extra columns are ignored regardless of their names.
Invalid UTF-8 bytes are decoded as U+FFFD.
"""
