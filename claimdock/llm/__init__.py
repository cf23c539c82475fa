"""Operators that prepare a text corpus for training language models.

They build on the library's shared helpers, and nothing else in the library depends on them.

Texts are never truncated, so a task's memory usage is proportional to its longest document.
Empty input produces an empty result with the usual schema. Each operator documents how it handles
nulls, ties, duplicate rows and extra columns.
"""
