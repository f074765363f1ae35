"""Operators for preparing text corpora: deduplication, filters, formatting and mixing.

Each module holds one operator with its own interface, and the job that applies it to a
folder of tables (``documents``, ``benchmark``, ``conversations`` or ``pages``).
"""
