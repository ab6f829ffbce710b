"""Readers and writers: landed tables, the message topic and the post store."""

from postmood.sources.tables import WordLists, read_table, word_lists

__all__ = ["WordLists", "read_table", "word_lists"]
