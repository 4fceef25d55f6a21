"""Readers and writers: delimited staging files, key lists, JSON documents, SQLite, tables."""
