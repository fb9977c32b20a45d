"""Readers and writers: raw exports, stored tables, documents and edge files."""
