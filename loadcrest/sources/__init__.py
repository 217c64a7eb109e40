"""Readers for landing tables, folders of files, SQLite databases and semicolon-delimited text."""
