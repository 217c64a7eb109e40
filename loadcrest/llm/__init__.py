"""Operators that turn a text corpus into LLM training data. See this package's README.md for the full list."""
