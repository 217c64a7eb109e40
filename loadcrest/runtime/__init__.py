"""Utilities for Spark sessions, paths, the shared working directory and concurrent actions."""
