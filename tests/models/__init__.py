"""Slow, pure-Python reference implementations of jobs that cannot be expressed in SQL.

Each model is named after its job, takes the dataset directory and yields tuples. They share no logic with the library.
"""
