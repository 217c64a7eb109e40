"""Structured Streaming jobs that incrementally update a store's tables as results and files arrive.

A maximum never expires, so late data is always accepted and no job uses a watermark. Each function takes streaming
DataFrames, or a feed of file changes, and a store. It checkpoints its progress in that store and returns the started
queries. Calling it again with the same store resumes from where it stopped.
"""
