"""Batch jobs that take DataFrames and write their results under a given path."""
