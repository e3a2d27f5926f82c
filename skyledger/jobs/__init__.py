"""Batch jobs. Each takes its input DataFrames and its target tables or folders as arguments."""
