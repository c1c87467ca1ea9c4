"""Batch jobs that take DataFrames, write to a warehouse and are safe to rerun after an interruption."""
