"""Batch jobs that chain several operators and write a table."""
