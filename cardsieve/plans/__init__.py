"""Batch jobs that compose operators and write the results to tables. Every job is safe to rerun after a failure."""
