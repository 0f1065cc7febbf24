"""Batch jobs that store every table after each run."""
