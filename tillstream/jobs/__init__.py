"""Batch jobs that write files or keep tables up to date."""
