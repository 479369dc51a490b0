"""Reusable DataFrame transformations for jobs, streams and reports."""
