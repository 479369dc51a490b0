"""Data sources: stored datasets, exports, object storage and messages."""
